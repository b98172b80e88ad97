"""Broadcast and skew-aware joins for data where one town or company holds a large share of the rows."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from firmatlas.functions.expressions import named, is_in
from firmatlas.operators.frames import with_stage_break

DIRECTORY_BYTES = 32 << 20
SINGLE_PARTITION_MAX_BYTES = 1 << 20
# Maximum on-disk size of the detail tables that one task may load into a hash table.
HASH_JOIN_BYTES_PER_TASK = 32 << 20
MAX_SALTS = 1024

SAMPLE_FRACTION = 0.01
# Keys with fewer sampled rows than this are too small to cause a straggler task.
MIN_HOT_KEY_SAMPLES = 20
# A key is hot if it alone would fill more than this share of an average shuffle partition.
HOT_SHARE_OF_PARTITION = 0.5

# Signature of the ``attach`` variants, which join tables with one row per root and month.
JoinFunction = Callable[[DataFrame, Sequence[DataFrame]], DataFrame]


def source_bytes(frame: DataFrame) -> int:
    """Return the on-disk size of the DataFrame's sources from metadata. Spark reports a huge value if unknown."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).computeStats().sizeInBytes()))
        for index in range(leaves.size())
    )


def coalesce_if_small(frame: DataFrame) -> DataFrame:
    """Coalesce a table of a few small files to one partition, so aggregating it needs no shuffle."""
    return (
        frame.coalesce(1)
        if source_bytes(frame) <= SINGLE_PARTITION_MAX_BYTES
        else frame
    )


def broadcast_if_small(lookup_table: DataFrame) -> DataFrame:
    """Broadcast a cleaned or aggregated lookup table if its source files are small.

    Spark overestimates the size of derived tables and would shuffle the large side before correcting the estimate.
    Above the threshold no hint is added, and adaptive query execution picks the join from runtime statistics.
    """
    return (
        lookup_table.hint("broadcast")
        if source_bytes(lookup_table) <= DIRECTORY_BYTES
        else lookup_table
    )


def lookup(
    rows: DataFrame, lookup_table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table (towns, activities or codes) that does not grow with the registry."""
    return rows.join(broadcast_if_small(lookup_table), on, how)


def within_broadcast_limit(frame: DataFrame) -> bool:
    """Return whether a registry-scale table's source files are within the session's broadcast threshold."""
    return (
        source_bytes(frame)
        <= frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def attach(
    rows: DataFrame, details: Sequence[DataFrame], key: str = "root"
) -> DataFrame:
    """Left-join tables that grow with the registry and have one row per ``key`` and month.

    The detail tables are broadcast if all are within the threshold. Otherwise ``rows`` is scanned and shuffled
    once. Rows with a hot key are salted with their source partition ID, and the matching detail rows are replicated
    for each salt. Salting affects only partitioning, never the join result. If the detail tables fit in task
    memory, a shuffle hash join is used to avoid sorting the wide rows.
    """
    if all(map(within_broadcast_limit, details)):
        return attach_few(rows, details, key)
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    strategy = _choose_join_strategy(details, partitions)
    hot_keys = find_hot_keys(rows, key)
    if not hot_keys:
        return _left_join(rows, details, [key, "month"], strategy)
    is_hot = f"coalesce({is_in(key, hot_keys)}, {None in hot_keys} AND {key} IS NULL)"
    num_salts = min(partitions, MAX_SALTS)
    salted_rows = rows.selectExpr(
        "*", f"if({is_hot}, spark_partition_id() % {num_salts}, 0) AS salt"
    )
    explode_salts = (
        f"explode(if({is_hot}, sequence(0, {num_salts - 1}), array(0))) AS salt"
    )
    salted_details = (detail.selectExpr("*", explode_salts) for detail in details)
    return _left_join(
        salted_rows, salted_details, [key, "month", "salt"], strategy
    ).drop("salt")


def attach_few(
    rows: DataFrame, details: Sequence[DataFrame], key: str = "root"
) -> DataFrame:
    """Broadcast variant of ``attach``. The caller must check that the detail tables have few enough keys."""
    return _left_join(rows, details, [key, "month"], "broadcast")


def attach_in_buckets(
    buckets: int, rows: DataFrame, details: Sequence[DataFrame]
) -> DataFrame:
    """Variant of ``attach`` for single-month tables bucketed identically by root. Needs no sampling or shuffle."""
    details_by_root = (detail.drop("month") for detail in details)
    return _left_join(
        with_stage_break(rows),
        details_by_root,
        ["root"],
        _choose_join_strategy(details, buckets),
    )


def find_hot_keys(
    rows: DataFrame, key: str, partitions: int | None = None, is_sample: bool = False
) -> list[str | None]:
    """Return the key values, including null, that would cause partition skew: at most two per partition.

    ``partitions`` defaults to the session's number of shuffle partitions.
    """
    partitions = partitions or int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    max_hot_keys = int(partitions / HOT_SHARE_OF_PARTITION)
    # Unlike ``sample``, a filter is pushed down below the projection that cleans the key.
    key_counts = (
        rows.select(key)
        .where("true" if is_sample else f"rand(0) < {SAMPLE_FRACTION}")
        .rollup(key)
        .agg(*named(seen="count(*)", is_total=f"grouping({key}) = 1"))
        .where(f"seen >= {MIN_HOT_KEY_SAMPLES}")
        .orderBy(desc("is_total"), desc("seen"))
        .take(max_hot_keys + 1)
    )
    return [
        row[key]
        for row in key_counts[1:]
        if row.seen * max_hot_keys > key_counts[0].seen
    ]


def _choose_join_strategy(details: Sequence[DataFrame], num_tasks: int) -> str:
    return (
        "shuffle_hash"
        if sum(map(source_bytes, details)) <= num_tasks * HASH_JOIN_BYTES_PER_TASK
        else "merge"
    )


def _left_join(
    rows: DataFrame, details: Iterable[DataFrame], join_keys: list[str], strategy: str
) -> DataFrame:
    """Left-join each detail table with an explicit join hint.

    Spark underestimates the size of a narrow projection of a wide table and might otherwise broadcast it.
    """
    return reduce(
        lambda joined, detail: joined.join(detail.hint(strategy), join_keys, "left"),
        details,
        rows,
    )

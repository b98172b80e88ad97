"""Row numbering within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from firmatlas.llm.runtime import Steps


def split_skewed_keys(
    df: DataFrame, key: str, threshold: int, steps: Steps
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of keys with fewer than ``threshold`` rows, and the materialized skewed rows (or None)."""
    skewed_keys = steps.store(
        df.groupBy(key).count().where(f"count >= {threshold}").select(key)
    )
    if skewed_keys.isEmpty():
        return df, None
    return df.join(skewed_keys, key, "left_anti"), steps.store(
        df.join(skewed_keys, key, "left_semi")
    )


def with_row_number(
    df: DataFrame, key: str, order_by: Sequence[str], steps: Steps
) -> DataFrame:
    """Add ``place``, a zero-based row number within each key, sorted ascending with nulls first.

    Rows are range-partitioned, sorted and numbered within each partition. The window that computes the partition
    offsets then runs over just one summary row per key and partition.
    """
    sorted_df = df.repartitionByRange(key, *order_by).sortWithinPartitions(
        key, *order_by
    )
    id_columns = {"part": spark_partition_id(), "place": monotonically_increasing_id()}
    indexed_df = steps.store(sorted_df.withColumns(id_columns))
    partition_stats = indexed_df.groupBy(key, "part").agg(
        count("*").alias("size"), F.min("place").alias("least")
    )
    offset = (
        F.sum("size").over(Window.partitionBy(key).orderBy("part"))
        - col("size")
        - col("least")
    )
    partition_offsets = steps.store(
        partition_stats.select(key, "part", offset.alias("shift"))
    )
    return indexed_df.join(partition_offsets, [key, "part"]).select(
        *df.columns, expr("place + shift AS place")
    )

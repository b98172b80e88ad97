"""How the operators run: array code on bounded slices of a partition, and stored steps between shuffles."""

import io
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmatlas.llm.arrays import slice_by_weight
from firmatlas.sources.buckets import read_bucketed, save_bucketed
from firmatlas.sources.storage import Scratch, create_scratch_folder

SLICE_BYTES = 2 << 20

Columns = Mapping[str, Any]
Batches = Iterable[pa.RecordBatch]

_LARGE_VAR_TYPES_KEY = "spark.sql.execution.arrow.useLargeVarTypes"
_MAX_BUCKETS_KEY = "spark.sql.sources.bucketing.maxBuckets"
_STEP_SETTINGS = {
    # Nothing reads the shuffle files of a step again once it is stored.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A task works on one slice at a time, so larger batches would only hold memory outside the heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
    # A task that fills one bucket need not sort its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}
_settings_lock = threading.Lock()
_running_steps: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}


@dataclass(frozen=True)
class Settled:
    """Stored ``rows`` that are too wide to shuffle, bucketed by their column ``home``."""

    rows: DataFrame
    buckets: int

    def route(self, frame: DataFrame) -> DataFrame:
        """Deal another frame's rows to the buckets by their ``home``, so that a join on it moves nothing else."""
        return frame.repartition(self.buckets, "home")


class Steps(Scratch):
    """The stored steps of an operator. The session's settings are changed only while one is computed."""

    def store(
        self, frame: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        with _step_settings(frame.sparkSession):
            return super().store(frame, options)

    def settle(
        self, frame: DataFrame, options: Mapping[str, str] | None = None
    ) -> Settled:
        """Store every partition as a bucket of its own, without a shuffle.

        So buckets grow in number with the data, and partitions share one only beyond the session's most buckets.
        """
        spark = frame.sparkSession
        folder = str(self.folder / uuid.uuid4().hex)
        buckets = min(
            max(frame.rdd.getNumPartitions(), 1), int(spark.conf.get(_MAX_BUCKETS_KEY))
        )
        homes = _keys_of_distinct_buckets(spark, buckets)
        home = f"bigint(array({', '.join(map(str, homes))})[spark_partition_id() % {len(homes)}])"
        rows = frame.withColumn("home", expr(home))
        with _step_settings(spark):
            save_bucketed(
                spark,
                "home",
                buckets,
                rows.write.format("parquet").options(**(options or {})),
                folder,
            )
        schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
        return Settled(read_bucketed(spark, "home", buckets, schema, folder), buckets)


def stored(frame: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """A step that a result still reads, and which therefore lasts until the application ends."""
    return Steps(frame.sparkSession).store(frame, options)


def map_partitions(
    frame: DataFrame, task: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a task that yields its columns by name, as arrays or lists."""
    spark = frame.sparkSession
    _ship_library(spark)
    fields = to_arrow_schema(
        StructType.fromDDL(schema),
        prefers_large_types=spark.conf.get(_LARGE_VAR_TYPES_KEY) == "true",
    )

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in task(batches):
            yield pa.record_batch(
                [_to_arrow_array(columns[field.name], field.type) for field in fields],
                schema=fields,
            )

    run.__name__ = getattr(task, "func", task).__name__
    return frame.mapInArrow(run, schema)


def map_slices(
    frame: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to each of the frame's ``slices``."""

    def task(batches: Batches) -> Iterable[Columns]:
        return map(function, slices(batches, column, limit))

    task.__name__ = getattr(function, "func", function).__name__
    return map_partitions(frame, task, schema)


def map_column(
    spark: SparkSession, function: Callable[[pa.Array], Any], texts: Column, kind: str
) -> Column:
    """Apply a function to the ``slices`` of one column. The rest of each row stays in the JVM."""
    _ship_library(spark)

    def run(values: pa.Array) -> pa.Array:
        parts = slices([pa.record_batch({"text": values})])
        return pa.concat_arrays([pa.array(function(part["text"])) for part in parts])

    run.__name__ = function.__name__
    return arrow_udf(run, kind)(texts)


def slices(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Whole rows, so many at a time that the column holds at most ``limit`` bytes or list elements.

    A longer row comes alone. This bounds a task's memory, however large its partition is.
    """
    for batch in batches:
        measure = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        for part in slice_by_weight(
            measure(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch[part]


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    """Of steps that run side by side, the first changes the settings and the last restores them."""
    with _settings_lock:
        if not _running_steps[spark]:
            _original_settings[spark] = {
                name: spark.conf.get(name) for name in _STEP_SETTINGS
            }
            for name, value in _STEP_SETTINGS.items():
                spark.conf.set(name, value)
        _running_steps[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _running_steps[spark] -= 1
            if not _running_steps[spark]:
                for name, value in _original_settings.pop(spark).items():
                    spark.conf.set(name, value)


def _keys_of_distinct_buckets(spark: SparkSession, buckets: int) -> list[int]:
    """At most one key per bucket. Twenty tries for each leave hardly any bucket out, and that one would stay empty."""
    tries = spark.range(0, 20 * buckets, numPartitions=1)
    return sorted(
        key
        for _, key in tries.groupBy(pmod(F.hash("id"), lit(buckets)))
        .agg(F.min("id"))
        .collect()
    )


def _to_arrow_array(values: Any, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


@cache
def _ship_library(spark: SparkSession) -> None:
    """Let executors import the library without installing it. A zipped library was submitted with the job."""
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package.rglob("*.py"):
            archive.write(source, source.relative_to(package.parent))
    folder = create_scratch_folder(spark)
    target = folder / f"{folder.name}.zip"
    target.create(content.getvalue())
    spark.sparkContext.addPyFile(target.uri())

"""Helpers for building small test inputs and inspecting results."""

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmatlas import Warehouse
from firmatlas.sources.schemas import SOURCE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<nome: string, tipo: string>>": pa.list_(
        pa.struct({"nome": pa.string(), "tipo": pa.string()})
    ),
    "array<struct<dimensao: string, valor: string>>": pa.list_(
        pa.struct({"dimensao": pa.string(), "valor": pa.string()})
    ),
}


def write_table(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to Parquet using the source table's schema. Missing columns are written as null."""
    column_types = re.findall(r"(\w+) (\w+(?:<[^>]*>+)?)", SOURCE_SCHEMAS[table_name])
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in column_types}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for table_name, rows in tables.items():
        write_table(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def collect_multiset(result: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples."""
    return Counter(
        map(tuple, (result.select(*columns) if columns else result).collect())
    )


def collect_by_key(result: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict keyed by the given columns. Composite keys are tuples."""
    return {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in result.collect()
    }


def record(fields: Iterable[str | None]) -> bytes:
    """Encode fields in the registry's CSV format: quoted, semicolon-delimited and Latin-1."""
    return ";".join(
        '"' + (field or "").replace('"', '""') + '"' for field in fields
    ).encode("latin-1")


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open a new ``Warehouse`` on the same root to simulate a later run."""
    return Warehouse(warehouse.spark, str(warehouse.root))


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def capture_job_ids(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group_id)


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_ids = capture_job_ids(spark, action)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    return sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def count_scanned_rows(filtered_df: DataFrame) -> int:
    """Return the scan's output row count, which excludes row groups and pages skipped by predicate pushdown."""
    filtered_df.collect()
    return (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .longMetric("numOutputRows")
        .value()
    )


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash."""


def stop(*_) -> None:
    raise SimulatedCrash


def crash_on_publish(warehouse: Warehouse, call_number: int) -> Warehouse:
    """Patch ``warehouse.publish`` so that the given call (1-based) crashes before publishing."""
    original_publish, calls = warehouse.publish, []

    def publish_or_crash(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_number:
            raise SimulatedCrash
        original_publish(*args, **kwargs)

    warehouse.publish = publish_or_crash
    return warehouse

"""Read and write Parquet directories bucketed by a join key, so that joins on it need no shuffle.

Spark keeps bucketing metadata only in its catalog, so the directory is temporarily registered as an external table
while it is written or opened. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from firmatlas.functions.expressions import literal


def save_bucketed(
    spark: SparkSession, column: str, buckets: int, writer: DataFrameWriter, folder: str
) -> None:
    with _temporary_table(spark) as table_name:
        writer.bucketBy(buckets, column).option("path", folder).saveAsTable(table_name)


def read_bucketed(
    spark: SparkSession, column: str, buckets: int, schema: str, folder: str
) -> DataFrame:
    with _temporary_table(spark) as table_name:
        storage_clause = (
            f"CLUSTERED BY ({column}) INTO {buckets} BUCKETS LOCATION {literal(folder)}"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {storage_clause}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"firmatlas_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

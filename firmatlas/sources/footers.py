"""Row counts and min/max statistics of stored tables, read from Parquet footers without scanning any rows."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from firmatlas.functions.expressions import named
from firmatlas.operators.frames import union_with_table_name, union_by_name
from firmatlas.sources.warehouse import Draft, Warehouse

# Aggregate pushdown requires the DataSource V2 Parquet reader. Only one row per file is then shuffled.
FOOTER_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "1",
}


def aggregate_footer_stats(
    warehouse: Warehouse, table: Draft, by: Sequence[str] = (), **agg_exprs: str
) -> DataFrame:
    """Compute ``count``, ``min`` or ``max`` for a draft, globally or grouped ``by`` all of its partition columns.

    The draft must have at least one folder. Min/max statistics are only available for numeric and date columns that
    are not entirely null. The result belongs to a separate session, so collect it rather than joining it.
    """
    scans = warehouse.scans(table, _get_footer_session(warehouse.spark))
    return union_by_name(df.groupBy(*by).agg(*named(**agg_exprs)) for df in scans)


def get_row_counts(warehouse: Warehouse, tables: Sequence[Draft]) -> dict[str, int]:
    """Return each table's row count in a single job. A footer without row groups yields null, treated as 0."""
    count_dfs = {
        table.name: aggregate_footer_stats(warehouse, table, rows="count(*)")
        for table in tables
        if table.folders
    }
    counts = union_with_table_name(count_dfs).collect() if count_dfs else []
    return {
        table.name: sum(
            row_count or 0 for name, row_count in counts if name == table.name
        )
        for table in tables
    }


@cache
def _get_footer_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in FOOTER_CONF.items():
        session.conf.set(key, value)
    return session

"""Batch and streaming queries for establishment history."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.jobs.site_history import merge_arrived_months
from firmatlas.operators import history
from firmatlas.registry import Directories, Registry
from firmatlas.sources.schemas import SITES
from firmatlas.sources.tables import SourceTables
from firmatlas.sources.warehouse import Warehouse
from firmatlas.streaming.sites import (
    latest_state,
    monthly_stock,
    start_latest_state,
    start_monthly_stock,
)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sites that were added, were removed or changed status between consecutive months."""
    registry = Registry.every_month(spark, data_dir)
    return history.status_transitions(registry.sites, registry.months)


def site_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monthly snapshots into an SCD Type 2 history table with one row per site version."""
    return merge_arrived_months(Warehouse.scratch(spark), SourceTables(spark, data_dir))


def stream_monthly_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available site records, then return the counts per month, state and section."""
    warehouse = Warehouse.scratch(spark)
    tables = SourceTables(spark, data_dir)
    start_monthly_stock(
        warehouse, tables.stream(SITES), Directories(tables)
    ).awaitTermination()
    return monthly_stock(warehouse)


def stream_latest_site_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available site records into a table of each site's latest state, then return the table."""
    warehouse = Warehouse.scratch(spark)
    tables = SourceTables(spark, data_dir)
    start_latest_state(
        warehouse, tables.stream(SITES), Directories(tables)
    ).awaitTermination()
    return latest_state(warehouse)

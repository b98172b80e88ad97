"""Warehouse operations: monthly updates, builds, refreshes, backfills and catalog publishing."""

import datetime as dt
import uuid
from collections.abc import Iterator
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from firmatlas.functions.expressions import aliased, array_of, literal, named, is_in
from firmatlas.jobs import findings, series, update
from firmatlas.jobs.build import build_warehouse
from firmatlas.jobs.catalog import publish_to_catalog
from firmatlas.operators.frames import (
    constant_rows,
    union_with_table_name,
    union_by_name,
)
from firmatlas.registry import SUMMARY_TABLE, Registry
from firmatlas.session import run_concurrently
from firmatlas.sources.declared import TABLE_SCHEMAS
from firmatlas.sources.deliveries import (
    merge_deliveries,
    read_stored_deliveries,
    read_stored_records,
)
from firmatlas.sources.raw_tables import raw_table
from firmatlas.sources.schemas import SITES
from firmatlas.sources.tables import SourceTables
from firmatlas.sources.warehouse import Draft, Warehouse

# Control totals that indicate which registry month, directory and statistics a table was built from.
SUM_COLUMNS = ("actives", "hub_actives", "population", "residents")
# Fixed audit date for the landed months, so reruns produce the same findings.
DEFAULT_TODAY = dt.date(2026, 7, 25)


def build_month_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and write the current month's 18 tables, and return their stored row counts."""
    return build_warehouse(Warehouse.scratch(spark), SourceTables(spark, data_dir))


def refresh_new_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a warehouse from the registry tables, refresh it from the delivered records, and return monthly totals."""
    warehouse = Warehouse.scratch(spark)
    tables = SourceTables(spark, data_dir)
    series.import_history(warehouse, tables)
    new_month = series.refresh(
        warehouse, read_stored_records(tables["registros_csv"]), tables
    )
    return series.compute_monthly_totals(warehouse.read(SUMMARY_TABLE)).selectExpr(
        "month",
        f"month <=> {literal(new_month)} AS is_new",
        "sites",
        "actives",
        "mei_actives",
        "age_sum",
        "capital",
        f"{is_in('month', warehouse.partitions(raw_table(SITES)))} AS raw_kept",
    )


def backfill_late_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty series in arrival order, and report the outcome for each month."""
    return series.process_arrivals(
        Warehouse.scratch(spark), SourceTables(spark, data_dir)
    )


def publish_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the two main dimensions and both fact tables to the session catalog, and query their stats by name."""
    warehouse = Warehouse.scratch(spark)
    registry = Registry.current(spark, data_dir)
    database = _generate_database_name()
    drafts = run_concurrently(
        spark,
        [
            lambda: warehouse.draft(
                SUMMARY_TABLE, registry.with_every_month().summary()
            ),
            lambda: warehouse.draft("fact_establishments", registry.fact()),
            lambda: warehouse.draft("dim_town", registry.directories.dim_town),
            lambda: warehouse.draft("dim_activity", registry.directories.dim_activity),
        ],
    )
    warehouse.publish(*drafts)

    def compute_table_stats(name: str) -> DataFrame:
        df = spark.table(f"`{database}`.{name}")
        town_count_expr = (
            "count(DISTINCT town_key)" if "town_key" in df.columns else "bigint(NULL)"
        )
        months_expr = (
            "sort_array(collect_set(month))"
            if "month" in df.columns
            else "cast(NULL AS array<string>)"
        )
        return df.agg(
            *named(
                table_name=literal(name),
                row_count="count(*)",
                towns=town_count_expr,
                months=months_expr,
            )
        )

    return union_by_name(
        map(compute_table_stats, publish_to_catalog(warehouse, database))
    )


def update_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly update for each landed month, and report totals for the 18 stored tables after each run."""
    warehouse, rows = Warehouse.scratch(spark), []
    # Written files are immutable, so cached totals stay valid when an update leaves the tables unchanged.
    get_cached_totals = cache(partial(_compute_table_totals, warehouse))
    for month, status, _ in _load_landed_months(warehouse, data_dir, DEFAULT_TODAY):
        current_tables = tuple(
            warehouse.current(name)
            for name in warehouse.table_names()
            if name in TABLE_SCHEMAS
        )
        totals = get_cached_totals(current_tables) if current_tables else {}
        run_state = (
            status,
            warehouse.notes.get("built_month"),
            warehouse.notes.get("built_as_of"),
        )
        rows += [
            (
                month,
                name,
                *run_state,
                *totals.get(name, (0, *[None] * len(SUM_COLUMNS))),
            )
            for name in TABLE_SCHEMAS
        ]
    label_schema = dict.fromkeys(
        ("month", "table_name", "status", "current_month"), "string"
    )
    return constant_rows(
        spark,
        rows,
        **label_schema,
        as_of="date",
        **dict.fromkeys(("row_count", *SUM_COLUMNS), "bigint"),
    )


def audit_monthly_cycle(
    spark: SparkSession, data_dir: str, today: dt.date = DEFAULT_TODAY
) -> DataFrame:
    """Run the monthly update for each landed month, and return the 11 audit findings for each published month."""
    warehouse = Warehouse.scratch(spark)
    list(_load_landed_months(warehouse, data_dir, today))
    return findings.read_findings(warehouse)


def refresh_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current month, refresh its statistics from the latest auxiliary files, and return them per town."""
    warehouse = Warehouse.scratch(spark)
    tables = SourceTables(spark, data_dir)
    build_warehouse(warehouse, tables)
    refreshed = update.refresh_statistics(
        warehouse, read_stored_deliveries(tables["anexos"]), tables
    )
    sectors_by_town = warehouse.read("mart_sector_employment").groupBy("town_key")
    markets_by_town = warehouse.read("mart_market_area").groupBy("town_key")
    metadata_exprs = aliased(
        month=literal(warehouse.notes["built_month"]),
        renewed=f"cast({array_of(refreshed)} AS array<string>)",
    )
    return (
        warehouse.read("town_profile")
        .selectExpr(
            "town_key", *metadata_exprs, "mean_income", "hub_key", "units", "staff"
        )
        .join(
            sectors_by_town.agg(
                *named(sector_rows="count(*)", sector_staff="sum(staff)")
            ),
            "town_key",
            "left",
        )
        .join(
            markets_by_town.agg(*named(hub_actives="sum(hub_actives)")),
            "town_key",
            "left",
        )
        .fillna(0, ["sector_rows"])
    )


def _generate_database_name() -> str:
    """Generate a unique database name for a scratch warehouse, since warehouses cannot share a database."""
    return f"firmatlas_{uuid.uuid4().hex}"


def _load_landed_months(
    warehouse: Warehouse, data_dir: str, today: dt.date
) -> Iterator[update.UpdateResult]:
    tables = SourceTables(warehouse.spark, data_dir)
    archives, auxiliary_files = (
        read_stored_deliveries(tables[name]) for name in ("remessas", "anexos")
    )
    months = {row.month for row in archives.select("month").collect()}
    options = update.UpdateOptions(database=_generate_database_name(), today=today)
    return update.update_from_deliveries(
        warehouse, merge_deliveries(archives, auxiliary_files), months, options
    )


def _compute_table_totals(
    warehouse: Warehouse, tables: tuple[Draft, ...]
) -> dict[str, tuple]:
    """Return the row count and ``SUM_COLUMNS`` totals for each table."""

    def aggregate_table(table: Draft) -> DataFrame:
        sum_exprs = {
            name: f"sum({name})" if name in table.schema.names else "bigint(NULL)"
            for name in SUM_COLUMNS
        }
        return warehouse.read(table).selectExpr(
            *aliased(row_count="count(*)", **sum_exprs)
        )

    return {
        row.table_name: row[1:]
        for row in union_with_table_name(
            {table.name: aggregate_table(table) for table in tables}
        ).collect()
    }

"""Run the monthly data quality checks and persist their failing rows and run history."""

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from firmatlas.errors import CheckFailed
from firmatlas.functions.expressions import literal, named, is_in
from firmatlas.operators.checks import (
    MONTHLY_CHECKS,
    summarize_checks,
    monthly_failures,
    count_orphan_keys,
    run_summaries,
)
from firmatlas.operators.counters import Counters
from firmatlas.operators.directories import classify_values
from firmatlas.operators.frames import (
    constant_rows,
    union_with_table_name,
    union_by_name,
)
from firmatlas.operators.market_audit import expected_market_pairs, with_missing_flag
from firmatlas.operators.source_quality import (
    count_cast_failures,
    freshness,
    build_snapshot_calendar,
)
from firmatlas.operators.table_audit import EXPECTATIONS, audit_tables
from firmatlas.operators.urban_survey import find_invalid_entries
from firmatlas.registry import EVERY_MONTH, SUMMARY_TABLE, Directories, Registry
from firmatlas.sources.schemas import ENTITY_FIELDS, REGIME, REGISTRY_TABLES, SITES
from firmatlas.sources.storage import materialize
from firmatlas.sources.tables import SourceTables
from firmatlas.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FAILURES = "quality_failures"
HISTORY = "quality_history"
UNREADABLE_VALUES = "unreadable_statistic_values"
MISSING_MARKET_PAIRS = "missing_market_pairs"
INVALID_SURVEY_ROWS = "stray_survey_rows"


@dataclass(frozen=True)
class QualityRun:
    """Results of a data quality run, with one status per check and month."""

    results: DataFrame

    @cached_property
    def failed(self) -> bool:
        """Whether any check reported an error. Warnings alone do not fail the run."""
        return not self.results.where("status = 'error'").isEmpty()


def compute_table_freshness(
    tables: SourceTables, today: dt.date, month: str | None = None
) -> DataFrame:
    """Return each registry table's load and extract age as of ``today``, optionally for a single month.

    Tables loaded into the warehouse use file footer statistics; other tables are scanned.
    """

    def get_calendar(name: str) -> DataFrame:
        if (monthly_stats := tables.storage.months(name)) is None:
            return build_snapshot_calendar(Registry(tables, EVERY_MONTH).raw(name))
        schema = {
            "month": "string",
            "row_count": "bigint",
            "extract_date": "date",
            "last_loaded": "date",
        }
        return constant_rows(
            tables.spark,
            [(partition, *stats) for partition, stats in monthly_stats.items()],
            **schema,
        )

    predicate = f"month = {literal(month)}" if month else "true"
    return union_with_table_name(
        {
            name: freshness(get_calendar(name).where(predicate), today)
            for name in REGISTRY_TABLES
        }
    )


def run_checks(warehouse: Warehouse, registry: Registry) -> QualityRun:
    """Check the registry's months, overwrite their stored failing rows and derive check statuses from those rows."""
    failures = monthly_failures(registry.facts(), registry.companies, registry.regime)
    warehouse.publish(
        warehouse.draft(FAILURES, failures, "month").only(registry.months)
    )
    stored_failures = warehouse.read(FAILURES).where(is_in("month", registry.months))
    return QualityRun(
        summarize_checks(stored_failures, MONTHLY_CHECKS, registry.months)
    )


def record_run(warehouse: Warehouse, registry: Registry, run: QualityRun) -> DataFrame:
    """Write one history row per month and check, overwriting only those months, and summarize all recorded runs."""
    load_times = build_snapshot_calendar(registry.raw(SITES)).selectExpr(
        "month", "last_loaded AS run_at"
    )
    warehouse.write(
        HISTORY,
        run.results.join(load_times, "month").withColumnRenamed("month", "run_id"),
        "run_id",
    )
    return run_summaries(warehouse.read(HISTORY))


def read_grades(warehouse: Warehouse, month: str) -> DataFrame | None:
    """Return the check results for ``month``, or None if it has no recorded run."""
    return (
        warehouse.read(HISTORY).where(is_in("run_id", [month]))
        if month in warehouse.partitions(HISTORY)
        else None
    )


def compute_cast_failure_rates(registry: Registry) -> DataFrame:
    """Compute the fraction of raw values that fail to cast, per month and typed registry column."""

    def get_date_types(table: str) -> dict[str, str]:
        return {
            name: "date" for name in ENTITY_FIELDS[table] if name.startswith("dat_")
        }

    cast_specs = [
        (
            registry.raw(SITES),
            {
                "ind_matriz_filial": "integer",
                "situacao": "integer",
                **get_date_types(SITES),
            },
        ),
        (
            registry.by_root(lambda source: source.company_records),
            {"capital_soc": "money", "porte": "integer"},
        ),
        (registry.raw(REGIME), get_date_types(REGIME)),
    ]
    return union_by_name(
        count_cast_failures(raw_df, column_types) for raw_df, column_types in cast_specs
    )


def validate_build_inputs(registry: Registry) -> None:
    """Raise if the month would corrupt the marts: a table has no rows, or cast failures indicate a format change."""
    if empty_tables := [
        name for name in REGISTRY_TABLES if not registry.row_count(name)
    ]:
        raise CheckFailed(f"the month has no rows in {', '.join(empty_tables)}")
    if failed_columns := sorted(
        row.column_name
        for row in compute_cast_failure_rates(registry)
        .where("status = 'error'")
        .collect()
    ):
        raise CheckFailed(
            f"{registry.month} has too many unreadable values in {', '.join(failed_columns)}"
        )


def audit_statistic_values(warehouse: Warehouse, cells: DataFrame) -> DataFrame:
    """Store every unparseable published value with its location, and count all values by kind.

    Each distinct unparseable value is counted in a separate row.
    """
    values = classify_values(cells)
    unparseable = values.where("kind = 'unreadable'")
    warehouse.write(
        UNREADABLE_VALUES, unparseable.drop("heading", "race", "age_band", "kind")
    )
    if count := warehouse.read(UNREADABLE_VALUES).count():
        log.warning(
            "%d published values are unreadable; %s at %s lists them",
            count,
            UNREADABLE_VALUES,
            warehouse.root,
        )
    value_key = named(value="if(kind = 'unreadable', value, '')")
    return values.groupBy("table_name", "variable", "kind", *value_key).agg(
        *named(row_count="count(*)")
    )


def audit_survey_towns(warehouse: Warehouse, directories: Directories) -> DataFrame:
    """Store and return the urban survey rows whose town is missing, unknown or duplicated."""
    counters = Counters(rows="count(*)")
    warehouse.write(
        INVALID_SURVEY_ROWS,
        counters.on(
            find_invalid_entries(directories.survey_entries, directories.towns)
        ),
    )
    if count := counters.values["rows"]:
        log.warning(
            "%d survey rows name no single town; %s at %s lists them",
            count,
            INVALID_SURVEY_ROWS,
            warehouse.root,
        )
    return warehouse.read(INVALID_SURVEY_ROWS)


def audit_market_area(warehouse: Warehouse, registry: Registry) -> DataFrame:
    """Reconcile the stored market-area mart with the pairs expected from the sources, per state and reason.

    Missing pairs are stored, and the ``market_area_verdict`` note is set to 'failed' if there are any.
    """
    directories = registry.directories
    expected = expected_market_pairs(
        registry.keyed_sites, directories.towns, directories.neighbours
    )
    pairs = materialize(with_missing_flag(expected, warehouse.read("mart_market_area")))
    missing = warehouse.draft(
        MISSING_MARKET_PAIRS, pairs.where("is_missing").drop("is_missing")
    )
    warehouse.publish(
        missing,
        market_area_verdict="passed" if warehouse.read(missing).isEmpty() else "failed",
    )
    non_local_count = "count_if(NOT array_contains(reasons, 'local'))"
    by_reason = pairs.selectExpr("*", "explode(reasons) AS reason").groupBy(
        "state", "reason"
    )
    return by_reason.agg(
        *named(
            expected="count(*)", gaps=non_local_count, missing="count_if(is_missing)"
        )
    )


def audit_stored_tables(warehouse: Warehouse) -> DataFrame:
    """Check the grain, keys and row-level constraints of the stored fact tables and marts."""
    read = warehouse.read
    return audit_tables(
        {name: read(name) for name in EXPECTATIONS},
        read("dim_town"),
        read("dim_activity"),
    )


def count_stored_summary_orphans(read: Callable[[str], DataFrame]) -> DataFrame:
    """Count total and orphaned rows per month and foreign key of the stored summary, using the stored dimensions."""
    members = read("dim_code_lists")
    dimension_keys = {
        "month_key": read("dim_date").select("date_key"),
        "town_key": read("dim_town").select("town_key"),
        "activity_key": read("dim_activity").select("activity_key"),
        **{
            f"{name}_key": members.where(f"dimension = '{name}'").select("member_key")
            for name in ("size", "status")
        },
    }
    return count_orphan_keys(read(SUMMARY_TABLE), dimension_keys, by=["month"])

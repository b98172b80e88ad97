"""Data quality checks and profiling for source and derived tables."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmatlas.functions.cleaning import clean
from firmatlas.jobs.quality import (
    audit_market_area,
    audit_statistic_values,
    audit_stored_tables,
    audit_survey_towns,
    compute_cast_failure_rates,
    record_run,
    run_checks,
    count_stored_summary_orphans,
    compute_table_freshness,
)
from firmatlas.operators import (
    dimensions,
    reconciliation,
    source_quality,
    statistics_quality,
    towns,
)
from firmatlas.operators.frames import union_with_table_name, union_by_name
from firmatlas.operators.privacy import privacy_scan
from firmatlas.operators.staging import FORM_CODE, ROOT, SITE_ID, stage_code_list
from firmatlas.registry import SUMMARY_TABLE, TEXT_COLUMNS, Registry
from firmatlas.session import run_concurrently
from firmatlas.sources.schemas import (
    COMPANIES,
    ENTITY_FIELDS,
    REGIME,
    REGISTRY_TABLES,
    SITES,
)
from firmatlas.sources.storage import Scratch, materialize
from firmatlas.sources.tables import SourceTables
from firmatlas.sources.warehouse import Warehouse

# Check freshness against a fixed date rather than the system clock, so reruns are deterministic.
DEFAULT_TODAY = dt.date(2026, 4, 21)


def quality_gate_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 14 monthly checks on the current month, store the failing rows, and return each check's result."""
    return run_checks(
        Warehouse.scratch(spark), Registry.current(spark, data_dir)
    ).results.drop("month")


def quality_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record one quality run per month, and summarise the stored history."""
    warehouse = Warehouse.scratch(spark)
    registry = Registry.every_month(spark, data_dir)
    return record_run(warehouse, registry, run_checks(warehouse, registry))


def raw_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly frequencies of the raw values in the coded columns."""
    registry = Registry.every_month(spark, data_dir)
    profiled_columns = {
        SITES: ("situacao", "mot_situacao", "ind_matriz_filial", "data_referencia"),
        COMPANIES: ("porte", "capital_soc"),
        REGIME: ("opcao_simples", "opcao_mei"),
    }
    value_exprs = {
        table: {name: name for name in column_names}
        for table, column_names in profiled_columns.items()
    }
    value_exprs[SITES][
        "secondary_entries"
    ] = f"coalesce(array_size(split({clean('cnaes_secundarios')}, ',')), 0)"
    return union_by_name(
        source_quality.compute_value_frequencies(
            registry.raw(table), value_exprs[table]
        )
        for table in value_exprs
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys per registry table and month, including keys that collide only after padding."""
    registry = Registry.every_month(spark, data_dir)
    keys_by_table = {
        SITES: (SITE_ID, ["cnpj_raiz", "cnpj_ordem", "cnpj_dv"]),
        COMPANIES: (ROOT, ["cnpj_raiz"]),
        REGIME: (ROOT, ["cnpj_raiz"]),
    }
    return union_with_table_name(
        {
            table: source_quality.find_duplicate_keys(
                registry.raw(table), *keys_by_table[table], ENTITY_FIELDS[table]
            )
            for table in keys_by_table
        }
    )


def check_code_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the codes in each month that are missing from that month's code lists or from the directories."""
    registry = Registry.every_month(spark, data_dir)
    directories = registry.directories
    usage_df = source_quality.count_code_usage(
        registry.sites, {"activity": "primary_code", "town": "town_code"}
    ).unionByName(
        source_quality.count_code_usage(registry.raw(COMPANIES), {"form": FORM_CODE})
    )
    code_lists = {
        relation: stage_code_list(registry.raw("dominios"), list_name)
        for relation, list_name in (
            ("activity", "cnaes"),
            ("town", "municipios"),
            ("form", "naturezas"),
        )
    }
    return source_quality.find_unlisted_codes(usage_df, code_lists).unionByName(
        source_quality.find_reference_gaps(
            code_lists["activity"],
            code_lists["town"],
            directories.activities,
            directories.towns,
        )
    )


def check_conversion_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cast failure rate per typed column and month."""
    return compute_cast_failure_rates(Registry.every_month(spark, data_dir))


def check_site_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the current month's site IDs with an invalid format or invalid check digits."""
    return source_quality.invalid_site_ids(Registry.current(spark, data_dir).sites)


def check_output_privacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the raw site and company columns for contact data and ID-like values."""
    registry = Registry.current(spark, data_dir)
    return union_with_table_name(
        {
            table: privacy_scan(registry.raw(table), ENTITY_FIELDS[table])
            for table in (SITES, COMPANIES)
        }
    )


def check_layer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the current month's 14 control totals between the source and derived tables."""
    registry = Registry.current(spark, data_dir)
    with Scratch(spark) as scratch:
        joined_registry = registry.joined_once(scratch, without=TEXT_COLUMNS)
        actual = reconciliation.built_totals(
            joined_registry.fact(), joined_registry.summary(), joined_registry.strata()
        )
        lookup_dfs = (
            registry.code_list("naturezas"),
            registry.directories.towns,
            registry.directories.activities,
        )
        expected = reconciliation.source_totals(
            registry.sites, registry.companies, *lookup_dfs, registry.as_of
        )
        return materialize(reconciliation.reconcile(expected, actual))


def check_built_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current month's facts and marts, and validate the stored tables' grain, keys and row constraints."""
    with Scratch(spark) as scratch:
        joined_registry = Registry.current(spark, data_dir).joined_once(
            scratch, without=TEXT_COLUMNS
        )
        tables = {
            "fact_establishments": joined_registry.fact(),
            SUMMARY_TABLE: joined_registry.summary(),
            "mart_competition": joined_registry.competition(),
            "mart_market_area": joined_registry.market_area(),
            "mart_dynamics": joined_registry.dynamics(),
            "mart_survival": joined_registry.survival(),
            "mart_sector_employment": joined_registry.employment(),
            "dim_town": joined_registry.directories.dim_town,
            "dim_activity": joined_registry.directories.dim_activity,
        }
        return materialize(
            audit_stored_tables(
                _populate_warehouse(Warehouse(spark, str(scratch.folder)), tables)
            )
        )


def check_summary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and orphaned rows in the stored summary series, per month and dimension key."""
    registry = Registry.current(spark, data_dir)
    tables = {
        SUMMARY_TABLE: registry.with_every_month().summary(),
        "dim_town": registry.directories.dim_town,
        "dim_activity": registry.directories.dim_activity,
        "dim_code_lists": dimensions.code_dimensions(
            registry.code_list("naturezas"), registry.code_list("motivos")
        ),
        "dim_date": dimensions.calendar_dimension(registry.sites, registry.as_of),
    }
    return count_stored_summary_orphans(
        _populate_warehouse(Warehouse.scratch(spark), tables).read
    )


def check_market_area_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expected market-area pairs and those missing from the stored mart, per state and reason."""
    registry = Registry.current(spark, data_dir)
    return audit_market_area(
        _populate_warehouse(
            Warehouse.scratch(spark), {"mart_market_area": registry.market_area()}
        ),
        registry,
    )


def check_statistic_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published statistical values by type (number, symbol or blank), and list each unparseable value."""
    return audit_statistic_values(
        Warehouse.scratch(spark), SourceTables(spark, data_dir)["celulas"]
    )


def check_survey_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find urban survey rows with a missing, unknown or duplicate town."""
    return audit_survey_towns(
        Warehouse.scratch(spark), Registry.current(spark, data_dir).directories
    )


def value_added_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count towns per year with GDP and with a full value-added breakdown. The two series end in different years."""
    return towns.value_added_coverage(
        Registry.current(spark, data_dir).directories.town_years
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites per month that map to an unknown dimension member or lack a valid date."""
    return reconciliation.lookup_coverage(
        Registry.every_month(spark, data_dir).facts(form=True)
    )


def check_parts_against_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published employment, shopping share and GDP figures whose components do not reconcile with the total."""
    directories = Registry.current(spark, data_dir).directories
    return union_by_name(
        [
            statistics_quality.find_classes_above_total(directories.employment_cells),
            statistics_quality.find_share_sum_mismatches(
                directories.trips, directories.towns
            ),
            statistics_quality.find_gdp_mismatches(directories.town_years),
        ]
    )


def check_freshness(
    spark: SparkSession, data_dir: str, today: dt.date = DEFAULT_TODAY
) -> DataFrame:
    """Report the time since each registry table was loaded and extracted, and its expired months."""
    return compute_table_freshness(SourceTables(spark, data_dir), today)


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each registry table's monthly snapshots with their row counts, extract dates and load times."""
    registry = Registry.every_month(spark, data_dir)
    return union_with_table_name(
        {
            table: source_quality.build_snapshot_calendar(registry.raw(table))
            for table in REGISTRY_TABLES
        }
    )


def _populate_warehouse(
    warehouse: Warehouse, tables: dict[str, DataFrame]
) -> Warehouse:
    warehouse.publish(
        *run_concurrently(
            warehouse.spark,
            (partial(warehouse.draft, *table) for table in tables.items()),
        )
    )
    return warehouse

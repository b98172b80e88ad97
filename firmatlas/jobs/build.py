"""Monthly build of the star schema, flat tables and marts from the raw tables."""

import datetime as dt
import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame

from firmatlas.case import PAINT_SHOP, Case
from firmatlas.errors import CheckFailed
from firmatlas.functions.expressions import literal
from firmatlas.jobs.quality import validate_build_inputs, count_stored_summary_orphans
from firmatlas.jobs.series import check_series_keys, current_month
from firmatlas.operators import dimensions, facts, reconciliation, suppliers, towns
from firmatlas.operators.counters import Counters
from firmatlas.operators.frames import constant_rows, require_none
from firmatlas.operators.market_audit import expected_market_pairs, with_missing_flag
from firmatlas.operators.privacy import assert_no_pii
from firmatlas.registry import (
    ENRICHED_COLUMNS,
    ENRICHED_TABLE,
    LATEST_MONTH,
    STORED_REFERENCE_TABLES,
    SUMMARY_TABLE,
    Directories,
    Registry,
    load_built_registry,
)
from firmatlas.session import run_concurrently
from firmatlas.sources.clustering import CLUSTERING_KEYS, write_clustered_draft
from firmatlas.sources.declared import TABLE_SCHEMAS, validate_schema
from firmatlas.sources.footers import get_row_counts
from firmatlas.sources.schemas import SITES
from firmatlas.sources.tables import SourceTables
from firmatlas.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

TableBuilders = Mapping[str, Callable[[], DataFrame]]
Reader = Callable[[str], DataFrame]

MARKET_AREA = "mart_market_area"
STATISTIC_TABLES = (
    "town_profile",
    "bridge_shopping",
    MARKET_AREA,
    "mart_sector_employment",
)
STATISTIC_LOOKUPS = ("hubs", "incomes", "employment_cells")


def build_warehouse(
    warehouse: Warehouse,
    tables: SourceTables,
    month: str = LATEST_MONTH,
    as_of: dt.date | None = None,
    case: Case = PAINT_SHOP,
    population_year: int | None = None,
    gated: bool = False,
) -> DataFrame:
    """Build all tables for one month and return their stored row counts.

    The registry is joined once to produce the enriched sites table; all other large tables are derived from it.
    Reconciliation totals are collected while each layer is written.
    Nothing is published until all checks pass. Until then the warehouse is marked
    unfinished, so that reports do not present the previous month's data as current.

    Set ``gated`` when replacing live tables. It rejects invalid input before changing anything,
    and also checks market area completeness and the summary's referential integrity.
    """
    registry = Registry(tables, month, as_of, population_year)
    if registry.month is None:
        raise CheckFailed(f"there are no sites for month {month!r}")
    if gated:
        validate_build_inputs(registry)
    if any(
        stored_month > registry.month
        for stored_month in warehouse.partitions(SUMMARY_TABLE)
    ):
        log.warning(
            "the summary series already holds a month later than %s", registry.month
        )
    warehouse.publish(unfinished=True)

    directories = registry.directories
    staged = _StagedTables(warehouse)
    source_counters = Counters(
        last_date=dimensions.LAST_SITE_DATE,
        **reconciliation.source_measures(registry.as_of),
    )
    base_builders = {
        ENRICHED_TABLE: partial(_observe_site_metrics, registry, source_counters),
        **_get_lookup_builders(directories, STORED_REFERENCE_TABLES),
    }
    site_count, _ = run_concurrently(
        warehouse.spark,
        [partial(registry.row_count, SITES), partial(staged.write, base_builders)],
    )
    # Raw rows are counted independently to detect sites dropped or duplicated by the join.
    expected = source_counters.values | {"fact_rows": site_count, "sites": site_count}
    build_calendar = partial(
        dimensions.calendar_through,
        warehouse.spark,
        expected.pop("last_date"),
        registry.as_of,
    )

    read, drafts = staged.read, staged.written
    directories.use_built(read)
    built_registry = registry.over(read(ENRICHED_TABLE))
    layer_counters = {
        name: Counters(**measures)
        for name, measures in reconciliation.BUILT_MEASURES.items()
    }
    staged.write(
        {"dim_date": build_calendar, **_tables(built_registry, case)}, layer_counters
    )
    actual = {
        measure: total
        for counters in layer_counters.values()
        for measure, total in counters.values.items()
    }
    if mismatches := reconciliation.find_mismatches(expected, actual):
        raise CheckFailed(
            f"totals differ between the source and the built tables: {mismatches}"
        )

    checks = [
        partial(check_series_keys, warehouse, drafts[SUMMARY_TABLE], directories),
        lambda: require_none(
            towns.find_asymmetric_pairs(read("bridge_neighbours")),
            "a border lacks its reverse",
        ),
    ]
    run_concurrently(
        warehouse.spark,
        checks + (_completeness_checks(read, built_registry) if gated else []),
    )
    warehouse.publish(
        *drafts.values(),
        unfinished=False,
        built_month=registry.month,
        built_as_of=registry.as_of and registry.as_of.isoformat(),
        built_population_year=population_year,
        built_editions=tables.editions,
        current_month=max(registry.month, current_month(warehouse) or ""),
    )
    return get_table_row_counts(warehouse)


def rebuild_statistics(warehouse: Warehouse, tables: SourceTables) -> None:
    """Refresh the built month with the employment, income and trip data in ``tables``.

    Only four tables depend on this data. They are derived from the stored sites, so no raw registry rows are read.
    """
    registry = load_built_registry(warehouse, tables, allow_unfinished=True)
    warehouse.publish(unfinished=True)
    registry.directories, staged = Directories(
        tables, registry.directories.population_year
    ), _StagedTables(warehouse)
    missing = [
        name
        for name, table in STORED_REFERENCE_TABLES.items()
        if table not in warehouse.table_names()
    ]
    staged.write(
        _get_lookup_builders(registry.directories, {*STATISTIC_LOOKUPS, *missing})
    )
    registry.directories.use_built(staged.read)
    staged.write(
        {
            name: builder
            for name, builder in _tables(registry, PAINT_SHOP).items()
            if name in STATISTIC_TABLES
        }
    )
    run_concurrently(warehouse.spark, _completeness_checks(staged.read, registry))
    warehouse.publish(
        *staged.written.values(), unfinished=False, built_editions=tables.editions
    )


def get_table_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count for the built month, read from its Parquet footers."""
    month = warehouse.notes["built_month"]
    as_of = warehouse.notes["built_as_of"]
    tables = {name: warehouse.current(name) for name in TABLE_SCHEMAS}
    tables[SUMMARY_TABLE] = tables[SUMMARY_TABLE].only([month])
    rows = [
        (name, month, as_of, count)
        for name, count in get_row_counts(warehouse, [*tables.values()]).items()
    ]
    return constant_rows(
        warehouse.spark,
        rows,
        table_name="string",
        month="string",
        as_of="date",
        row_count="bigint",
    )


class _StagedTables:
    """Tracks the tables that a build has written but not yet published."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.written: dict[str, Draft] = {}

    def write(
        self, builders: TableBuilders, counters: Mapping[str, Counters] | None = None
    ) -> None:
        tasks = (
            partial(self._draft, name, builder, (counters or {}).get(name))
            for name, builder in builders.items()
        )
        self.written.update(
            zip(builders, run_concurrently(self._warehouse.spark, tasks))
        )

    def read(self, name: str) -> DataFrame:
        """Read the staged version of a table, falling back to the published version."""
        return self._warehouse.read(self.written.get(name, name))

    def _draft(
        self, name: str, builder: Callable[[], DataFrame], counters: Counters | None
    ) -> Draft:
        df = validate_schema(builder(), name) if name in TABLE_SCHEMAS else builder()
        df = assert_no_pii(df, [column for column in df.columns if column == "name"])
        df = counters.on(df) if counters else df
        if name in CLUSTERING_KEYS:
            return write_clustered_draft(self._warehouse, name, df)
        return self._warehouse.draft(
            name, df, "month" if name == SUMMARY_TABLE else None
        )


def _observe_site_metrics(registry: Registry, counters: Counters) -> DataFrame:
    directories = registry.directories
    sites = registry.facts(regime=True, form=True)
    flagged_sites = reconciliation.with_known_codes(
        sites,
        registry.code_list("naturezas"),
        directories.towns,
        directories.activities,
    )
    return counters.on(flagged_sites).selectExpr(*ENRICHED_COLUMNS)


def _get_lookup_builders(
    directories: Directories, names: Collection[str]
) -> TableBuilders:
    return {
        STORED_REFERENCE_TABLES[name]: partial(getattr, directories, name)
        for name in names
    }


def _tables(registry: Registry, case: Case) -> TableBuilders:
    sites = registry.facts()
    directories = registry.directories
    return {
        MARKET_AREA: registry.market_area,
        "flat_establishments": registry.flat,
        "flat_aggregate": registry.strata,
        "fact_establishments": registry.fact,
        "bridge_secondary_activity": lambda: facts.secondary_activity_bridge(
            sites, directories.activities
        ),
        SUMMARY_TABLE: registry.summary,
        "mart_sector_employment": registry.employment,
        "mart_competition": registry.competition,
        "mart_dynamics": registry.dynamics,
        "mart_survival": registry.survival,
        "mart_nearby_suppliers": lambda: suppliers.find_nearby_suppliers(
            sites, directories.towns, case
        ),
        "town_profile": lambda: directories.town_profile,
        "dim_town": lambda: directories.dim_town,
        "dim_activity": lambda: directories.dim_activity,
        "dim_code_lists": lambda: dimensions.code_dimensions(
            *map(registry.code_list, ("naturezas", "motivos"))
        ),
        "bridge_shopping": lambda: towns.rank_shopping_destinations(
            directories.trips, directories.towns
        ),
    }


def _completeness_checks(read: Reader, registry: Registry) -> list[Callable[[], None]]:
    directories = registry.directories
    expected_pairs = expected_market_pairs(
        registry.keyed_sites, directories.towns, directories.neighbours
    )
    pairs = with_missing_flag(expected_pairs, read(MARKET_AREA))
    orphans = count_stored_summary_orphans(read).where(
        f"orphans > 0 AND month = {literal(registry.month)}"
    )
    return [
        partial(
            require_none,
            pairs.where("is_missing"),
            "the market-area mart lacks a pair of activity and town",
        ),
        partial(
            require_none,
            orphans,
            f"the summary of {registry.month} has keys that its dimensions lack",
        ),
    ]

"""Warehouse lineage: the operator and upstream tables that produce each table.

Every table is a lazy DataFrame, built on first access, so a query only runs the joins and reads the
columns that it needs.
"""

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession

from firmatlas.errors import WarehouseUnfinished
from firmatlas.functions.cleaning import parse_code_array
from firmatlas.functions.expressions import columns, is_in
from firmatlas.operators import (
    competition,
    dimensions,
    directories,
    employment,
    facts,
    flat,
    lifecycle,
    staging,
    towns,
)
from firmatlas.operators.exploration import root_profiles
from firmatlas.operators.frames import union_by_name
from firmatlas.operators.joins import (
    JoinFunction,
    attach,
    attach_few,
    attach_in_buckets,
    within_broadcast_limit,
)
from firmatlas.operators.urban_survey import stage_survey, join_survey_to_towns
from firmatlas.sources.schemas import COMPANIES, MONTH_COLUMN, REGIME, SITES
from firmatlas.sources.storage import Scratch, materialize
from firmatlas.sources.tables import (
    SourceTables,
    validate_month,
    get_extract_dates,
    get_latest_extract_date,
)
from firmatlas.sources.warehouse import Warehouse

LATEST_MONTH, EVERY_MONTH = "latest", "every"

ENRICHED_TABLE = "enriched_establishments"
SUMMARY_TABLE = "fact_monthly_summary"
# Site columns required by the marts. Excludes addresses, contact details and unmasked names.
ENRICHED_COLUMNS = """
    month as_of root site_id name primary_code secondary_text town_key state
    activity_key class_code division section form_key form_name form_capitals size_key status_key
    start_date status_date age capital has_company has_form in_simples in_mei is_head_office is_active
""".split()
TEXT_COLUMNS = ("name", "secondary_text")
# Reference tables that take several steps to derive, mapped to the tables where a build persists them for reuse.
STORED_REFERENCE_TABLES = {
    "neighbours": "bridge_neighbours",
    **{
        name: f"directory_{name}"
        for name in ("populated_towns", "hubs", "incomes", "employment_cells")
    },
}


class Directories:
    """Town and activity reference tables, shared by all months."""

    def __init__(self, tables: SourceTables, population_year: int | None = None):
        self.tables = tables
        self.population_year = population_year
        self._stored: set[str] = set()

    def store(self, name: str) -> None:
        """Materialize the named table so that later queries scan it instead of recomputing it."""
        if name not in self._stored:
            self._stored.add(name)
            setattr(self, name, materialize(getattr(self, name)))

    def use_built(self, read_table: Callable[[str], DataFrame]) -> None:
        """Load the ``STORED_REFERENCE_TABLES`` from an existing build."""
        self._stored.update(STORED_REFERENCE_TABLES)
        for name, table_name in STORED_REFERENCE_TABLES.items():
            setattr(self, name, read_table(table_name))

    @cached_property
    def activities(self) -> DataFrame:
        return directories.stage_activities(self.tables["cnae_2"])

    @cached_property
    def towns(self) -> DataFrame:
        return directories.stage_towns(self.tables["municipio"])

    @cached_property
    def town_years(self) -> DataFrame:
        return directories.stage_town_years(self.tables["municipio_ano"])

    @cached_property
    def populated_towns(self) -> DataFrame:
        return towns.with_latest_figures(
            self.towns, self.town_years, self.population_year
        )

    @cached_property
    def sector_shares(self) -> DataFrame:
        return towns.sector_shares(self.town_years)

    @cached_property
    def neighbours(self) -> DataFrame:
        return towns.build_neighbour_pairs(
            directories.stage_borders(self.tables["vizinhanca_municipio"]), self.towns
        )

    @cached_property
    def trips(self) -> DataFrame:
        return directories.stage_trips(self.tables["regic_ligacoes"])

    @cached_property
    def hubs(self) -> DataFrame:
        return towns.find_shopping_hubs(self.trips)

    @cached_property
    def employment_cells(self) -> DataFrame:
        return directories.employment_cells(self.tables["celulas"])

    @cached_property
    def employment_totals(self) -> DataFrame:
        return towns.employment_totals(self.employment_cells)

    @cached_property
    def incomes(self) -> DataFrame:
        return directories.town_incomes(self.tables["celulas"])

    @cached_property
    def survey_entries(self) -> DataFrame:
        return stage_survey(self.tables["regic_cidades"])

    @cached_property
    def survey(self) -> DataFrame:
        return join_survey_to_towns(self.survey_entries, self.towns)

    @cached_property
    def town_profile(self) -> DataFrame:
        return towns.town_profile(
            self.populated_towns,
            self.incomes,
            self.sector_shares,
            self.hubs,
            self.employment_totals,
        )

    @cached_property
    def dim_town(self) -> DataFrame:
        return dimensions.town_dimension(self.populated_towns)

    @cached_property
    def dim_activity(self) -> DataFrame:
        return dimensions.activity_dimension(self.activities)


class Registry:
    """Registry tables for the latest month, all months, or a list of months.

    Each month is processed independently. ``as_of`` overrides the extract date used for ages and eligibility, and
    ``population_year`` overrides the latest year used for populations and densities.
    """

    def __init__(
        self,
        tables: SourceTables,
        months: str | Sequence[str] = LATEST_MONTH,
        as_of: dt.date | None = None,
        population_year: int | None = None,
    ):
        self.spark = tables.spark
        self.tables = tables
        self.directories = Directories(tables, population_year)
        if months not in (LATEST_MONTH, EVERY_MONTH):
            months = [
                validate_month(month)
                for month in ([months] if isinstance(months, str) else months)
            ]
        self.attach: JoinFunction = attach
        self._selection = months
        self._as_of = as_of
        self._enriched: DataFrame | None = None
        self._conditions: tuple[str, ...] = ()
        self._warehouse: Warehouse | None = None

    @classmethod
    def current(cls, spark: SparkSession, data_dir: str) -> "Registry":
        return cls(SourceTables(spark, data_dir))

    @classmethod
    def every_month(cls, spark: SparkSession, data_dir: str) -> "Registry":
        return cls(SourceTables(spark, data_dir), EVERY_MONTH)

    def with_every_month(self) -> "Registry":
        """Return a registry over all months of the source tables, with the same filters."""
        registry = Registry(self.tables, EVERY_MONTH)
        registry.directories, registry._conditions = self.directories, self._conditions
        return registry

    def over(self, enriched_df: DataFrame) -> "Registry":
        """Return a copy that derives its facts and marts from already enriched sites."""
        if "secondary_text" in enriched_df.columns:
            enriched_df = enriched_df.withColumns(
                columns(secondary_codes=parse_code_array("secondary_text", 7))
            )
        registry = copy(self)
        registry._enriched = enriched_df
        return registry

    def where(self, condition: str) -> "Registry":
        """Return a copy whose facts and marts include only the keyed sites that match the condition."""
        registry = copy(self)
        registry._conditions = (*self._conditions, condition)
        return registry

    @property
    def is_filtered(self) -> bool:
        return bool(self._conditions)

    @property
    def is_joined(self) -> bool:
        """Whether facts are read from stored sites that are already joined to their companies."""
        return self._enriched is not None

    @property
    def has_stored_marts(self) -> bool:
        return self._warehouse is not None and not self.is_filtered

    def reading(self, **tables: DataFrame) -> "Registry":
        """Return a copy with the given staged tables replaced by their materialized versions."""
        registry = copy(self)
        vars(registry).update(tables)
        return registry

    def joined_once(self, scratch: Scratch, without: Sequence[str] = ()) -> "Registry":
        """Return a registry with its enriched sites materialized for reuse, excluding the ``without`` columns."""
        return (
            self
            if self.is_joined
            else self.over(scratch.store(self.enriched().drop(*without)))
        )

    def stored(self, name: str, fallback: Callable[[], DataFrame]) -> DataFrame:
        """Read the named table from the warehouse if this is an unfiltered built registry, else call ``fallback``."""
        return self._warehouse.read(name) if self.has_stored_marts else fallback()

    @cached_property
    def as_of_by_month(self) -> dict[str, dt.date | None]:
        """The as-of date of each selected month that has sites, in ascending month order.

        At most one small job resolves the months up front, so that scans can prune on literal values.
        """
        is_latest = self._selection == LATEST_MONTH
        if (month_stats := self.tables.storage.months(SITES)) is not None:
            selected = (
                [*month_stats][-1:]
                if is_latest
                else month_stats if self._selection == EVERY_MONTH else self._selection
            )
            dates = {
                month: stats.extract_date
                for month, stats in month_stats.items()
                if month in selected
            }
        else:
            dates = (
                get_latest_extract_date(self.tables[SITES])
                if is_latest
                else get_extract_dates(self.raw(SITES))
            )
        return {
            month: self._as_of or extract_date for month, extract_date in dates.items()
        }

    @property
    def months(self) -> list[str]:
        return list(self.as_of_by_month)

    @property
    def month(self) -> str | None:
        return max(self.months, default=None)

    @property
    def as_of(self) -> dt.date | None:
        return self.as_of_by_month.get(self.month)

    def raw(self, name: str) -> DataFrame:
        """Return a monthly source table filtered to the selected months, with an added ``month`` column."""
        df = self.tables[name]
        if self._selection != EVERY_MONTH:
            df = df.where(
                is_in(
                    MONTH_COLUMN,
                    self.months if self._selection == LATEST_MONTH else self._selection,
                )
            )
        return df.selectExpr("*", f"{MONTH_COLUMN} AS month")

    def row_count(self, name: str) -> int:
        """Return the raw row count of a registry table for the selected months."""
        if (month_stats := self.tables.storage.months(name)) is None:
            return self.raw(name).count()
        return sum(
            stats.row_count
            for month, stats in month_stats.items()
            if month in self.months
        )

    def by_root(self, transform: Callable[["Registry"], DataFrame]) -> DataFrame:
        """Apply ``transform`` to each shard of the stored months and union the results.

        The transform must only combine rows with the same root and month. Within a shard, ``attach`` and per-root
        tables need no shuffle, because its roots are either bucketed or a few hot keys. If the months are not all
        stored in this layout, the whole registry is treated as a single shard.
        """
        storage = self.tables.storage
        shards_by_month = (
            {month: storage.shares(month) for month in self.months}
            if storage.months(SITES)
            else {}
        )
        if not shards_by_month or None in shards_by_month.values():
            return transform(self)
        shards = []
        for month, (buckets, bucketed, skewed) in shards_by_month.items():
            shards.append(
                self._share(
                    month,
                    bucketed,
                    partial(attach_in_buckets, buckets),
                    staging.records_in_buckets,
                )
            )
            if skewed:
                shards.append(
                    self._share(month, skewed, attach_few, staging.best_company_records)
                )
        return union_by_name(map(transform, shards))

    def code_list(self, name: str) -> DataFrame:
        return staging.code_list(self.raw("dominios"), name)

    @cached_property
    def sites(self) -> DataFrame:
        return facts.with_status(staging.stage_sites(self.raw(SITES)))

    @cached_property
    def company_records(self) -> DataFrame:
        return staging.company_records(self.raw(COMPANIES))

    @cached_property
    def companies(self) -> DataFrame:
        return self.by_root(
            lambda shard: staging.stage_companies(shard.company_records)
        )

    @cached_property
    def regime(self) -> DataFrame:
        return staging.stage_regime(self.raw(REGIME))

    @cached_property
    def root_profiles(self) -> DataFrame:
        return root_profiles(self.sites)

    @property
    def keyed_sites(self) -> DataFrame:
        """Sites with their town and activity keys, looked up without shuffling the registry."""
        sites = self._enriched
        if sites is None:
            sites = facts.with_directory_keys(
                self.sites, self.directories.towns, self.directories.activities
            )
        return reduce(DataFrame.where, self._conditions, sites)

    def facts(
        self,
        company: bool = False,
        regime: bool = False,
        form: bool = False,
        per_root: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Return keyed sites with their age, optionally joined to company, regime, legal form and per-root data."""
        if self.is_joined:
            return facts.with_owner(self.keyed_sites, per_root=per_root)
        if per_root or not (company or regime or form):
            sites = self._with_owner(company or form, regime, per_root)
        else:
            sites = self.by_root(
                lambda shard: shard._with_owner(company or form, regime)
            )
        sites = facts.with_age(sites, self.as_of_by_month)
        return facts.with_form(sites, self.code_list("naturezas")) if form else sites

    def enriched(self) -> DataFrame:
        return self.facts(regime=True, form=True).selectExpr(*ENRICHED_COLUMNS)

    def fact(self) -> DataFrame:
        return facts.establishment_fact(self.facts(regime=True, form=True))

    def summary(self) -> DataFrame:
        return facts.monthly_summary(self.facts(company=True, regime=True))

    def flat(self) -> DataFrame:
        return flat.flat_sites(
            self.facts(form=True), self.directories.towns, self.directories.activities
        )

    def strata(self) -> DataFrame:
        return flat.flat_strata(
            self.facts(form=True), self.directories.towns, self.directories.activities
        )

    def competition(self) -> DataFrame:
        return competition.competition(
            competition.site_counts(self.keyed_sites), self.directories.populated_towns
        )

    def market_area(self) -> DataFrame:
        ref_tables = self.directories
        return competition.market_area(
            competition.site_counts(self.keyed_sites),
            ref_tables.towns,
            ref_tables.neighbours,
            ref_tables.hubs,
        )

    def dynamics(self) -> DataFrame:
        return lifecycle.dynamics(self.keyed_sites)

    def survival(self) -> DataFrame:
        return lifecycle.survival(self.facts(company=True))

    def employment(self) -> DataFrame:
        ref_tables = self.directories
        return employment.sector_employment(
            self.facts(regime=True),
            ref_tables.employment_cells,
            ref_tables.towns,
            ref_tables.activities,
        )

    def _share(
        self,
        month: str,
        raw_tables: Mapping[str, DataFrame],
        join: JoinFunction,
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> "Registry":
        shard = Registry(self.tables.replacing(**raw_tables), month)
        shard.directories, shard._conditions, shard.attach = (
            self.directories,
            self._conditions,
            join,
        )
        shard.as_of_by_month = {month: self.as_of_by_month[month]}
        shard.company_records = deduplicate(shard.raw(COMPANIES))
        return shard

    def _with_owner(
        self, company: bool, regime: bool, per_root: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Join keyed sites to the requested company, regime and per-root data.

        If a filter leaves few enough roots to broadcast, the large tables are filtered to those roots before
        cleaning and deduplication.
        """
        sites = self.keyed_sites
        if (
            self._conditions
            and company
            and not per_root
            and not within_broadcast_limit(self.raw(COMPANIES))
        ):
            roots = materialize(sites.select("root", "month").distinct())
            if within_broadcast_limit(roots):
                records = staging.best_company_records(
                    staging.filter_by_roots(self.raw(COMPANIES), roots)
                )
                regimes = (
                    staging.stage_regime(
                        staging.filter_by_roots(self.raw(REGIME), roots)
                    )
                    if regime
                    else None
                )
                return facts.with_owner(
                    sites, staging.stage_companies(records), regimes, join=attach_few
                )
        companies = self.companies if company else None
        regimes = self.regime if regime else None
        return facts.with_owner(sites, companies, regimes, per_root, self.attach)


def load_built_registry(
    warehouse: Warehouse, tables: SourceTables, allow_unfinished: bool = False
) -> Registry:
    """Load the registry for the last built month, reading its stored enriched sites instead of rerunning the joins."""
    if not allow_unfinished:
        warehouse.require_finished()
    if "built_month" not in warehouse.notes:
        raise WarehouseUnfinished(f"nothing has been built at {warehouse.root}")
    month = warehouse.notes["built_month"]
    as_of = warehouse.notes["built_as_of"]
    registry = Registry(
        tables, month, population_year=warehouse.notes.get("built_population_year")
    )
    registry._warehouse = warehouse
    if set(STORED_REFERENCE_TABLES.values()).issubset(warehouse.table_names()):
        registry.directories.use_built(warehouse.read)
    registry.as_of_by_month = {month: as_of and dt.date.fromisoformat(as_of)}
    return registry.over(warehouse.read(ENRICHED_TABLE))

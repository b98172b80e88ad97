"""Case study on the viability of opening a business with a given activity in a given town."""

import re
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from firmatlas.case import Case
from firmatlas.functions.expressions import literal, named
from firmatlas.functions.identifiers import PERSON_ID_MASK, PERSON_ID_PATTERN
from firmatlas.jobs import markdown
from firmatlas.operators import scenarios, suppliers
from firmatlas.operators.frames import merge_single_rows
from firmatlas.operators.joins import lookup
from firmatlas.operators.lifecycle import HORIZONS, cohort_members, pooled_survival
from firmatlas.registry import Registry
from firmatlas.session import run_concurrently
from firmatlas.sources.storage import Location, materialize


def resolve_case(
    towns: DataFrame,
    activity: str,
    town_name: str,
    state: str,
    supplier_codes: Sequence[str],
    radius_km: float = 100.0,
) -> Case:
    """Build a case from a case-insensitive town name and state. Names are not unique, so require exactly one match."""
    town_filter = f"upper(town_name) = upper({literal(town_name)}) AND upper(state) = upper({literal(state)})"
    matches = towns.where(town_filter).select("town_key", "state").take(2)
    if len(matches) != 1:
        raise ValueError(
            f"{town_name}/{state} names {'several towns' if matches else 'no town'}"
        )
    return Case(
        activity,
        matches[0].town_key,
        matches[0].state,
        tuple(supplier_codes),
        radius_km,
    )


def count_competitors_by_town(registry: Registry, case: Case) -> DataFrame:
    return scenarios.count_active_sites_by_town(
        registry.keyed_sites.where(scenarios.is_competitor(case))
    )


def compare_with_hub_and_state(registry: Registry, case: Case) -> DataFrame:
    directories = registry.directories
    return scenarios.town_hub_state(
        directories.towns,
        directories.incomes,
        directories.hubs,
        directories.employment_totals,
        registry.employment(),
        count_competitors_by_town(registry, case),
        case,
    )


def write_case_study(
    registry: Registry, case: Case, report_path: str, grades: DataFrame | None = None
) -> DataFrame:
    """Write the case study to a new Markdown file and return its key metrics as a single row.

    If ``grades`` holds the month's check results, a data quality section is appended.
    """
    study = CaseStudy(registry, case)
    sections = {
        "Market area": study.market_area,
        "Town, shopping hub and state": study.town_hub_state,
        "Competitors": study.competitors,
        "State ranking": study.state_ranking,
        "Survival in the state": study.survival,
        "Openings and closures": study.dynamics,
        "Supplier funnel": study.supplier_funnel,
        "Nearest suppliers": study.nearest_suppliers,
    }

    def render_section(heading: str) -> tuple[str, str]:
        return heading, markdown.render_preview(sections[heading]())

    rendered_sections = run_concurrently(
        registry.spark, (partial(render_section, heading) for heading in sections)
    )
    report = markdown.render_document(
        f"Activity {case.activity} in town {case.town_key}/{case.state}",
        f"Month {registry.month}, as of {registry.as_of}. "
        f"Suppliers are {', '.join(case.supplier_codes)} within {case.radius_km:g} km.",
        (
            rendered_sections
            if grades is None
            else [*rendered_sections, ("Data quality", _render_quality_section(grades))]
        ),
    )
    Location(registry.spark, report_path).create_text(
        re.sub(PERSON_ID_PATTERN, PERSON_ID_MASK, report)
    )
    return study.key_figures()


def _render_quality_section(grades: DataFrame) -> str:
    checks = sorted(grades.select("check_name", "status", "failures").collect())
    counts = [
        (status, sum(check.status == status for check in checks))
        for status in ("pass", "warn", "error")
    ]
    failed_checks = [check for check in checks if check.status != "pass"]
    details = (
        markdown.table(["check", "grade", "failures"], failed_checks)
        if failed_checks
        else "Every check passed."
    )
    return f"{markdown.table(['grade', 'checks'], counts)}\n\n{details}"


class CaseStudy:
    """Report sections built from the marts, filtered to one case.

    The registry is scanned once to extract the sites in the case's activity class and its candidate suppliers.
    Each section filters the stored mart if the registry was built, or otherwise computes the mart from that extract.
    With stored marts, the extract only needs the area around the town, so the scan skips the other stored sites.
    """

    def __init__(self, registry: Registry, case: Case):
        self.case, self.known = case, registry.directories
        self.in_town = f"town_key = {case.town_key}"
        self.in_state = f"state = {literal(case.state)}"
        relevant = registry.where(
            f"startswith(primary_code, {literal(case.class_code)}) OR {suppliers.build_supplier_prefilter(case)}"
        )
        if registry.has_stored_marts:
            relevant = relevant.where(
                f"{self.in_town} OR is_active AND ({self._in_reach()})"
            )
        lookup_tasks = (
            partial(self.known.store, name)
            for name in ("populated_towns", "neighbours", "employment_cells")
        )
        extract, *_ = run_concurrently(
            registry.spark, [lambda: materialize(relevant.enriched()), *lookup_tasks]
        )
        self.relevant = registry.over(extract)
        self.rivals = self.relevant.where(scenarios.is_competitor(case))
        self.local_rivals = self.rivals.where(self.in_town)
        self._stored = registry.stored

    def competitors(self) -> DataFrame:
        by_size = scenarios.aggregate_competitors_by_size(
            self.local_rivals.strata(), self.case
        )
        return by_size.orderBy("status_label", "size_label")

    def state_ranking(self) -> DataFrame:
        ranking = self._with_town_names(self._state_competition)
        return ranking.orderBy(asc_nulls_last("state_rank"), "town_key")

    def market_area(self) -> DataFrame:
        return self._mart("mart_market_area", self.rivals.market_area).where(
            self.in_town
        )

    def town_hub_state(self) -> DataFrame:
        return compare_with_hub_and_state(self.relevant, self.case).orderBy("scope")

    def survival(self) -> DataFrame:
        cohorts = self._mart(
            "mart_survival", lambda: cohort_members(self.rivals.facts())
        )
        return pooled_survival(cohorts.where(self.in_state), by=[])

    def dynamics(self) -> DataFrame:
        return (
            self._mart("mart_dynamics", self.rivals.dynamics)
            .where(self.in_town)
            .orderBy(desc("year"))
        )

    def supplier_funnel(self) -> DataFrame:
        return suppliers.supplier_funnel(
            self.relevant.flat(), self.known.towns, self.case
        ).orderBy("search")

    def nearest_suppliers(self) -> DataFrame:
        return self._with_town_names(self._nearby).orderBy("distance_km", "site_id")

    def key_figures(self) -> DataFrame:
        active_counts = count_competitors_by_town(self.rivals, self.case)
        neighbour_competitors = scenarios.get_neighbour_competitors(
            self.known.neighbours.where(self.in_town), active_counts
        )
        hub = self.known.hubs.where(self.in_town).selectExpr("hub_key AS town_key")
        town_competition = self._state_competition.where(self.in_town)
        metrics = merge_single_rows(
            town_competition.select("actives", "inactives", "density", "state_rank"),
            self.survival().selectExpr(
                *(f"rate_{years}y AS survival_{years}y" for years in HORIZONS)
            ),
            self.dynamics().agg(
                *named(openings="sum(openings)", closures="sum(closures)")
            ),
            self._nearby.agg(
                *named(suppliers="count(*)", nearest_supplier_km="min(distance_km)")
            ),
            neighbour_competitors.agg(*named(neighbour_actives="sum(actives)")),
            hub.join(active_counts, "town_key", "left").selectExpr(
                "coalesce(actives, 0) AS hub_actives"
            ),
        ).fillna(
            0, ["actives", "inactives", "openings", "closures", "neighbour_actives"]
        )
        month = literal(self.rivals.month)
        as_of = literal(self.rivals.as_of)
        return metrics.selectExpr(
            f"string({month}) AS month", f"date({as_of}) AS as_of", "*"
        )

    def _in_reach(self) -> str:
        """Build a predicate covering every town used by any section, as key ranges that allow data skipping."""
        directories = self.known
        towns = suppliers.find_towns_in_scope(
            directories.towns, directories.neighbours, directories.hubs, self.case
        )
        key_ranges = (
            towns.groupBy("state")
            .agg(*named(first="min(town_key)", last="max(town_key)"))
            .collect()
        )
        return " OR ".join(
            [
                "false",
                *(
                    f"town_key >= {row.first} AND town_key <= {row.last}"
                    for row in key_ranges
                ),
            ]
        )

    def _mart(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return self._stored(name, compute).where(
            f"activity_key = {self.case.activity_key}"
        )

    @cached_property
    def _state_competition(self) -> DataFrame:
        return self._mart(
            "mart_competition", self.rivals.where(self.in_state).competition
        ).where(self.in_state)

    @cached_property
    def _nearby(self) -> DataFrame:
        return suppliers.find_nearby_suppliers(
            self.relevant.facts(), self.known.towns, self.case
        )

    def _with_town_names(self, df: DataFrame) -> DataFrame:
        joined = lookup(
            df, self.known.towns.select("town_key", "town_name"), "town_key"
        )
        return joined.select("town_name", *df.columns)

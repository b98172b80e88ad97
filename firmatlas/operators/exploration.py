"""Exploratory summaries of the registry by company, location and activity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from firmatlas import codes
from firmatlas.functions.arithmetic import (
    ratio,
    round_half_up,
    sum_of_tenths,
    weighted_mean,
)
from firmatlas.functions.expressions import columns, literal, named
from firmatlas.functions.labels import size_label
from firmatlas.operators.flat import ACTIVE_LABEL
from firmatlas.operators.frames import union_by_name, unpivot_expr

STAR_DIMENSIONS = {
    "all": "'all'",
    "section": "section",
    "division": "division",
    "state": "state",
    "town": "town_key",
    "form": "form_key",
    "size": "size_key",
    "status": "status_key",
    "site_type": "if(is_head_office, 'head_office', 'other')",
}
FLAT_DIMENSIONS = {
    "status": "status_label",
    "form": "form_name",
    "size": "size_label",
    "activity_group": "group_name",
    "state": "state",
    "mesoregion": "concat(mesoregion, '/', state)",
    "microregion": "concat(microregion, '/', state)",
}


def multi_site_roots(sites: DataFrame) -> DataFrame:
    """Return the roots with multiple sites in a month, with ``root`` copied to ``shared_root``."""
    site_counts = sites.where("root IS NOT NULL").groupBy("root", "month").count()
    return site_counts.where("count > 1").selectExpr(
        "root", "month", "root AS shared_root"
    )


def breakdown(sites: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Return site, active site, head office and exact company counts, and mean age, per dimension member.

    Most roots have a single site and can be counted without deduplication. Only ``shared_root``
    goes through the distinct count, which avoids shuffling every root once per dimension.
    """
    return (
        sites.selectExpr("*", _unpivot_dimensions(dimensions))
        .groupBy("dimension", "member")
        .agg(
            *named(
                sites="count(*)",
                actives="count_if(is_active)",
                head_offices="count_if(is_head_office)",
                companies="count(root) - count(shared_root) + count(DISTINCT shared_root)",
                mean_age=ratio(sum_of_tenths("age"), "count(age)"),
            )
        )
    )


def flat_breakdown(flat_df: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Return the flat table's site count, active site count and mean age for every label of each dimension."""
    return (
        flat_df.selectExpr("status_label", "age", _unpivot_dimensions(dimensions))
        .groupBy("dimension", "member")
        .agg(
            *named(
                sites="count(*)",
                actives=f"count_if(status_label = '{ACTIVE_LABEL}')",
                mean_age=ratio(sum_of_tenths("age"), "count(age)"),
            )
        )
    )


def root_profiles(sites: DataFrame) -> DataFrame:
    """Aggregate site counts and head office attributes per root and month. Null roots are grouped together."""
    is_head_office = f"site_type = {codes.HEAD_OFFICE}"

    def single_head_office_expr(column: str) -> str:
        return f"CASE WHEN count_if({is_head_office}) = 1 THEN max(if({is_head_office}, {column}, NULL)) END"

    return sites.groupBy("root", "month").agg(
        *named(
            sites="count(*)",
            head_offices=f"count_if({is_head_office})",
            branches=f"count_if(site_type = {codes.BRANCH})",
            open_sites=f"count_if(status <> {codes.CLOSED})",
            sites_without_status="count_if(status IS NULL)",
            closed_head_offices=f"count_if({is_head_office} AND status = {codes.CLOSED})",
            head_status=single_head_office_expr("status"),
            head_status_date=single_head_office_expr("status_date"),
            head_start_date=single_head_office_expr("start_date"),
        )
    )


def branch_histogram(sites: DataFrame, regime: DataFrame) -> DataFrame:
    """Count companies by micro-entrepreneur flag and number of head offices, branches and open sites."""
    mei_roots = (
        regime.where("in_mei")
        .select("root", "month")
        .distinct()
        .selectExpr("*", "true AS in_mei")
    )
    return (
        root_profiles(sites.where("root IS NOT NULL"))
        .join(mei_roots, ["root", "month"], "left")
        .groupBy(
            *named(in_mei="in_mei IS TRUE"), "head_offices", "branches", "open_sites"
        )
        .agg(*named(companies="count(*)"))
    )


def regime_mix(sites: DataFrame) -> DataFrame:
    """Count active sites per state, size and tax regime, assigning each site to its most specific regime."""
    regime_expr = (
        "CASE WHEN in_mei THEN 'mei' WHEN in_simples THEN 'simples' ELSE 'neither' END"
    )
    return (
        sites.where("is_active")
        .groupBy("state", *named(size_label=size_label("size_key"), regime=regime_expr))
        .agg(*named(actives="count(*)"))
        .withColumns(
            columns(
                state_pct=round_half_up(
                    ratio("100 * actives", "sum(actives) OVER (PARTITION BY state)"), 1
                )
            )
        )
    )


def mei_opt_ins(regime: DataFrame) -> DataFrame:
    """Count opt-ins to the micro-entrepreneur regime per year, and how many have since been excluded."""
    return (
        regime.where("mei_opt_in IS NOT NULL")
        .groupBy(*named(year="year(mei_opt_in)"))
        .agg(*named(opt_ins="count(*)", excluded="count(mei_exclusion)"))
    )


def capital_by(sites: DataFrame, *group_cols: str) -> DataFrame:
    """Return total and mean capital per group. Uses head offices only, as every site repeats its company's capital."""
    return (
        sites.where("is_head_office")
        .groupBy(*group_cols)
        .agg(
            *named(
                head_offices="count(*)",
                capital="cast(sum(capital) AS decimal(28,2))",
                mean_capital=ratio("sum(capital)", "count(capital)"),
            )
        )
    )


def activity_reach(sites: DataFrame) -> DataFrame:
    """Count the distinct active establishments that list each activity code as primary, secondary or either."""
    return (
        sites.where("is_active AND site_id IS NOT NULL")
        .selectExpr(
            "site_id",
            "posexplode(concat(array(primary_code), secondary_codes)) AS (position, code)",
        )
        .where("code IS NOT NULL")
        .groupBy("site_id", "code")
        .agg(*named(is_primary="min(position) = 0", is_secondary="max(position) > 0"))
        .groupBy("code")
        .agg(
            *named(
                as_primary="count_if(is_primary)",
                as_secondary="count_if(is_secondary)",
                as_either="count(*)",
            )
        )
    )


def search_names(
    sites: DataFrame,
    activities: DataFrame,
    towns: DataFrame,
    activity_text: str,
    town_name: str,
) -> DataFrame:
    """Find activities by substring and towns by full name, ignoring case and accents, and add their site counts."""

    def collate_ci_ai(expr: str) -> str:
        return f"collate({expr}, 'UNICODE_CI_AI')"

    matches = union_by_name(
        [
            activities.where(
                f"contains({collate_ci_ai('subclass_name')}, {collate_ci_ai(literal(activity_text))})"
            ).selectExpr(
                "'activity' AS kind",
                "activity_key AS member_key",
                "subclass_name AS name",
            ),
            towns.where(
                f"{collate_ci_ai('town_name')} = {collate_ci_ai(literal(town_name))}"
            ).selectExpr(
                "'town' AS kind", "town_key AS member_key", "town_name AS name", "state"
            ),
        ]
    )
    keys_expr = unpivot_expr(
        "kind",
        {
            "activity": {"member_key": "activity_key"},
            "town": {"member_key": "town_key"},
        },
    )
    site_counts = (
        sites.selectExpr("is_active", keys_expr)
        .groupBy("kind", "member_key")
        .agg(*named(sites="count(*)", actives="count_if(is_active)"))
    )
    return matches.join(site_counts, ["kind", "member_key"], "left").fillna(
        0, ["sites", "actives"]
    )


def town_overview(
    towns: DataFrame, profile: DataFrame, active_counts: DataFrame
) -> DataFrame:
    """Return each town's active site count, economic indicators, tier, employment and income rank within its state."""
    rank_expr = "rank() OVER (PARTITION BY state ORDER BY mean_income DESC NULLS LAST)"
    return (
        towns.select("town_key", "town_name", "state", "population")
        .join(profile, "town_key")
        .join(active_counts, "town_key", "left")
        .selectExpr(
            "town_key",
            "town_name",
            "state",
            "tier",
            "population",
            "gdp_per_capita",
            "mean_income",
            f"CASE WHEN mean_income IS NOT NULL THEN {rank_expr} END AS income_rank",
            "units",
            "staff",
            "coalesce(actives, 0) AS actives",
        )
    )


def state_overview(
    towns: DataFrame, incomes: DataFrame, active_counts: DataFrame
) -> DataFrame:
    """Return each state's town count, population, active site count and resident-weighted mean income."""
    return (
        towns.join(incomes, "town_key", "left")
        .join(active_counts, "town_key", "left")
        .groupBy("state")
        .agg(
            *named(
                towns="count(*)",
                population="sum(population)",
                mean_income=weighted_mean("mean_income", "residents"),
                actives="coalesce(sum(actives), 0)",
            )
        )
    )


def _unpivot_dimensions(dimensions: Mapping[str, str]) -> str:
    return unpivot_expr(
        "dimension",
        {
            name: {"member": f"cast({expr} AS string)"}
            for name, expr in dimensions.items()
        },
    )

"""Competitor counts per activity and town, and in the wider market area around each town."""

from pyspark.sql import DataFrame

from firmatlas.codes import UNKNOWN_KEY, UNKNOWN_STATE
from firmatlas.functions.arithmetic import density, ratio, round_half_up
from firmatlas.functions.expressions import aliased, columns, named
from firmatlas.operators.frames import with_assertion, union_by_name
from firmatlas.operators.joins import lookup


def site_counts(sites: DataFrame) -> DataFrame:
    """Count active and inactive sites per activity and town. The two reference tables bound the output size."""
    return sites.groupBy("activity_key", "town_key").agg(
        *named(actives="count_if(is_active)", inactives="count_if(NOT is_active)")
    )


def competition(counts: DataFrame, towns: DataFrame) -> DataFrame:
    """Compute competitors per 10,000 people, ranked within activity and state. Equal rounded densities share a rank."""
    rank_expr = "rank() OVER (PARTITION BY activity_key, state ORDER BY density DESC NULLS LAST)"
    return (
        lookup(counts, towns.select("town_key", "state", "population"), "town_key")
        .selectExpr(
            "activity_key",
            "town_key",
            f"if(town_key = {UNKNOWN_KEY}, '{UNKNOWN_STATE}', state) AS state",
            "population",
            "actives",
            "inactives",
            f"{density('actives', 'population')} AS density",
        )
        .withColumns(
            columns(state_rank=f"CASE WHEN density IS NOT NULL THEN {rank_expr} END")
        )
    )


def market_area(
    counts: DataFrame, towns: DataFrame, neighbours: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Count competitors in each town, its neighbours, its metro region and its shopping hub.

    A town with no sites for an activity still gets a row (a market gap) if one is active nearby. Counts
    are propagated along the edges between towns and summed per target town, so the cost scales with the
    number of edges rather than the cross product of activities and towns.
    """
    metro_towns = towns.where("metro_region IS NOT NULL").select(
        "town_key", "metro_region"
    )
    metro_totals = (
        lookup(counts, metro_towns, "town_key", "inner")
        .groupBy("activity_key", "metro_region")
        .agg(*named(actives="sum(actives)", inactives="sum(inactives)"))
    )
    edges = union_by_name(
        [
            neighbours.selectExpr(
                "neighbour_key AS source", "town_key", "'neighbour' AS scope"
            ),
            hubs.selectExpr("hub_key AS source", "town_key", "'hub' AS scope"),
        ]
    )
    scoped_counts = union_by_name(
        [
            counts.selectExpr("*", "'local' AS scope"),
            lookup(
                counts.withColumnRenamed("town_key", "source"), edges, "source", "inner"
            ),
            lookup(metro_totals, metro_towns, "metro_region", "inner").selectExpr(
                "*", "'metro' AS scope"
            ),
        ]
    )
    sum_exprs = {
        f"{scope}_{measure}": f"sum(if(scope = '{scope}', {measure}, 0))"
        for scope in ("local", "neighbour", "metro", "hub")
        for measure in ("actives", "inactives")
    }
    markets = (
        scoped_counts.groupBy("activity_key", "town_key")
        .agg(*named(has_local="bool_or(scope = 'local')", **sum_exprs))
        .where(
            f"has_local OR activity_key <> {UNKNOWN_KEY} AND neighbour_actives + metro_actives > 0"
        )
    )
    area_actives = "(local_actives + neighbour_actives)"
    result_df = lookup(
        markets, _town_denominators(towns, neighbours, hubs), "town_key"
    ).selectExpr(
        "activity_key",
        "town_key",
        "has_local",
        *aliased(
            actives="local_actives",
            inactives="local_inactives",
            neighbours="cast(coalesce(neighbours, 0) AS int)",
            neighbour_actives="neighbour_actives",
            neighbour_inactives="neighbour_inactives",
            metro_actives="CASE WHEN metro_region IS NOT NULL THEN metro_actives END",
            metro_inactives="CASE WHEN metro_region IS NOT NULL THEN metro_inactives END",
            hub_key="hub_key",
            hub_actives="CASE WHEN hub_key IS NOT NULL THEN hub_actives END",
            per_1000_households=round_half_up(
                ratio("1000 * local_actives", "households"), 6
            ),
            per_km2=round_half_up(ratio("local_actives", "area_km2"), 6),
            area_per_1000_households=round_half_up(
                ratio(f"1000 * {area_actives}", "market_households"), 6
            ),
            area_per_km2=round_half_up(ratio(area_actives, "market_km2"), 6),
        ),
    )
    return with_assertion(
        result_df,
        f"(has_local OR {UNKNOWN_KEY} NOT IN (activity_key, town_key))"
        " AND metro_actives >= actives AND metro_inactives >= inactives",
        "market area: a gap has an unknown key, or a metro count is below the local one",
    )


def _town_denominators(
    towns: DataFrame, neighbours: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Compute each town's household and area denominators, both alone and combined with its neighbours.

    The combined values are null if a neighbour lacks census data, as its sites would be counted but not its households.
    """
    census = towns.selectExpr("town_key AS neighbour_key", "households", "area_km2")
    neighbour_totals = (
        lookup(neighbours, census, "neighbour_key")
        .groupBy("town_key")
        .agg(
            *named(
                neighbours="count(*)",
                census_gap="count(households) < count(*)",
                households_around="sum(households)",
                km2_around="sum(area_km2)",
            )
        )
    )
    return lookup(
        lookup(towns, neighbour_totals, "town_key"), hubs, "town_key"
    ).selectExpr(
        "town_key",
        "metro_region",
        "hub_key",
        "neighbours",
        "households",
        "area_km2",
        "if(census_gap, NULL, households + coalesce(households_around, 0)) AS market_households",
        "if(census_gap, NULL, area_km2 + coalesce(km2_around, 0)) AS market_km2",
    )


def market_gaps(markets: DataFrame) -> DataFrame:
    """Return the market area rows where a town has no site for an activity that is active nearby."""
    return markets.where("NOT has_local").select(
        "activity_key",
        "town_key",
        "neighbour_actives",
        "metro_actives",
        "hub_actives",
        "area_per_1000_households",
    )

"""Compare towns as locations for a new business in a given activity.

Registry data is only used through ``active_counts``, which has one count per town, so everything
else here operates on tables no larger than the town directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from firmatlas.case import Case
from firmatlas.functions.arithmetic import density, ratio, round_half_up, weighted_mean
from firmatlas.functions.expressions import columns, literal, named
from firmatlas.operators.frames import unpivot_expr
from firmatlas.operators.joins import lookup
from firmatlas.operators.towns import DURABLE_GOODS

# Tie-break order for sectors with equal shares.
SECTOR_PRECEDENCE = ("services", "industry", "farming", "public")


def is_competitor(case: Case) -> str:
    """Build a predicate for sites with the case's activity. The code filter runs right after the scan, before joins."""
    return f"(primary_code = {literal(case.activity)} AND activity_key = {case.activity_key})"


def count_active_sites_by_town(sites: DataFrame) -> DataFrame:
    return sites.where("is_active").groupBy("town_key").agg(*named(actives="count(*)"))


def with_competitors(towns: DataFrame, active_counts: DataFrame) -> DataFrame:
    """Add the competitor count (``actives``) and ``density`` to every town. Missing counts default to 0."""
    town_counts = towns.join(active_counts, "town_key", "left").fillna(0, ["actives"])
    return town_counts.withColumns(columns(density=density("actives", "population")))


def get_neighbour_competitors(
    neighbours: DataFrame, active_counts: DataFrame
) -> DataFrame:
    """Return each town's neighbours with their active competitor counts, defaulting to 0."""
    neighbour_counts = active_counts.withColumnRenamed("town_key", "neighbour_key")
    return neighbours.join(neighbour_counts, "neighbour_key", "left").selectExpr(
        "town_key", "neighbour_key", "coalesce(actives, 0) AS actives"
    )


def get_destination_competitors(
    destinations: DataFrame, towns: DataFrame, active_counts: DataFrame
) -> DataFrame:
    """Add the name and competitor count to ranked shopping destinations; both are null for unknown destinations."""
    destination_counts = towns.join(active_counts, "town_key", "left").selectExpr(
        "town_key AS destination_key",
        "town_name AS destination_name",
        "coalesce(actives, 0) AS actives",
    )
    return destinations.join(destination_counts, "destination_key", "left").select(
        *destinations.columns, "destination_name", "actives"
    )


def aggregate_competitors_by_size(strata: DataFrame, case: Case) -> DataFrame:
    """Aggregate competitors by town, status and size, with unweighted and site-weighted mean ages across strata."""
    return (
        strata.where(f"primary_code = {literal(case.activity)}")
        .groupBy("state", "town_name", "status_label", "size_label")
        .agg(
            *named(
                strata="count(*)",
                sites="sum(sites)",
                mean_of_means="avg(mean_age)",
                weighted_age=weighted_mean("mean_age", "sites"),
            )
        )
    )


def find_underserved_towns(
    towns: DataFrame, incomes: DataFrame, active_counts: DataFrame
) -> DataFrame:
    """Return towns above their state's median income, flagging those at or below its median competitor density."""
    return (
        lookup(with_competitors(towns, active_counts), incomes, "town_key")
        .selectExpr(
            "town_key",
            "state",
            "mean_income",
            "median(mean_income * 100) OVER (PARTITION BY state) / 100 AS state_median_income",
            "actives",
            "density",
            "median(rint(density * 100)) OVER (PARTITION BY state) / 100 AS state_median_density",
        )
        .where("mean_income > state_median_income")
        .withColumns(columns(underserved="density <= state_median_density"))
    )


def compute_demand_leakage(
    towns: DataFrame, hubs: DataFrame, trips: DataFrame, active_counts: DataFrame
) -> DataFrame:
    """Return the distribution of durable-goods trips and the local and hub competitor counts for towns with a hub."""
    outflow = (
        trips.where(f"{DURABLE_GOODS} > 0")
        .groupBy(*named(town_key="origin_key"))
        .agg(
            *named(
                destinations="count_if(NOT is_others)",
                others_share=f"sum(if(is_others, {DURABLE_GOODS}, 0))",
            )
        )
    )
    return (
        lookup(lookup(towns, hubs, "town_key", "inner"), outflow, "town_key")
        .join(
            active_counts.selectExpr("town_key", "actives AS local_actives"),
            "town_key",
            "left",
        )
        .join(
            active_counts.selectExpr("town_key AS hub_key", "actives AS hub_actives"),
            "hub_key",
            "left",
        )
        .selectExpr(
            "town_key",
            "state",
            "tier",
            "hub_key",
            "hub_share",
            "destinations",
            "others_share",
            "coalesce(local_actives, 0) AS local_actives",
            "coalesce(hub_actives, 0) AS hub_actives",
        )
    )


def find_dominant_sectors(
    towns: DataFrame, sector_shares: DataFrame, active_counts: DataFrame
) -> DataFrame:
    """Return each town's largest sector by value added, with the town's competitor count and density."""
    max_share = (
        f"greatest({', '.join(f'{sector}_pct' for sector in SECTOR_PRECEDENCE)})"
    )
    when_clauses = " ".join(
        f"WHEN {sector}_pct THEN '{sector}'" for sector in SECTOR_PRECEDENCE
    )
    return lookup(
        with_competitors(towns, active_counts), sector_shares, "town_key", "inner"
    ).selectExpr(
        "town_key",
        "state",
        f"CASE {max_share} {when_clauses} END AS dominant_sector",
        f"{max_share} AS dominant_pct",
        "actives",
        "density",
    )


def aggregate_by_urban_tier(towns: DataFrame, active_counts: DataFrame) -> DataFrame:
    """Aggregate competitors by urban hierarchy tier, computing density from each tier's totals."""
    return (
        with_competitors(towns, active_counts)
        .groupBy(*named(tier="coalesce(tier, 'unclassified')"))
        .agg(
            *named(
                towns="count(*)",
                towns_with_active="count_if(actives > 0)",
                actives="sum(actives)",
                population="sum(population)",
            )
        )
        .withColumns(columns(density=density("actives", "population")))
    )


def town_hub_state(
    towns: DataFrame,
    incomes: DataFrame,
    hubs: DataFrame,
    totals: DataFrame,
    employment: DataFrame,
    active_counts: DataFrame,
    case: Case,
) -> DataFrame:
    """Compare the case's town, its shopping hub and its state on income, competitors and employment.

    The statistics omit activity classes that a town does not have, so a missing class counts as zero
    for covered towns (those in ``totals``). For all other towns it is null.
    """
    sector_stats = employment.where(
        f"class_code = {literal(case.class_code)}"
    ).selectExpr("town_key", "units", "staff", "suppressed", "true AS has_sector")
    target = lookup(
        towns.where(f"town_key = {case.town_key}"), hubs, "town_key"
    ).selectExpr("struct(state, hub_key)")
    scopes = {
        "town": {"belongs": f"town_key = {case.town_key}", "scope_key": "town_key"},
        "hub": {"belongs": "town_key = home.hub_key", "scope_key": "town_key"},
        "state": {"belongs": "state = home.state", "scope_key": "cast(NULL AS int)"},
    }
    covered_towns = totals.selectExpr("town_key", "true AS covered")
    state_income = round_half_up(
        ratio("sum(mean_income * residents)", "sum(residents)"), 2
    )
    return (
        lookup(lookup(towns, incomes, "town_key"), covered_towns, "town_key")
        .join(active_counts, "town_key", "left")
        .join(sector_stats, "town_key", "left")
        .withColumn("home", target.scalar())
        .selectExpr("*", unpivot_expr("scope", scopes))
        .where("belongs")
        .groupBy("scope", col("scope_key").alias("town_key"), "state")
        .agg(
            *named(
                mean_income=f"if(scope = 'state', cast({state_income} AS decimal(12,2)), max(mean_income))",
                actives="coalesce(sum(actives), 0)",
                units="sum(coalesce(units, if(covered, 0, NULL)))",
                staff="sum(CASE WHEN has_sector THEN staff WHEN covered THEN 0 END)",
                suppressed="bool_or(coalesce(suppressed, if(covered OR scope = 'state', false, NULL)))",
            )
        )
    )


def compute_viability(
    towns: DataFrame,
    neighbours: DataFrame,
    active_counts: DataFrame,
    suppliers: DataFrame,
    state_survival: DataFrame,
) -> DataFrame:
    """Return each town's local and neighbouring competitor counts, suppliers in radius and state survival rate."""
    neighbour_totals = (
        get_neighbour_competitors(neighbours, active_counts)
        .groupBy("town_key")
        .agg(*named(next_door="sum(actives)"))
    )
    return (
        with_competitors(towns, active_counts)
        .join(neighbour_totals, "town_key", "left")
        .join(suppliers, "town_key", "left")
        .join(state_survival, "state", "left")
        .selectExpr(
            "town_key",
            "state",
            "actives",
            "coalesce(next_door, 0) AS neighbour_actives",
            "density",
            "in_radius AS suppliers_in_radius",
            "nearest_km AS nearest_supplier_km",
            "rate_3y AS survival_3y",
        )
    )

"""Town-level attributes: population, economic indicators, neighbours and shopping destinations."""

from pyspark.sql import DataFrame

from firmatlas.codes import UNKNOWN_KEY, UNKNOWN_STATE
from firmatlas.functions.arithmetic import ratio, round_half_up
from firmatlas.functions.expressions import aliased, columns, named
from firmatlas.operators.directories import SECTORS, TOTAL_CELL
from firmatlas.operators.frames import (
    filter_latest_year,
    explode_rows_expr,
    unpivot_expr,
)
from firmatlas.operators.joins import lookup

# Maps each shopping theme to its column in the trips table. Durable goods determine a town's hub.
SHOPPING_THEMES = {"vestuario_calcados": "q1", "moveis_eletro": "q2"}
DURABLE_GOODS = SHOPPING_THEMES["moveis_eletro"]


def with_latest_figures(
    towns: DataFrame, town_years: DataFrame, population_year: int | None = None
) -> DataFrame:
    """Add ``population`` and ``gdp``, each from its latest available year. Towns with no data that year get null.

    Pass ``population_year`` to use the population from a specific year instead.
    """
    for metric, year in (("population", population_year), ("gdp", None)):
        year_rows = (
            town_years.where(f"year = {year:d}")
            if year
            else filter_latest_year(town_years, f"{metric} IS NOT NULL")
        )
        towns = lookup(
            towns,
            year_rows.groupBy("town_key").agg(*named(**{metric: f"max({metric})"})),
            "town_key",
        )
    return towns


def build_population_history(towns: DataFrame, town_years: DataFrame) -> DataFrame:
    """Return population and GDP per town and year, with the year-over-year population change.

    The change is null when the previous calendar year is missing.
    """
    yearly_metrics = (
        town_years.dropna(subset=["town_key", "year"])
        .groupBy("town_key", "year")
        .agg(*named(population="max(population)", gdp="max(gdp)"))
    )
    previous_year_window = "PARTITION BY town_key ORDER BY bigint(year) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    change_expr = "try_subtract(population, previous)"
    return (
        lookup(
            yearly_metrics,
            towns.selectExpr("town_key", "state", "true AS is_known"),
            "town_key",
        )
        .withColumns(columns(previous=f"max(population) OVER ({previous_year_window})"))
        .selectExpr(
            "town_key",
            "year",
            f"if(is_known, state, '{UNKNOWN_STATE}') AS state",
            "population",
            "gdp",
            *aliased(
                population_change=change_expr,
                population_growth=ratio(change_expr, "previous"),
            ),
        )
    )


def value_added_coverage(town_years: DataFrame) -> DataFrame:
    """Count rows with GDP and rows with all four sectors per year, and flag the latest available year for each."""
    coverage = (
        town_years.where("year IS NOT NULL")
        .groupBy("year")
        .agg(
            *named(
                row_count="count(*)",
                with_gdp="count(gdp)",
                with_all_sectors=f"count({', '.join(SECTORS)})",
            )
        )
    )
    latest_year_flags = {
        flag_column: coverage["year"].eqNullSafe(
            coverage.where(f"{count_column} > 0").selectExpr("max(year)").scalar()
        )
        for flag_column, count_column in (
            ("is_gdp_year", "with_gdp"),
            ("is_sector_year", "with_all_sectors"),
        )
    }
    return coverage.withColumns(latest_year_flags)


def sector_shares(town_years: DataFrame) -> DataFrame:
    """Compute each sector's percentage of value added per town, for the latest year with a full breakdown."""
    total_expr = " + ".join(SECTORS)
    return (
        filter_latest_year(town_years, f"({total_expr}) IS NOT NULL")
        .groupBy("town_key")
        .agg(*named(**{sector: f"max({sector})" for sector in SECTORS}))
        .selectExpr(
            "town_key",
            *aliased(
                **{
                    f"{sector}_pct": round_half_up(
                        ratio(f"100 * {sector}", total_expr), 2
                    )
                    for sector in SECTORS
                }
            ),
        )
    )


def find_shopping_hubs(trips: DataFrame) -> DataFrame:
    """Return each town's top destination by share of durable goods trips, breaking ties by lowest destination key."""
    return (
        trips.where(f"{DURABLE_GOODS} > 0 AND destination <> 0")
        .groupBy(*named(town_key="origin_key"))
        .agg(
            *named(
                hub_key=f"min_by(destination, struct(-{DURABLE_GOODS}, destination))",
                hub_share=f"max({DURABLE_GOODS})",
            )
        )
    )


def employment_totals(employment_cells: DataFrame) -> DataFrame:
    """Return total units and staff for each town in the latest year of employment statistics."""
    return filter_latest_year(
        employment_cells.where(f"class_code = '{TOTAL_CELL}'")
    ).select("town_key", "units", "staff")


def town_profile(
    towns: DataFrame,
    incomes: DataFrame,
    shares: DataFrame,
    hubs: DataFrame,
    employment: DataFrame,
) -> DataFrame:
    """Build one row per town with income, sector shares, urban tier, hub and employment. Missing values are null."""
    profile = towns
    for source in (incomes, shares, hubs, employment):
        profile = lookup(profile, source, "town_key")
    return lookup(
        profile,
        towns.selectExpr("town_key AS hub_key", "town_name AS hub_name"),
        "hub_key",
    ).selectExpr(
        "town_key",
        "residents",
        "mean_income",
        "median_income",
        f"{round_half_up(ratio('gdp', 'population'), 2)} AS gdp_per_capita",
        *(f"{sector}_pct" for sector in SECTORS),
        "tier",
        "tier_name",
        "in_cluster",
        "attraction",
        "hub_key",
        "hub_name",
        "hub_share",
        "units",
        "staff",
    )


def build_neighbour_pairs(borders: DataFrame, towns: DataFrame) -> DataFrame:
    """Build symmetric neighbour pairs from the latest year's borders, excluding self-pairs and unknown towns."""
    explode_both_directions = explode_rows_expr(
        [
            {"town_key": "town_key", "neighbour_key": "neighbour_key"},
            {"town_key": "neighbour_key", "neighbour_key": "town_key"},
        ]
    )
    pairs = filter_latest_year(borders).where("town_key <> neighbour_key")
    for join_key in ("town_key", "neighbour_key"):
        pairs = lookup(
            pairs, towns.selectExpr(f"town_key AS {join_key}"), join_key, "left_semi"
        )
    return pairs.selectExpr(explode_both_directions).distinct()


def find_asymmetric_pairs(neighbours: DataFrame) -> DataFrame:
    """Return pairs with no reverse pair. Market areas would count these borders in one direction only."""
    reversed_pairs = neighbours.selectExpr(
        "neighbour_key AS town_key", "town_key AS neighbour_key"
    )
    return neighbours.join(reversed_pairs, ["town_key", "neighbour_key"], "left_anti")


def rank_shopping_destinations(trips: DataFrame, towns: DataFrame) -> DataFrame:
    """Rank each known town's destinations by share within each shopping theme. "Others" rows get a null rank."""
    unpivot_themes = unpivot_expr(
        "theme", {theme: {"share": column} for theme, column in SHOPPING_THEMES.items()}
    )
    shares = trips.selectExpr(
        "link_id", "origin_key", "destination", "is_others", unpivot_themes
    ).where("share > 0")
    shares = lookup(
        shares, towns.selectExpr("town_key AS origin_key"), "origin_key", "left_semi"
    )
    known_destinations = towns.selectExpr(
        "town_key AS destination", "town_key AS destination_key"
    )
    rank_window = "PARTITION BY origin_key, theme, is_others ORDER BY share DESC, destination NULLS LAST, link_id"
    return (
        lookup(shares, known_destinations, "destination")
        .withColumns(
            columns(
                destination_key=f"coalesce(destination_key, {UNKNOWN_KEY})",
                share_rank=f"CASE WHEN NOT is_others THEN row_number() OVER ({rank_window}) END",
            )
        )
        .select(
            "link_id",
            "theme",
            "origin_key",
            "destination_key",
            "is_others",
            "share",
            "share_rank",
        )
    )

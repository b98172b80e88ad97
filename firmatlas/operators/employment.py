"""Join published employment statistics to the registry. Suppressed values stay null and are never imputed."""

from pyspark.sql import DataFrame

from firmatlas.codes import UNKNOWN_KEY
from firmatlas.functions.arithmetic import ratio, round_half_up
from firmatlas.functions.expressions import named
from firmatlas.operators.directories import TOTAL_CELL
from firmatlas.operators.frames import filter_latest_year
from firmatlas.operators.joins import lookup

# Wages are published in thousands per year, and there are thirteen salary payments per year.
WAGE_UNIT = 1000
PAYMENTS_PER_YEAR = 13

HAS_WAGE_DATA = "wages IS NOT NULL AND salaried > 0"


def join_cells_with_active_sites(
    sites: DataFrame, cells: DataFrame, towns: DataFrame, year_condition: str = "true"
) -> DataFrame:
    """Return each known (town, class) pair that has published units in the latest year or an active site."""
    latest_cells = filter_latest_year(
        cells.where(f"class_code <> '{TOTAL_CELL}'"), year_condition
    )
    active_counts = (
        sites.where(
            f"is_active AND town_key <> {UNKNOWN_KEY} AND activity_key <> {UNKNOWN_KEY}"
        )
        .groupBy("town_key", "class_code")
        .agg(*named(actives="count(*)", actives_without_mei="count_if(NOT in_mei)"))
    )
    pairs = latest_cells.join(active_counts, ["town_key", "class_code"], "full").where(
        "units > 0 OR actives > 0"
    )
    pairs_with_state = lookup(
        pairs, towns.select("town_key", "state"), "town_key", "inner"
    )
    return pairs_with_state.fillna(0, ["actives", "actives_without_mei"])


def sector_employment(
    sites: DataFrame, cells: DataFrame, towns: DataFrame, activities: DataFrame
) -> DataFrame:
    """Return units, staff and wages per town and activity class, with the registry's active site counts."""
    class_names = activities.groupBy("class_code").agg(
        *named(directory_name="min(class_name)")
    )
    return lookup(
        join_cells_with_active_sites(sites, cells, towns), class_names, "class_code"
    ).selectExpr(
        "town_key",
        "class_code",
        "coalesce(directory_name, class_name) AS class_name",
        "units",
        "staff",
        "salaried",
        "wages",
        "suppressed IS TRUE AS suppressed",
        "actives",
        "actives_without_mei",
        f"CASE WHEN NOT suppressed AND units > 0 THEN {round_half_up(ratio('staff', 'units'), 2)} END AS staff_per_unit",
        f"{round_half_up(ratio('units', 'actives'), 4)} AS units_per_active",
    )


def sector_size_by_state(employment: DataFrame, towns: DataFrame) -> DataFrame:
    """Aggregate sector totals per state, with counts of suppressed towns and of towns with wage data."""
    total_wages, total_salaried = (
        f"sum({name}) FILTER (WHERE {HAS_WAGE_DATA})" for name in ("wages", "salaried")
    )
    return (
        lookup(employment, towns.select("town_key", "state"), "town_key")
        .groupBy("state", "class_code")
        .agg(
            *named(
                towns="count(*)",
                suppressed_towns="count_if(suppressed)",
                **{
                    name: f"sum({name})"
                    for name in ("units", "staff", "actives", "actives_without_mei")
                },
                paid_towns=f"count_if({HAS_WAGE_DATA})",
                monthly_wage=_monthly_wage(total_wages, total_salaried),
            )
        )
    )


def sector_size_by_town(employment: DataFrame) -> DataFrame:
    """Return the size and monthly wage of each sector per town."""
    return employment.selectExpr(
        "town_key",
        "class_code",
        "units",
        "staff",
        "suppressed",
        "actives",
        f"CASE WHEN {HAS_WAGE_DATA} THEN {_monthly_wage('wages', 'salaried')} END AS monthly_wage",
    )


def _monthly_wage(wages: str, salaried: str) -> str:
    return ratio(f"{WAGE_UNIT} * {wages}", f"{PAYMENTS_PER_YEAR} * {salaried}")

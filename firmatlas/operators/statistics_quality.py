"""Data quality checks that reconcile published statistics with their totals."""

from pyspark.sql import DataFrame

from firmatlas.functions.arithmetic import round_half_up
from firmatlas.functions.expressions import aliased, named
from firmatlas.operators.directories import TOTAL_CELL
from firmatlas.operators.frames import unpivot_expr
from firmatlas.operators.joins import lookup
from firmatlas.operators.towns import SHOPPING_THEMES

ABS_DIFFERENCE = "abs(components - total)"


def find_classes_above_total(employment_cells: DataFrame) -> DataFrame:
    """Flag towns and years where the sum of units across classes exceeds the total, or the total is missing."""
    is_total = f"class_code = '{TOTAL_CELL}'"
    sums = employment_cells.groupBy("town_key", *named(detail="year")).agg(
        *named(
            components=f"sum(double(units)) FILTER (WHERE NOT {is_total})",
            total=f"max(units) FILTER (WHERE {is_total})",
            has_classes=f"bool_or(NOT {is_total})",
        )
    )
    return _build_findings(
        sums.where("has_classes"),
        "employment",
        error="total IS NULL OR total < components",
    )


def find_share_sum_mismatches(trips: DataFrame, towns: DataFrame) -> DataFrame:
    """Flag known towns where the sum of shares for a shopping theme differs from 100 by more than one point."""
    unpivot_themes = unpivot_expr(
        "detail", {column: {"share": column} for column in SHOPPING_THEMES.values()}
    )
    sums = (
        trips.selectExpr("origin_key AS town_key", unpivot_themes)
        .where("share > 0")
        .groupBy("town_key", "detail")
        .agg(*named(components=round_half_up("sum(share)", 6), total="100"))
    )
    return _build_findings(
        lookup(sums, towns.select("town_key"), "town_key", "left_semi"),
        "shopping",
        warn=f"{ABS_DIFFERENCE} > 1",
    )


def find_gdp_mismatches(town_years: DataFrame) -> DataFrame:
    """Flag towns and years where GDP differs from value added plus net taxes.

    Figures are published in whole thousands.
    """
    sums = town_years.where("town_key IS NOT NULL").selectExpr(
        "town_key",
        "year AS detail",
        "value_added + net_taxes AS components",
        "gdp AS total",
    )
    return _build_findings(
        sums,
        "gdp",
        error=f"{ABS_DIFFERENCE} > greatest(1, abs(total) / 100)",
        warn=f"{ABS_DIFFERENCE} > greatest(1000, abs(total) / 10000)",
    )


def _build_findings(
    sums: DataFrame, check_name: str, error: str = "false", warn: str = "false"
) -> DataFrame:
    return sums.selectExpr(
        *aliased(
            check_name=f"'{check_name}'",
            town_key="town_key",
            detail="string(detail)",
            components="double(components)",
            total="double(total)",
            severity=f"CASE WHEN {error} THEN 'error' WHEN {warn} THEN 'warn' END",
        )
    ).where("severity IS NOT NULL")

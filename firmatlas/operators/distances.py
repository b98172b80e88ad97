"""Exact radius and nearest-neighbour searches, implemented as equi-joins on a multi-level spatial grid.

Cells are cubes whose width doubles at each level. A sphere whose diameter is at most the cell
width intersects at most eight cells, so each search only needs to join those eight.
"""

import math
from itertools import product

from pyspark.sql import DataFrame

from firmatlas.functions.arithmetic import round_half_up
from firmatlas.functions.expressions import columns, literal, named
from firmatlas.functions.geo import EARTH_RADIUS_KM, haversine_km, to_cartesian_km
from firmatlas.operators.frames import explode_rows_expr

AXES = ("x", "y", "z")
CELL = ["level", *AXES]
# Distances are compared after rounding to two decimals, so the search radius is padded by this margin.
ROUNDING_MARGIN_KM = 0.01


def aggregate_within_radius(
    origins: DataFrame, targets: DataFrame, radius_km: float
) -> DataFrame:
    """Return each origin's total target weight within the radius and its distance to the nearest target.

    ``origins`` has ``town_key`` and ``point``; ``targets`` has ``point`` and ``weight``. The nearest
    target may be outside the radius. The first join uses one target per cell at every level to get an
    upper bound on its distance. The second searches only the finest level that covers both this bound
    and the radius.
    """
    base_radius_km = max(radius_km, 1.0) + 2 * ROUNDING_MARGIN_KM
    max_level = max(0, math.ceil(math.log2(2 * EARTH_RADIUS_KM / base_radius_km)))
    levels_expr = f"explode(sequence(0, {max_level})) AS level"
    distance = round_half_up(haversine_km("point", "target"), 2)

    cell_coords = {
        axis: f"floor({value})"
        for axis, value in _to_grid_coordinates("target", base_radius_km).items()
    }
    target_cells = targets.selectExpr(
        "point AS target", "weight", levels_expr
    ).withColumns(columns(**cell_coords))
    cell_representatives = target_cells.groupBy(*CELL).agg(*named(target="min(target)"))
    required_level = f"ceil(log2((min({distance}) + {ROUNDING_MARGIN_KM}) / {literal(base_radius_km)}))"
    search_levels = (
        _explode_nearby_cells(origins.selectExpr("*", levels_expr), base_radius_km)
        .join(cell_representatives, CELL)
        .groupBy("town_key", "point")
        .agg(
            *named(
                level=f"cast(least(greatest({required_level}, 0), {max_level}) AS int)"
            )
        )
    )
    return (
        _explode_nearby_cells(search_levels, base_radius_km)
        .join(target_cells, CELL)
        .withColumns(columns(distance_km=distance))
        .groupBy("town_key")
        .agg(
            *named(
                in_radius=f"sum(if(distance_km <= {radius_km}, weight, 0))",
                nearest_km="min(distance_km)",
            )
        )
    )


def _to_grid_coordinates(point: str, base_radius_km: float) -> dict[str, str]:
    """Return the point's coordinates in cell widths at the row's ``level``. A level's search radius is half a width."""
    return {
        axis: f"{km} / ({literal(2 * base_radius_km)} * pow(2, level))"
        for axis, km in zip(AXES, to_cartesian_km(point))
    }


def _explode_nearby_cells(origins: DataFrame, base_radius_km: float) -> DataFrame:
    lower_corner = {
        f"low_{axis}": f"floor({value} - 0.5)"
        for axis, value in _to_grid_coordinates("point", base_radius_km).items()
    }
    cells_expr = explode_rows_expr(
        {axis: f"low_{axis} + {offset}" for axis, offset in zip(AXES, offsets)}
        for offsets in product((0, 1), repeat=3)
    )
    return origins.withColumns(columns(**lower_corner)).selectExpr(
        "town_key", "point", "level", cells_expr
    )

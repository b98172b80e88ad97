"""Identify potential suppliers for a business."""

from pyspark.sql import DataFrame

from firmatlas.case import Case
from firmatlas.functions.arithmetic import round_half_up
from firmatlas.functions.expressions import array_of, columns, literal, named, is_in
from firmatlas.functions.geo import haversine_km
from firmatlas.operators.distances import aggregate_within_radius
from firmatlas.operators.flat import ACTIVE_LABEL, PLACE_LABELS, place_labels
from firmatlas.operators.frames import with_assertion, unpivot_expr
from firmatlas.operators.joins import lookup
from firmatlas.sources.storage import materialize


def build_supplier_prefilter(case: Case) -> str:
    """Build a cheap predicate that matches every supplier, to filter rows before splitting secondary code lists."""
    secondary_conditions = (
        f"contains(secondary_text, {literal(code.lstrip('0'))})"
        for code in case.supplier_codes
    )
    return f"({is_in('primary_code', case.supplier_codes)} OR {' OR '.join(secondary_conditions)}) AND is_active"


def find_supplier_sites(sites: DataFrame, case: Case) -> DataFrame:
    """Return active sites that match a supplier code.

    ``route`` records whether the primary or a secondary code matched. The primary code takes precedence.
    """
    is_primary_match = is_in("primary_code", case.supplier_codes)
    matched_secondary_code = (
        f"array_min(array_intersect(secondary_codes, {array_of(case.supplier_codes)}))"
    )
    return (
        sites.where(build_supplier_prefilter(case))
        .withColumns(
            columns(
                supplier_code=f"if({is_primary_match}, primary_code, {matched_secondary_code})",
                route=f"if({is_primary_match}, 'principal', 'secundario')",
            )
        )
        .where("supplier_code IS NOT NULL")
    )


def find_nearby_suppliers(sites: DataFrame, towns: DataFrame, case: Case) -> DataFrame:
    """Return suppliers within the case's radius. Distances are computed once per town, not once per site."""
    centroids = _get_centroids(towns)
    case_centroid = (
        centroids.where(f"town_key = {case.town_key}").selectExpr("max(point)").scalar()
    )
    distances = with_assertion(
        centroids.withColumn("home", case_centroid).selectExpr(
            "town_key",
            f"{round_half_up(haversine_km('home', 'point'), 2)} AS distance_km",
        ),
        f"if(town_key = {case.town_key}, distance_km = 0, distance_km >= 0)",
        "nearby suppliers: a distance is negative, or not zero at home",
    )
    towns_in_radius = distances.where(f"distance_km <= {case.radius_km}")
    return lookup(
        find_supplier_sites(sites, case), towns_in_radius, "town_key", "inner"
    ).select(
        "site_id", "name", "supplier_code", "route", "town_key", "state", "distance_km"
    )


def find_towns_in_scope(
    towns: DataFrame, neighbours: DataFrame, hubs: DataFrame, case: Case
) -> DataFrame:
    """Return towns in the case's state, regions or radius, plus the case town's neighbours and shopping hub."""
    is_case_town = f"town_key = {case.town_key}"
    town_locations = place_labels(towns).join(_get_centroids(towns), "town_key", "left")
    case_town = (
        town_locations.where(is_case_town)
        .selectExpr("max(struct(state, microregion, mesoregion, point))")
        .scalar()
    )
    linked_towns = (
        neighbours.where(is_case_town)
        .select("neighbour_key")
        .union(hubs.where(is_case_town).select("hub_key"))
    )
    scope_conditions = [
        f"state = upper({literal(case.state)})",
        *(
            f"{region} = home.{region}"
            for region in ("state", "microregion", "mesoregion")
        ),
        f"{round_half_up(haversine_km('home.point', 'point'), 2)} <= {case.radius_km}",
        "array_contains(linked, town_key)",
    ]
    case_columns = {
        "home": case_town,
        "linked": linked_towns.selectExpr("collect_set(neighbour_key)").scalar(),
    }
    return (
        town_locations.withColumns(case_columns)
        .where(" OR ".join(scope_conditions))
        .select("town_key", "state")
    )


def summarise_suppliers(nearby_suppliers: DataFrame) -> DataFrame:
    """Return the supplier count and minimum distance per town, route and code."""
    return nearby_suppliers.groupBy("town_key", "state", "route", "supplier_code").agg(
        *named(suppliers="count(*)", distance_km="min(distance_km)")
    )


def compute_supplier_proximity(
    sites: DataFrame, towns: DataFrame, case: Case
) -> DataFrame:
    """Count suppliers ``in_radius`` and compute the distance to the nearest one for each town with a centroid.

    The nearest supplier may be outside the radius.
    """
    centroids = _get_centroids(towns)
    supplier_counts = (
        find_supplier_sites(sites, case)
        .groupBy("town_key")
        .agg(*named(weight="count(*)"))
    )
    proximity = aggregate_within_radius(
        centroids,
        materialize(lookup(supplier_counts, centroids, "town_key", "inner")),
        case.radius_km,
    )
    return (
        centroids.select("town_key")
        .join(proximity, "town_key", "left")
        .fillna(0, ["in_radius"])
    )


def supplier_funnel(flat_table: DataFrame, towns: DataFrame, case: Case) -> DataFrame:
    """Count suppliers for six progressively broader searches in a single pass.

    The searches match the first supplier code in the town, its microregion and its mesoregion; then the other
    codes in the mesoregion; then any code as a secondary activity in the mesoregion and the state.
    """
    matches_first_code = (
        f"site_id IS NOT NULL AND {is_in('primary_code', case.supplier_codes[:1])}"
    )
    matches_other_codes = (
        f"site_id IS NOT NULL AND {is_in('primary_code', case.supplier_codes[1:])}"
    )
    search_conditions = [
        f"{matches_first_code} AND town_name = home.town_name AND state = home.state",
        f"{matches_first_code} AND microregion = home.microregion",
        f"{matches_first_code} AND mesoregion = home.mesoregion",
        f"{matches_other_codes} AND mesoregion = home.mesoregion",
        f"{_contains_supplier_code(case)} AND mesoregion = home.mesoregion",
        f"{_contains_supplier_code(case)} AND state = home.state",
    ]
    count_exprs = {
        step: {"suppliers": f"count_if({condition})"}
        for step, condition in enumerate(search_conditions, 1)
    }
    return _get_active_sites_with_case_town(flat_table, towns, case).selectExpr(
        unpivot_expr("search", count_exprs)
    )


def find_secondary_suppliers_in_state(
    flat_table: DataFrame, towns: DataFrame, case: Case
) -> DataFrame:
    """Return active sites in the case town's state with a secondary supplier code (the funnel's last step)."""
    return (
        _get_active_sites_with_case_town(flat_table, towns, case)
        .where(f"{_contains_supplier_code(case)} AND state = home.state")
        .select("site_id", "name", "town_name", "primary_code", "secondary_text")
    )


def _get_active_sites_with_case_town(
    flat_table: DataFrame, towns: DataFrame, case: Case
) -> DataFrame:
    case_town = place_labels(towns.where(f"town_key = {case.town_key}")).selectExpr(
        f"struct({', '.join(PLACE_LABELS)})"
    )
    return flat_table.where(f"status_label = '{ACTIVE_LABEL}'").withColumn(
        "home", case_town.scalar()
    )


def _contains_supplier_code(case: Case) -> str:
    return (
        "("
        + " OR ".join(
            f"contains(secondary_text, {literal(code)})" for code in case.supplier_codes
        )
        + ")"
    )


def _get_centroids(towns: DataFrame) -> DataFrame:
    return towns.where("latitude IS NOT NULL").selectExpr(
        "town_key", "struct(longitude, latitude) AS point"
    )

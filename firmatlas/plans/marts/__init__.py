"""Analytical data marts for the current month."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.case import PAINT_SHOP, Case
from firmatlas.jobs.quality import audit_survey_towns
from firmatlas.operators import competition, employment, graphs, suppliers, urban_survey
from firmatlas.operators.scenarios import count_active_sites_by_town
from firmatlas.registry import Registry
from firmatlas.sources.warehouse import Warehouse


def mart_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute competitors per 10,000 residents for each activity and town, ranked within the state."""
    return Registry.current(spark, data_dir).competition()


def mart_market_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count competitors in each town, its neighbours, its metro region and its hub, including market gaps."""
    return Registry.current(spark, data_dir).market_area()


def market_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activities that are absent from a town but active in a neighbouring town or its metro region."""
    return competition.market_gaps(mart_market_area(spark, data_dir))


def market_gap_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hops in the adjacency graph from each town to the nearest town that offers each activity."""
    registry = Registry.current(spark, data_dir)
    directories = registry.directories
    return graphs.hops_to_nearest_provider(
        registry.keyed_sites, directories.towns, directories.neighbours
    )


def shopping_hub_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each town's chain of shopping hubs to its root centre, and compute that centre's catchment size."""
    registry = Registry.current(spark, data_dir)
    directories = registry.directories
    centres = graphs.hub_centres(directories.towns, directories.hubs)
    return graphs.catchments(
        centres,
        directories.populated_towns,
        count_active_sites_by_town(registry.keyed_sites),
    )


def town_attraction_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each town's attraction index for each of the ten trip themes, ranked within its state."""
    directories = Registry.current(spark, data_dir).directories
    return urban_survey.rank_attraction_by_theme(directories.survey, directories.trips)


def town_influence_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each town's influencing cities and each city's market size, and report invalid survey rows."""
    registry = Registry.current(spark, data_dir)
    directories = registry.directories
    audit_survey_towns(Warehouse.scratch(spark), directories)
    return urban_survey.build_influence_areas(
        directories.survey,
        directories.populated_towns,
        count_active_sites_by_town(registry.keyed_sites),
    )


def mart_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute openings, closures and net change per year, activity and town."""
    return Registry.current(spark, data_dir).dynamics()


def mart_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-, three- and five-year survival per start-year cohort, activity, size and state."""
    return Registry.current(spark, data_dir).survival()


def mart_nearby_suppliers(
    spark: SparkSession, data_dir: str, case: Case = PAINT_SHOP
) -> DataFrame:
    """Return active suppliers within the case's radius."""
    registry = Registry.current(spark, data_dir).where(
        suppliers.build_supplier_prefilter(case)
    )
    return suppliers.find_nearby_suppliers(
        registry.facts(company=True), registry.directories.towns, case
    )


def nearby_supplier_summary(
    spark: SparkSession, data_dir: str, case: Case = PAINT_SHOP
) -> DataFrame:
    """Return the count and minimum distance of nearby suppliers per town, route and code."""
    return suppliers.summarise_suppliers(mart_nearby_suppliers(spark, data_dir, case))


def mart_sector_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published employment statistics and active site counts per town and activity class."""
    return Registry.current(spark, data_dir).employment()


def scenario_sector_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's size and monthly wage per state."""
    registry = Registry.current(spark, data_dir)
    return employment.sector_size_by_state(
        registry.employment(), registry.directories.towns
    )


def sector_wages_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's size and monthly wage per town."""
    return employment.sector_size_by_town(mart_sector_employment(spark, data_dir))

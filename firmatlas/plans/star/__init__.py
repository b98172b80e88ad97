"""Star schema dimension, fact and bridge tables."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.jobs.series import store_summary
from firmatlas.operators import dimensions, facts, towns
from firmatlas.operators.frames import require_none
from firmatlas.registry import Registry
from firmatlas.sources.warehouse import Warehouse


def dim_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the town dimension with regions, latest population and GDP, census figures and metro region."""
    return Registry.current(spark, data_dir).directories.dim_town


def town_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each town's income, sector shares, urban tier, shopping hub and employment totals."""
    return Registry.current(spark, data_dir).directories.town_profile


def dim_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity dimension with its five hierarchy levels."""
    return Registry.current(spark, data_dir).directories.dim_activity


def dim_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the legal form, status reason, size and status dimensions."""
    registry = Registry.current(spark, data_dir)
    return dimensions.code_dimensions(
        registry.code_list("naturezas"), registry.code_list("motivos")
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous daily date dimension covering every date in the current month's facts."""
    registry = Registry.current(spark, data_dir)
    return dimensions.calendar_dimension(registry.sites, registry.as_of)


def enriched_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich current sites with company, regime, town and activity data. This is the base table for all marts."""
    return Registry.current(spark, data_dir).enriched().drop("form_capitals")


def fact_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with one row of keys, measures and flags per current site, including unmatched sites."""
    return Registry.current(spark, data_dir).fact()


def fact_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the additive summary for every month, validated against the dimensions, and return the stored table."""
    return store_summary(
        Warehouse.scratch(spark), Registry.every_month(spark, data_dir)
    )


def bridge_secondary_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct secondary activities of each current site."""
    registry = Registry.current(spark, data_dir)
    return facts.secondary_activity_bridge(
        registry.sites, registry.directories.activities
    )


def bridge_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjacent town pairs, validating that each pair appears in both directions."""
    neighbours_df = Registry.current(spark, data_dir).directories.neighbours
    require_none(
        towns.find_asymmetric_pairs(neighbours_df), "a border lacks its reverse"
    )
    return neighbours_df


def bridge_shopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each town's shopping destinations for clothing and for durable goods."""
    directories = Registry.current(spark, data_dir).directories
    return towns.rank_shopping_destinations(directories.trips, directories.towns)

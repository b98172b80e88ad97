"""Queries that build and audit the flat (denormalised) tables."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.jobs import flat_checks
from firmatlas.operators import exploration
from firmatlas.operators.flat import flat_sites
from firmatlas.registry import Registry


def flat_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current month's fully matched sites with readable labels and masked names."""
    return Registry.current(spark, data_dir).flat()


def flat_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the flat table to site count and mean age by location, activity, legal form, size and status."""
    return Registry.current(spark, data_dir).strata()


def flat_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site count, active site count and mean age for each flat table dimension separately."""
    return exploration.flat_breakdown(
        Registry.current(spark, data_dir).flat(), exploration.FLAT_DIMENSIONS
    )


def flat_parity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites that differ between the flat table and a version built directly from raw data, for all months."""
    registry = Registry.every_month(spark, data_dir)
    directories = registry.directories
    flat_table = flat_sites(
        registry.facts(form=True),
        directories.towns,
        directories.activities,
        also=["month"],
    )
    return flat_checks.find_flat_differences(registry, flat_table)


def check_flat_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current sites dropped from the flat table, with the reasons, and any names that were trimmed."""
    return flat_checks.find_flat_losses(Registry.current(spark, data_dir))

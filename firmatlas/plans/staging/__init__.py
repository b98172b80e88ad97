"""Staging queries that clean and cast the source tables."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.jobs.quality import audit_statistic_values
from firmatlas.operators.privacy import names_with_person_ids
from firmatlas.operators.staging import stage_company_names, stage_sites
from firmatlas.registry import Registry
from firmatlas.sources.schemas import COMPANIES, SITES
from firmatlas.sources.warehouse import Warehouse


def stage_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies deduplicated to the highest-ranked record per company and month."""
    return Registry.every_month(spark, data_dir).companies


def stage_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current month's sites with their full ID, excluding contact data."""
    return stage_sites(
        Registry.current(spark, data_dir).raw(SITES), with_address=True
    ).drop("secondary_text")


def stage_tax_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current month's tax regime flags and dates."""
    return Registry.current(spark, data_dir).regime.drop("month")


def stage_employment_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published employment per town, year and class. Unparseable values are nulled and stored for review."""
    directories = Registry.current(spark, data_dir).directories
    audit_statistic_values(Warehouse.scratch(spark), directories.tables["celulas"])
    return directories.employment_cells.drop("reports_units")


def mask_person_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current month's legal and trade names that contain a personal ID, with the ID masked."""
    registry = Registry.current(spark, data_dir)
    legal_names_df = stage_company_names(registry.raw(COMPANIES)).selectExpr(
        "'legal_name' AS source", "root", "name"
    )
    trade_names_df = registry.sites.selectExpr(
        "'trade_name' AS source", "root", "trade_name AS name"
    )
    return names_with_person_ids(legal_names_df.unionByName(trade_names_df))

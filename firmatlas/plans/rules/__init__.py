"""Business rule checks for the current month, grouped by topic, with case and violation counts per breakdown."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.jobs.rule_audit import audit_rules, evaluate_rules
from firmatlas.registry import Registry
from firmatlas.sources.storage import create_scratch_folder


def business_rules_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for all 30 rules, and return each rule's totals, violation rate and worst breakdown."""
    return audit_rules(
        Registry.current(spark, data_dir),
        str(create_scratch_folder(spark) / "business_rules.md"),
    )


def rules_activity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that activity codes are in the code list, and secondary codes are unique and differ from the primary."""
    return evaluate_rules(Registry.current(spark, data_dir), [1, 2, 3, 4])


def rules_micro_entrepreneur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that micro-entrepreneurs are micro-sized sole proprietors in the simplified regime with one open site."""
    return evaluate_rules(Registry.current(spark, data_dir), [5, 6, 7, 8, 29])


def rules_regime_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that tax regime dates are in chronological order and do not predate the regime or the company."""
    return evaluate_rules(Registry.current(spark, data_dir), [9, 25, 26, 28])


def rules_site_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each site's status, status reason and dates are consistent."""
    return evaluate_rules(Registry.current(spark, data_dir), [10, 11, 12, 15])


def rules_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for dates after the extract date, allowing a one-day tolerance and opt-ins effective next January."""
    return evaluate_rules(Registry.current(spark, data_dir), [13])


def rules_head_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each company has one head office, and no branch opens or stays open after that office closes."""
    return evaluate_rules(Registry.current(spark, data_dir), [14, 16, 27])


def rules_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that IDs are valid, sites reference a company and a listed town, and company data is consistent."""
    return evaluate_rules(Registry.current(spark, data_dir), [17, 18, 19, 20, 21])


def rules_table_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that sources and marts have one row per declared key."""
    return evaluate_rules(Registry.current(spark, data_dir), [22, 23, 24])


def rules_cross_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the registry has an active site wherever employment statistics report a sector in a town."""
    return evaluate_rules(Registry.current(spark, data_dir), [30])

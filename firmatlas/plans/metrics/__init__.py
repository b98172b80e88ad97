"""Standard dashboard metric queries and ad hoc metric slices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firmatlas.case import PAINT_SHOP, Case
from firmatlas.functions.expressions import columns, literal
from firmatlas.functions.labels import size_label
from firmatlas.metric_batches import evaluate_requests, read_requests
from firmatlas.metric_requests import request_metrics
from firmatlas.operators import metrics
from firmatlas.operators.facts import stock_rows
from firmatlas.operators.joins import lookup
from firmatlas.operators.lifecycle import cohort_members, pooled_survival
from firmatlas.operators.metrics import Slice
from firmatlas.operators.scenarios import is_competitor
from firmatlas.registry import Registry

STATE_OVERVIEW_METRICS = (
    "actives",
    "active_share",
    "mean_age",
    "openings",
    "closures",
    "net",
    "rate_3y",
    "units",
    "staff",
)


def metric_any_slice(
    spark: SparkSession,
    data_dir: str,
    metric_names: Sequence[str] = STATE_OVERVIEW_METRICS,
    by: Sequence[str] = ("state",),
    grain: str | None = "year",
    where: str = "true",
) -> DataFrame:
    """Compute the given metrics grouped by any of their dimensions. Defaults to a yearly overview per state."""
    return request_metrics(
        Registry.current(spark, data_dir), metric_names, Slice(by, grain, where)
    )


def metric_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all valid analyst requests, returning one row per request, period, group and metric."""
    registry = Registry.current(spark, data_dir)
    return evaluate_requests(registry, read_requests(registry.tables["consultas"]))


def metric_yearly_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly stock metrics per state and section, reading only the latest month of each year."""
    full_registry = Registry.every_month(spark, data_dir)
    last_month_by_year = {month[:4]: month for month in full_registry.months}
    registry = Registry(full_registry.tables, list(last_month_by_year.values()))
    metric_names = (
        "sites",
        "actives",
        "mei_actives",
        "head_offices",
        "capital",
        "age_sum",
    )
    stock_df = stock_rows(registry.facts(company=True, regime=True))
    return metrics.stock_metrics(
        stock_df, metric_names, Slice(["state", "section", "month"], "month")
    ).selectExpr(
        "year(period) AS year",
        "state",
        "section",
        "month AS stock_month",
        *metric_names,
    )


def metric_filtered_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sites by size for each state and status filter, in its last non-empty month and in the latest month."""
    registry = Registry.every_month(spark, data_dir)
    stock_df = stock_rows(registry.facts(company=True))
    return metrics.stock_per_filter(
        stock_df, ["state", "status_key"], ["size_key"], registry.month
    )


def metric_state_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly stock, active share, mean age, capital and micro-entrepreneur share per state."""
    stock_df = stock_rows(
        Registry.every_month(spark, data_dir).facts(company=True, regime=True)
    )
    metric_names = (
        "sites",
        "actives",
        "capital",
        "active_share",
        "mean_age",
        "mean_capital",
        "mei_share",
    )
    return metrics.stock_metrics(
        stock_df, metric_names, Slice(["month", "state"], "month")
    ).drop("period")


def metric_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in active sites per state and section."""
    return metrics.monthly_changes(
        stock_rows(Registry.every_month(spark, data_dir).keyed_sites),
        ["state", "section"],
    )


def metric_national_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national active site count per month and its month-over-month change."""
    return metrics.monthly_changes(
        stock_rows(Registry.every_month(spark, data_dir).sites), by=[]
    )


def metric_sector_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published unit and staff counts with active registry sites, per region and urban tier."""
    metric_names = list(metrics.EMPLOYMENT_METRICS)
    return request_metrics(
        Registry.current(spark, data_dir), metric_names, Slice(["region", "tier"])
    )


def metric_section_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly openings, closures and deregistrations per activity section."""
    sites_df = Registry.current(spark, data_dir).keyed_sites
    metric_names = list(metrics.EVENT_METRICS)
    events_df = metrics.event_metrics(
        sites_df, metric_names, Slice(["section"], "year")
    )
    return events_df.selectExpr("year(period) AS year", "section", *metric_names)


def metric_cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national survival rates per start year and company size."""
    members_df = cohort_members(Registry.current(spark, data_dir).facts(company=True))
    return pooled_survival(
        members_df.withColumns(columns(size_label=size_label("size_key"))),
        ["cohort", "size_label"],
    )


def metric_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active sites by state and section, per 10,000 residents and 1,000 households in the state."""
    registry = Registry.every_month(spark, data_dir)
    towns_df = registry.directories.populated_towns
    return metrics.actives_per_capita(
        stock_rows(registry.keyed_sites), towns_df, "state", ["section"]
    )


def metric_case_series(
    spark: SparkSession, data_dir: str, case: Case = PAINT_SHOP
) -> DataFrame:
    """Compute monthly competitor stock by town and size in the case's state, with town hub, tier and income."""
    case_filter = f"{is_competitor(case)} AND state = {literal(case.state)}"
    registry = Registry.every_month(spark, data_dir).where(case_filter)
    directories = registry.directories
    stock_df = stock_rows(registry.facts(company=True)).withColumns(
        columns(size_label=size_label("size_key"))
    )
    group_cols = ("month", "town_key", "size_label")
    metric_names = ("sites", "actives", "mean_age")
    series_df = metrics.stock_metrics(
        stock_df, metric_names, Slice(group_cols, "month")
    )
    for lookup_df in (directories.hubs, directories.towns, directories.incomes):
        series_df = lookup(series_df, lookup_df, "town_key")
    return series_df.select(
        *group_cols, *metric_names, "hub_key", "hub_share", "tier", "mean_income"
    )

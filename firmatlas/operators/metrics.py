"""Named metrics that are defined once and can be computed for any slice.

There are four metric families (stock, event, survival and employment), each aggregating one row type.
Ratios are always computed from sums, and stocks are semi-additive: they are never summed across months.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from firmatlas.functions.arithmetic import ratio
from firmatlas.functions.dates import first_day
from firmatlas.functions.expressions import columns, literal, named
from firmatlas.operators.facts import stock_sums
from firmatlas.operators.frames import explode_rows_expr
from firmatlas.operators.joins import lookup
from firmatlas.operators.lifecycle import site_events, survival_sums

GRAINS = ("day", "week", "month", "quarter", "year")

_CURRENT_SUMS = stock_sums("NOT is_previous")
_MEI_ACTIVES = stock_sums("in_mei AND NOT is_previous")["actives"]
_PREVIOUS_ACTIVES = stock_sums("is_previous")["actives"]
_CHANGE = f"({_CURRENT_SUMS['actives']} - {_PREVIOUS_ACTIVES})"

MONTH_OVER_MONTH_METRICS = {
    "previous_actives": _PREVIOUS_ACTIVES,
    "change": _CHANGE,
    "change_rate": ratio(_CHANGE, _PREVIOUS_ACTIVES),
}
STOCK_METRICS = {
    **_CURRENT_SUMS,
    "mei_actives": _MEI_ACTIVES,
    "active_share": ratio(_CURRENT_SUMS["actives"], _CURRENT_SUMS["sites"]),
    "mean_age": ratio(_CURRENT_SUMS["age_sum"], _CURRENT_SUMS["actives"]),
    "mean_capital": ratio(_CURRENT_SUMS["capital"], _CURRENT_SUMS["head_offices"]),
    "mei_share": ratio(_MEI_ACTIVES, _CURRENT_SUMS["actives"]),
    **MONTH_OVER_MONTH_METRICS,
}
EVENT_METRICS = {
    "openings": "nullif(count_if(is_opening), 0)",
    "closures": "nullif(count_if(NOT is_opening), 0)",
    "deregistrations": "nullif(count_if(is_deregistration), 0)",
    "net": "count_if(is_opening) - count_if(NOT is_opening)",
}
SURVIVAL_METRICS = survival_sums()
EMPLOYMENT_METRICS = {
    "units": "sum(units)",
    "staff": "sum(staff)",
    "registry_actives": "sum(actives)",
}


@dataclass(frozen=True)
class Slice:
    """The group-by columns, time grain and filter of a metric query.

    The filter may also reference ``metric_time``, the date each row is attributed to. If a grain is
    set, the result has a ``period`` column holding the first day of each period. ``apart`` must be
    a subset of ``by``; each combination of its values is treated as an independent slice.
    """

    by: Sequence[str] = ()
    grain: str | None = None
    where: str | Column = "true"
    apart: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.grain not in (None, *GRAINS):
            raise ValueError(
                f"the grain is one of {', '.join(GRAINS)}, not {self.grain!r}"
            )

    @property
    def period(self) -> list[Column]:
        if self.grain is None:
            return []
        return named(
            period=(
                "metric_time"
                if self.grain == "day"
                else f"trunc(metric_time, '{self.grain}')"
            )
        )

    def require_grain_from(self, finest_grain: str) -> None:
        if self.grain is not None and GRAINS.index(self.grain) < GRAINS.index(
            finest_grain
        ):
            raise ValueError(
                f"these metrics are known per {finest_grain}, not per {self.grain}"
            )


def stock_metrics(stock: DataFrame, metrics: Sequence[str], cut: Slice) -> DataFrame:
    """Compute stock metrics and their ratios from summary rows or stock rows.

    A period longer than a month reports its latest month with rows matching the filter; all groups
    in a slice share that month. For month-over-month metrics, each row is also copied into the next
    calendar month as "previous" before filtering, so a time filter does not drop the comparison month.
    The input is scanned once: every month is aggregated, then the latest is selected.
    """
    cut.require_grain_from("month")
    row_specs = [{"metric_time": first_day("month"), "is_previous": "false"}]
    if MONTH_OVER_MONTH_METRICS.keys().isdisjoint(metrics):
        rows = stock.withColumns(columns(**row_specs[0]))
    else:
        row_specs.append(
            {
                "metric_time": f"add_months({first_day('month')}, 1)",
                "is_previous": "true",
            }
        )
        rows = stock.selectExpr("*", explode_rows_expr(row_specs))
    definitions = {**STOCK_METRICS, "present": "bool_or(NOT is_previous)"}
    monthly_slice = replace(cut, by=[*cut.by, "metric_time"])
    monthly_metrics = _aggregate(
        rows, definitions, [*metrics, "present"], monthly_slice
    ).where("present")
    if cut.grain != "month":
        partition_cols = ", ".join([*(["period"] if cut.grain else []), *cut.apart])
        recency_rank = f"rank() OVER ({partition_cols and f'PARTITION BY {partition_cols}'} ORDER BY metric_time DESC)"
        monthly_metrics = monthly_metrics.selectExpr(
            "*", f"{recency_rank} AS recency"
        ).where("recency = 1")
    return monthly_metrics.drop("present", "metric_time", "recency")


def event_metrics(sites: DataFrame, metrics: Sequence[str], cut: Slice) -> DataFrame:
    """Count openings and closures by event date from one monthly snapshot. Counts with no events are null, not 0."""
    events = site_events(sites).withColumnRenamed("event_date", "metric_time")
    return _aggregate(events, EVENT_METRICS, metrics, cut)


def survival_metrics(
    members: DataFrame, metrics: Sequence[str], cut: Slice
) -> DataFrame:
    """Compute survival metrics by start year from cohort members or survival mart rows."""
    cut.require_grain_from("year")
    rows = members.withColumns(columns(metric_time="make_date(cohort, 1, 1)"))
    return _aggregate(rows, SURVIVAL_METRICS, metrics, cut)


def employment_metrics(
    employment: DataFrame, metrics: Sequence[str], cut: Slice
) -> DataFrame:
    """Sum published units, staff and active registry sites from the employment mart. Requires a ``month`` column."""
    cut.require_grain_from("month")
    rows = employment.withColumns(columns(metric_time=first_day("month")))
    return _aggregate(rows, EMPLOYMENT_METRICS, metrics, cut)


def monthly_changes(stock: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the change in active sites since the previous calendar month and the previous available month."""
    window = (
        f"OVER (PARTITION BY {', '.join(by)} ORDER BY month)"
        if by
        else "OVER (ORDER BY month)"
    )
    is_consecutive = (
        f"add_months(lag({first_day('month')}) {window}, 1) = {first_day('month')}"
    )
    return (
        stock.groupBy("month", *by)
        .agg(*named(actives="sum(actives)"))
        .selectExpr(
            "*", f"lag(actives) {window} AS available", f"{is_consecutive} AS follows"
        )
        .withColumns(columns(previous_actives="CASE WHEN follows THEN available END"))
        .withColumns(
            columns(
                change="actives - previous_actives",
                change_rate=ratio("actives - previous_actives", "previous_actives"),
                change_since_available="actives - available",
            )
        )
        .drop("available", "follows")
    )


def stock_per_filter(
    stock: DataFrame, filter_cols: Sequence[str], by: Sequence[str], current_month: str
) -> DataFrame:
    """Compute both definitions of "latest stock", treating each combination of ``filter_cols`` as its own filter.

    ``stock_sites`` comes from the latest month with rows matching the filter. ``current_sites`` comes
    from the registry's latest month, so it is 0 if the filter matches no rows in that month.
    """
    partition_cols = ", ".join([*filter_cols, *by])
    return (
        stock.groupBy(*filter_cols, *by, "month")
        .agg(*named(sites="sum(sites)"))
        .withColumns(
            columns(
                stock_month=f"max(month) OVER (PARTITION BY {', '.join(filter_cols)})",
                stock_sites="sites",
                current_sites=f"sum(if(month = {literal(current_month)}, sites, 0)) OVER (PARTITION BY {partition_cols})",
            )
        )
        .where("month = stock_month")
        .drop("month", "sites")
    )


def actives_per_capita(
    stock: DataFrame, towns: DataFrame, geo_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute monthly active sites per 10,000 people and 1,000 households by ``geo_col``, a column in both inputs.

    Each side is aggregated before the join, so a town's population is counted once regardless of its sites.
    """
    denominators = towns.groupBy(geo_col).agg(
        *named(population="sum(population)", households="sum(households)")
    )
    active_counts = stock.groupBy("month", geo_col, *by).agg(
        *named(actives="sum(actives)")
    )
    return lookup(active_counts, denominators, geo_col).selectExpr(
        *active_counts.columns,
        "population",
        "households",
        f"{ratio('actives * 10000', 'population')} AS per_10k_people",
        f"{ratio('actives * 1000', 'households')} AS per_1000_households",
    )


def _aggregate(
    rows: DataFrame, definitions: dict[str, str], metrics: Sequence[str], cut: Slice
) -> DataFrame:
    aggregates = named(**{name: definitions[name] for name in metrics})
    return rows.where(cut.where).groupBy(*cut.period, *cut.by).agg(*aggregates)

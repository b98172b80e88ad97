"""Evaluate a request for named metrics by dimensions, time grain and filter."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmatlas.codes import UNKNOWN_LABEL
from firmatlas.functions.expressions import aliased, columns, literal, named
from firmatlas.functions.labels import size_label, status_label
from firmatlas.operators import metrics
from firmatlas.operators.dimensions import TOWN_REGIONS
from firmatlas.operators.facts import stock_rows, stock_sums
from firmatlas.operators.frames import union_by_name
from firmatlas.operators.joins import lookup
from firmatlas.operators.lifecycle import cohort_members
from firmatlas.registry import Registry

TOWN_GEO_DIMENSIONS = ("town_key", "town_name", "state", *TOWN_REGIONS, "metro_region")
TOWN_ECONOMY_DIMENSIONS = (
    "mean_income",
    "median_income",
    "tier",
    "tier_name",
    "in_cluster",
    "hub_key",
    "hub_name",
    "hub_share",
)
TOWN_SURVEY_DIMENSIONS = ("cluster_name", "influence_region")
TOWN_DIMENSIONS = (
    *TOWN_GEO_DIMENSIONS,
    *TOWN_ECONOMY_DIMENSIONS,
    *TOWN_SURVEY_DIMENSIONS,
)
ACTIVITY_DIMENSIONS = (
    "activity_key",
    *(
        f"{level}_{part}"
        for level in ("subclass", "class", "group", "division", "section")
        for part in ("code", "name")
    ),
)
SIZE_DIMENSIONS = ("size_key", "size_label")
STATUS_DIMENSIONS = ("status_key", "status_label")

LABELS = {
    "size_label": size_label("size_key"),
    "status_label": status_label("status_key"),
    "form_name": f"if(has_form, form_name, {literal(UNKNOWN_LABEL)})",
}


@dataclass(frozen=True)
class MetricFamily:
    """Metrics computed from the same source rows, and the dimensions they can be grouped by."""

    definitions: Mapping[str, str]
    dimensions: tuple[str, ...]
    measures: tuple[str, ...]
    rows: Callable[[Registry], DataFrame]
    compute: Callable[[DataFrame, Sequence[str], metrics.Slice], DataFrame]
    finest_grain: str


STOCK = MetricFamily(
    metrics.STOCK_METRICS,
    (
        *TOWN_DIMENSIONS,
        *ACTIVITY_DIMENSIONS,
        *SIZE_DIMENSIONS,
        *STATUS_DIMENSIONS,
        "in_mei",
    ),
    ("month", *stock_sums()),
    lambda registry: stock_rows(
        registry.with_every_month().facts(company=True, regime=True)
    ),
    metrics.stock_metrics,
    "month",
)
EVENTS = MetricFamily(
    metrics.EVENT_METRICS,
    (
        *STOCK.dimensions,
        "form_key",
        "form_name",
        "in_simples",
        "is_head_office",
        "is_active",
    ),
    ("start_date", "status_date"),
    lambda registry: registry.facts(regime=True, form=True),
    metrics.event_metrics,
    "day",
)
SURVIVAL = MetricFamily(
    metrics.SURVIVAL_METRICS,
    ("cohort", "state", *ACTIVITY_DIMENSIONS, *SIZE_DIMENSIONS),
    tuple(name for name in metrics.SURVIVAL_METRICS if not name.startswith("rate")),
    lambda registry: cohort_members(registry.facts(company=True)),
    metrics.survival_metrics,
    "year",
)
EMPLOYMENT = MetricFamily(
    metrics.EMPLOYMENT_METRICS,
    (*TOWN_DIMENSIONS, "class_code", "class_name", "suppressed"),
    ("month", "units", "staff", "actives"),
    lambda registry: registry.employment().withColumns(
        columns(month=literal(registry.month))
    ),
    metrics.employment_metrics,
    "month",
)
FAMILIES = (STOCK, EVENTS, SURVIVAL, EMPLOYMENT)
METRIC_NAMES = tuple(name for family in FAMILIES for name in family.definitions)


def request_metrics(
    registry: Registry,
    names: Sequence[str],
    metric_slice: metrics.Slice = metrics.Slice(),
    summary: DataFrame | None = None,
) -> DataFrame:
    """Compute the named metrics, with one column per metric and one row per period and group.

    Stock metrics span every month and read the materialized ``summary`` if one is given; the others
    cover the registry's month. Metrics from different families can only be grouped by shared dimensions.
    """
    if summary is not None and registry.is_filtered:
        raise ValueError(
            "a stored summary cannot follow the registry's filter on sites; give it as the slice's filter"
        )
    if not names or not set(names).issubset(METRIC_NAMES):
        raise ValueError(
            f"cannot compute {list(names)}; the metrics are {', '.join(METRIC_NAMES)}"
        )
    by_family = [
        (family, [name for name in family.definitions if name in names])
        for family in FAMILIES
    ]
    by_family = [
        (family, family_metrics)
        for family, family_metrics in by_family
        if family_metrics
    ]
    for family, family_metrics in by_family:
        if unsupported_dims := sorted(
            set(metric_slice.by).difference(family.dimensions)
        ):
            raise ValueError(
                f"{', '.join(family_metrics)} cannot be cut by {', '.join(unsupported_dims)}"
            )

    results = []
    for family, family_metrics in by_family:
        source_df = (
            summary
            if family is STOCK and summary is not None
            else family.rows(registry)
        )
        results.append(
            family.compute(
                with_dimensions(source_df, family, registry),
                family_metrics,
                metric_slice,
            )
        )
    group_keys = [*(["period"] if metric_slice.grain else []), *metric_slice.by]
    if len(results) == 1:
        return results[0].select(*group_keys, *names)
    return (
        union_by_name(results)
        .groupBy(*group_keys)
        .agg(*named(**{name: f"max({name})" for name in names}))
    )


def with_dimensions(
    df: DataFrame, family: MetricFamily, registry: Registry
) -> DataFrame:
    """Join any missing dimension attributes and select only the family's dimensions and measures.

    Every dimension table is joined on a key that Catalyst can prove unique, so it eliminates
    joins whose columns the request neither groups nor filters by.
    """
    directories = registry.directories
    for join_key, attributes, load_table in (
        ("town_key", TOWN_GEO_DIMENSIONS, lambda: directories.dim_town),
        ("town_key", TOWN_ECONOMY_DIMENSIONS, lambda: directories.town_profile),
        ("town_key", TOWN_SURVEY_DIMENSIONS, lambda: directories.survey),
        ("activity_key", ACTIVITY_DIMENSIONS, lambda: directories.dim_activity),
    ):
        missing_columns = [
            name
            for name in attributes
            if name in family.dimensions and name not in df.columns
        ]
        if missing_columns:
            df = lookup(
                df,
                load_table()
                .select(join_key, *missing_columns)
                .dropDuplicates([join_key]),
                join_key,
            )
    return df.selectExpr(
        *aliased(
            **{
                name: LABELS.get(name, name)
                for name in (*family.dimensions, *family.measures)
            }
        )
    )

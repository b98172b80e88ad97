"""Batch evaluation of a table of analysts' metric requests, joining the registry only once.

Requests for the same metric family and grain also share one scan and one shuffle: each row is replicated for
every request whose filters it matches, then grouped by request.
"""

import datetime as dt
import logging
from collections.abc import Sequence
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from firmatlas.functions.cleaning import clean
from firmatlas.functions.expressions import aliased, literal, is_in
from firmatlas.metric_requests import (
    FAMILIES,
    METRIC_NAMES,
    STOCK,
    MetricFamily,
    with_dimensions,
)
from firmatlas.operators.frames import explode_rows_expr, union_by_name, unpivot_expr
from firmatlas.operators.joins import coalesce_if_small
from firmatlas.operators.metrics import GRAINS, MONTH_OVER_MONTH_METRICS, Slice
from firmatlas.registry import TEXT_COLUMNS, Registry
from firmatlas.session import run_concurrently
from firmatlas.sources.storage import Scratch, materialize
from firmatlas.sources.tables import create_empty_df

log = logging.getLogger(__name__)

REQUESTS_PER_PASS = 16
RESULT_SCHEMA = (
    "request_id bigint, period date, labels array<string>, metric string, value double"
)


class Request(NamedTuple):
    """A metric request. A fact matches if its string value for each dimension in ``filters`` is among those listed."""

    request_id: int
    metrics: Sequence[str | None]
    by: Sequence[str | None] = ()
    grain: str | None = None
    filters: Sequence[tuple[str | None, str | None]] = ()
    first_day: dt.date | None = None
    last_day: dt.date | None = None

    @property
    def families(self) -> list[MetricFamily]:
        return [
            family
            for family in FAMILIES
            if not family.definitions.keys().isdisjoint(self.metrics)
        ]

    @property
    def fault(self) -> str | None:
        """The validation error code, or ``None`` if the request is valid."""
        if not self.metrics:
            return "no_metric"
        if not set(self.metrics).issubset(METRIC_NAMES):
            return "unknown_metric"
        if len(set(self.by)) < len(self.by):
            return "repeated_dimension"
        if not all(
            {*self.by, *dict(self.filters)}.issubset(family.dimensions)
            for family in self.families
        ):
            return "foreign_dimension"
        finest_idx = max(GRAINS.index(family.finest_grain) for family in self.families)
        valid_grains = (
            (None, *GRAINS[finest_idx:])
            if MONTH_OVER_MONTH_METRICS.keys().isdisjoint(self.metrics)
            else ("month",)
        )
        return None if self.grain in valid_grains else "wrong_grain"


def read_requests(raw_df: DataFrame) -> list[Request]:
    """Clean the request table's strings and collect its rows, which parameterize the job's query plans."""

    def clean_array(column: str, element_expr: str = clean("entry")) -> str:
        return f"transform(coalesce({column}, array()), entry -> {element_expr})"

    filters = clean_array(
        "filtros", f"struct({clean('entry.dimensao')}, {clean('entry.valor')})"
    )
    fields = (
        "id_consulta",
        clean_array("metricas"),
        clean_array("dimensoes"),
        clean("grao"),
        filters,
        "desde",
        "ate",
    )
    return [Request(*row) for row in raw_df.selectExpr(*fields).collect()]


def evaluate_requests(
    registry: Registry, requests: Sequence[Request], summary: DataFrame | None = None
) -> DataFrame:
    """Return one row per valid request, period, group and metric, with the same ``value`` as ``request_metrics``.

    ``labels`` holds the group's dimension values as strings, in the requested order. Stock metrics read the
    materialized ``summary`` if one is given.
    """
    for request in requests:
        if request.fault:
            log.warning(
                "request %s is not answered: %s", request.request_id, request.fault
            )
    valid = sorted(
        (req for req in requests if req.fault is None), key=lambda req: req.grain or ""
    )
    by_family = [
        (family, family_requests)
        for family in FAMILIES
        if (family_requests := [req for req in valid if family in req.families])
    ]
    with Scratch(registry.spark) as scratch:

        def prepare_summary() -> DataFrame | None:
            if summary is None and any(family is STOCK for family, _ in by_family):
                return coalesce_if_small(
                    scratch.store(registry.with_every_month().summary())
                )
            return summary

        def prejoin_registry() -> Registry:
            needs_join = any(family is not STOCK for family, _ in by_family)
            return (
                registry.joined_once(scratch, TEXT_COLUMNS) if needs_join else registry
            )

        store_tasks = (
            partial(registry.directories.store, name)
            for name in ("dim_town", "town_profile", "survey")
        )
        stock_df, joined_registry, *_ = run_concurrently(
            registry.spark, [prepare_summary, prejoin_registry, *store_tasks]
        )
        batch_tasks = []
        for family, family_requests in by_family:
            rows = with_dimensions(
                stock_df if family is STOCK else family.rows(joined_registry),
                family,
                joined_registry,
            )
            for _, grain_requests in groupby(family_requests, lambda req: req.grain):
                batch_tasks += [
                    partial(_evaluate_family, family, rows, batch)
                    for batch in batched(grain_requests, REQUESTS_PER_PASS)
                ]
        return union_by_name(
            [
                create_empty_df(registry.spark, RESULT_SCHEMA),
                *run_concurrently(registry.spark, batch_tasks),
            ]
        )


def _evaluate_family(
    family: MetricFamily, rows: DataFrame, requests: Sequence[Request]
) -> DataFrame:
    """Compute and materialize one family's metrics for requests that share a grain."""
    grain = requests[0].grain
    ids_by_metric = {
        name: [req.request_id for req in requests if name in req.metrics]
        for name in family.definitions
    }
    metric_names = [name for name, ids in ids_by_metric.items() if ids]
    exploded_df = rows.selectExpr(
        "*", explode_rows_expr(map(_request_exprs, requests))
    ).where("passes")
    metric_slice = Slice(
        ["request_id", "labels"],
        grain,
        "metric_time BETWEEN first_day AND last_day",
        apart=["request_id"],
    )
    value_exprs = {
        name: {
            "value": f"double({name})",
            "wanted": is_in("request_id", ids_by_metric[name]),
        }
        for name in metric_names
    }
    key_exprs = aliased(
        request_id="request_id",
        period="period" if grain else "date(NULL)",
        labels="labels",
    )
    result_df = family.compute(exploded_df, metric_names, metric_slice).selectExpr(
        *key_exprs, unpivot_expr("metric", value_exprs)
    )
    return materialize(result_df.where("wanted").drop("wanted"))


def _request_exprs(request: Request) -> dict[str, str]:
    conditions = (
        is_in(
            _as_text(name),
            [
                value
                for dimension, value in request.filters
                if dimension == name and value is not None
            ],
        )
        for name in dict(request.filters)
    )
    return {
        "request_id": f"bigint({request.request_id})",
        "labels": f"cast(array({', '.join(map(_as_text, request.by))}) AS array<string>)",
        "passes": " AND ".join(["true", *conditions]),
        "first_day": literal(request.first_day or dt.date.min),
        "last_day": literal(request.last_day or dt.date.max),
    }


def _as_text(dimension: str) -> str:
    """Cast a dimension to string. ``hub_share`` gets two decimal places to match the scale of the income columns."""
    return (
        f"string(try_cast({dimension} AS decimal(38,2)))"
        if dimension == "hub_share"
        else f"string({dimension})"
    )

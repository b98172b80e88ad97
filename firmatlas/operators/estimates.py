"""Approximate distinct counts and quantiles using mergeable sketches, whose size does not grow with the registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firmatlas.functions.expressions import array_of, named
from firmatlas.operators.joins import lookup
from firmatlas.sources.storage import materialize

# 2^14 registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
ALL = "ALL"

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Below this, an amount with cents has at most 15 digits and round-trips through the sketch's doubles exactly.
MAX_EXACT_DOUBLE = "1E13"


def company_counts(sites: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return exact row counts and approximate distinct root counts per group, with subtotals labelled 'ALL'.

    Each row is added to one HyperLogLog sketch; subtotals merge the sketches instead of rescanning the rows.
    """
    return (
        sites.where("root IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            *named(
                row_count="count(*)",
                sketch=f"hll_sketch_agg(root, {HLL_REGISTER_BITS})",
            )
        )
        .cube(*group_cols)
        .agg(
            *named(
                **{f"all_{name}": f"grouping({name}) = 1" for name in group_cols},
                site_months="sum(row_count)",
                companies="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .selectExpr(
            *(f"if(all_{name}, '{ALL}', {name}) AS {name}" for name in group_cols),
            "site_months",
            "companies",
        )
    )


def capital_quantiles(sites: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of head office capital. Each is a value from the input."""
    # Pack the grouping columns into a struct so that the join below is null-safe.
    amounts = sites.where("is_head_office AND capital IS NOT NULL").selectExpr(
        f"struct({', '.join(group_cols)}) AS stratum",
        "capital",
        "cast(capital AS double) AS estimate",
    )
    percentiles_expr = f"percentile_approx(estimate, {array_of(QUANTILES.values())}, {QUANTILE_ACCURACY})"
    estimates = materialize(
        amounts.groupBy("stratum")
        .agg(*named(head_offices="count(*)", estimates=percentiles_expr))
        .selectExpr(
            "stratum", "head_offices", "posexplode(estimates) AS (position, estimate)"
        )
    )
    join_keys = ["stratum", "estimate"]
    lossy_estimates = estimates.where(f"abs(estimate) >= {MAX_EXACT_DOUBLE}").select(
        *join_keys
    )
    if lossy_estimates.isEmpty():
        resolved = estimates.selectExpr(
            "*", "cast(estimate AS decimal(18,2)) AS amount"
        )
    else:
        exact_amounts = (
            lookup(amounts, lossy_estimates, join_keys, "left_semi")
            .groupBy(*join_keys)
            .agg(*named(original="max(capital)"))
        )
        resolved = estimates.join(exact_amounts, join_keys, "left").selectExpr(
            "*", "coalesce(original, try_cast(estimate AS decimal(18,2))) AS amount"
        )
    quantiles = {
        name: f"max(if(position = {index}, amount, NULL))"
        for index, name in enumerate(QUANTILES)
    }
    return (
        resolved.groupBy("stratum", "head_offices")
        .agg(*named(**quantiles))
        .select("stratum.*", "head_offices", *quantiles)
    )

"""Town graph traversals of unbounded depth: nearest providers via borders, and final centres via hub links."""

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from firmatlas.codes import UNKNOWN_KEY
from firmatlas.functions.expressions import aliased, named
from firmatlas.operators import border_search
from firmatlas.operators.frames import union_by_name
from firmatlas.sources.storage import materialize

cloudpickle.register_pickle_by_value(border_search)

ACTIVITY_BLOCKS = 32


def hops_to_nearest_provider(
    sites: DataFrame,
    towns: DataFrame,
    neighbours: DataFrame,
    num_blocks: int = ACTIVITY_BLOCKS,
) -> DataFrame:
    """For each served activity and town, find the nearest town with an active site and its distance in border hops.

    The registry is first reduced to distinct (activity, town) pairs. Activities are hash-partitioned into
    ``num_blocks`` blocks; each is cogrouped with a copy of the border graph and searched in one task, to any depth.
    Task memory is therefore bounded by the two directories, however many sites a town or an activity has.
    """
    providers = sites.where(
        f"is_active AND town_key <> {UNKNOWN_KEY} AND activity_key <> {UNKNOWN_KEY}"
    )
    provider_blocks = providers.selectExpr(
        "activity_key", "town_key", f"pmod(hash(activity_key), {num_blocks}) AS block"
    ).distinct()
    graph = union_by_name([neighbours, towns.select("town_key")])
    replicated_graph = graph.selectExpr(
        "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
    )
    schema = "activity_key int, town_key int, hops int, nearest_town_key int"
    return (
        provider_blocks.groupBy("block")
        .cogroup(replicated_graph.groupBy("block"))
        .applyInArrow(border_search.nearest_providers, schema)
    )


def hub_centres(towns: DataFrame, hubs: DataFrame) -> DataFrame:
    """Resolve each town's chain of hubs to its ``centre_key`` and the number of ``links`` to reach it.

    Every chain ends in a cycle, possibly a self-loop. Its centre is the town with the smallest key in
    that cycle: the only town whose key equals the minimum reachable from it. Both traversals use
    pointer jumping, so a chain of length n takes about log2(n) joins.
    """
    valid_hubs = hubs.join(
        towns.selectExpr("town_key AS hub_key"), "hub_key", "left_semi"
    )
    edges = materialize(
        towns.join(valid_hubs, "town_key", "left").selectExpr(
            "town_key", "coalesce(hub_key, town_key) AS hub_key"
        )
    )
    min_reachable = _pointer_jump_until_converged(
        edges.selectExpr("*", "hub_key AS ahead", "hub_key AS value"),
        lambda left, right: f"least({left}, {right})",
    )
    is_centre = "value = town_key"
    distances = _pointer_jump_until_converged(
        min_reachable.selectExpr(
            "town_key",
            f"if({is_centre}, town_key, hub_key) AS ahead",
            f"if({is_centre}, 0, 1) AS value",
        ),
        lambda left, right: f"{left} + {right}",
    )
    return distances.selectExpr("town_key", "ahead AS centre_key", "value AS links")


def _pointer_jump_until_converged(
    paths: DataFrame, combine: Callable[[str, str], str]
) -> DataFrame:
    """Extend each town's path with that of its successor (``ahead``) until no combined ``value`` changes."""
    passthrough_cols = [
        name for name in paths.columns if name not in ("ahead", "value")
    ]
    combined = combine("value", "further_value")
    while True:
        successors = paths.selectExpr(
            "town_key AS ahead", "ahead AS further", "value AS further_value"
        )
        jump_exprs = aliased(
            ahead="further", value=combined, changed=f"{combined} <> value"
        )
        paths = materialize(
            paths.join(successors, "ahead").selectExpr(*passthrough_cols, *jump_exprs)
        )
        if paths.where("changed").isEmpty():
            return paths


def catchments(
    centres: DataFrame, towns: DataFrame, active_counts: DataFrame
) -> DataFrame:
    """Add catchment totals to each town: the towns, population and active sites that share its centre."""
    totals = (
        centres.join(towns.select("town_key", "population"), "town_key")
        .join(active_counts, "town_key", "left")
        .groupBy("centre_key")
        .agg(
            *named(
                catchment_towns="count(*)",
                catchment_population="sum(population)",
                catchment_actives="coalesce(sum(actives), 0)",
            )
        )
    )
    return centres.join(totals, "centre_key").select(
        *centres.columns, *totals.columns[1:]
    )

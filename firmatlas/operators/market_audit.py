"""Completeness check for the market-area mart, using independently derived (activity, town) pairs."""

from pyspark.sql import DataFrame

from firmatlas.codes import UNKNOWN_KEY, UNKNOWN_STATE
from firmatlas.functions.expressions import columns, named
from firmatlas.operators.frames import union_by_name
from firmatlas.operators.joins import lookup

PAIR_KEYS = ["activity_key", "town_key"]


def expected_market_pairs(
    sites: DataFrame, towns: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return each expected (activity, town) pair with its ``state`` and the ``reasons`` it is expected.

    A pair is expected if it has a site ('local'), or if the activity is known and active in a bordering town
    ('neighbour') or in the town's metro region ('metro').
    """
    local_pairs = sites.groupBy(PAIR_KEYS).agg(*named(is_served="bool_or(is_active)"))
    active_pairs = local_pairs.where(f"is_served AND activity_key <> {UNKNOWN_KEY}")
    neighbour_pairs = active_pairs.withColumnRenamed("town_key", "neighbour_key")
    town_metros = towns.select("town_key", "metro_region")
    metro_pairs = (
        lookup(active_pairs, town_metros, "town_key", "inner")
        .select("activity_key", "metro_region")
        .distinct()
    )
    by_reason = {
        "local": local_pairs,
        "neighbour": lookup(neighbour_pairs, neighbours, "neighbour_key", "inner"),
        "metro": lookup(metro_pairs, town_metros, "metro_region", "inner"),
    }
    reasons = union_by_name(
        pairs.selectExpr(*PAIR_KEYS, f"'{reason}' AS reason")
        for reason, pairs in by_reason.items()
    )
    pairs = reasons.groupBy(PAIR_KEYS).agg(
        *named(reasons="sort_array(collect_set(reason))")
    )
    return lookup(pairs, towns.select("town_key", "state"), "town_key").withColumns(
        columns(state=f"if(town_key = {UNKNOWN_KEY}, '{UNKNOWN_STATE}', state)")
    )


def with_missing_flag(expected_pairs: DataFrame, mart: DataFrame) -> DataFrame:
    actual_pairs = (
        mart.select(PAIR_KEYS).distinct().selectExpr("*", "false AS is_missing")
    )
    return expected_pairs.join(actual_pairs, PAIR_KEYS, "left").fillna(
        True, ["is_missing"]
    )

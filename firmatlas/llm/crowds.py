"""Split skewed candidate groups in the Jaccard join, such as pages generated from the same template.

A group's *core* is the tokens present in most of its sets. A set's *residue* is its symmetric difference with the
core, so two sets have the same symmetric difference as their residues. Two similar sets are therefore either so
close to the core that they need no other overlap, or share a known minimum number of residual tokens, the rarest of
which cannot be among the most frequent of either set. The first kind of pair is compared in subgroup 0, the second
in that token's subgroup. No similar pair is missed, and dissimilar sets sharing only a template are not compared.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    desc,
    explode,
    row_number,
)

from firmatlas.llm.runtime import Steps

CANDIDATE_GROUP_KEYS = ["pivot", "band", "scale"]
SUBGROUP_KEYS = [*CANDIDATE_GROUP_KEYS, "part"]

# A group with at most this many tiles on one side of the join is cheaper to compare directly than to split.
_SKEW_THRESHOLD_TILES = 2


def split_skewed_groups(
    memberships_df: DataFrame,
    sets_df: DataFrame,
    threshold: Fraction,
    tile_size: int,
    steps: Steps,
) -> DataFrame:
    """Return each materialized group membership once for every subgroup (``part``) in which it may have a match.

    ``sets_df`` holds the ``tokens`` of each ``id``. A group is split only if that reduces the row count across its
    tiles; otherwise all its memberships stay in subgroup 0.
    """
    group_sizes_df = _count_join_sides(memberships_df, CANDIDATE_GROUP_KEYS, tile_size)
    skewed_groups_df = steps.store(
        group_sizes_df.where(
            f"least(probers, members) > {_SKEW_THRESHOLD_TILES * tile_size}"
        )
    )
    unsplit_df = memberships_df.selectExpr("*", "0L AS part")
    if skewed_groups_df.isEmpty():
        return unsplit_df
    skewed_memberships_df = memberships_df.join(
        skewed_groups_df, CANDIDATE_GROUP_KEYS
    ).select(*CANDIDATE_GROUP_KEYS, "seated", "id", "probes", "posted")
    assignments_df = steps.store(
        _assign_subgroups(
            steps.store(skewed_memberships_df.join(sets_df, "id")), threshold, steps
        )
    )
    subgroups_df = steps.store(
        _count_join_sides(assignments_df, SUBGROUP_KEYS, tile_size).where(
            "tile_rows > 0 AND seated > 1"
        )
    )
    costs_df = skewed_groups_df.join(
        subgroups_df.groupBy(CANDIDATE_GROUP_KEYS).agg(
            F.sum("tile_rows").alias("divided_rows")
        ),
        CANDIDATE_GROUP_KEYS,
        "left",
    )
    split_groups_df = steps.store(
        costs_df.where("coalesce(divided_rows, 0) < tile_rows").select(
            CANDIDATE_GROUP_KEYS
        )
    )
    split_assignments_df = assignments_df.join(
        subgroups_df.join(split_groups_df, CANDIDATE_GROUP_KEYS),
        SUBGROUP_KEYS,
        "left_semi",
    ).select(*SUBGROUP_KEYS, "id")
    return steps.store(
        unsplit_df.join(split_groups_df, CANDIDATE_GROUP_KEYS, "left_anti").unionByName(
            memberships_df.join(split_assignments_df, [*CANDIDATE_GROUP_KEYS, "id"])
        )
    )


def _count_join_sides(
    memberships_df: DataFrame, group_keys: list[str], tile_size: int
) -> DataFrame:
    count_exprs = (
        count("*").alias("seated"),
        count_if("probes").alias("probers"),
        count_if("posted").alias("members"),
    )
    tile_rows_expr = f"probers * ceil(members / {tile_size}) + members * ceil(probers / {tile_size}) AS tile_rows"
    return (
        memberships_df.groupBy(group_keys)
        .agg(*count_exprs)
        .selectExpr("*", tile_rows_expr)
    )


def _assign_subgroups(
    memberships_df: DataFrame, threshold: Fraction, steps: Steps
) -> DataFrame:
    """Assign subgroups. Two sets match if their total ``excess`` is at most ``overlap_weight`` per shared residual token."""
    numerator, denominator = threshold.as_integer_ratio()
    overlap_weight = 2 * (denominator + numerator)
    membership_columns = [*CANDIDATE_GROUP_KEYS, "id", "probes", "posted"]
    token_counts_df = steps.store(
        memberships_df.withColumn("part", explode("tokens"))
        .groupBy(*SUBGROUP_KEYS, "seated")
        .count()
    )
    # The collected list is bounded: a core is smaller than twice the average set size in its group.
    cores_df = steps.store(
        token_counts_df.where("2 * count > seated")
        .groupBy(CANDIDATE_GROUP_KEYS)
        .agg(collect_list("part").alias("core"))
    )
    residue_expr = "coalesce(array_except(tokens, core) || array_except(core, tokens), tokens) AS residue"
    excess_expr = f"size(residue) * {denominator + numerator}L - size(tokens) * {denominator - numerator}L AS excess"
    with_core_df = memberships_df.join(
        cores_df, CANDIDATE_GROUP_KEYS, "left"
    ).selectExpr("*", residue_expr)
    residues_df = steps.store(
        with_core_df.selectExpr(*membership_columns, "residue", excess_expr)
    )

    min_excess_df = steps.store(
        residues_df.groupBy(CANDIDATE_GROUP_KEYS).agg(
            F.min("excess").alias("least_excess")
        )
    )
    min_overlap_expr = (
        f"(excess + least_excess + {overlap_weight - 1}) div {overlap_weight} AS needed"
    )
    min_overlap_df = residues_df.join(min_excess_df, CANDIDATE_GROUP_KEYS).selectExpr(
        "*", min_overlap_expr
    )
    residue_counts_df = token_counts_df.selectExpr(
        *SUBGROUP_KEYS, "least(count, seated - count) AS holders"
    ).where("holders > 1")
    frequency_window = Window.partitionBy(*CANDIDATE_GROUP_KEYS, "id").orderBy(
        desc("holders"), "part"
    )
    token_assignments_df = (
        min_overlap_df.select(
            *membership_columns, "needed", explode("residue").alias("part")
        )
        .join(residue_counts_df, SUBGROUP_KEYS)
        .withColumn("place", row_number().over(frequency_window))
        .where("place >= needed")
    )
    return token_assignments_df.select(*membership_columns, "part").unionByName(
        min_overlap_df.where("needed <= 0").selectExpr(
            *membership_columns, "0L AS part"
        )
    )

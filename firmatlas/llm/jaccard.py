"""Exact Jaccard similarity self-join of documents on their word shingle sets.

1. Deduplicate identical sets, keeping one representative document for each.
2. Index the segment subsets of every set (see ``pigeonhole``). A set with more unique segments than its slack can
   spend its whole probe budget at zero cost, so it has no match. This prunes most of a corpus.
3. For the remaining sets, also index the one-deletion neighbourhoods, and allocate probes by posting list length.
4. Choose a *pivot*, the most typical member, for each probed posting list. Lists of similar length with the same
   pivot form a *candidate group*, in which a set appears once, however many of the lists it probes or is posted in.
5. Split skewed groups into subgroups by the tokens outside their common core (see ``crowds``).
6. Compare probing sets with the members of their subgroups in tiles of bounded size. Pairs that pass a lossless
   bitmap filter are verified against the original words.

For clustering, probing sets are first verified against their pivots, and pairs that are then already connected are
never generated. A large group of near-duplicates therefore costs about one verification per member.

Aggregates per posting list, group or cluster are materialized before being joined back, since only then can Spark
split a skewed join key.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, count_if, expr

from firmatlas.llm.arrays import (
    as_byte_strings,
    as_lists,
    as_structs,
    lengths_to_offsets,
    parent_indices,
    flatten_struct_lists,
    segment_sums,
)
from firmatlas.llm.components import connected_components
from firmatlas.llm.crowds import (
    CANDIDATE_GROUP_KEYS,
    SUBGROUP_KEYS,
    split_skewed_groups,
)
from firmatlas.llm.documents import (
    deduplicate_by_id,
    with_shuffle_join_hint,
    select_texts,
)
from firmatlas.llm.pigeonhole import (
    BAND,
    DELETION,
    EMPTY,
    Partitioning,
    TokenSets,
    allocate_probe_budget,
    shingles,
)
from firmatlas.llm.runtime import (
    Batches,
    Columns,
    Steps,
    map_partitions,
    map_slices,
    stored,
)

MAX_TILE_MEMBERS = 1024

_TILE_BYTES = 4 << 20
_ALLOCATED_KEYS = 1 << 16


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_seats: int = MAX_TILE_MEMBERS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    Two documents are linked if their ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.
    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``width`` words is a single shingle;
    a null or blank text has none and matches nothing. Ids are deduplicated by ``deduplicate_by_id``, and other columns
    are ignored. Long texts are not truncated, so a text's shingles must fit in one task. Empty input returns no rows.
    """
    with Steps(documents.sparkSession) as steps:
        join = _SimilarityJoin(documents, width, threshold, tile_seats, steps)
        components = connected_components(join.verified(join.pivot_pairs()), steps)
        new_edges = join.verified(join.pairs_between_classes(components))
        if not new_edges.isEmpty():
            components = connected_components(
                components.unionByName(new_edges.drop("jaccard")), steps
            )
        clusters = join.members().join(components, expr("set_id = high"), "left")
        return stored(
            clusters.selectExpr(
                "doc_id", "n_shingles", "coalesce(low, set_id) AS component_id"
            )
        )


def find_similar_pairs(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_seats: int = MAX_TILE_MEMBERS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs, as defined by ``cluster_near_duplicates``, in two DataFrames.

    The first maps each ``doc_id`` to its ``set_id``, the smallest id with the same shingle set. The second has ``low``,
    ``high`` and ``jaccard`` for every similar pair of distinct sets, so it grows quadratically with cluster size.
    """
    with Steps(documents.sparkSession) as steps:
        join = _SimilarityJoin(documents, width, threshold, tile_seats, steps)
        empty_components = documents.sparkSession.range(0).selectExpr(
            "id AS low", "id AS high"
        )
        return stored(join.members()), stored(
            join.verified(join.pairs_between_classes(empty_components))
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_near_duplicates`` cluster, with all its columns."""
    duplicate_ids = (
        cluster_near_duplicates(documents, width, threshold)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return deduplicate_by_id(documents).join(
        with_shuffle_join_hint(duplicate_ids), "doc_id", "left_anti"
    )


class _SimilarityJoin:
    """Builds the candidate groups (steps 1 to 4), then generates and verifies pairs from them."""

    def __init__(
        self,
        documents: DataFrame,
        width: int,
        threshold: float,
        tile_seats: int,
        steps: Steps,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold lies above 0 and up to 1"
            )
        self.width = width
        self.tile_seats = tile_seats
        self.steps = steps
        self.scheme = Partitioning(Fraction(threshold).limit_denominator())
        texts = select_texts(deduplicate_by_id(documents)).selectExpr(
            "doc_id AS id", "binary(text) AS text"
        )
        schema = "id long, size long, digest binary, bands array<struct<band int, slack long>>"
        self.sets = steps.store(self._mapped(texts, _describe_sets, schema))
        by_digest = self.sets.where("size > 0").groupBy("digest")
        self.representatives = steps.store(
            by_digest.agg(F.min("id").alias("set_id"), count("*").alias("copies"))
        )
        self.texts = steps.store(
            texts.join(
                with_shuffle_join_hint(steps.store(self._unsettled(texts))), "id"
            )
        )
        self.seats = steps.store(
            _build_group_members(steps.store(self._roles()), steps)
        )

    def members(self) -> DataFrame:
        members = self.sets.join(self.representatives, "digest", "left")
        return members.selectExpr(
            "id AS doc_id", "size AS n_shingles", "coalesce(set_id, id) AS set_id"
        )

    def pivot_pairs(self) -> DataFrame:
        """Pair each probing set with its highest-weight pivot and its most frequently probed pivot."""
        best_pivots = expr(
            "array(max_by(pivot, pivot_weight), max_by(pivot, probes)) AS pivots"
        )
        return (
            self.seats.where("probes > 0 AND id != pivot")
            .groupBy("id")
            .agg(best_pivots)
            .selectExpr("id", "explode(pivots) AS other")
            .selectExpr("least(id, other) AS low", "greatest(id, other) AS high")
        )

    def pairs_between_classes(self, components: DataFrame) -> DataFrame:
        """Return the candidate pairs that are not already connected in ``components``.

        Either set of a similar pair can find the other, so only the one in the smaller cluster probes.
        """
        clustered = self.seats.join(components, expr("id = high"), "left").withColumn(
            "low", coalesce("low", "id")
        )
        members = clustered.join(
            self.steps.store(components.groupBy("low").count()), "low", "left"
        ).selectExpr(
            *CANDIDATE_GROUP_KEYS,
            "id",
            "probes > 0 AS probes",
            "posted",
            "struct(coalesce(count, 0) AS others, low) AS rank",
        )
        rank_bounds = expr("min(rank) FILTER (WHERE probes) AS least"), expr(
            "max(rank) FILTER (WHERE posted) AS most"
        )
        cross_cluster = members.join(
            self.steps.store(
                members.groupBy(CANDIDATE_GROUP_KEYS)
                .agg(*rank_bounds)
                .where("least < most")
            ),
            CANDIDATE_GROUP_KEYS,
        )
        roles = {
            "probes": expr("probes AND rank < most"),
            "posted": expr("posted AND rank > least"),
        }
        sketches = self._mapped(
            self.texts, _sketch_sets, "id long, band int, size long, sketch binary"
        )
        active_members = (
            cross_cluster.withColumns(roles)
            .where("probes OR posted")
            .join(sketches, ["id", "band"])
        )
        active_members = self.steps.store(active_members.drop("least", "most"))
        sets = self._mapped(self.texts, _list_tokens, "id long, tokens array<long>")
        subgroups = split_skewed_groups(
            active_members, sets, self.scheme.threshold, self.tile_seats, self.steps
        )
        tiles = _build_tiles(subgroups, self.tile_seats, self.steps)
        return map_partitions(
            tiles, partial(_filter_candidate_pairs, self.scheme), "low long, high long"
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Materialize and return the pairs (``low``, ``high``) that meet the threshold, with their ``jaccard``."""
        pairs = pairs.distinct()
        for side in ("low", "high"):
            pairs = pairs.join(
                self.texts.selectExpr(f"id AS {side}", f"text AS {side}_text"), side
            )
        verify_partition = partial(_verify_pairs, self.scheme.threshold, self.width)
        return self.steps.store(
            map_partitions(
                pairs, verify_partition, "low long, high long, jaccard double"
            )
        )

    def _mapped(self, texts: DataFrame, func, schema: str) -> DataFrame:
        return map_slices(
            texts, partial(func, self.scheme, self.width), schema, limit=1 << 20
        )

    def _unsettled(self, texts: DataFrame) -> DataFrame:
        """Return the representatives that may have a match, with the ``bands`` in which one is possible."""
        # A segment is unique to a set if its document frequency equals the set's number of copies.
        unique_segment_counts = (
            self._mapped(texts, _index_subsets, "id long, key long")
            .groupBy("key")
            .agg(F.min("id").alias("id"), count("*").alias("copies"))
            .groupBy("id", "copies", expr(f"int(key & {BAND}) AS band"))
            .count()
        )
        return (
            self.sets.join(
                self.representatives.selectExpr("set_id AS id", "copies"), "id"
            )
            .selectExpr("id", "copies", "inline(bands)")
            .join(unique_segment_counts, ["id", "copies", "band"], "left")
            .where("coalesce(count, 0) <= slack")
            .groupBy("id")
            .agg(expr("collect_list(struct(band, slack)) AS bands"))
        )

    def _roles(self) -> DataFrame:
        """For each set and shared posting list, flag whether the set is ``posted`` in it and whether it ``probes`` it."""
        entries = self._mapped(
            self.texts, _index_neighbourhoods, "id long, segment int, key long"
        )
        entries = entries.withColumn("subset", expr(f"key & ~{DELETION}"))
        is_deletion = f"key & {DELETION} != 0"
        posting_counts = (
            entries.groupBy("subset")
            .agg(
                expr(f"count_if(NOT {is_deletion}) AS wholes"),
                expr(f"count_if({is_deletion}) AS deletions"),
            )
            .where("wholes > 0 AND wholes + deletions > 1")
        )
        entries_with_counts = (
            entries.join(
                self.steps.store(posting_counts).hint("shuffle_hash"), "subset"
            )
            .groupBy("id", expr(f"int(key & {BAND}) AS band"))
            .agg(
                expr("collect_list(struct(segment, key, wholes, deletions)) AS entries")
            )
            .join(self.texts.selectExpr("id", "inline(bands)"), ["id", "band"])
        )
        schema = "id long, weight long, key long, posted boolean, probes boolean"
        return map_slices(
            entries_with_counts,
            partial(_allocate_probes, self.scheme),
            schema,
            "entries",
            _ALLOCATED_KEYS,
        )


def _build_group_members(roles: DataFrame, steps: Steps) -> DataFrame:
    """For each candidate group and set, count the lists the set ``probes`` and flag if it is ``posted`` in any."""
    weight_expr = "if(posted, weight + (hash(id) & 65535) / 65536D, NULL)"
    posting_lists = roles.groupBy("key").agg(
        expr(f"max_by(id, {weight_expr}) AS pivot"),
        expr(f"max({weight_expr}) AS pivot_weight"),
        expr("int(log(8, count_if(posted))) AS scale"),
        bool_or("probes").alias("probed"),
    )
    probed_lists = steps.store(
        posting_lists.where("probed").withColumn("band", expr(f"int(key & {BAND})"))
    )
    members = roles.join(probed_lists.hint("shuffle_hash"), "key")
    return members.groupBy(*CANDIDATE_GROUP_KEYS, "pivot_weight", "id").agg(
        count_if("probes").alias("probes"), bool_or("posted").alias("posted")
    )


def _build_tiles(members: DataFrame, tile_seats: int, steps: Steps) -> DataFrame:
    """Partition each subgroup into a grid of bounded-size tiles, so every (probing, posted) pair shares one tile."""
    tile_fraction = f"greatest(1 / {tile_seats}, length(sketch) / {_TILE_BYTES})"
    grids = members.groupBy(SUBGROUP_KEYS).agg(
        expr(f"ceil(sum({tile_fraction}) FILTER (WHERE probes)) AS height"),
        expr(f"ceil(sum({tile_fraction}) FILTER (WHERE posted)) AS breadth"),
    )
    row_tiles = "transform(sequence(0, breadth - 1), x -> (pmod(xxhash64(id), height) AS y, x AS x, true))"
    column_tiles = "transform(sequence(0, height - 1), y -> (y AS y, pmod(xxhash64(id), breadth) AS x, false))"
    tile_coords = f"inline(if(probes, {row_tiles}, array()) || if(posted, {column_tiles}, array())) AS (y, x, probing)"
    replicated = members.join(steps.store(grids), SUBGROUP_KEYS).selectExpr(
        "*", tile_coords
    )
    members_agg = expr(
        "collect_list(struct(id, size, rank.others, rank.low, sketch, probing)) AS seats"
    )
    # Repartition explicitly, or Spark would keep all of a group's tiles in the task that joined them to their grid.
    return (
        replicated.repartition(*SUBGROUP_KEYS, "y", "x")
        .groupBy(*SUBGROUP_KEYS, "y", "x")
        .agg(members_agg)
        .select("seats")
    )


def _describe_sets(scheme: Partitioning, width: int, rows: pa.RecordBatch) -> Columns:
    sets = TokenSets.of_shingles(rows["text"], width)
    counts, band, slack = scheme.bands(sets.sizes)
    tokens_per_set = np.split(sets.tokens, lengths_to_offsets(sets.sizes)[1:-1])
    return {
        "id": rows["id"],
        "size": sets.sizes,
        "digest": [
            hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()
            for tokens in tokens_per_set
        ],
        "bands": as_lists(
            as_structs(band=band, slack=slack), lengths_to_offsets(counts)
        ),
    }


def _index_subsets(scheme: Partitioning, width: int, rows: pa.RecordBatch) -> Columns:
    sets = TokenSets.of_shingles(rows["text"], width)
    counts, band, _ = scheme.bands(sets.sizes)
    row_idx = parent_indices(counts)
    set_idx, _, key = scheme.keys(sets.take(row_idx), band, deletions=False)
    non_empty = key & EMPTY == 0
    return {"id": rows["id"].take(row_idx[set_idx[non_empty]]), "key": key[non_empty]}


def _list_tokens(scheme: Partitioning, width: int, rows: pa.RecordBatch) -> Columns:
    sets = TokenSets.of_shingles(rows["text"], width)
    return {
        "id": rows["id"],
        "tokens": as_lists(sets.tokens.view(np.int64), lengths_to_offsets(sets.sizes)),
    }


def _banded_sets(
    rows: pa.RecordBatch, width: int
) -> tuple[pa.Array, TokenSets, np.ndarray]:
    counts, bands = flatten_struct_lists(rows["bands"])
    row_idx = parent_indices(counts)
    return (
        rows["id"].take(row_idx),
        TokenSets.of_shingles(rows["text"], width).take(row_idx),
        bands["band"],
    )


def _index_neighbourhoods(
    scheme: Partitioning, width: int, rows: pa.RecordBatch
) -> Columns:
    ids, sets, band = _banded_sets(rows, width)
    set_idx, segment, key = scheme.keys(sets, band, deletions=True)
    return {"id": ids.take(set_idx), "segment": segment, "key": key}


def _sketch_sets(scheme: Partitioning, width: int, rows: pa.RecordBatch) -> Columns:
    ids, sets, band = _banded_sets(rows, width)
    return {
        "id": ids,
        "band": band,
        "size": sets.sizes,
        "sketch": as_byte_strings(*scheme.sketches(sets, band)),
    }


def _allocate_probes(scheme: Partitioning, rows: pa.RecordBatch) -> Columns:
    counts, entries = flatten_struct_lists(rows["entries"])
    row_idx, (segment, key, subset_counts, deletion_counts) = (
        parent_indices(counts),
        entries.values(),
    )
    num_segments = scheme.segments(rows["band"].to_numpy())
    is_full_subset = key & DELETION == 0
    segment_idx = lengths_to_offsets(num_segments)[row_idx] + segment
    # A second budget unit probes other sets' deletions with the subset, and their subsets with its deletions.
    exact_matches = (subset_counts - 1) * is_full_subset
    near_matches = np.where(is_full_subset, deletion_counts, subset_counts)
    costs = (
        np.bincount(segment_idx, matches, num_segments.sum())
        for matches in (exact_matches, near_matches)
    )
    allocation = allocate_probe_budget(
        *costs, num_segments, rows["slack"].to_numpy() + 1
    )[segment_idx]
    near_probes = np.flatnonzero((allocation == 2) & (near_matches > 0))
    weight = segment_sums(
        exact_matches * (key & EMPTY == 0), lengths_to_offsets(counts)
    )
    row_idx = np.append(row_idx, row_idx[near_probes])
    return {
        "id": rows["id"].take(row_idx),
        "weight": weight[row_idx],
        "key": np.append(key, key[near_probes] ^ DELETION),
        "posted": np.arange(len(row_idx)) < len(key),
        "probes": np.append(
            (allocation > 0) & (exact_matches > 0), np.ones(len(near_probes), bool)
        ),
    }


def _filter_candidate_pairs(
    scheme: Partitioning, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        counts, fields = flatten_struct_lists(batch["seats"])
        (ids, size, cluster_size, cluster_id, sketch, is_probe), offsets = (
            fields.values(),
            lengths_to_offsets(counts).tolist(),
        )
        for start, stop in zip(offsets, offsets[1:]):
            bitmaps = np.frombuffer(b"".join(sketch[start:stop]), np.uint64).reshape(
                stop - start, -1
            )
            posted, pairs = start + np.flatnonzero(~is_probe[start:stop]), []
            for probe in start + np.flatnonzero(is_probe[start:stop]):
                ranks_higher = (
                    cluster_size[posted] + (cluster_id[posted] > cluster_id[probe])
                    > cluster_size[probe]
                )
                candidates = posted[ranks_higher]
                hamming_distance = np.bitwise_count(
                    bitmaps[candidates - start] ^ bitmaps[probe - start]
                ).sum(axis=1)
                candidate_ids = ids[
                    candidates[
                        hamming_distance
                        <= scheme.allowed_difference(size[candidates] + size[probe])
                    ]
                ]
                pairs.append(
                    [
                        np.minimum(candidate_ids, ids[probe]),
                        np.maximum(candidate_ids, ids[probe]),
                    ]
                )
            if any(len(low) for low, _ in pairs):
                yield dict(zip(("low", "high"), np.concatenate(pairs, axis=1)))


def _verify_pairs(
    threshold: Fraction, width: int, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        intersection, total_size = np.zeros((2, len(batch)), np.int64)
        for i, texts in enumerate(zip(batch["low_text"], batch["high_text"])):
            low_set, high_set = (shingles(text.as_py(), width) for text in texts)
            intersection[i], total_size[i] = len(low_set & high_set), len(
                low_set
            ) + len(high_set)
        union = total_size - intersection
        matches = np.flatnonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        yield {
            **{side: batch[side].take(matches) for side in ("low", "high")},
            "jaccard": (intersection / union)[matches],
        }

"""Build a prefix trie of conversation turns to measure what prefix sharing would save in training.

1. Encode each conversation as a path of turn digests, so text is never shuffled.
2. Sort the paths globally and split them into blocks. The sort key includes the id to avoid skew: duplicate
   conversations, or those with a common prefix, spread over as many blocks as needed.
3. Build each block's forest by union-find over the common prefixes of adjacent paths (``prefix_forest``).
4. Extract the nodes that cross block boundaries and merge their partial aggregates.
5. Emit each block's nodes, replacing partial aggregates with the merged totals.

No row holds more than one *layer* of turns (``storey`` in column names). A longer conversation is split into chunks,
and each chunk after the first starts with an *anchor*: a synthetic zero-word turn whose digest identifies all earlier
turns. The same steps then build the subtrees below all anchors at once, in two passes: the first computes their
totals, and the second adds in the totals of deeper layers.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    length,
    lit,
    lpad,
    regexp_count,
    sha2,
    struct,
    unhex,
)

from firmatlas.llm.arrays import as_lists, lengths_to_offsets, flatten_struct_lists
from firmatlas.llm.numbering import split_skewed_keys, with_row_number
from firmatlas.llm.prefix_forest import NO_NEIGHBOUR, BlockTrie, common_prefixes
from firmatlas.llm.runtime import (
    Batches,
    Columns,
    Steps,
    map_partitions,
    map_slices,
    stored,
)
from firmatlas.llm.words import Texts
from firmatlas.sources.storage import WIDE_ROW_WRITE_OPTIONS

BLOCK_BYTES = 1 << 20
TURNS_PER_LAYER = 4096
DIGEST_BATCH_SIZE = 10_000
SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *SUM_COLUMNS)

_PATH_EXPR = "unhex(array_join(transform(sort_array(collect_list(step)), own -> hex(own.code)), '')) AS path"
# A chunk's layer metadata: the number of preceding turns, and the stats that deeper layers add to its nodes.
_LAYER_EXPR = "struct(start, children, leaves, saved_tokens) AS storey"
_ZERO_SUBTREE_STATS = ("0L AS children", "0L AS leaves", "0L AS saved_tokens")


class PrefixTrie(NamedTuple):
    """Trie tables. A node is keyed by ``depth`` and ``conv_id``, the minimum id of the conversations with its prefix.

    ``nodes`` also has ``parent_conv_id`` (null for the root), ``n_convs`` (conversations with the prefix),
    ``n_children``, ``n_leaves`` (leaves in its subtree, itself included) and ``saved_tokens``: the words saved in
    that subtree by processing each node only once. ``ends`` lists the conversations that end at each node, as
    ascending ``ids`` split across rows of bounded size and ordered by ``block``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    block_bytes: int = BLOCK_BYTES,
    turns_per_layer: int = TURNS_PER_LAYER,
) -> PrefixTrie:
    """Build the trie from ``conv_id``, ``turn``, ``role``, ``text`` rows. ``conv_ids`` may add empty conversations.

    Turns are compared by a 128-bit digest of role and text, treating nulls as empty strings. They are ordered by
    ``turn``, nulls first. Ties are all kept and ordered by digest, so a duplicate row counts as a repeated turn. Rows
    with a null ``conv_id`` are dropped, and other columns are ignored. With no conversations the trie is empty and has
    no root. Each turn takes 20 bytes of a path regardless of text length, and long conversations spread across tasks.
    Neither ``block_bytes`` nor ``turns_per_layer``, the maximum number of turns per row, affects the result.
    """
    with Steps(turns.sparkSession) as steps:
        short_convs, long_convs = split_skewed_keys(
            steps.store(_encode_turns(turns)), "conv_id", turns_per_layer, steps
        )
        if conv_ids is not None:
            valid_ids = conv_ids.select(col("conv_id").cast("long")).where(
                "conv_id IS NOT NULL"
            )
            short_convs = short_convs.unionByName(valid_ids, allowMissingColumns=True)
        paths = (
            short_convs.groupBy("conv_id")
            .agg(expr(_PATH_EXPR))
            .selectExpr("*", "0L AS start", *_ZERO_SUBTREE_STATS)
        )
        if long_convs is None:
            rows = _node_rows(paths, block_bytes, steps)
        else:
            rows = _multi_layer_node_rows(
                paths,
                _split_paths_by_layer(long_convs, turns_per_layer, steps),
                block_bytes,
                steps,
            )
        # A full chunk is always followed by another, so no conversation ends with it.
        rows = stored(
            rows.withColumn(
                "ids", expr(f"if(depth < start + {turns_per_layer}, ids, array())")
            )
        )
    ends = rows.where("size(ids) > 0").select("conv_id", "depth", "block", "ids")
    return PrefixTrie(rows.where("NOT continued").select(*NODE_COLUMNS), ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` over each node's comma-separated decimal ids, hashing incrementally block by block."""
    id_chunks = ends.selectExpr(
        "conv_id",
        "depth",
        "block",
        "array_join(cast(ids AS array<string>), ',') AS ids",
    )
    sorted_chunks = id_chunks.repartition("conv_id", "depth").sortWithinPartitions(
        "conv_id", "depth", "block"
    )
    return map_partitions(
        sorted_chunks.drop("block"),
        _hash_ends,
        "conv_id long, depth long, ends_sha256 string",
    )


def _encode_turns(turns: DataFrame) -> DataFrame:
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    digest = sha2(
        concat(length(role).cast("string"), lit(":"), role, text), 256
    ).substr(1, 32)
    word_count_hex = lpad(F.hex(regexp_count(text, lit(r"[^\x20\x09-\x0D]++"))), 8, "0")
    encoded_turn = struct("turn", unhex(concat(digest, word_count_hex)).alias("code"))
    return turns.select(col("conv_id").cast("long"), encoded_turn.alias("step")).where(
        "conv_id IS NOT NULL"
    )


def _split_paths_by_layer(
    turns: DataFrame, turns_per_layer: int, steps: Steps
) -> DataFrame:
    """Split each conversation into one ``path`` chunk per layer ``start``. The last is never full and may be empty."""
    numbered_turns = with_row_number(
        turns, "conv_id", ["step.turn", "step.code"], steps
    )
    by_layer = numbered_turns.groupBy(
        "conv_id", expr(f"place - place % {turns_per_layer} AS start")
    )
    chunks = steps.store(
        by_layer.agg(
            expr(_PATH_EXPR), expr(f"count(*) = {turns_per_layer} AS is_full")
        ),
        WIDE_ROW_WRITE_OPTIONS,
    )
    # Keep the window input small: one digest per chunk instead of its path.
    digests = chunks.where("is_full").selectExpr(
        "conv_id",
        f"start + {turns_per_layer} AS start",
        "sha2(binary(string(start)) || path, 256) AS digest",
    )
    xor_exprs = (
        f"bit_xor(bigint(conv(substr(digest, {pos}, 16), 16, -10)))" for pos in (1, 17)
    )
    anchor_expr = " || ".join(
        f"lpad(hex({xor_expr} OVER (PARTITION BY conv_id ORDER BY start)), 16, '0')"
        for xor_expr in xor_exprs
    )
    anchors = digests.selectExpr(
        "conv_id", "start", f"unhex({anchor_expr} || '00000000') AS anchor"
    )
    path_expr = "coalesce(anchor, X'') || coalesce(path, X'') AS path"
    anchored_chunks = chunks.join(anchors, ["conv_id", "start"], "full").selectExpr(
        "conv_id", "start", path_expr
    )
    return steps.store(anchored_chunks, WIDE_ROW_WRITE_OPTIONS)


def _multi_layer_node_rows(
    short_paths: DataFrame, chunks: DataFrame, block_bytes: int, steps: Steps
) -> DataFrame:
    """Extend ``_node_rows`` to chunked conversations. An anchor continues the last node of the previous layer."""
    subtree_nodes = _node_rows(
        chunks.where("start > 0").selectExpr("*", *_ZERO_SUBTREE_STATS),
        block_bytes,
        steps,
    )
    # Roll up each anchor's totals through its minimum conv_id. The previous layer's node already counts one leaf.
    anchor_totals = subtree_nodes.where("depth = 1 AND NOT continued").select(
        "conv_id", "start", *SUM_COLUMNS
    )
    bottom_up_window = "PARTITION BY conv_id ORDER BY start DESC"
    over_deeper_layers = (
        f"OVER ({bottom_up_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    subtree_stats = anchor_totals.join(
        chunks.drop("path"), ["conv_id", "start"], "right"
    ).selectExpr(
        "conv_id",
        "start",
        f"coalesce(lag(n_children) OVER ({bottom_up_window}), 0) AS children",
        f"coalesce(sum(n_leaves - 1) {over_deeper_layers}, 0) AS leaves",
        f"coalesce(sum(saved_tokens) {over_deeper_layers}, 0) AS saved_tokens",
    )
    chunks = steps.store(
        chunks.join(steps.store(subtree_stats), ["conv_id", "start"]),
        WIDE_ROW_WRITE_OPTIONS,
    )
    first_chunks = chunks.where("start = 0")
    top_nodes = _node_rows(
        short_paths.join(first_chunks, "conv_id", "left_anti").unionByName(
            first_chunks
        ),
        block_bytes,
        steps,
    )
    deeper_nodes = _node_rows(chunks.where("start > 0"), block_bytes, steps).where(
        "depth > 0"
    )
    global_columns = {
        "continued": expr("continued OR depth = 1"),
        "depth": expr("start + depth - 1"),
    }
    return top_nodes.unionByName(deeper_nodes.withColumns(global_columns))


def _node_rows(chunks: DataFrame, block_bytes: int, steps: Steps) -> DataFrame:
    """Run steps 2 to 5, returning one row per node and block containing it, with the ``ids`` that end there."""
    paths = chunks.selectExpr("conv_id", "path", _LAYER_EXPR)
    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    block_schema = f"ids array<long>, paths array<binary>, storeys array<{paths.schema['storey'].dataType.simpleString()}>"
    packed = map_slices(sorted_paths, _pack_block, block_schema, "path", block_bytes)
    position_exprs = (
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS serial",
    )
    boundary_exprs = ("paths[0] AS first_path", "element_at(paths, -1) AS last_path")
    blocks = _with_neighbours(
        steps.store(
            packed.selectExpr("*", *position_exprs, *boundary_exprs),
            WIDE_ROW_WRITE_OPTIONS,
        )
    )
    merged = _merge_border_nodes(blocks, steps).hint("shuffle_hash")
    schema = f"{_long_columns_ddl(*NODE_COLUMNS, 'start', 'block')}, continued boolean, ids array<long>"
    return map_partitions(blocks.join(merged, "block", "left"), _emit_nodes, schema)


def _pack_block(batch: pa.RecordBatch) -> Columns:
    source_columns = {"ids": "conv_id", "paths": "path", "storeys": "storey"}
    return {
        name: as_lists(batch[source], np.array([0, batch.num_rows]))
        for name, source in source_columns.items()
    }


def _with_neighbours(blocks: DataFrame) -> DataFrame:
    """Number the blocks in sort order and add the adjacent blocks' boundary paths as ``before`` and ``after``."""
    # The global window and the broadcast handle only one row per partition of the sort.
    partition_stats = blocks.groupBy("part").agg(
        count("*").alias("size"), F.min("serial").alias("least")
    )
    shift = F.sum("size").over(Window.orderBy("part")) - col("size") - col("least")
    numbered_blocks = blocks.join(
        broadcast(partition_stats.select("part", shift.alias("shift"))), "part"
    )
    boundary_expr = """inline(array(
        struct(serial + shift + 1 AS block, last_path AS before, binary(NULL) AS after),
        struct(serial + shift - 1 AS block, binary(NULL) AS before, first_path AS after)))"""
    neighbours = (
        numbered_blocks.selectExpr(boundary_expr)
        .groupBy("block")
        .agg(*(F.max(name).alias(name) for name in ("before", "after")))
    )
    contents = numbered_blocks.selectExpr(
        "serial + shift AS block", "ids", "paths", "storeys"
    )
    return contents.join(neighbours.hint("shuffle_hash"), "block", "left")


def _merge_border_nodes(blocks: DataFrame, steps: Steps) -> DataFrame:
    """Return the merged totals of each block's border nodes. A node has at most one partial aggregate per block."""
    schema = (
        f"prefix binary, {_long_columns_ddl('block', 'node', 'conv_id', *SUM_COLUMNS)}"
    )
    partial_stats = steps.store(map_partitions(blocks, _extract_border_nodes, schema))
    totals = partial_stats.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
    )
    merged = partial_stats.select("prefix", "block", "node").join(
        totals.hint("shuffle_hash"), "prefix"
    )
    return merged.groupBy("block").agg(
        collect_list(struct("node", "conv_id", *SUM_COLUMNS)).alias("merged")
    )


def _block_tries(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, BlockTrie]]:
    def get_lcp_length(path: pa.Array, neighbour: pa.Array) -> int:
        if neighbour.null_count:
            return NO_NEIGHBOUR
        return common_prefixes(Texts.of(pa.concat_arrays([path, neighbour])))[0]

    for batch in batches:
        for row in (batch.slice(row_idx, 1) for row_idx in range(batch.num_rows)):
            ids = row["ids"].flatten().to_numpy()
            paths = row["paths"].flatten()
            prev_lcp = get_lcp_length(paths[:1], row["before"])
            next_lcp = get_lcp_length(paths[-1:], row["after"])
            trie, (_, subtree_stats) = BlockTrie.of(
                ids, Texts.of(paths), prev_lcp, next_lcp
            ), flatten_struct_lists(row["storeys"])
            trie.add_subtrees(
                subtree_stats["children"],
                subtree_stats["leaves"],
                subtree_stats["saved_tokens"],
            )
            yield row, ids, trie


def _extract_border_nodes(batches: Batches) -> Iterator[Columns]:
    for row, _, trie in _block_tries(batches):
        nodes, prefixes = trie.border_nodes()
        partial_stats = {name: values[nodes] for name, values in trie.figures.items()}
        yield {
            "prefix": prefixes,
            "block": pa.repeat(row["block"][0], len(nodes)),
            "node": nodes,
            **partial_stats,
        }


def _emit_nodes(batches: Batches) -> Iterator[Columns]:
    for row, ids, trie in _block_tries(batches):
        if not row["merged"].null_count:
            _, merged = flatten_struct_lists(row["merged"])
            for name, values in trie.figures.items():
                values[merged["node"]] = merged[name]
        end_counts = np.bincount(trie.last_nodes, minlength=len(trie.depth))
        yield {
            **trie.figures,
            "depth": trie.depth,
            "parent_conv_id": pa.array(
                trie.figures["conv_id"][trie.parent], mask=trie.depth == 0
            ),
            "start": row["storeys"].flatten().field("start").take(trie.low),
            "block": pa.repeat(row["block"][0], len(trie.depth)),
            "continued": trie.continued,
            "ids": as_lists(
                ids[np.argsort(trie.last_nodes, kind="stable")],
                lengths_to_offsets(end_counts),
            ),
        }


def _hash_ends(batches: Batches) -> Iterator[Columns]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for node_key, chunks in groupby(rows, lambda row: row[:2]):
            hasher = hashlib.sha256(next(chunks)[2].encode())
            for *_, ids in chunks:
                hasher.update(f",{ids}".encode())
            yield *node_key, hasher.hexdigest()

    for digest_batch in batched(iter_digests(), DIGEST_BATCH_SIZE):
        yield dict(zip(("conv_id", "depth", "ends_sha256"), zip(*digest_batch)))


def _long_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)

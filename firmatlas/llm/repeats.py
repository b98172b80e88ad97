"""Exact substring deduplication across a corpus using run-length indexes.

An index of the full corpus does not fit in one task, so the corpus is partitioned such that identical windows
(byte substrings of the minimum length) always end up in the same small index:

1. Each window selects a content-defined substring as its *anchor*, so identical windows have the same anchor.
   Consecutive windows sharing an anchor form a *stretch*. A stretch whose anchor occurs once has no duplicates.
2. Each anchor's *shard* key is one of its locations. Adjacent anchors usually share a shard, so their stretches
   merge into *passages* and duplicated text is shuffled about once. Only the first of identical passages is sent.
3. Each task builds a ``RunIndex`` over a block of shards, streams the matching statistics of its passages, and
   marks the windows whose match reaches the minimum length.
4. A *hot* anchor has too many stretches and would skew its shard. Its distinct passages are processed recursively
   as a separate corpus with longer, more selective anchors. The longest anchor is the window itself; windows
   that are still hot at that point are grouped by their bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    when,
)

from firmatlas.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_RATIO_64,
    as_byte_strings,
    flag_run_starts,
    mix,
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
    concat_ranges,
    run_offsets,
    flatten_struct_lists,
    segment_sums,
    sliding_uint64,
)
from firmatlas.llm.documents import (
    deduplicate_by_id,
    with_shuffle_join_hint,
    select_texts,
)
from firmatlas.llm.run_index import RunIndex
from firmatlas.llm.runtime import (
    Batches,
    Columns,
    Steps,
    map_partitions,
    map_slices,
    stored,
)
from firmatlas.llm.words import Texts

HOT_ANCHOR_THRESHOLD = 256

_SHARD_BITS = 12
_PASSAGE_WINDOWS = 2048
_SCAN_BATCH_BYTES = 1 << 18
_INDEX_BLOCK_BYTES = 1 << 19


@dataclass(frozen=True)
class _SearchContext:
    length: int
    crowded_from: int
    keep_first: bool
    steps: Steps

    @property
    def is_examined(self) -> str:
        """SQL predicate for whether the first of ``count`` identical passages or windows may retain any text.

        Later copies are always removed entirely.
        """
        return "true" if self.keep_first else "count = 1"


def repeated_spans(
    documents: DataFrame,
    min_length: int = 400,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
    keep_first: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents containing duplicate substrings. Input ids must be unique.

    Each span (``start``, ``end``) is a maximal range of UTF-8 bytes covered by ``min_length``-byte substrings that
    also occur elsewhere, in the same document or another. All occurrences count, including overlapping ones, and
    substrings never cross document boundaries. ``keep_first`` excludes the first occurrence by id and offset.
    ``hot_threshold`` is the stretch count at which an anchor is refined; it does not affect the result.
    """
    if min_length < 1 or hot_threshold < 2:
        raise ValueError("a repeat has at least one byte and two occurrences")
    texts = select_texts(documents).selectExpr("doc_id AS id", "binary(text) AS data")
    anchor_lengths = sorted(
        {(min_length + 1) // 2, min_length - min_length // 16, min_length}
    )
    ranges_sql = f"array_sort(collect_list(struct(first AS start, first + windows - 1 + {min_length} AS end)))"
    with Steps(documents.sparkSession) as steps:
        runs_df = _repeated_windows(
            texts,
            anchor_lengths,
            _SearchContext(min_length, hot_threshold, keep_first, steps),
        )
        spans_df = runs_df.groupBy("id").agg(expr(ranges_sql).alias("runs"))
        return stored(
            spans_df.selectExpr(
                "id AS doc_id",
                """zip_with(
                    filter(runs, (run, i) -> i = 0 OR run.start > get(runs, i - 1).end),
                    filter(runs, (run, i) -> coalesce(get(runs, i + 1).start > run.end, true)),
                    (opening, closing) -> struct(opening.start AS start, closing.end AS end)) AS spans""",
            )
        )


def split_on_repeats(
    documents: DataFrame,
    min_length: int = 400,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
    keep_first: bool = False,
) -> DataFrame:
    """Return each document's original ``row``, the ``spans`` to remove, and the remaining text ``pieces``.

    Pieces are split at byte offsets, so they may start or end mid-character. Null text is treated as empty, and
    empty input returns no rows. ``deduplicate_by_id`` runs first so duplicate rows do not match each other. A very
    long text is scanned in full by a single task, then compared in passages like any other.
    """
    documents = deduplicate_by_id(documents)
    spans_df = repeated_spans(documents, min_length, hot_threshold, keep_first)
    rows_df = documents.selectExpr("doc_id", "struct(*) AS row")
    return (
        rows_df.join(with_shuffle_join_hint(spans_df), "doc_id", "left")
        .selectExpr(
            "row",
            "coalesce(spans, array()) AS spans",
            "binary(coalesce(row.text, '')) AS data",
        )
        .selectExpr(
            "row",
            "spans",
            """zip_with(array(0L) || spans.end, spans.start || array(bigint(length(data))),
                (start, end) -> string(substring(data, start + 1, end - start))) AS pieces""",
        )
    )


def remove_repeats(
    documents: DataFrame, min_length: int = 400, keep_first: bool = False
) -> DataFrame:
    """Remove the duplicate spans found by ``split_on_repeats``, preserving all document columns.

    Partial UTF-8 characters are trimmed, ``n_chars`` is recomputed if present, and documents left with only
    whitespace are dropped. Documents without duplicate spans are returned unchanged.
    """
    has_repeats = expr("size(spans) > 0")
    # In hexadecimal, UTF-8 lead bytes start with C to F and continuation bytes with 8 to B.
    left_trim = "length(regexp_extract(hex(substr(binary(piece), 1, 3)), '^(?:[89AB].)*', 0)) div 2"
    tail_hex = "hex(substr(binary(concat('   ', piece)), -3))"
    right_trim = f"length(regexp_extract({tail_hex}, '([C-F].|[EF].[89AB].|F.[89AB].[89AB].)$', 1)) div 2"
    trim_sql = f"string(substr(binary(piece), 1 + {left_trim}, octet_length(piece) - {left_trim} - {right_trim}))"
    text_sql = f"array_join(transform(pieces, piece -> {trim_sql}), '')"
    updated_row = col("row").withField("text", col("rest"))
    if "n_chars" in documents.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("rest").cast(documents.schema["n_chars"].dataType)
        )
    df = split_on_repeats(documents, min_length, keep_first=keep_first).withColumn(
        "rest", when(has_repeats, expr(text_sql))
    )
    filtered_df = df.where(~has_repeats | col("rest").rlike(r"\S"))
    return filtered_df.select(
        when(has_repeats, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def _repeated_windows(
    texts: DataFrame, anchor_lengths: list[int], ctx: _SearchContext
) -> DataFrame:
    """Return disjoint runs (``id``, ``first``, ``windows``) of duplicate windows in ``texts`` (``id``, ``data``).

    Every examined passage has a match row, even if it is zero-length; all other passages are full duplicates. Each
    match therefore joins to a single location, regardless of how many copies the passage has.
    """
    if not anchor_lengths:
        return _compare_windows(texts, ctx)
    passages_df = _candidate_passages(
        texts, ctx.length, anchor_lengths[0], ctx.crowded_from, ctx.steps
    )
    dedup_aggs = F.min("origin").alias("origin"), count("*").alias("count")
    distinct_df = (
        passages_df.where("shard IS NOT NULL").groupBy("shard", "data").agg(*dedup_aggs)
    )
    shards_df = distinct_df.repartition("shard").sortWithinPartitions("shard")
    mark_matches = partial(_mark_long_matches, ctx.length, ctx.keep_first)
    matches_df = map_partitions(
        shards_df, mark_matches, "id binary, first long, windows long"
    )
    hot_df = passages_df.where("shard IS NULL")
    if not hot_df.isEmpty():
        hot_df = ctx.steps.store(
            hot_df.groupBy("data").agg(*dedup_aggs).withColumnRenamed("origin", "id")
        )
        examined_df = hot_df.where(ctx.is_examined).selectExpr(
            "id", "0L AS first", "0L AS windows"
        )
        refined_df = _repeated_windows(hot_df.drop("count"), anchor_lengths[1:], ctx)
        matches_df = matches_df.unionByName(examined_df).unionByName(
            refined_df.join(with_shuffle_join_hint(examined_df), "id", "left_semi")
        )
    locations_df = passages_df.selectExpr(
        "id", "start", "origin", f"length(data) - {ctx.length} + 1L AS all_windows"
    )
    joined_df = locations_df.join(
        matches_df.withColumnRenamed("id", "origin").hint("merge"), "origin", "left"
    )
    runs_df = joined_df.selectExpr(
        "id",
        "start + coalesce(first, 0) AS first",
        "coalesce(windows, all_windows) AS windows",
    )
    return runs_df.where("windows > 0")


def _compare_windows(texts: DataFrame, ctx: _SearchContext) -> DataFrame:
    """Find duplicate windows by grouping on their bytes, as the base case of ``_repeated_windows``.

    Every window here has a hot hash, so there are few enough distinct windows to compare them all.
    """
    count_sql = f"(length(data) - {ctx.length} + 1L)"
    windows_df = texts.selectExpr(
        "id", "data", f"explode(sequence(0L, {count_sql} - 1)) AS first"
    )
    retained_df = (
        windows_df.groupBy(expr(f"substr(data, first + 1, {ctx.length})"))
        .agg(F.min(struct("id", "first")).alias("origin"), count("*").alias("count"))
        .where(ctx.is_examined)
        .groupBy("origin.id")
        .agg(sort_array(collect_list("origin.first")).alias("gaps"))
    )
    runs_sql = f"""inline(zip_with(array(-1L) || coalesce(gaps, array()), coalesce(gaps, array()) || array({count_sql}),
        (gap, next) -> struct(gap + 1 AS first, next - gap - 1 AS windows)))"""
    return (
        texts.join(with_shuffle_join_hint(retained_df), "id", "left")
        .selectExpr("id", runs_sql)
        .where("windows > 0")
    )


def _candidate_passages(
    texts: DataFrame, length: int, anchor_length: int, hot_threshold: int, steps: Steps
) -> DataFrame:
    """Extract and materialize passages whose anchors occur more than once. Hot passages have a null ``shard``.

    ``origin`` encodes a passage's text id and start offset as an order-preserving binary key.
    """
    id_ddl = f"id {texts.schema['id'].dataType.simpleString()}"
    shard_key = expr(
        f"shiftleft(xxhash64(id), {32 - _SHARD_BITS}) | shiftright(first, {_SHARD_BITS})"
    )
    # Keep hot stretches separate so duplicates can be counted, unless there is no longer anchor to try.
    is_hot = f"uses >= {hot_threshold}"
    hot_shard_key = "0" if anchor_length == length else "anchor"
    with Steps(texts.sparkSession) as local_steps:
        find_anchors = partial(_anchor_windows, length, anchor_length)
        schema = f"{id_ddl}, anchor long, first int, windows int, period int, times int"
        stretches_df = local_steps.store(
            map_slices(texts, find_anchors, schema, "data", _SCAN_BATCH_BYTES)
        )
        anchors_df = local_steps.store(
            stretches_df.groupBy("anchor")
            .agg(
                count("*").alias("uses"),
                F.sum("times").alias("times"),
                F.min(shard_key).alias("place"),
            )
            .where("times > 1")
            .selectExpr(
                "anchor",
                f"if({is_hot}, {hot_shard_key}, place) AS place",
                f"{is_hot} AS crowded",
            )
        )
        stretches_agg = expr(
            "collect_list(struct(first, windows, period, times, place, crowded)) AS stretches"
        )
        candidates_df = local_steps.store(
            stretches_df.join(anchors_df.hint("shuffle_hash"), "anchor")
            .groupBy("id")
            .agg(stretches_agg)
        )
        extract, schema = (
            partial(_extract_passages, length),
            f"{id_ddl}, start long, shard long, data binary",
        )
        passages_df = map_slices(
            texts.join(with_shuffle_join_hint(candidates_df), "id"),
            extract,
            schema,
            "data",
            _SCAN_BATCH_BYTES,
        )
        id_bytes = (
            "id"
            if id_ddl == "id binary"
            else "unhex(lpad(hex(id ^ shiftleft(1L, 63)), 16, '0'))"
        )
        return steps.store(
            passages_df.withColumn(
                "origin", expr(f"concat({id_bytes}, unhex(lpad(hex(start), 8, '0')))")
            )
        )


def _anchor_windows(length: int, anchor_length: int, rows: pa.RecordBatch) -> Columns:
    texts = Texts.of(rows["data"])
    words = sliding_uint64(texts.data)
    lengths = texts.lengths
    minimizers = _minimizers(
        words & LOW_BYTE_MASKS[min(anchor_length, 8)], length - anchor_length + 1
    )
    is_boundary = np.append(flag_run_starts(minimizers), True)
    is_boundary[texts.offsets] = is_boundary[
        texts.offsets[1:][lengths >= length] - length + 1
    ] = True
    offsets = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(texts.offsets, offsets[:-1], "right") - 1
    in_bounds = offsets[:-1] + length <= texts.offsets[text_idx + 1]
    text_idx = text_idx[in_bounds]
    starts = offsets[:-1][in_bounds]
    window_counts = np.diff(offsets)[in_bounds]

    anchors = np.zeros(len(starts), np.uint64)
    anchor_starts = minimizers[starts].astype(np.int64)
    for offset in range(0, anchor_length, 8):
        anchors = mix(
            anchors
            ^ (
                words[anchor_starts + offset]
                & LOW_BYTE_MASKS[min(anchor_length - offset, 8)]
            )
        )
    # Periodic text selects the same anchors in every period, so collapse evenly spaced matching stretches into one row.
    order = np.lexsort((anchors, text_idx))
    text_idx = text_idx[order]
    anchors = anchors[order]
    starts = starts[order]
    window_counts = window_counts[order]
    is_new_key = flag_run_starts(text_idx, anchors, window_counts)
    period = np.diff(starts, prepend=0) * ~is_new_key
    bounds = run_offsets(is_new_key | flag_run_starts(period) & ~np.roll(is_new_key, 1))
    group_starts = bounds[:-1]
    return {
        "id": rows["id"].take(text_idx[group_starts]),
        "anchor": anchors[group_starts].view(np.int64),
        "first": starts[group_starts] - texts.offsets[text_idx[group_starts]],
        "windows": window_counts[group_starts],
        "period": period[bounds[1:] - 1],
        "times": np.diff(bounds),
    }


def _minimizers(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, choosing the leftmost on ties."""
    minima = (words + GOLDEN_RATIO_64) * GOLDEN_RATIO_64 & ~LOW_BYTE_MASKS[
        4
    ] | np.arange(len(words), dtype=np.uint64)
    minima = np.append(minima, np.full(window_size - 1, LOW_BYTE_MASKS[8]))
    span = 1
    while span < window_size:
        shift = min(span, window_size - span)
        minima = np.minimum(minima[:-shift], minima[shift:])
        span = span + shift
    return minima.astype(np.uint32)


def _extract_passages(length: int, rows: pa.RecordBatch) -> Columns:
    texts = Texts.of(rows["data"])
    counts, stretches = flatten_struct_lists(rows["stretches"])
    stretch_idx = parent_indices(stretches["times"])
    text_idx = parent_indices(counts)[stretch_idx]
    starts = stretches["first"][stretch_idx]
    starts = (
        starts + concat_ranges(0, stretches["times"]) * stretches["period"][stretch_idx]
    )
    order = np.lexsort((starts, text_idx))
    text_idx, starts = text_idx[order], starts[order]
    window_counts, shards, is_hot = (
        stretches[name][stretch_idx[order]] for name in ("windows", "place", "crowded")
    )

    is_group_start = flag_run_starts(text_idx, shards, is_hot)
    is_group_start[1:] |= starts[1:] != (starts + window_counts)[:-1]
    bounds = run_offsets(is_group_start)
    group_sizes = segment_sums(window_counts, bounds)
    num_chunks = -(-group_sizes // _PASSAGE_WINDOWS)
    group_starts = np.repeat(bounds[:-1], num_chunks)
    chunk_offsets = concat_ranges(0, num_chunks) * _PASSAGE_WINDOWS
    passage_starts = starts[group_starts] + chunk_offsets
    sizes = (
        np.minimum(np.repeat(group_sizes, num_chunks) - chunk_offsets, _PASSAGE_WINDOWS)
        + length
        - 1
    )
    positions = (texts.offsets[text_idx[group_starts]] + passage_starts).tolist()
    data = np.concatenate(
        [texts.data[pos : pos + size] for pos, size in zip(positions, sizes.tolist())]
    )
    return {
        "id": rows["id"].take(text_idx[group_starts]),
        "start": passage_starts,
        "shard": pa.array(shards[group_starts], mask=is_hot[group_starts]),
        "data": as_byte_strings(data, lengths_to_offsets(sizes)),
    }


def _rebatch_by_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of complete shards. The input must be sorted by shard."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = run_offsets(flag_run_starts(rows["shard"].to_numpy()))
        chunks = slice_by_weight(
            np.diff(Texts.of(rows["data"]).offsets[bounds]), _INDEX_BLOCK_BYTES
        )
        *complete_blocks, pending = (
            rows[bounds[chunk.start] : bounds[chunk.stop]] for chunk in chunks
        )
        yield from complete_blocks
    if pending is not None:
        yield pending


def _mark_long_matches(
    length: int, keep_first: bool, batches: Batches
) -> Iterator[Columns]:
    for block in _rebatch_by_shard(batches):
        shards = block["shard"].to_numpy()
        examined = keep_first | (block["count"].to_numpy() == 1)
        # Fully duplicated passages only need indexing as match targets for examined passages in the same shard.
        should_index = np.isin(shards, shards[examined])
        indexed_rows = block.filter(should_index)
        examined = np.flatnonzero(examined[should_index])
        passages = Texts.of(indexed_rows["data"])
        if keep_first:
            is_duplicate = _seen_before(
                RunIndex(passages).window_classes(length),
                passages,
                indexed_rows["origin"],
            )
        else:
            is_duplicate = np.zeros(len(passages.data), bool)
            for positions, match_lengths in RunIndex(passages).matching_statistics(
                examined
            ):
                is_duplicate[positions] = match_lengths >= length
        is_boundary = np.append(flag_run_starts(is_duplicate), True)
        is_boundary[passages.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        run_idx = np.flatnonzero(
            is_duplicate[bounds[:-1]] | np.isin(bounds[:-1], passages.offsets[examined])
        )
        passage_idx = np.searchsorted(passages.offsets, bounds[run_idx], "right") - 1
        yield {
            "id": indexed_rows["origin"].take(passage_idx),
            "first": bounds[run_idx] - passages.offsets[passage_idx],
            "windows": np.diff(bounds)[run_idx] * is_duplicate[bounds[run_idx]],
        }


def _seen_before(
    class_ids: np.ndarray, passages: Texts, origins: pa.Array
) -> np.ndarray:
    """Flag positions whose window equivalence class also occurs earlier in the corpus."""
    origin_order = pc.sort_indices(origins).to_numpy()
    corpus_order = concat_ranges(
        passages.offsets[origin_order], passages.lengths[origin_order]
    )
    seen = np.ones(len(class_ids), bool)
    seen[corpus_order[np.unique(class_ids[corpus_order], return_index=True)[1]]] = False
    return seen

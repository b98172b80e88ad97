"""Positional inverted index for phrase search, proximity search and benchmark contamination detection.

The index is partitioned by document. Each row is a segment covering a few megabytes of text, with its terms and each
term's sorted word positions, so no posting list grows with the corpus, even for the most frequent word.
A search broadcasts the phrases to every segment. For each phrase it starts from the posting list of the rarest term
and intersects it with the others, each shifted by the term's offset in the phrase.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmatlas.llm.arrays import (
    as_lists,
    as_structs,
    flag_run_starts,
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
    concat_ranges,
    sort_with_indices,
)
from firmatlas.llm.documents import (
    deduplicate_by_id,
    with_shuffle_join_hint,
    select_texts,
)
from firmatlas.llm.runtime import (
    Batches,
    Columns,
    Steps,
    map_partitions,
    map_slices,
    stored,
)
from firmatlas.llm.words import ALPHANUMERIC_LOWER_TABLE, Words
from firmatlas.sources.storage import WIDE_ROW_WRITE_OPTIONS

SEGMENT_SCHEMA = "doc_ids array<long>, n_words array<long>, terms array<binary>, frequencies binary, positions binary"
MATCH_SCHEMA = "doc_id long, item_id string, item_offset long, start long, end long"
OVERLAP_SCHEMA = (
    "doc_id long, spans array<struct<start: long, end: long>>, item_ids array<string>"
)

SEGMENT_BYTES = 4 << 20
ITEM_BLOCK_BYTES = 4 << 20
_CANDIDATE_BATCH_SIZE = 1 << 19
_NO_TERM, _ABSENT = -1, -2

# Batches of matches, each as parallel arrays of phrase index, document index, start and end.
Matches = Iterable[tuple[np.ndarray, ...]]


def build_index(
    documents: DataFrame, segment_bytes: int = SEGMENT_BYTES, steps: Steps | None = None
) -> DataFrame:
    """Build and materialize the inverted index, using ``steps`` if given, and return one row per segment.

    Null text has no words, duplicate ids are resolved by ``deduplicate_by_id``, and other columns are ignored. A very
    long text gets its own segment, and empty input produces no segments.
    """
    segments = map_slices(
        select_texts(deduplicate_by_id(documents)),
        _index_segment,
        SEGMENT_SCHEMA,
        limit=segment_bytes,
    )
    return (steps or Steps(documents.sparkSession)).store(
        segments, WIDE_ROW_WRITE_OPTIONS
    )


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Find all occurrences of each sliding window of ``window`` words from ``items`` (``item_id``, ``text``).

    A shorter item forms a single window, and an item without words has none. A match covers the document's words
    in ``[start, end)``; ``item_offset`` is the window's position in the item. Up to ``slop`` other words may appear
    between the window's words, and only the shortest match is returned for each start.
    The items are broadcast in blocks of about ``block_bytes``, with one index scan per block.
    """
    return _search_index(
        index, items, window, slop, block_bytes, _list_matches, MATCH_SCHEMA
    )


def find_overlaps(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Search like ``find_matches``, merging matches map-side into each document's covered ``spans`` and ``item_ids``.

    Returns one row per matching document and item block, however repetitive their text is.
    """
    return _search_index(
        index, items, window, slop, block_bytes, _merge_matches, OVERLAP_SCHEMA
    )


def measure_contamination(index: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return ``n_words``, ``n_hit`` (words covered by overlaps) and sorted ``item_ids`` for each indexed document.

    Item ids are deduplicated. An item with a null id counts towards ``n_hit`` but is not listed.
    """
    covered_words_expr = """aggregate(
        array_sort(flatten(collect_list(spans))),
        struct(0L AS words, 0L AS reach),
        (done, span) -> struct(
            done.words + greatest(span.end - greatest(span.start, done.reach), 0) AS words,
            greatest(span.end, done.reach) AS reach)
    ).words"""
    item_ids_expr = (
        "array_distinct(array_compact(flatten(collect_list(item_ids)))) AS item_ids"
    )
    hits = overlaps.groupBy("doc_id").agg(
        expr(covered_words_expr).alias("n_hit"), expr(item_ids_expr)
    )
    documents = index.selectExpr(
        "inline(arrays_zip(doc_ids, n_words)) AS (doc_id, n_words)"
    )
    return documents.join(hits, "doc_id", "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "array_sort(coalesce(item_ids, array())) AS item_ids",
    )


def decontaminate(
    documents: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the documents that match no item window, preserving all columns."""
    with Steps(documents.sparkSession) as steps:
        overlaps = find_overlaps(
            build_index(documents, steps=steps), items, window, slop
        )
    return deduplicate_by_id(documents).join(
        with_shuffle_join_hint(overlaps.select("doc_id").distinct()),
        "doc_id",
        "left_anti",
    )


def _search_index(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slop: int,
    block_bytes: int,
    report: Callable,
    schema: str,
) -> DataFrame:
    if window < 1 or slop < 0:
        raise ValueError("a window has at least one word, and slop is not negative")
    results = []
    for block in _item_blocks(items, block_bytes):
        broadcast_block = index.sparkSession.sparkContext.broadcast(block)
        results.append(
            stored(
                map_partitions(
                    index,
                    partial(_search_segments, broadcast_block, window, slop, report),
                    schema,
                )
            )
        )
        broadcast_block.destroy()
    return reduce(DataFrame.unionByName, results)


def _index_segment(rows: pa.RecordBatch) -> Columns:
    words = Words.of(rows["text"], ALPHANUMERIC_LOWER_TABLE)
    _, positions = sort_with_indices(words.ids)
    return {
        "doc_ids": as_lists(rows["doc_id"], [0, len(rows)]),
        "n_words": [words.counts],
        "terms": as_lists(words.vocabulary, [0, len(words.vocabulary)]),
        "frequencies": [np.bincount(words.ids).astype("<i4").tobytes()],
        "positions": [np.diff(positions, prepend=0).astype("<i4").tobytes()],
    }


def _item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    block, size = [], 0
    for item_id, text in items.selectExpr(
        "string(item_id)", "binary(coalesce(text, ''))"
    ).toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(item_id or " ") + len(text)
    yield block


@dataclass(frozen=True)
class _Segment:
    """A segment's sorted postings, packed as ``term << 32 | position`` so one binary search call covers many lists."""

    postings: np.ndarray
    term_offsets: np.ndarray
    document_offsets: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch) -> "_Segment":
        frequencies = np.frombuffer(row["frequencies"][0].as_buffer(), "<i4")
        positions = np.cumsum(np.frombuffer(row["positions"][0].as_buffer(), "<i4"))
        postings = np.append(
            parent_indices(frequencies) << 32 | positions, np.iinfo(np.int64).max
        )
        return cls(
            postings,
            lengths_to_offsets(frequencies),
            lengths_to_offsets(row["n_words"].flatten().to_numpy()),
        )

    def search(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of (phrase, document, start, end) matches for ``phrases``, given as rows of term ids."""
        frequencies = np.append(np.diff(self.term_offsets), len(self.postings))[phrases]
        rarest_first = np.argsort(frequencies, axis=1)
        for chunk in slice_by_weight(
            frequencies.min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            phrase_idx, start = self._intersect(
                phrases[chunk], rarest_first[chunk], slop
            )
            terms = phrases[chunk][phrase_idx]
            length = (terms != _NO_TERM).sum(axis=1)
            end = self._shortest_ends(terms, start) if slop else start + length
            doc_idx = np.searchsorted(self.document_offsets, start, "right") - 1
            is_match = (end - start <= length + slop) & (
                end <= self.document_offsets[doc_idx + 1]
            )
            base = self.document_offsets[doc_idx[is_match]]
            yield phrase_idx[is_match] + chunk.start, doc_idx[is_match], start[
                is_match
            ] - base, end[is_match] - base

    def _intersect(
        self, phrases: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find starts where a phrase's first term occurs and each other term is at most ``slop`` past its offset."""
        offset = rarest_first[:, 0]
        term = phrases[np.arange(len(phrases)), offset]
        counts = np.diff(self.term_offsets)[term]
        phrase_idx = parent_indices(counts)
        start = (
            self.postings[concat_ranges(self.term_offsets[term], counts)] & 0xFFFFFFFF
        ) - offset[phrase_idx]
        start = start[:, None] - np.arange(slop + 1)
        candidates = np.unique(((phrase_idx[:, None] << 32) + start)[start >= 0])
        phrase_idx = candidates >> 32
        start = candidates & 0xFFFFFFFF
        for offsets in rarest_first.T:
            offset = offsets[phrase_idx]
            term = phrases[phrase_idx, offset]
            gap = self._next_position(term, start + offset) - start - offset
            is_candidate = (term == _NO_TERM) | (gap <= slop * (offset > 0))
            phrase_idx = phrase_idx[is_candidate]
            start = start[is_candidate]
        return phrase_idx, start

    def _shortest_ends(self, terms: np.ndarray, start: np.ndarray) -> np.ndarray:
        end = start
        for term in terms.T:
            end = np.where(term == _NO_TERM, end, self._next_position(term, end) + 1)
        return end

    def _next_position(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the term's first occurrence at or after ``position``, or a sentinel past all positions if none."""
        base = np.maximum(term, 0) << 32
        return np.minimum(
            self.postings[np.searchsorted(self.postings, base + position)] - base,
            1 << 31,
        )


@dataclass(frozen=True)
class _Windows:
    """The sliding windows of an item block, grouped into distinct ``phrases`` so each phrase is searched once."""

    vocabulary: pa.Array
    phrases: np.ndarray
    offsets: np.ndarray
    item_ids: pa.Array
    item: np.ndarray
    item_offset: np.ndarray

    @classmethod
    def of(cls, block: list[tuple[str | None, bytes]], window: int) -> "_Windows":
        words = Words.of(
            pa.array([text for _, text in block], pa.binary()), ALPHANUMERIC_LOWER_TABLE
        )
        counts = np.maximum(words.counts - window + 1, words.counts > 0)
        item_idx = parent_indices(counts)
        item_offset = concat_ranges(0, counts)
        positions = (words.offsets[item_idx] + item_offset)[:, None] + np.arange(window)
        terms = np.where(
            positions < words.offsets[item_idx + 1, None],
            words.ids.take(positions, mode="clip"),
            _NO_TERM,
        )
        phrases, phrase_idx, window_counts = np.unique(
            terms, axis=0, return_inverse=True, return_counts=True
        )
        order = np.argsort(phrase_idx)
        item_ids = pa.array([item_id for item_id, _ in block], pa.string())
        return cls(
            words.vocabulary,
            phrases,
            lengths_to_offsets(window_counts),
            item_ids,
            item_idx[order],
            item_offset[order],
        )

    def spelling(self, phrase_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand phrases to their windows, returning parallel arrays of position in ``phrase_idx`` and window index."""
        window_counts = np.diff(self.offsets)[phrase_idx]
        return parent_indices(window_counts), concat_ranges(
            self.offsets[phrase_idx], window_counts
        )


def _search_segments(
    block: Broadcast, window: int, slop: int, report: Callable, batches: Batches
) -> Iterator[Columns]:
    windows = _Windows.of(block.value, window)
    for row in (
        batch.slice(row_idx, 1) for batch in batches for row_idx in range(len(batch))
    ):
        terms = pc.index_in(
            windows.vocabulary, row["terms"].flatten().cast(pa.large_binary())
        ).fill_null(_ABSENT)
        local_phrases = np.append(terms.to_numpy(), _NO_TERM)[windows.phrases]
        candidates, segment = np.flatnonzero(
            (local_phrases != _ABSENT).all(axis=1)
        ), _Segment.of(row)
        matches = (
            (candidates[phrase_idx], *location)
            for phrase_idx, *location in segment.search(local_phrases[candidates], slop)
        )
        yield from report(
            windows, row["doc_ids"].flatten(), segment.document_offsets, matches
        )


def _list_matches(
    windows: _Windows, doc_ids: pa.Array, _: np.ndarray, matches: Matches
) -> Iterator[Columns]:
    for phrase_idx, doc_idx, start, end in matches:
        match_idx, window_idx = windows.spelling(phrase_idx)
        yield {
            "doc_id": doc_ids.take(doc_idx[match_idx]),
            "item_id": windows.item_ids.take(windows.item[window_idx]),
            "item_offset": windows.item_offset[window_idx],
            "start": start[match_idx],
            "end": end[match_idx],
        }


def _merge_matches(
    windows: _Windows, doc_ids: pa.Array, offsets: np.ndarray, matches: Matches
) -> Iterator[Columns]:
    coverage_deltas = np.zeros(offsets[-1] + 1, np.int32)
    doc_items = np.empty(0, np.int64)
    for phrase_idx, doc_idx, start, end in matches:
        np.add.at(coverage_deltas, offsets[doc_idx] + start, 1)
        np.add.at(coverage_deltas, offsets[doc_idx] + end, -1)
        doc_phrases = np.unique(doc_idx << 32 | phrase_idx)
        for chunk in slice_by_weight(
            np.diff(windows.offsets)[doc_phrases & 0xFFFFFFFF], _CANDIDATE_BATCH_SIZE
        ):
            match_idx, window_idx = windows.spelling(doc_phrases[chunk] & 0xFFFFFFFF)
            doc_items = np.union1d(
                doc_items,
                doc_phrases[chunk][match_idx] >> 32 << 32 | windows.item[window_idx],
            )
    is_covered = np.cumsum(coverage_deltas) > 0
    is_boundary = flag_run_starts(is_covered)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1][is_covered[boundaries[:-1]]]
    ends = boundaries[1:][is_covered[boundaries[:-1]]]
    matched_docs = np.unique(doc_items >> 32)
    bases = offsets[np.searchsorted(offsets, starts, "right") - 1]
    spans = as_structs(start=starts - bases, end=ends - bases)
    item_ids = windows.item_ids.take(doc_items & 0xFFFFFFFF)
    yield {
        "doc_id": doc_ids.take(matched_docs),
        "spans": as_lists(
            spans,
            np.append(np.searchsorted(starts, offsets[matched_docs]), len(starts)),
        ),
        "item_ids": as_lists(
            item_ids,
            np.append(np.searchsorted(doc_items >> 32, matched_docs), len(doc_items)),
        ),
    }

"""Detect and collapse periodic runs: consecutive repeats in a text, such as the output of a model stuck in a loop.

In a run of period q, enough consecutive words equal the word q positions later that one of them lies on a sampling
grid whose spacing grows with q. Across all periods there are O(n log n) grid points (a harmonic sum). Two longest
common extension (LCE) queries on the text's grammar expand a grid point to the exact boundaries of its run.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from firmatlas.llm.arrays import (
    as_lists,
    as_structs,
    flag_run_starts,
    parent_indices,
    slice_by_weight,
    concat_ranges,
)
from firmatlas.llm.documents import select_texts
from firmatlas.llm.recompression import Grammar
from firmatlas.llm.runtime import Columns, map_slices
from firmatlas.llm.words import WHITE_SPACE_TABLE, Words

GRID_BATCH_SIZE = 1 << 18
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_periodic_runs(
    documents: DataFrame, min_words: int = 6, min_exponent: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs`` (sorted by start and period) and ``collapsed`` text.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal span of at least
    ``min_words`` words that repeats its smallest period at least ``min_exponent`` times. Runs may overlap and nest.
    The collapsed text drops every word that lies in a run after its first period, and joins the remaining words
    with single spaces.

    Null, empty or blank text has no words and collapses to an empty string. Rows are processed independently, so
    null and duplicate ids are preserved, and empty input gives empty output. Other columns are ignored. No shuffle
    is needed. Long texts are not split: one task searches all periods and needs about 200 bytes per word.
    """
    if min_exponent < 2:
        raise ValueError("a run holds its period at least twice")
    return map_slices(
        select_texts(documents),
        partial(_describe_runs, min_words, min_exponent),
        SCHEMA,
    )


def find_runs(
    word_ids: np.ndarray, word_counts: np.ndarray, min_words: int, min_exponent: int
) -> np.ndarray:
    """Return the starts, lengths and periods of the runs in concatenated texts, sorted by start and period."""
    sequence, text_starts = _add_sentinels(word_ids, word_counts)
    grammar = Grammar.of(sequence)
    reversed_grammar = grammar.mirrored()
    run_batches = [np.empty((3, 0), np.int64)]
    for points, periods in _harmonic_grid(
        text_starts, word_counts, min_words, min_exponent
    ):
        right_lce = grammar.extensions(points, points + periods)
        matching = np.flatnonzero(right_lce)
        points = points[matching]
        periods = periods[matching]
        right_lce = right_lce[matching]
        left_lce = reversed_grammar.extensions(
            len(sequence) - points, len(sequence) - points - periods
        )
        # Emit each run only from its first grid point to avoid duplicates.
        spacing = _grid_spacing(periods, min_words, min_exponent)
        is_run = (left_lce < spacing) & (left_lce + right_lce >= spacing)
        run_batches.append(
            np.stack([points - left_lce, left_lce + right_lce + periods, periods])[
                :, is_run
            ]
        )
    runs = np.concatenate(run_batches, axis=1)

    # Deduplicate by span, keeping the smallest period. Only multiples of a run's period produce the same span.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, flag_run_starts(runs[0], runs[1])]
    runs[0] -= np.searchsorted(text_starts, runs[0], "right")
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _add_sentinels(
    word_ids: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Surround each text with unique sentinels that stop LCE queries. Return the sequence and the new text starts."""
    boundaries = np.append(0, np.cumsum(word_counts))
    sentinels = np.arange(len(boundaries))
    return (
        np.insert(word_ids + len(sentinels), boundaries, sentinels),
        (boundaries + sentinels + 1)[:-1],
    )


def _grid_spacing(periods: np.ndarray, min_words: int, min_exponent: int) -> np.ndarray:
    """Return, per period, how many consecutive words of the shortest valid run equal the word one period later."""
    return np.maximum(min_words, min_exponent * periods) - periods


def _harmonic_grid(
    text_starts: np.ndarray, word_counts: np.ndarray, min_words: int, min_exponent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the grid points of every text and period, along with their periods, in bounded batches."""
    text_idx = parent_indices(word_counts // min_exponent)
    periods = concat_ranges(1, word_counts // min_exponent)
    spacings = _grid_spacing(periods, min_words, min_exponent)
    sizes = (word_counts[text_idx] - periods) // spacings
    for chunk in slice_by_weight(sizes, GRID_BATCH_SIZE):
        origin, spacing, period = (
            np.repeat(values, sizes[chunk])
            for values in (
                text_starts[text_idx[chunk]] - 1,
                spacings[chunk],
                periods[chunk],
            )
        )
        yield origin + spacing * concat_ranges(1, sizes[chunk]), period


def _describe_runs(min_words: int, min_exponent: int, batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"], WHITE_SPACE_TABLE)
    starts, lengths, periods = find_runs(
        words.ids, words.counts, min_words, min_exponent
    )
    offsets = np.searchsorted(starts, words.offsets)
    runs = as_structs(
        start=starts - np.repeat(words.offsets[:-1], np.diff(offsets)),
        length=lengths,
        period=periods,
    )

    repeat_starts, repeat_ends = (
        np.bincount(starts + shift, minlength=len(words.ids) + 1)
        for shift in (periods, lengths)
    )
    retained_idx = np.flatnonzero(np.cumsum(repeat_starts - repeat_ends)[:-1] == 0)
    retained_words = as_lists(
        words.vocabulary.take(words.ids[retained_idx]),
        np.searchsorted(retained_idx, words.offsets),
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "runs": as_lists(runs, offsets),
        "collapsed": pc.binary_join(retained_words, pa.scalar(b" ", pa.large_binary())),
    }

"""Run-length Burrows-Wheeler transform (BWT) index over a block of passages (Gagie, Navarro and Prezza, 2020).

The BWT of repetitive text consists of long runs of the same symbol. The index stores a few integers per run and
samples the suffix array only at run boundaries.
"""

from collections.abc import Iterator

import numpy as np

from firmatlas.llm.arrays import (
    flag_run_starts,
    lengths_to_offsets,
    run_offsets,
    sort_with_indices,
    sliding_uint64,
)
from firmatlas.llm.words import Texts

_SENTINEL, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_WORD = 4


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Return the rank of each suffix (the inverse suffix array). The last symbol must be the unique minimum.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    prefix_length = _SYMBOLS_PER_WORD
    padded = np.append(symbols, [_SENTINEL] * prefix_length)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + size]
    ranks = np.empty(size, np.int32)
    suffixes = np.arange(size)
    positions = np.arange(size, dtype=np.int32)
    while len(suffixes):
        keys, order = sort_with_indices(keys)
        suffixes = suffixes[order]
        is_group_start = flag_run_starts(keys)
        ranks[suffixes] = group_ranks = np.maximum.accumulate(
            positions * is_group_start
        )
        tied_idx = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        suffixes = suffixes[tied_idx]
        positions = positions[tied_idx]
        keys = (
            group_ranks[tied_idx].astype(np.int64) << size.bit_length()
            | ranks[suffixes + prefix_length]
        )
        prefix_length *= 2
    return ranks


class RunIndex:
    """Stores each BWT run's first row, LF-mapping offset, and longest common prefix (LCP) lengths at its boundaries."""

    def __init__(self, passages: Texts):
        self._offsets = passages.offsets
        symbols = np.insert(
            passages.data + np.uint16(_FIRST_BYTE), passages.offsets[1:], _SEPARATOR
        )
        symbols = np.append(symbols, np.uint16(_SENTINEL))
        ranks = suffix_ranks(symbols)
        suffix_array = np.empty_like(ranks)
        bwt = np.empty_like(symbols)
        suffix_array[ranks], bwt[ranks] = np.arange(len(ranks)), np.roll(symbols, 1)
        self._end_rows = ranks[passages.offsets[1:] + np.arange(len(passages.lengths))]
        self._bounds = run_offsets(flag_run_starts(bwt)).astype(np.int32)
        starts = self._bounds[:-1]
        ends = self._bounds[1:] - 1

        # LF-mapping orders runs by symbol, placing each run's first suffix directly after another run's last suffix.
        lf_order = np.argsort(bwt[starts], kind="stable")
        self._steps, self._above, self._below = np.zeros((3, len(starts)), np.int32)
        self._steps[lf_order] = (
            lengths_to_offsets(np.diff(self._bounds)[lf_order])[:-1] - starts[lf_order]
        )
        first_samples, last_samples = (
            (suffix_array[rows[lf_order]] - 1) % len(ranks) for rows in (starts, ends)
        )
        lcp = _common_prefixes(symbols, last_samples[:-1], first_samples[1:])
        self._below[lf_order[:-1]], self._above[lf_order[1:]] = lcp, lcp

    @property
    def runs(self) -> int:
        return len(self._steps)

    def matching_statistics(
        self, passage_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching statistics by traversing the given passages backwards in lockstep, one byte per step.

        Each step yields byte positions and, for each one, the length of the longest substring starting there that
        also occurs elsewhere in the block.
        """
        return (
            (pos, np.maximum(lcp_prev, lcp_next))
            for pos, _, lcp_prev, lcp_next in self._stream(passage_idx)
        )

    def window_classes(self, length: int) -> np.ndarray:
        """Return an equivalence class id per byte position, shared by positions with the same next ``length`` bytes."""
        ranks = np.empty(self._offsets[-1], np.int32)
        is_class_start = np.ones(self._bounds[-1], bool)
        for positions, rows, lcp_prev, _ in self._stream(
            np.arange(len(self._end_rows))
        ):
            ranks[positions], is_class_start[rows] = rows, lcp_prev < length
        return np.cumsum(is_class_start)[ranks]

    def _stream(self, passage_idx: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield byte positions, their BWT rows, and their LCP lengths with the previous and next rows.

        Within a run, each LCP grows by one byte per step; at a run boundary it resets to the sampled value.
        """
        lengths = np.diff(self._offsets)
        passage_idx = passage_idx[np.argsort(-lengths[passage_idx])]
        active_counts = np.searchsorted(
            -lengths[passage_idx], -np.arange(lengths[passage_idx].max(initial=0))
        )
        rows = self._end_rows[passage_idx]
        ends = self._offsets[passage_idx + 1]
        lcp_prev = lcp_next = np.zeros(len(passage_idx), np.int32)
        last_rows = self._bounds[1:] - 1
        for step, num_active in enumerate(active_counts.tolist(), 1):
            rows = rows[:num_active]
            run_idx = last_rows.searchsorted(rows)
            lcp_prev = np.where(
                rows == self._bounds[run_idx],
                self._above[run_idx],
                lcp_prev[:num_active] + 1,
            )
            lcp_next = np.where(
                rows == last_rows[run_idx],
                self._below[run_idx],
                lcp_next[:num_active] + 1,
            )
            rows = rows + self._steps[run_idx]
            yield ends[:num_active] - step, rows, np.minimum(
                lcp_prev, step
            ), np.minimum(lcp_next, step)


def _common_prefixes(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length of the suffixes at each pair of distinct positions."""
    words = sliding_uint64(symbols)
    lengths = np.empty(len(left), np.int32)
    pairs, offset = np.arange(len(left)), 0
    while len(pairs):
        diff_bits = words[left + offset] ^ words[right + offset]
        lengths[pairs] = (
            np.int32(offset)
            + np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 16
        )
        match_idx = np.flatnonzero(diff_bits == 0)
        pairs = pairs[match_idx]
        left = left[match_idx]
        right = right[match_idx]
        offset = offset + _SYMBOLS_PER_WORD
    return lengths

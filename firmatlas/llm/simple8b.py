"""Simple-8b encoding (Anh and Moffat, 2010) of unsigned 32-bit ids, in independently decodable blocks.

The top four bits of a 64-bit word select how many values are packed into the other 60. One large id would widen
every slot in its word, so it is escaped: its slot holds 0, and the id minus the escape threshold is appended
after the block's last id. All other ids are stored as ``id + 1``.
"""

from dataclasses import dataclass

import numpy as np

from firmatlas.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums

# Values per word and bits per value for each of the 16 selectors.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS

BLOCK_IDS = 1024
ESCAPE_THRESHOLD = (1 << 15) - 1
_SELECTOR_SHIFT = np.uint64(60)


@dataclass(frozen=True)
class EncodedIds:
    """Simple-8b encoded ids. Block ``b`` holds id range ``id_offsets[b:b + 2]`` in words ``word_offsets[b:b + 2]``."""

    words: np.ndarray
    word_offsets: np.ndarray
    id_offsets: np.ndarray
    escape_from: int

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids at positions ``[start, stop)``, unpacking only their blocks in one vectorized pass."""
        stop = self.id_offsets[-1] if stop is None else stop
        first_block = np.searchsorted(self.id_offsets, start, "right") - 1
        blocks = slice(first_block, np.searchsorted(self.id_offsets, stop) + 1)
        word_offsets = self.word_offsets[blocks]
        id_offsets = self.id_offsets[blocks]
        values, value_offsets = _unpack(self.words[word_offsets[0] : word_offsets[-1]])
        bounds = value_offsets[word_offsets - word_offsets[0]]
        id_counts = np.diff(id_offsets)
        slots = values[concat_ranges(bounds[:-1], id_counts)]
        ids = slots - np.uint32(1)
        ids[slots == 0] = (
            values[concat_ranges(bounds[:-1] + id_counts, np.diff(bounds) - id_counts)]
            + self.escape_from
        )
        return ids[start - id_offsets[0] : stop - id_offsets[0]]


def encode(
    ids: np.ndarray, block_size: int = BLOCK_IDS, escape_from: int = ESCAPE_THRESHOLD
) -> EncodedIds:
    ids = ids.astype(np.uint32, copy=False)
    id_offsets = np.append(np.arange(0, len(ids), block_size), len(ids))
    is_escaped = ids >= escape_from
    id_counts = np.diff(id_offsets)
    escape_counts = segment_sums(is_escaped, id_offsets)
    bounds = lengths_to_offsets(id_counts + escape_counts)
    values = np.empty(bounds[-1], np.uint32)
    values[concat_ranges(bounds[:-1], id_counts)] = (ids + np.uint32(1)) * ~is_escaped
    values[concat_ranges(bounds[:-1] + id_counts, escape_counts)] = ids[
        is_escaped
    ] - np.uint32(escape_from)
    selectors = _densest_selectors(values, bounds)
    starts = _word_starts(selectors, bounds)
    return EncodedIds(
        _pack(values, starts, selectors[starts]),
        np.searchsorted(starts, bounds),
        id_offsets,
        escape_from,
    )


def concatenate(parts: list[EncodedIds]) -> EncodedIds:
    """Concatenate the blocks of several encoded sequences, which must share the same escape threshold."""
    return EncodedIds(
        np.concatenate([part.words for part in parts]),
        lengths_to_offsets(
            np.concatenate([np.diff(part.word_offsets) for part in parts])
        ),
        lengths_to_offsets(
            np.concatenate([np.diff(part.id_offsets) for part in parts])
        ),
        parts[0].escape_from,
    )


def _densest_selectors(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values without crossing a block boundary."""
    max_bits = np.frexp(values)[1].astype(np.uint8)
    remaining = (
        (np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(values)))
        .clip(max=COUNTS[0])
        .astype(np.uint8)
    )
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    span = 1
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        # Each count is at most twice the previous one, so two overlapping spans cover the new span.
        max_bits[: span - count] = np.maximum(
            max_bits[: span - count], max_bits[count - span :]
        )
        selectors -= (max_bits <= width) & (remaining >= count)
        span = count
    return selectors


def _word_starts(selectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each word's start index under greedy packing, advancing all blocks by one word per iteration."""
    is_word_start = np.zeros(len(selectors), bool)
    positions, ends = bounds[:-1], bounds[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        unfinished = positions < ends
        positions = positions[unfinished]
        ends = ends[unfinished]
    return np.flatnonzero(is_word_start)


def _pack(values: np.ndarray, starts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for word_indices, slots, width in _group_by_selector(selectors):
        fields = values[starts[word_indices] + slots].astype(np.uint64) << (
            slots * width
        ).astype(np.uint64)
        words[word_indices] |= np.bitwise_or.reduce(fields)
    return words


def _unpack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    offsets = lengths_to_offsets(COUNTS[selectors])
    values = np.empty(offsets[-1], np.uint32)
    for word_indices, slots, width in _group_by_selector(selectors):
        fields = words[word_indices] >> (slots * width).astype(np.uint64)
        values[offsets[word_indices] + slots] = fields & np.uint64((1 << width) - 1)
    return values, offsets


def _group_by_selector(selectors: np.ndarray):
    """Yield the word indices, slot indices (as a column vector) and bit width for each selector in use."""
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        yield np.flatnonzero(selectors == selector), np.arange(COUNTS[selector])[
            :, None
        ], int(WIDTHS[selector])

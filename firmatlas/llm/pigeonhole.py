"""Partition-based signatures for exact set similarity joins (Deng, Li, Wen and Feng, 2015).

Sets are grouped into size bands, and each band hashes the token universe into its own number of segments. Two
similar sets differ in at most ``slack`` tokens, so each set allocates a probe budget of ``slack + 1`` units across
its segments. The first unit probes for sets with an identical segment, and the second for sets whose segment has one
token added or removed. By the pigeonhole principle, every similar set has a segment that differs by fewer tokens
than the units allocated to it.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from firmatlas.llm.arrays import (
    GOLDEN_RATIO_64,
    flag_run_starts,
    mix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from firmatlas.llm.words import WHITE_SPACE_LOWER_TABLE, Texts, Words

# A join key is the hash of a segment's tokens, with the band and two flags in its low byte.
BAND, EMPTY, DELETION = 0x3F, 0x40, 0x80

_SKETCH_BITS_PER_SEGMENT = 16


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased ``width``-word shingles. Shorter text gives one shingle, or none if blank."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


@dataclass(frozen=True)
class TokenSets:
    """Sets of 64-bit tokens, each in ascending order."""

    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> "TokenSets":
        """Build a set of hashed ``shingles`` for each text."""
        words = Words.of(texts, WHITE_SPACE_LOWER_TABLE)
        starts = words.offsets[:-1] + width * np.arange(len(texts))
        padded = np.zeros(len(words.ids) + width * (len(texts) + 1), np.uint64)
        padded[concat_ranges(starts, words.counts)] = Texts.of(
            words.vocabulary
        ).hashes()[words.ids]
        hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            hashes = hashes * GOLDEN_RATIO_64 + padded[shift : shift - width]
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        tokens = mix(hashes[concat_ranges(starts, counts)])
        offsets = lengths_to_offsets(counts)
        for text_tokens in np.split(tokens, offsets[1:-1]):
            text_tokens.sort()
        distinct_mask = flag_run_starts(tokens, parent_indices(counts))
        return cls(tokens[distinct_mask], segment_sums(distinct_mask, offsets))

    def take(self, indices: np.ndarray) -> "TokenSets":
        return TokenSets(
            self.tokens[
                concat_ranges(
                    lengths_to_offsets(self.sizes)[indices], self.sizes[indices]
                )
            ],
            self.sizes[indices],
        )

    def slots(self, bucket_counts: np.ndarray) -> np.ndarray:
        """Split the token range into ``bucket_counts`` buckets per set and return each token's global bucket index."""
        high_bits = (self.tokens >> np.uint64(32)).view(np.int64)
        return np.repeat(lengths_to_offsets(bucket_counts)[:-1], self.sizes) + (
            high_bits * np.repeat(bucket_counts, self.sizes) >> 32
        )


@dataclass(frozen=True)
class Partitioning:
    """Size bands, where band ``b`` covers ``(2**(b - 1), 2**b]``. A pair is joined in its larger set's band."""

    threshold: Fraction

    def allowed_difference(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size of two similar sets, given the sum of their sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the number of bands per set, and the band and slack of each (set, band) pair."""
        max_match_size = sizes * self.threshold.denominator // self.threshold.numerator
        first_band, last_band = (
            np.frexp(size - 1)[1].astype(np.int64) for size in (sizes, max_match_size)
        )
        counts = (last_band - first_band + 1) * (sizes > 0)
        band = concat_ranges(first_band, counts)
        set_idx = parent_indices(counts)
        return (
            counts,
            band,
            self.allowed_difference(
                sizes[set_idx] + np.minimum(max_match_size[set_idx], 1 << band)
            ),
        )

    def segments(self, bands: np.ndarray) -> np.ndarray:
        """Return each band's segment count, with 1/8 headroom so even its largest sets can skip frequent segments."""
        min_segments = self.allowed_difference(2 << bands.astype(np.int64)) + 1
        return min_segments + min_segments // 8

    def keys(
        self, sets: TokenSets, bands: np.ndarray, deletions: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, segment and join key of each segment subset and, optionally, its one-token deletions."""
        counts = self.segments(bands)
        set_idx = parent_indices(counts)
        segment = concat_ranges(0, counts)
        slots = sets.slots(counts)
        subset_sums = segment_sums(
            sets.tokens, lengths_to_offsets(np.bincount(slots, minlength=len(set_idx)))
        )
        flags = bands[set_idx].astype(np.int64)
        if deletions:
            set_idx = np.append(set_idx, set_idx[slots])
            segment = np.append(segment, segment[slots])
            subset_sums = np.append(subset_sums, subset_sums[slots] - sets.tokens)
            flags = np.append(flags, flags[slots] | DELETION)
        hashes = mix(subset_sums + mix(segment)).view(np.int64)
        return set_idx, segment, hashes << 8 | flags | EMPTY * (subset_sums == 0)

    def sketches(
        self, sets: TokenSets, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parity bitmaps as bytes and offsets.

        Within a band, the Hamming distance of two bitmaps is at most the size of their sets' symmetric difference.
        """
        bits = -(-self.segments(bands) * _SKETCH_BITS_PER_SEGMENT // 64) * 64
        return np.packbits(
            np.bincount(sets.slots(bits), minlength=bits.sum()) & 1
        ), lengths_to_offsets(bits // 8)


def allocate_probe_budget(
    first_costs: np.ndarray,
    second_costs: np.ndarray,
    segment_counts: np.ndarray,
    budgets: np.ndarray,
) -> np.ndarray:
    """Greedily allocate each set's probe budget to its cheapest segments, at most two units per segment.

    The costs are the numbers of candidates that a segment's first and second unit would generate.
    """
    costs = np.stack(
        [first_costs, np.maximum(first_costs, second_costs)], axis=1
    ).ravel()
    cheapest_first = np.lexsort((costs, parent_indices(2 * segment_counts)))
    selected = cheapest_first[
        concat_ranges(2 * lengths_to_offsets(segment_counts)[:-1], budgets)
    ]
    return np.bincount(selected // 2, minlength=len(first_costs))

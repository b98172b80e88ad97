"""Run-length grammar construction by recompression, with longest common extension (LCE) queries.

Recompression alternates two steps. Block compression replaces each maximal run of one symbol with a rule
``X -> a^k``. Pair compression partitions the alphabet into left and right sets and replaces each left-right pair
with a rule ``X -> ab``. Both depend only on symbols, never on position, so equal substrings are parsed identically
except for one rule at each end per level. An LCE query therefore takes two steps per level for any match length.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

from firmatlas.llm.arrays import flag_run_starts, run_offsets, sort_with_indices

Cursors = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Level:
    """One derivation level: its symbols and the boundary offsets of the next level's rules."""

    symbols: np.ndarray
    cuts: np.ndarray
    has_blocks: bool

    def mirrored(self) -> "Level":
        return Level(
            self.symbols[::-1], self.cuts[-1] - self.cuts[::-1], self.has_blocks
        )

    def rule_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(self.cuts, positions.astype(self.cuts.dtype), "right") - 1
        )


@dataclass(frozen=True)
class Grammar:
    """Derivation levels, ordered bottom-up from the input sequence. All symbols above the last level are distinct."""

    levels: tuple[Level, ...]

    @classmethod
    def of(cls, sequence: np.ndarray) -> "Grammar":
        """Build a grammar from non-negative integers in near-linear time, as each level shrinks by an expected 25%."""
        symbols, alphabet_size = _renumber_symbols(sequence)
        levels = []
        for step in count():
            if alphabet_size == len(symbols):
                break
            has_blocks = step % 2 == 0
            bounds = run_offsets(
                flag_run_starts(symbols)
                if has_blocks
                else _pair_starts(symbols, alphabet_size, step)
            )
            if len(bounds) <= len(symbols):
                levels.append(Level(symbols, bounds.astype(np.int32), has_blocks))
                symbols, alphabet_size = _apply_rules(levels[-1], alphabet_size)
        return cls(tuple(levels))

    def mirrored(self) -> "Grammar":
        """Return the grammar of the reversed sequence, for backward LCE queries."""
        return Grammar(tuple(level.mirrored() for level in self.levels))

    def extensions(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions.

        The sequence must end with a unique sentinel symbol.
        """
        return self._past_equal(0, first, second)[0] - first

    def _past_equal(
        self, height: int, first: np.ndarray, second: np.ndarray
    ) -> Cursors:
        """Advance each pair of cursors to its first mismatch on the given level."""
        if height == len(self.levels):
            return first, second
        level = self.levels[height]
        symbols, bounds = level.symbols, level.cuts
        match_idx = np.flatnonzero(symbols[first] == symbols[second])
        if not len(match_idx):
            return first, second
        cursors = np.stack([first[match_idx], second[match_idx]])

        # If either cursor is inside a rule, advance both until one reaches the end of its rule.
        rules = level.rule_at(cursors)
        is_inside = (bounds[rules] != cursors).any(axis=0)
        cursors += is_inside * (bounds[rules + 1] - cursors).min(axis=0)
        rules += is_inside

        # If both are on a rule boundary, skip matching rules one level up, then the common prefix of the next two.
        aligned_idx = np.flatnonzero((bounds[rules] == cursors).all(axis=0))
        rules = np.stack(self._past_equal(height + 1, *rules[:, aligned_idx]))
        starts = bounds[rules]
        prefix_lengths = (
            (bounds[rules + 1] - starts).min(axis=0) if level.has_blocks else 1
        )
        cursors[:, aligned_idx] = starts + prefix_lengths * (
            symbols[starts[0]] == symbols[starts[1]]
        )

        first, second = first.copy(), second.copy()
        first[match_idx], second[match_idx] = cursors
        return first, second


def _pair_starts(symbols: np.ndarray, alphabet_size: int, seed: int) -> np.ndarray:
    """Flag symbols that are not the second of a pair. The random partition affects only the grammar's height."""
    is_right = np.random.default_rng(seed).integers(2, size=alphabet_size, dtype=bool)[
        symbols
    ]
    return np.append(True, is_right[:-1] | ~is_right[1:])


def _apply_rules(level: Level, alphabet_size: int) -> tuple[np.ndarray, int]:
    """Compute the next level's symbols. Rule ids come from sorting right-hand sides, which avoids hash collisions."""
    starts = level.cuts[:-1]
    sizes = np.diff(level.cuts)
    symbols = level.symbols[starts]
    rule_idx = np.flatnonzero(sizes > 1)
    second_terms = (
        sizes[rule_idx] if level.has_blocks else level.symbols[starts[rule_idx] + 1]
    )
    rhs_keys, order = sort_with_indices(
        second_terms.astype(np.int64) * alphabet_size + symbols[rule_idx]
    )
    symbols[rule_idx[order]] = alphabet_size + np.cumsum(flag_run_starts(rhs_keys))
    return _renumber_symbols(symbols)


def _renumber_symbols(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Map symbols to dense zero-based ids and return them with the alphabet size."""
    is_present = np.zeros(int(symbols.max(initial=0)) + 1, bool)
    is_present[symbols] = True
    ranks = np.cumsum(is_present, dtype=np.int32)
    return ranks[symbols] - 1, int(ranks[-1])

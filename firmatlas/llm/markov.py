"""Character-level variable-order Markov models for short strings, with several models sharing one context tree.

An n-gram is a symbol and its preceding context, packed into one integer with the last symbol in the lowest bits.
No symbol is 0, so n-grams of different lengths never collide. Masking gives an n-gram's suffixes, and shifting
gives its context.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from firmatlas.llm.arrays import flag_run_starts, run_offsets, segment_sums
from firmatlas.llm.words import Texts

SYMBOL_BITS = 9
MAX_ORDER = 63 // SYMBOL_BITS - 1
# Symbols 1 to 256 represent UTF-8 bytes. END is predicted like any byte; START only pads contexts.
END, START = 257, 258
SYMBOLS_AT_ONCE = 1 << 18


def count_ngrams(texts: Texts, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct n-grams and their counts for each chunk of input and each context length up to ``order``."""
    for _, ngrams in _iter_full_order_ngrams(texts, order):
        for length in range(order + 1):
            yield np.unique(_suffixes(ngrams, length), return_counts=True)


@dataclass(frozen=True)
class ContextTree:
    """Witten-Bell smoothed models, one per column of ``shares`` and ``escapes``.

    Each context backs off to the next shorter one, with an escape probability that grows with the number of distinct
    symbols seen after it. Contexts that predict no better than their backoff are pruned, making the order variable.
    """

    order: int
    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    @classmethod
    def from_counts(
        cls, order: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> "ContextTree":
        """Build a tree from n-grams and their counts per model.

        ``ngrams`` must include all n-grams of each context present, and every suffix of each.
        """
        sort_idx = np.argsort(ngrams)
        selected_idx = sort_idx[
            _has_informative_context(ngrams[sort_idx], counts[sort_idx])
        ]
        ngrams = ngrams[selected_idx]
        counts = counts[selected_idx]
        offsets = run_offsets(flag_run_starts(ngrams >> SYMBOL_BITS))
        # A context that a model never saw gets an escape probability of 1.
        n_distinct = np.maximum(segment_sums(np.sign(counts), offsets), 1)
        totals = segment_sums(counts, offsets) + n_distinct
        discounted_probs = counts / np.repeat(totals, np.diff(offsets), axis=0)
        return cls(
            order,
            ngrams,
            discounted_probs,
            ngrams[offsets[:-1]] >> SYMBOL_BITS,
            n_distinct / totals,
        )

    def log_likelihoods(self, texts: Texts) -> np.ndarray:
        """Return the natural log-likelihood of each text, including its end symbol, under each model."""
        totals = np.zeros((len(texts.lengths), self.shares.shape[1]))
        for text_idx, ngrams in _iter_full_order_ngrams(texts, self.order):
            unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
            offsets = run_offsets(flag_run_starts(text_idx))
            totals[text_idx[offsets[:-1]]] += segment_sums(
                np.log(self.probabilities(unique_ngrams))[inverse], offsets
            )
        return totals

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context, under each model."""
        probs = np.full((len(ngrams), self.shares.shape[1]), 1 / END)
        for length in range(self.order + 1):
            context_hits, context_idx = _search_sorted(
                self.contexts, _suffixes(ngrams, length) >> SYMBOL_BITS
            )
            probs[context_hits] *= self.escapes[context_idx]
            ngram_hits, ngram_idx = _search_sorted(
                self.grams, _suffixes(ngrams[context_hits], length)
            )
            probs[context_hits[ngram_hits]] += self.shares[ngram_idx]
        return probs


def _has_informative_context(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Flag the sorted n-grams whose context gains more log-likelihood than it adds parameters (Akaike's criterion).

    Without this pruning, the models would overfit random substrings such as serial numbers.
    """
    offsets = run_offsets(flag_run_starts(ngrams >> SYMBOL_BITS))
    sizes = np.diff(offsets)
    log_probs = np.log(
        np.maximum(counts, 1)
        / np.repeat(np.maximum(segment_sums(counts, offsets), 1), sizes, axis=0)
    )
    context_lengths = sum(
        ngrams >> SYMBOL_BITS * length > 0 for length in range(1, MAX_ORDER + 1)
    )
    backoff_idx = np.searchsorted(
        ngrams, _suffixes(ngrams, np.maximum(context_lengths - 1, 0))
    )
    gains = segment_sums(counts * (log_probs - log_probs[backoff_idx]), offsets).sum(
        axis=1
    )
    n_params = counts.shape[1] * (np.repeat(sizes, sizes)[backoff_idx] - 1)
    return (np.repeat(gains, sizes) > n_params) | (context_lengths == 0)


def _iter_full_order_ngrams(
    texts: Texts, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and full-order n-gram of each symbol, in chunks of bounded size."""
    padding = np.array([END] + [START] * order, np.int16)
    boundaries = np.repeat(texts.offsets, len(padding))
    symbols = np.insert(
        texts.data.astype(np.int16) + 1,
        boundaries,
        np.tile(padding, len(texts.offsets)),
    )
    ends = texts.offsets[1:] + len(padding) * np.arange(1, len(texts.offsets))
    for start in range(1, len(symbols), SYMBOLS_AT_ONCE):
        positions = start + np.flatnonzero(
            symbols[start : start + SYMBOLS_AT_ONCE] != START
        )
        ngrams = np.zeros(len(positions), np.int64)
        for lag in range(order, -1, -1):
            ngrams = ngrams << SYMBOL_BITS | symbols[positions - lag]
        yield np.searchsorted(ends, positions), ngrams


def _suffixes(ngrams: np.ndarray, context_length: int | np.ndarray) -> np.ndarray:
    return ngrams & ((1 << SYMBOL_BITS * (context_length + 1)) - 1)


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the keys found in an ascending array, and their positions in that array."""
    positions = np.searchsorted(sorted_values, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    hits = in_bounds[sorted_values[positions[in_bounds]] == keys[in_bounds]]
    return hits, positions[hits]

"""Batched Viterbi decoding of score sequences, with a constant penalty for every state change."""

import numpy as np

from firmatlas.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

CHUNK_ROWS = 1024
# Chunk products cost O(states^2) per row. Above this many states, decoding row by row is cheaper.
_MAX_PRODUCT_STATES = 64


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, penalty: float, chunk: int = CHUNK_ROWS
) -> np.ndarray:
    """Return the state of each row on an optimal path through its sequence.

    Long sequences are split into chunks, whose max-plus products give the optimal state at each chunk boundary.
    With those states fixed, the chunks are decoded in one batch like short sequences, and the result is exact.
    """
    lengths = np.diff(offsets)
    n_states = scores.shape[1]
    long_indices = np.flatnonzero(lengths > chunk)
    if not len(long_indices) or n_states > _MAX_PRODUCT_STATES:
        return _viterbi_batched(scores, offsets, penalty)
    chunk_counts = -(-lengths[long_indices] // chunk)
    padded = np.zeros((chunk_counts.sum() * chunk, n_states), scores.dtype)
    padded[
        concat_ranges(
            lengths_to_offsets(chunk_counts)[:-1] * chunk, lengths[long_indices]
        )
    ] = scores[concat_ranges(offsets[long_indices], lengths[long_indices])]
    products = np.split(
        _chunk_products(padded.reshape(-1, chunk, n_states), penalty),
        lengths_to_offsets(chunk_counts)[1:-1],
    )
    off_path = (
        np.arange(n_states)
        != np.concatenate(
            [_find_boundary_states(seq_products) for seq_products in products]
        )[:, None]
    )

    boundaries = np.repeat(
        offsets[long_indices], chunk_counts - 1
    ) + chunk * concat_ranges(1, chunk_counts - 1)
    constrained_scores = scores.copy()
    constrained_scores[boundaries - 1] = np.where(
        off_path, -np.inf, scores[boundaries - 1]
    )
    constrained_scores[boundaries] -= penalty * off_path
    return _viterbi_batched(
        constrained_scores, np.sort(np.append(offsets, boundaries)), penalty
    )


def _chunk_products(chunks: np.ndarray, penalty: float) -> np.ndarray:
    """Return each chunk's best total score, indexed by its final state and the state just before the chunk."""
    products = np.repeat(
        np.where(np.eye(chunks.shape[2]), 0, -np.inf)[:, :, None], len(chunks), axis=2
    )
    for step_scores in np.ascontiguousarray(chunks.transpose(1, 2, 0)):
        np.maximum(products, products.max(axis=0) - penalty, out=products)
        products += step_scores[:, None]
    return products.transpose(2, 0, 1)


def _find_boundary_states(products: np.ndarray) -> list[int]:
    """Return the state of a sequence's optimal path at the end of each chunk except the last."""
    totals, backpointers = products[0].max(axis=1), []
    for product in products[1:]:
        candidate_totals = product + totals
        backpointers.append(candidate_totals.argmax(axis=1))
        totals = candidate_totals.max(axis=1)
    states = [totals.argmax()]
    for backpointer in reversed(backpointers):
        states.append(backpointer[states[-1]])
    return states[:0:-1]


def _viterbi_batched(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Decode all sequences together, sorted longest first so that each time step's rows are contiguous in memory."""
    lengths = np.diff(offsets)
    sequence_order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[sequence_order], -np.arange(lengths.max(initial=0))
    )
    row_indices = offsets[sequence_order][
        concat_ranges(0, batch_sizes)
    ] + parent_indices(batch_sizes)
    step_offsets = lengths_to_offsets(batch_sizes).tolist()
    step_slices = [
        (slice(prev_start, prev_start + count), slice(start, start + count))
        for prev_start, start, count in zip(
            step_offsets, step_offsets[1:], batch_sizes[1:].tolist()
        )
    ]
    # Each state's best total score, relative to that of the best state at the previous step.
    totals = np.ascontiguousarray(scores[row_indices].T)
    for prev, curr in step_slices:
        prev_totals = totals[:, prev]
        totals[:, curr] += np.maximum(
            prev_totals - np.maximum.reduce(prev_totals), -penalty
        )
    path = totals.argmax(axis=0)
    keeps_state = (totals >= totals.max(axis=0) - penalty).T.ravel()
    row_starts = np.arange(len(row_indices)) * scores.shape[1]
    for prev, curr in reversed(step_slices):
        np.copyto(
            path[prev], path[curr], where=keeps_state[row_starts[prev] + path[curr]]
        )
    states = np.empty_like(path)
    states[row_indices] = path
    return states

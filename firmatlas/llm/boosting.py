"""Histogram-based gradient-boosted trees for binary classification, trained on a bounded sample."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from firmatlas.llm.arrays import sigmoid

_BINS = 64
_RIDGE = 1.0
_MIN_GAIN = 0.05


@dataclass(frozen=True)
class Forest:
    """Complete trees in heap order. A sample goes right if its feature exceeds the threshold, which may be infinite."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        flat_values = np.ascontiguousarray(samples).ravel()
        row_starts = np.arange(len(samples)) * samples.shape[1]
        logits = np.full(len(samples), self.bias)
        n_internal = self.features.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(samples), np.intp)
            for _ in range(n_internal.bit_length()):
                node += (
                    node
                    + 1
                    + (flat_values[row_starts + features[node]] > thresholds[node])
                )
            logits += leaves[node - n_internal]
        return logits

    def paths(self) -> Iterator[tuple[tuple[int, bool, float], ...]]:
        """Yield the decision path to each non-root node, as (feature, above, threshold) conditions."""
        for features, thresholds in zip(
            self.features.tolist(), self.thresholds.tolist()
        ):
            paths_by_node = {0: ()}
            for node, (feature, threshold) in enumerate(zip(features, thresholds)):
                if node in paths_by_node and threshold != np.inf:
                    for above in (False, True):
                        paths_by_node[2 * node + 1 + above] = path = (
                            *paths_by_node[node],
                            (feature, above, threshold),
                        )
                        yield path


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float = 0.3,
    feature_share: float = 0.5,
) -> Forest:
    """Fit a forest by Newton boosting on the logistic loss. Each tree uses a random subset of the features."""
    rng = np.random.default_rng(0)
    n_features = samples.shape[1]
    bin_edges = [_candidate_thresholds(column) for column in samples.T]
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    ).astype(np.uint8)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n_internal = 2**depth - 1
    initial_splits = np.zeros((trees, n_internal), np.intp), np.full(
        (trees, n_internal), np.inf
    )
    forest = Forest(bias, *initial_splits, leaves=np.zeros((trees, n_internal + 1)))
    log_odds = np.full(len(samples), bias)
    sample_indices = np.arange(len(samples))
    for tree in range(trees):
        probability = sigmoid(log_odds)
        gradient, hessian = labels - probability, probability * (1 - probability)
        feature_subset = rng.permutation(n_features)[
            : max(1, round(feature_share * n_features))
        ]
        node = np.zeros(len(samples), np.intp)
        for n_nodes in (2**level for level in range(depth)):
            gains = np.stack(
                [
                    _compute_split_gains(
                        node * _BINS + binned[i], n_nodes, gradient, hessian
                    )
                    for i in feature_subset
                ],
                axis=1,
            )
            subset_index, split_bin = np.divmod(
                gains.reshape(n_nodes, -1).argmax(axis=1), _BINS
            )
            feature = feature_subset[subset_index]
            should_split = gains.max(axis=(1, 2)) > _MIN_GAIN
            for split in np.flatnonzero(should_split):
                forest.features[tree, n_nodes - 1 + split] = feature[split]
                forest.thresholds[tree, n_nodes - 1 + split] = bin_edges[
                    feature[split]
                ][split_bin[split]]
            node = 2 * node + (
                binned[feature[node], sample_indices]
                > np.where(should_split, split_bin, _BINS)[node]
            )
        grad_sum, hess_sum = (
            np.bincount(node, weights, n_internal + 1)
            for weights in (gradient, hessian)
        )
        forest.leaves[tree] = rate * grad_sum / (hess_sum + _RIDGE)
        log_odds += forest.leaves[tree, node]
    return forest


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    """Return candidate thresholds: the midpoint of the widest gap within each quantile of the distinct values."""
    values = np.unique(column).astype(float)
    gaps = np.diff(values)
    buckets = (
        bucket
        for bucket in np.array_split(np.arange(len(gaps)), _BINS - 1)
        if len(bucket)
    )
    widest = np.array([bucket[gaps[bucket].argmax()] for bucket in buckets], np.intp)
    return values[widest] + gaps[widest] / 2


def _compute_split_gains(
    histogram_indices: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> np.ndarray:
    """Return the loss reduction from splitting each node after each bin, as a (nodes, bins) array."""
    left_grad, left_hess = (
        np.bincount(histogram_indices, weights, n_nodes * _BINS)
        .reshape(n_nodes, _BINS)
        .cumsum(axis=1)
        for weights in (gradient, hessian)
    )
    total_grad = left_grad[:, -1:]
    total_hess = left_hess[:, -1:]
    left_score = left_grad**2 / (left_hess + _RIDGE)
    right_score = (total_grad - left_grad) ** 2 / (total_hess - left_hess + _RIDGE)
    return left_score + right_score - total_grad**2 / (total_hess + _RIDGE)

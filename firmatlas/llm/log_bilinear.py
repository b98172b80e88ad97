"""A log-bilinear language model over a fixed set of units, trained by noise-contrastive estimation (NCE).

Each context unit has an embedding, and each context position a weight matrix. Their products are summed into a
predicted vector. A unit's score is the dot product of that vector with its target embedding, plus a bias
(Mnih and Teh, 2012).
"""

from dataclasses import dataclass, replace

import numpy as np

from firmatlas.llm.arrays import (
    flag_run_starts,
    concat_ranges,
    sigmoid,
    sort_with_indices,
)

END = 0

_STEP_TOKENS = 2048
_TOKENS_PER_NOISE_SAMPLE = 64
_NOISE_UNITS = 16
_LEARNING_RATE = 0.15
_CONTEXT_BATCH_SIZE = 128


@dataclass(frozen=True)
class LogBilinear:
    """``state`` has two rows, the flattened weights and their AdaGrad accumulators, so replicas average easily."""

    noise: np.ndarray
    context: int
    dimensions: int
    state: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, context: int, dimensions: int
    ) -> "LogBilinear":
        """Initialise a model close to the add-one unigram distribution, which is also its noise distribution."""
        if len(counts) ** context >= 2**63:
            raise ValueError("the context is too long for so many units")
        noise = (counts + 1) / (counts + 1).sum()
        n_params = len(counts) * (2 * dimensions + 1) + context * dimensions**2
        state = np.stack(
            [np.random.default_rng(0).normal(0, 0.1, n_params), np.ones(n_params)]
        ).astype(np.float32)
        model = cls(noise, context, dimensions, state)
        model._weights()[2][:, -1] = np.log(noise)
        return model

    def with_state(self, state: np.ndarray) -> "LogBilinear":
        return replace(
            self, state=np.array(state, np.float32).reshape(self.state.shape)
        )

    def contexts(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the units preceding each token, nearest first, padded with ``END`` at the start of a text."""
        positions = concat_ranges(0, lengths)
        return np.stack(
            [
                np.where(positions >= lag, np.roll(units, lag), END)
                for lag in range(1, self.context + 1)
            ],
            1,
        )

    def learn(
        self, contexts: np.ndarray, units: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad epoch over the shuffled tokens, repeating a few to fill the last noise-sharing group."""
        order = np.resize(
            rng.permutation(len(units)),
            -(-len(units) // _TOKENS_PER_NOISE_SAMPLE) * _TOKENS_PER_NOISE_SAMPLE,
        )
        noise_samples = rng.choice(
            len(self.noise),
            (len(order) // _TOKENS_PER_NOISE_SAMPLE, _NOISE_UNITS),
            p=self.noise,
        )
        contexts = contexts.take(order, axis=0)
        units = units[order]
        weights, squared_grad_sums = self.state
        for start in range(0, len(order), _STEP_TOKENS):
            batch = slice(start, start + _STEP_TOKENS)
            noise = noise_samples[
                batch.start
                // _TOKENS_PER_NOISE_SAMPLE : batch.stop
                // _TOKENS_PER_NOISE_SAMPLE
            ]
            gradient = self.gradient(contexts[batch], units[batch], noise)
            squared_grad_sums += gradient * gradient
            weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)

    def gradient(
        self, contexts: np.ndarray, units: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the NCE loss gradient. Each row of ``noise`` samples is shared by an equal number of tokens."""
        embeddings, matrices, targets = self._weights()
        inputs, predicted = self._predict(contexts)
        log_noise = np.log(noise.shape[1] * self.noise).astype(np.float32)
        pos_targets = targets.take(units, axis=0)
        neg_targets = targets.take(noise, axis=0)
        grouped = predicted.reshape(len(noise), -1, self.dimensions + 1)
        pos_error = (
            sigmoid(np.einsum("ij,ij->i", predicted, pos_targets) - log_noise[units])
            - 1
        )[:, None]
        neg_error = sigmoid(grouped @ neg_targets.mT - log_noise[noise][:, None, :])
        grad_predicted = (
            pos_error * pos_targets + (neg_error @ neg_targets).reshape(predicted.shape)
        )[:, :-1]
        grad_targets = _scatter_add_rows(
            units, pos_error * predicted, targets
        ) + _scatter_add_rows(noise, neg_error.mT @ grouped, targets)
        grad_embeddings = _scatter_add_rows(
            contexts, grad_predicted @ matrices.T, embeddings
        )
        return np.concatenate(
            [grad_embeddings, (inputs.T @ grad_predicted).ravel(), grad_targets],
            dtype=np.float32,
        )

    def scores(self, contexts: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return the unnormalised log-probability of each unit."""
        return np.einsum(
            "ij,ij->i",
            self._predict(contexts)[1],
            self._weights()[2].take(units, axis=0),
        )

    def log_probabilities(self, contexts: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Normalise ``scores`` over all units, using one matrix product per batch of distinct contexts."""
        keys, order = sort_with_indices(
            contexts @ len(self.noise) ** np.arange(self.context)
        )
        is_run_start = flag_run_starts(keys)
        unique_contexts = contexts[order[is_run_start]]
        targets = np.ascontiguousarray(self._weights()[2].T)
        log_norms = np.empty(len(unique_contexts))
        for start in range(0, len(unique_contexts), _CONTEXT_BATCH_SIZE):
            context_batch = slice(start, start + _CONTEXT_BATCH_SIZE)
            logits = self._predict(unique_contexts[context_batch])[1] @ targets
            # NCE keeps each context's normalising constant near 1, so the batch can share one log-sum-exp shift.
            shift = logits.max()
            logits -= shift
            log_norms[context_batch] = shift + np.log(
                np.exp(logits, out=logits) @ np.ones(len(self.noise), np.float32)
            )
        log_probs = np.empty(len(units))
        log_probs[order] = -log_norms[np.cumsum(is_run_start) - 1]
        for start in range(0, len(units), _STEP_TOKENS):
            token_batch = slice(start, start + _STEP_TOKENS)
            log_probs[token_batch] += self.scores(
                contexts[token_batch], units[token_batch]
            )
        return log_probs

    def _weights(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the context embeddings, stacked position matrices, and target embeddings with bias column."""
        n_units, dim = len(self.noise), self.dimensions
        weights = self.state[0]
        matrix_start = n_units * dim
        target_start = (n_units + self.context * dim) * dim
        embeddings = weights[:matrix_start]
        matrices = weights[matrix_start:target_start]
        targets = weights[target_start:]
        return (
            embeddings.reshape(-1, dim),
            matrices.reshape(-1, dim),
            targets.reshape(n_units, -1),
        )

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings, and the predicted vectors with a trailing 1 for the bias."""
        embeddings, matrices, _ = self._weights()
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = np.ones((len(contexts), self.dimensions + 1), np.float32)
        np.matmul(inputs, matrices, out=predicted[:, :-1])
        return inputs, predicted


def _scatter_add_rows(
    row_indices: np.ndarray, values: np.ndarray, like: np.ndarray
) -> np.ndarray:
    """Sum ``values`` by row index into a matrix with the shape of ``like``, and return it flattened."""
    flat_indices = np.arange(like.size).reshape(like.shape).take(row_indices, axis=0)
    return np.bincount(flat_indices.ravel(), values.ravel(), like.size)

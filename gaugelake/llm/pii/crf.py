"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) in numpy.

Chains are ragged lists with one row of feature ids per token. Label 0 is the implicit start and end
state of every chain. Each time step is vectorised across all chains in a batch.
"""

from dataclasses import dataclass

import numpy as np

from gaugelake.llm.common.ragged import Ragged

# Batch sizes, in chains.
TRAINING_CHAINS, DECODING_CHAINS = 64, 4096
LEARNING_RATE = 0.3


@dataclass(frozen=True)
class Crf:
    """A CRF with emission ``weights`` per feature and label, and ``transitions`` between labels."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, chains: Ragged, labels: np.ndarray, allowed: np.ndarray, epochs: int
    ) -> "Crf":
        """Maximise the likelihood of ``labels`` by Adagrad, using only ``allowed`` transitions."""
        n_features = chains.values.max(initial=0) + 1
        crf = cls(np.zeros((n_features, len(allowed))), np.where(allowed, 0.0, -np.inf))
        parameters = (crf.weights, crf.transitions)
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        rng = np.random.default_rng(0)
        targets = chains.with_values(labels)
        for _ in range(epochs):
            order = rng.permutation(len(chains))
            for start in range(0, len(order), TRAINING_CHAINS):
                batch = order[start : start + TRAINING_CHAINS]
                gradients = crf.gradients(
                    chains.take(batch), targets.take(batch).values
                )
                for parameter, accumulator, gradient in zip(
                    parameters, accumulators, gradients
                ):
                    accumulator += gradient**2
                    parameter += LEARNING_RATE * gradient / np.sqrt(accumulator)
        return crf

    def decode(self, chains: Ragged) -> np.ndarray:
        """Return each token's label on the best path of its chain, using Viterbi decoding."""
        n_chains = len(chains)
        batches = np.split(
            np.arange(n_chains), range(DECODING_CHAINS, n_chains, DECODING_CHAINS)
        )
        return np.concatenate(
            [self._best_paths(chains.take(batch)) for batch in batches]
        )

    def gradients(
        self, chains: Ragged, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients: observed counts minus expected counts."""
        emissions = self._emissions(chains)
        steps = _time_step_indices(chains)
        emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        transitions = np.exp(self.transitions)
        forward = _normalise_rows(emissions)
        backward = np.tile(transitions[:, 0], (len(labels), 1))
        for tokens in steps[1:]:
            forward[tokens] = _normalise_rows(
                forward[tokens - 1] @ transitions * emissions[tokens]
            )
        for tokens in reversed(steps[1:]):
            backward[tokens - 1] = _normalise_rows(
                backward[tokens] * emissions[tokens] @ transitions.T
            )

        observed = np.eye(len(transitions))[labels]
        residuals = observed - _normalise_rows(forward * backward)
        weight_grad = np.zeros_like(self.weights)
        for label, column in enumerate(residuals.T):
            deltas = np.repeat(column, chains.values.shape[1])
            weight_grad[:, label] = np.bincount(
                chains.values.ravel(), deltas, len(weight_grad)
            )

        non_first = np.flatnonzero(chains.positions)
        left = forward[non_first - 1]
        right = emissions[non_first] * backward[non_first]
        right /= (left @ transitions * right).sum(axis=1, keepdims=True)
        trans_grad = (
            observed[non_first - 1].T @ observed[non_first]
            - left.T @ right * transitions
        )
        trans_grad[0] += residuals[chains.offsets[:-1]].sum(axis=0)
        trans_grad[:, 0] += residuals[chains.offsets[1:] - 1].sum(axis=0)
        return weight_grad, trans_grad

    def _best_paths(self, chains: Ragged) -> np.ndarray:
        scores = self._emissions(chains)
        steps = _time_step_indices(chains)
        for tokens in steps[1:]:
            scores[tokens] += (scores[tokens - 1, :, None] + self.transitions).max(
                axis=1
            )
        labels = np.zeros(len(scores), np.int64)
        next_labels = np.zeros(len(chains), np.int64)
        for tokens in reversed(steps):
            outgoing = self.transitions.T[next_labels[: len(tokens)]]
            labels[tokens] = next_labels[: len(tokens)] = (
                scores[tokens] + outgoing
            ).argmax(axis=1)
        return labels

    def _emissions(self, chains: Ragged) -> np.ndarray:
        """Score each label per token, adding the start transition to each chain's first token."""
        scores = sum(self.weights[column] for column in chains.values.T)
        scores[chains.offsets[:-1]] += self.transitions[0]
        return scores


def _time_step_indices(chains: Ragged) -> list[np.ndarray]:
    """Return the token indices at each time step, ordered by descending chain length."""
    order = np.argsort(-chains.lengths)
    starts = chains.offsets[order]
    lengths = chains.lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)

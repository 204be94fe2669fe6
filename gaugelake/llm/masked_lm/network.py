"""A neural network that predicts a masked token from its left and right context.

The context window's embeddings feed one hidden layer. The softmax is factored into a frequency class
and a token within it (Goodman, "Classes for Fast Maximum Entropy Training", 2001), so it is exactly
normalised at about the square root of the cost of a full softmax.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from gaugelake.llm.common.ragged import Ragged, mark_run_starts
from gaugelake.llm.masked_lm.softmax import GroupedSoftmax

_JOINED_ROWS = 256


class Layers(NamedTuple):
    """Per-layer views into a flat weight or gradient vector.

    The last column of ``classes`` and of ``tokens`` holds their biases.
    """

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    classes: np.ndarray
    tokens: np.ndarray


@dataclass(frozen=True)
class Architecture:
    """The number of context tokens on each side (``reach``) and the layer sizes."""

    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    classes: int = 48


@dataclass(frozen=True)
class WindowNetwork:
    """Masked token predictor. Class ``c`` covers token ids in ``[bounds[c], bounds[c + 1])``."""

    architecture: Architecture
    bounds: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, architecture: Architecture
    ) -> "WindowNetwork":
        """Return a network that predicts the unigram distribution given by ``counts``."""
        mass = np.sqrt(counts)
        classes = np.floor(architecture.classes * (np.cumsum(mass) - mass) / mass.sum())
        bounds = np.append(np.flatnonzero(mark_run_starts(classes)), len(counts))
        network = cls(architecture, bounds, np.empty(0))
        weights = np.zeros(sum(map(math.prod, network._shapes())), np.float32)

        layers = network.layers(weights)
        rng = np.random.default_rng(0)
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, math.sqrt(2 / len(layers.hidden)), layers.hidden.shape
        )
        layers.classes[:, -1] = np.log(
            np.add.reduceat(counts, bounds[:-1]) / counts.sum()
        )
        layers.tokens[:, -1] = np.log(counts / counts.sum())
        return replace(network, weights=weights)

    def layers(self, vector: np.ndarray) -> Layers:
        """Split a flat vector with the same layout as ``weights`` into per-layer views."""
        shapes = self._shapes()
        spans = pairwise(accumulate(map(math.prod, shapes), initial=0))
        return Layers(
            *(vector[slice(*span)].reshape(shape) for span, shape in zip(spans, shapes))
        )

    def windows(self, ids: Ragged) -> np.ndarray:
        """Return each token's context window, using a padding id beyond the text boundaries."""
        radius = self.architecture.reach
        positions = np.arange(len(ids.values)) + radius * ids.owners
        padded = np.full(
            len(positions) + radius * (len(ids) + 1), self.bounds[-1], np.int32
        )
        padded[radius:][positions] = ids.values
        offsets = [offset for offset in range(2 * radius + 1) if offset != radius]
        return np.column_stack([padded[offset:].take(positions) for offset in offsets])

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each target, given its context window."""
        layers = self.layers(self.weights)
        order = self._class_order(targets)
        hidden = _hidden(layers, _embed_windows(layers, windows.take(order, axis=0)))
        class_softmax, token_softmax = self._outputs(
            layers, hidden, targets.take(order)
        )
        result = np.empty(len(targets), hidden.dtype)
        result[order] = (
            class_softmax.log_probabilities() + token_softmax.log_probabilities()
        )
        return result

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed log-probabilities with respect to the weights."""
        flat_grads = np.empty_like(self.weights)
        order = self._class_order(targets)
        layers = self.layers(self.weights)
        grads = self.layers(flat_grads)
        windows = windows.take(order, axis=0).astype(np.intp)
        inputs = _embed_windows(layers, windows)
        hidden = _hidden(layers, inputs)

        outputs = self._outputs(layers, hidden, targets.take(order))
        hidden_grads = next(outputs).backward(grads.classes)
        hidden_grads += next(outputs).backward(grads.tokens)

        hidden_grads *= (hidden > 0)[:, :-1]
        grads.hidden[:] = inputs.T @ hidden_grads
        grads.hidden_bias[:] = (
            np.ones(len(hidden_grads), hidden_grads.dtype) @ hidden_grads
        )
        np.matmul(hidden_grads, layers.hidden.T, out=inputs)
        grads.embeddings.fill(0)
        _scatter_add(grads.embeddings, windows.ravel(), inputs)
        return flat_grads

    def _shapes(self) -> list[tuple[int, ...]]:
        vocab_size = int(self.bounds[-1])
        n_classes = len(self.bounds) - 1
        embedding_size = self.architecture.embedding_size
        hidden_size = self.architecture.hidden_size
        input_size = 2 * self.architecture.reach * embedding_size
        output_shapes = [(n_classes, hidden_size + 1), (vocab_size, hidden_size + 1)]
        return [
            (vocab_size + 1, embedding_size),
            (input_size, hidden_size),
            (hidden_size,),
            *output_shapes,
        ]

    @cached_property
    def _classes(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int16), np.diff(self.bounds)
        )

    def _class_order(self, targets: np.ndarray) -> np.ndarray:
        return np.argsort(self._classes.take(targets), kind="stable")

    def _outputs(
        self, layers: Layers, hidden: np.ndarray, targets: np.ndarray
    ) -> Iterator[GroupedSoftmax]:
        """Yield the class softmax, then the within-class softmax, for targets sorted by class."""
        classes = self._classes.take(targets)
        n_classes = len(layers.classes)
        single_group_bounds = np.array([0, n_classes])
        single_group_counts = np.array([len(targets)])
        yield GroupedSoftmax(
            layers.classes, single_group_bounds, single_group_counts, hidden, classes
        )
        class_counts = np.bincount(classes, minlength=n_classes)
        yield GroupedSoftmax(layers.tokens, self.bounds, class_counts, hidden, targets)


def _embed_windows(layers: Layers, windows: np.ndarray) -> np.ndarray:
    return layers.embeddings.take(windows, axis=0).reshape(-1, len(layers.hidden))


def _hidden(layers: Layers, inputs: np.ndarray) -> np.ndarray:
    """Return the hidden ReLU activations, plus a final column of ones for the output biases."""
    hidden = np.empty((len(inputs), len(layers.hidden_bias) + 1), inputs.dtype)
    np.matmul(inputs, layers.hidden, out=hidden[:, :-1])
    hidden[:, -1] = 0
    # NumPy broadcasts a long row several times faster than a short row or a scalar.
    rows_per_block = math.gcd(len(hidden), _JOINED_ROWS)
    biases = np.tile(
        np.append(layers.hidden_bias, hidden.dtype.type(1)), rows_per_block
    )
    blocks = hidden.reshape(-1, len(biases))
    blocks += biases
    np.maximum(blocks, np.zeros_like(biases), out=blocks)
    return hidden


def _scatter_add(table: np.ndarray, ids: np.ndarray, values: np.ndarray) -> None:
    """Add the rows of ``values`` to ``table`` at ``ids`` in place, accumulating repeated ids."""
    rows = values.reshape(-1, table.shape[1])
    if table.shape[1] % 2 == 0:
        # np.add.at adds one element at a time, so a complex view handles two columns per pass.
        complex_dtype = np.result_type(table, np.complex64)
        table = table.view(complex_dtype)
        rows = rows.view(complex_dtype)
    for column, updates in zip(table.T, rows.T):
        np.add.at(column, ids, updates)

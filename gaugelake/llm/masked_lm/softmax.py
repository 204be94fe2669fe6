"""An output layer that computes each example's softmax over only the outputs of its group."""

import platform

import numpy as np

_CACHED_VALUES = 1 << 15
_HAS_VECTOR_EXP = platform.machine().lower() in ("x86_64", "amd64")
# Sums of exponentials in this range are numerically stable without subtracting the max logit.
_LEAST_SUM, _GREATEST_SUM = 1e-7, 1e7


class GroupedSoftmax:
    """Softmax probabilities of the targets ``choices`` (row indices of ``weights``) given ``hidden``.

    Group ``g`` covers the outputs in ``[bounds[g], bounds[g + 1])`` and the next ``counts[g]``
    examples. All logits share one flat buffer, so only the matrix products run per group, and they
    do not copy any rows.
    """

    def __init__(
        self,
        weights: np.ndarray,
        bounds: np.ndarray,
        counts: np.ndarray,
        hidden: np.ndarray,
        choices: np.ndarray,
    ) -> None:
        widths = bounds[1:] - bounds[:-1]
        row_ends = counts.cumsum()
        buffer_ends = (widths * counts).cumsum()
        self._weights, self._hidden = weights, hidden
        self._values = values = np.empty(buffer_ends[-1], hidden.dtype)
        self._chosen = widths.repeat(counts) * np.arange(len(choices)) + choices
        self._chosen += (buffer_ends - row_ends * widths - bounds[:-1]).repeat(counts)
        groups = np.array(
            [bounds[:-1], widths, counts, row_ends, buffer_ends]
        ).T.tolist()
        self._groups = [
            (
                slice(row_end - count, row_end),
                slice(first_id, first_id + width),
                values[buffer_end - count * width : buffer_end].reshape(count, width),
            )
            for first_id, width, count, row_end, buffer_end in groups
        ]

        with np.errstate(over="ignore", invalid="ignore"):
            self._scores, self._sums = self._forward(shifted=False)
        if not np.all((self._sums > _LEAST_SUM) & (self._sums < _GREATEST_SUM)):
            self._scores, self._sums = self._forward(shifted=True)

    def log_probabilities(self) -> np.ndarray:
        """Return the log-probability of each target within its group."""
        return self._scores - np.log(self._sums)

    def backward(self, weight_grads: np.ndarray) -> np.ndarray:
        """Write the weight gradients into ``weight_grads``. Mutates state, so call it only once.

        Return the gradients with respect to ``hidden``, excluding its final constant bias unit.
        """
        self._values[self._chosen] -= self._sums
        scale = -1 / self._sums[:, None]
        scaled_hidden = self._hidden * scale
        weights = self._weights[:, :-1]
        hidden_grads = np.empty(
            (len(scaled_hidden), weights.shape[1]), scaled_hidden.dtype
        )
        # For a group without examples, the empty matrix product fills its gradients with zeros.
        for rows, ids, errors in self._groups:
            errors.T.dot(scaled_hidden[rows], weight_grads[ids])
            np.matmul(errors, weights[ids], out=hidden_grads[rows])
        hidden_grads *= scale
        return hidden_grads

    def _forward(self, shifted: bool) -> tuple[np.ndarray, np.ndarray]:
        """Store the exponentiated logits; return the target logits and softmax denominators."""
        for rows, ids, block in self._groups:
            self._hidden[rows].dot(self._weights[ids].T, block)
            if shifted:
                block -= block.max(axis=1, keepdims=True)
        target_logits = self._values.take(self._chosen)
        _exp_in_place(self._values)
        sums = np.empty_like(target_logits)
        ones = np.ones(len(self._weights), target_logits.dtype)
        for rows, ids, block in self._groups:
            block.dot(ones[ids], out=sums[rows])
        return target_logits, sums


def _exp_in_place(values: np.ndarray) -> None:
    """Exponentiate a flat array in place, accurate to at least five digits from -16 to 16.

    Where NumPy has no SIMD ``exp``, as on ARM, the 128th power of a Padé approximant is
    faster.
    """
    if _HAS_VECTOR_EXP:
        np.exp(values, out=values)
        return
    for start in range(0, len(values), _CACHED_VALUES):
        chunk = values[start : start + _CACHED_VALUES]
        chunk.clip(-80, 80, out=chunk)
        even_terms = chunk * chunk
        even_terms += 12 * 128**2
        chunk *= 6 * 128
        denominator = even_terms - chunk
        chunk += even_terms
        chunk /= denominator
        for _ in range(7):
            chunk *= chunk

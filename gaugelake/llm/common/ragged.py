"""Ragged arrays: variable-length lists stored in one NumPy array using Arrow's list layout."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class Ragged:
    """A ragged array where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> "Ragged":
        """Split ``values`` into lists of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_lists(cls, lists: Sequence[Sequence], dtype: DTypeLike) -> "Ragged":
        """Copy Python lists into a ragged array."""
        values = np.fromiter(chain.from_iterable(lists), dtype)
        return cls.from_lengths(
            values, np.fromiter(map(len, lists), np.int64, len(lists))
        )

    @classmethod
    def from_binary(cls, blobs: pa.Array, dtype: DTypeLike) -> "Ragged":
        """View an Arrow string or binary array as lists of ``dtype``. Values must be non-null."""
        blobs = blobs.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = blobs.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """View a numeric Arrow list array, treating null lists as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.from_lengths(lists.flatten().to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its list."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and new ``values``."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``."""
        return Ragged(
            self.values[mask], np.concatenate([[0], np.cumsum(mask)])[self.offsets]
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the lists at ``indices``, which may contain duplicates."""
        lengths = self.lengths[indices]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        source_indices = np.repeat(self.offsets[indices] - offsets[:-1], lengths)
        source_indices += np.arange(len(source_indices))
        return Ragged(self.values[source_indices], offsets)

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value ``v`` with all the values of ``lookup[v]``."""
        gathered = lookup.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        """Sum each list in double precision. Values may be rows of a matrix."""
        totals = np.zeros((len(self), *self.values.shape[1:]))
        non_empty = np.flatnonzero(self.lengths)
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[non_empty], dtype=np.float64
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array holding the raw bytes of each list."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start

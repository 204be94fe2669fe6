"""Shingle sets and integer arithmetic for Jaccard similarity thresholds."""

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.llm.common.ragged import Ragged, mark_run_starts
from gaugelake.llm.common.words import split_words, window_hashes

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class Similarity:
    """Minimum Jaccard similarity (``percent``) for a match, over shingles of ``words`` words."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent between 1 and 100")

    def holds(self, intersection_size: Counts, union_size: Counts) -> Counts:
        """Return whether each intersection-over-union ratio meets the threshold."""
        return 100 * intersection_size >= self.percent * union_size

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix filter length: the number of shingles a match may lack, plus one."""
        return (F.floor(size * (100 - self.percent) / 100) + 1).cast("int")

    def largest_partner(self, size: Column, position: Column) -> Column:
        """Return the maximum size of a matching set that lacks the shingles before ``position``."""
        return F.floor((size - position) * (100 + self.percent) / self.percent) - size


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, and a
    text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    codes = words.codes
    text_indices = words.codes.owners

    # Zero-pad each text so that shingles never cross into the next and short texts fill a window.
    positions = np.arange(len(text_indices)) + width * text_indices
    padded = np.zeros(len(text_indices) + width * len(codes), np.int64)
    padded[positions] = words.hashes()[codes.values]

    counts = np.where(codes.lengths > 0, np.maximum(codes.lengths - width + 1, 1), 0)
    starts = positions[codes.positions < counts[text_indices]]
    shingles = Ragged.from_lengths(window_hashes(padded, width)[starts], counts)
    for index in np.flatnonzero(counts > 1):
        shingles[index].sort()
    is_first_occurrence = mark_run_starts(shingles.values)
    is_first_occurrence[shingles.offsets[:-1][counts > 0]] = True
    return shingles.where(is_first_occurrence)

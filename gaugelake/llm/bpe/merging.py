"""Apply ranked BPE merges to words.

A short word is stored as a contiguous row of tokens plus a row of ranks, one per adjacent pair.
Each step finds the lowest rank, merges that pair, and recomputes the two adjacent ranks. Steps are
vectorized over all words with the same token count, as rows of one matrix.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from gaugelake.llm.common.ragged import Ragged

# Scanning is quadratic in word length, so longer words use a heap to apply the same merges.
SHORT_WORD_PARTS = 96

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules as (left id, right id, merged id), in descending priority."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._merged = merged.astype(np.int32)

    def apply(self, words: Ragged) -> Ragged:
        """Merge each word's tokens until no rule applies, breaking ties by leftmost position."""
        lengths = words.lengths
        output = np.full(len(words.values), -1, np.int32)
        self._merge_short(
            words, np.where(lengths <= SHORT_WORD_PARTS, lengths, 0), output
        )
        long_words = np.flatnonzero(lengths > SHORT_WORD_PARTS)
        if len(long_words):
            ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
            for index in long_words:
                words.with_values(output)[index][:] = self._merge_long(
                    words[index].tolist(), ranks
                )
        return words.with_values(output).where(output >= 0)

    def _merge_short(
        self, words: Ragged, lengths: np.ndarray, output: np.ndarray
    ) -> None:
        """Write each word's merged tokens to ``output``, starting at the word's offset.

        Each merge shortens a word by one token, moving it into the batch for the next length.
        """
        max_len = lengths.max(initial=1)
        starts = np.empty(0, np.int64)
        tokens = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len - 1), np.int32)
        for length in range(max_len, 0, -1):
            new_starts = words.offsets[:-1][lengths == length]
            new_tokens = words.values[new_starts[:, None] + np.arange(length)]
            starts = np.concatenate([starts, new_starts])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._rank(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            is_done = ranks.min(axis=1, initial=_NO_MERGE) == _NO_MERGE
            output[starts[is_done, None] + np.arange(length)] = tokens[is_done]
            if length > 1:
                starts = starts[~is_done]
                tokens, ranks = self._merge_least(tokens[~is_done], ranks[~is_done])

    def _merge_least(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair with the lowest rank in each row."""
        rows = np.arange(len(tokens))
        pos = ranks.argmin(axis=1)
        tokens[rows, pos + 1] = self._merged[ranks[rows, pos]]
        is_before = np.arange(ranks.shape[1]) < pos[:, None]
        tokens = np.where(is_before, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for boundary in (pos - 1, pos):
            in_bounds = (boundary >= 0) & (boundary < ranks.shape[1])
            row, left = rows[in_bounds], boundary[in_bounds]
            ranks[row, left] = self._rank(tokens[row, left], tokens[row, left + 1])
        return tokens, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32).reshape(left.shape)
        )

    def _merge_long(self, tokens: list[int], ranks: dict[int, int]) -> list[int]:
        """Merge ``tokens`` in place and return them, with -1 for those merged into the left token."""
        end = len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def rank_at(left: int) -> int:
            if left < 0 or tokens[left] < 0 or next_pos[left] == end:
                return _NO_MERGE
            return ranks.get(tokens[left] << 32 | tokens[next_pos[left]], _NO_MERGE)

        heap = sorted((rank_at(left), left) for left in range(end))
        while heap and heap[0][0] != _NO_MERGE:
            rank, left = heapq.heappop(heap)
            if rank == rank_at(left):
                right = next_pos[left]
                tokens[left], tokens[right] = int(self._merged[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for neighbour in (prev_pos[left], left):
                    heapq.heappush(heap, (rank_at(neighbour), neighbour))
        return tokens

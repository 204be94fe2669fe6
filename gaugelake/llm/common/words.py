"""Vectorized splitting of texts into words on ASCII whitespace.

Most words in a slice are duplicates, so Python-level work runs once per distinct word.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gaugelake.llm.common.ragged import Ragged

# Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` holds each text's indices into ``distinct``."""

    distinct: pa.Array
    codes: Ragged

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = as_list(self.distinct.cast(pa.large_binary()))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return hashes.view(np.int64)

    def counts(self) -> np.ndarray:
        """Return the occurrence count of each distinct word."""
        return np.bincount(self.codes.values, minlength=len(self.distinct))


def split_words(texts: pa.Array) -> Words:
    """Split texts into words. Texts must be non-null."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = Ragged.from_lengths(
        encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()
    )
    # Leading or trailing whitespace produces an empty token.
    empty = pc.index(encoded.dictionary, "").as_py()
    return Words(
        encoded.dictionary, codes if empty < 0 else codes.where(codes.values != empty)
    )


def split_terms(texts: pa.Array, pattern: str, replacement: str) -> Words:
    """Split texts into terms after lowercasing and replacing matches of ``pattern``.

    The pattern must not match letters, so that purely alphabetic words (the majority) can skip it.
    """
    words = split_words(texts)
    lowercased = pc.utf8_lower(words.distinct)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    replaced = pc.replace_substring_regex(
        lowercased.filter(has_non_alpha), pattern, replacement
    )
    terms = split_words(pc.replace_with_mask(lowercased, has_non_alpha, replaced))
    return Words(terms.distinct, words.codes.expand(terms.codes))


def code_points(texts: list[str]) -> Ragged:
    """Return the code points of each text."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return Ragged.from_lengths(points, list(map(len, texts)))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` integers, zero-padded at the end."""
    padded = np.concatenate([values.astype(np.uint64), np.zeros(width, np.uint64)])
    hashes = np.zeros(len(values), np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(values)]
        hashes *= _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def as_list(values: pa.Array) -> list:
    """Like ``to_pylist``, but several times faster for strings and bytes."""
    return values.to_numpy(zero_copy_only=False).tolist()

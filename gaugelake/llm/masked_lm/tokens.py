"""Tokenize texts into lowercased alphanumeric runs and individual symbols.

Every text is tokenized for counting, training and scoring, so this is vectorized over byte arrays.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gaugelake.llm.common.ragged import Ragged
from gaugelake.llm.common.words import as_list

_SYMBOL_PATTERN = r"[^\pL\pM\pN]"
# Mask n sets all but the first n of eight bytes to 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.array(
    [2**64 - 256**length for length in range(9)], np.uint64
).view(np.int64)
# Hashed keys are tagged with a first byte of 10xxxxxx, which never starts a UTF-8 character.
_TAG_BITS, _HASHED = 0xC0, 0x80


@dataclass(frozen=True)
class Tokens:
    """The integer ``keys`` of each text's tokens, and the tokens' byte offsets in ``data``.

    Integers are far cheaper to look up than strings. A token of up to eight bytes is stored inline
    in its key, while a longer token's key holds 62 bits of its hash.
    """

    keys: Ragged
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def distinct(self) -> pa.Array:
        """The distinct tokens, sorted by key."""
        _, first_indices = np.unique(self.keys.values, return_index=True)
        return (
            _spellings(self.data, self.starts, self.ends)
            .take(first_indices)
            .cast(pa.string())
        )

    @property
    def codes(self) -> Ragged:
        """Each text's tokens as indices into ``distinct``."""
        return self.keys.with_values(
            np.unique(self.keys.values, return_inverse=True)[1]
        )


def split_tokens(texts: pa.Array) -> Tokens:
    """Tokenize texts, which must be non-null. ASCII whitespace separates tokens and is dropped."""
    lowercased = Ragged.from_binary(pc.utf8_lower(texts), np.uint8)
    data = lowercased.values
    is_boundary = _token_boundaries(lowercased)
    is_token = (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    starts = np.flatnonzero(is_boundary[:-1] & is_token)
    ends = np.flatnonzero(is_boundary[1:] & is_token)
    ends += 1
    keys = Ragged(
        _token_keys(data, starts, ends), np.searchsorted(starts, lowercased.offsets)
    )
    return Tokens(keys, data, starts, ends)


def key_hashes(keys: np.ndarray) -> np.ndarray:
    """Return the token hashes for ``keys``, giving a sort order that is not biased by spelling."""
    hashes = keys.copy()
    is_inline = keys & _TAG_BITS != _HASHED
    padded_tokens = keys[is_inline].astype("<i8").view("V8").tolist()
    hashes[is_inline] = _hash_tokens([token.rstrip(b"\xff") for token in padded_tokens])
    return hashes


def _token_boundaries(texts: Ragged) -> np.ndarray:
    """Return a mask of the byte offsets that are token boundaries, including the end offset."""
    data = texts.values
    is_multibyte = texts.values >= 0x80
    is_word_byte = (
        is_multibyte | _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9")
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(is_word_byte[:-1] & is_word_byte[1:])
    is_boundary[texts.offsets] = True

    # All multibyte characters were treated as letters above; now split around those that are symbols.
    positions = np.flatnonzero(is_multibyte)
    offsets = np.append(np.flatnonzero(data[positions] >= 0xC0), len(positions))
    encoded = Ragged(data[positions], offsets).to_binary().dictionary_encode()
    chars = encoded.dictionary.cast(pa.string())
    # The regex engine's Unicode tables lack the newest letters, so also check utf8_is_alpha.
    is_symbol = pc.and_not(
        pc.match_substring_regex(chars, _SYMBOL_PATTERN), pc.utf8_is_alpha(chars)
    )
    symbol_idx = np.flatnonzero(
        is_symbol.to_numpy(zero_copy_only=False)[encoded.indices.to_numpy()]
    )
    is_boundary[positions[offsets[symbol_idx]]] = is_boundary[
        positions[offsets[symbol_idx + 1] - 1] + 1
    ] = True
    return is_boundary


def _token_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.append(data, np.zeros(8, np.uint8))
    lengths = ends - starts
    keys = np.ndarray(len(data), "V8", padded, strides=(1,))[starts].view("<i8")
    keys |= _PADDING_MASKS.take(lengths, mode="clip")
    long_token_idx = np.flatnonzero(lengths > 8)
    encoded = _spellings(
        data, starts.take(long_token_idx), ends.take(long_token_idx)
    ).dictionary_encode()
    hashed_keys = _hash_tokens(as_list(encoded.dictionary)) & ~_TAG_BITS | _HASHED
    keys[long_token_idx] = hashed_keys.take(encoded.indices.to_numpy())
    return keys


def _spellings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.full(2 * len(starts) + 1, len(data), np.int32)
    offsets[:-1:2], offsets[1::2] = starts, ends
    tokens_and_gaps = Ragged(data, offsets).to_binary()
    return tokens_and_gaps.take(np.arange(0, len(tokens_and_gaps), 2))


def _hash_tokens(tokens: list[bytes]) -> np.ndarray:
    digests = b"".join(map(xxhash.xxh3_64_digest, tokens))
    return np.frombuffer(digests, ">i8").astype(np.int64)


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - ord(first) <= ord(last) - ord(first)

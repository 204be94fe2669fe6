"""A BPE tokenizer whose output matches the ``tokenizers`` library.

Supports two kinds of that library's JSON files: byte-level BPE, which preserves whitespace, and
BPE with an end-of-word suffix, which drops it. Texts are split at boundaries that no token can
span, and each distinct chunk is encoded once. Normalization and pre-tokenization are delegated to
the library because they depend on its Unicode tables; merging and decoding are implemented here.
"""

import json
import os
import re
import string
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gaugelake.llm.bpe.merging import MergeTable
from gaugelake.llm.common.ragged import Ragged
from gaugelake.llm.common.words import Words, as_list

# A byte-level vocabulary maps these bytes to themselves, and the rest to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN_BYTES = sorted(set(range(0x100)) - set(_VISIBLE_BYTES))
_BYTE_OF_SYMBOL = {0x100 + index: byte for index, byte in enumerate(_HIDDEN_BYTES)}

# Chunk cache limits (about 150 bytes per entry). The cache is cleared once either is exceeded.
MEMO_CHUNKS = 600_000
CACHE_BYTES = 16 * MEMO_CHUNKS

_PUNCTUATION_DELIMITERS = ".,;:!?\n"
# Every UTF-8 whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


class BpeTokenizer:
    """A BPE tokenizer loaded from ``path``, which only needs to be readable on the driver.

    Does not truncate, pad or add special tokens. Special tokens that appear literally in the
    text are encoded as their ids.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _check_supported(spec)
        model = spec["model"]
        hf_tokenizer = Tokenizer.from_file(path)
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )

        self._keeps_spaces = not word_suffix
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        symbols = {
            byte: chr(code_point) for code_point, byte in _BYTE_OF_SYMBOL.items()
        }
        self._inner_ids, self._final_ids = (
            np.int32(
                [
                    vocabulary.get(symbols.get(b, chr(b)) + suffix, -1)
                    for b in range(0x100)
                ]
            )
            for suffix in ("", word_suffix)
        )
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        escaped_tokens = map(
            re.escape, sorted(self._special_ids, key=len, reverse=True)
        )
        self._special = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")
        self._spellings = self._spell(vocabulary)
        self._plain_word = self._describe_plain_words()
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Texts must be non-null."""
        if len(self._memo) > MEMO_CHUNKS or self._memo_bytes > CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        distinct, codes = _split_into_chunks(texts, self._special_ids)
        chunks = distinct.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._memo.get, chunks), object, len(chunks))
        is_uncached = np.equal(ids, None)
        uncached = distinct.filter(is_uncached)
        ids[is_uncached] = (
            self._encode_chunks(uncached).to_binary().to_numpy(zero_copy_only=False)
        )
        self._memo.update(zip(chunks[is_uncached], ids[is_uncached]))
        self._memo_bytes += uncached.nbytes
        return codes.expand(Ragged.from_binary(pa.array(ids, pa.binary()), np.int32))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null and unknown ids are skipped.

        With an end-of-word suffix, tokens keep the suffix and are joined by spaces. Otherwise
        their bytes are concatenated, and invalid UTF-8 is replaced with U+FFFD.
        """
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        id_lists = Ragged.from_lengths(ids.flatten().fill_null(-1).to_numpy(), lengths)
        valid = id_lists.where(
            (id_lists.values >= 0) & (id_lists.values < len(self._spellings))
        )
        tokens = pa.LargeListArray.from_arrays(
            valid.offsets, self._spellings.take(valid.values)
        )
        joined = pc.binary_join(tokens, pa.scalar(b"" if self._keeps_spaces else b" "))
        return pa.array(
            [text.decode(errors="replace") for text in as_list(joined)], pa.string()
        )

    def _encode_chunks(self, chunks: pa.Array) -> Ragged:
        """Return each chunk's token ids. Most are a single plain word and skip pre-tokenization."""
        is_plain = pc.match_substring_regex(chunks, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        plain = pc.ascii_ltrim(
            chunks.filter(is_plain), "" if self._keeps_spaces else " "
        )
        pre_tokenized = list(map(self._pre_tokenize, as_list(chunks.filter(~is_plain))))
        words = list(chain.from_iterable(pre_tokenized))
        # Use a one-byte placeholder for each special token so that merging leaves it unchanged.
        special_ids = {
            index: word for index, word in enumerate(words) if isinstance(word, int)
        }
        for index in special_ids:
            words[index] = b"!"

        word_bytes = pa.concat_arrays(
            [pa.array(words, pa.binary()), plain.cast(pa.binary())]
        )
        raw = Ragged.from_binary(word_bytes, np.uint8)
        tokens = raw.with_values(self._inner_ids[raw.values])
        last_pos = raw.offsets[1:] - 1
        tokens.values[last_pos] = self._final_ids[raw.values[last_pos]]
        tokens.values[last_pos[list(special_ids)]] = list(special_ids.values())
        merged = self._merges.apply(tokens.where(tokens.values >= 0))

        word_counts = np.concatenate(
            [[0, *map(len, pre_tokenized)], np.ones(len(plain), int)]
        )
        ids_by_chunk = Ragged(merged.values, merged.offsets[np.cumsum(word_counts)])
        # Plain chunks were appended last, so restore the input order.
        return ids_by_chunk.take(
            np.argsort(np.argsort(is_plain, kind="stable"), kind="stable")
        )

    def _pre_tokenize(self, chunk: str) -> list[bytes | int]:
        """Split a chunk into words (as bytes) and special tokens (as ids)."""
        words: list[bytes | int] = []
        for segment in self._special.split(chunk):
            if segment in self._special_ids:
                words.append(self._special_ids[segment])
            else:
                normalized = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer
                    else segment
                )
                words += [
                    _symbols_to_bytes(word)
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    def _describe_plain_words(self) -> str:
        """Build a regex for runs of Latin-1 letters that pre-tokenize to one unchanged word."""
        letters = filter(str.isalpha, map(chr, range(0x100)))
        allowed = [
            ch for ch in letters if self._pre_tokenize(f"a{ch}") == [f"a{ch}".encode()]
        ]
        return f"^ ?[{''.join(allowed)}]+$"

    def _spell(self, vocabulary: dict[str, int]) -> pa.Array:
        """Build the lookup table from token id to decoded bytes."""
        to_bytes = _symbols_to_bytes if self._keeps_spaces else str.encode
        decoded = {token_id: to_bytes(token) for token, token_id in vocabulary.items()}
        decoded.update(
            {token_id: token.encode() for token, token_id in self._special_ids.items()}
        )
        return pa.array(
            [decoded[token_id] for token_id in range(len(decoded))], pa.binary()
        )


def _symbols_to_bytes(symbols: str) -> bytes:
    return symbols.translate(_BYTE_OF_SYMBOL).encode("latin-1")


def _split_into_chunks(texts: pa.Array, special_tokens: Iterable[str]) -> Words:
    """Split before a space followed by a visible character, and between a letter and punctuation.

    Both tokenizer types treat these as word boundaries, unless the character starts a special token.
    """
    data = Ragged.from_binary(texts, np.uint8)
    is_split = np.zeros(len(data.values) + 1, bool)
    spaces = np.flatnonzero(data.values[:-1] == ord(" "))
    special_starts = bytes(token.encode()[0] for token in special_tokens)
    is_split[spaces] = ~_byte_isin(
        data.values[spaces + 1], _WHITESPACE_LEAD_BYTES + special_starts
    )
    delimiters = np.flatnonzero(
        _byte_isin(data.values, _PUNCTUATION_DELIMITERS.encode())
    )
    is_split[delimiters] = _byte_isin(
        data.values[delimiters - 1], string.ascii_letters.encode()
    )
    is_split[data.offsets] = True
    chunk_offsets = np.flatnonzero(is_split)
    chunks = (
        Ragged(data.values, chunk_offsets)
        .to_binary()
        .view(pa.string())
        .dictionary_encode()
    )
    codes = Ragged(
        chunks.indices.to_numpy(), np.searchsorted(chunk_offsets, data.offsets)
    )
    return Words(chunks.dictionary, codes)


def _byte_isin(values: np.ndarray, members: bytes) -> np.ndarray:
    return np.isin(np.arange(0x100), list(members))[values]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    decoder = (spec["decoder"] or {}).get("type")
    if model.get("end_of_word_suffix"):
        is_supported_type = pre_tokenizer.get("type") == "Sequence" and decoder is None
    else:
        is_supported_type = pre_tokenizer.get("use_regex") and not spec["normalizer"]
        is_supported_type = is_supported_type and decoder == "ByteLevel"
    options = [model.get(name) for name in _UNSUPPORTED_MODEL_OPTIONS]
    for token in spec["added_tokens"]:
        options += [token[name] for name in _UNSUPPORTED_TOKEN_OPTIONS]
        options.append(set(token["content"]) & set(f" {_PUNCTUATION_DELIMITERS}"))
    is_byte_level = (
        last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]
    )
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or not is_supported_type
        or any(options)
    ):
        raise ValueError(
            "only plain byte-level BPE, with or without word ends, is supported"
        )

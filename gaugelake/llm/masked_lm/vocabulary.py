"""Corpus vocabulary. A token is a lower-cased alphanumeric run or a single other symbol."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.batches import SLICE_SIZE, slices, text_column
from gaugelake.llm.common.ragged import Ragged, mark_run_starts
from gaugelake.llm.masked_lm.tokens import key_hashes, split_tokens
from gaugelake.session import setting
from gaugelake.sinks.scratch import materialize

RARE_TOKEN_ID = 0
_COUNTS = "key long, count long"
# Each task pre-aggregates about this many tokens at a time, leaving Spark fewer rows to sum.
_TOKENS_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class Vocabulary:
    """Common tokens get ids from 1 by descending frequency; all others share ``RARE_TOKEN_ID``.

    ``counts`` holds the occurrences of each id. ``keys`` indexes the listed (in-memory) tokens.
    ``ids`` and ``log_shares`` hold each one's id and log share of that id's occurrences, plus a
    final entry for a token seen once. An unlisted token's share is that entry's share times its
    count in ``table``, which holds the ``key`` and ``count`` of every token, or is None if all
    tokens are listed.
    """

    counts: np.ndarray
    keys: pd.Index
    ids: np.ndarray
    log_shares: np.ndarray
    table: DataFrame | None = None

    def head(self) -> "Vocabulary":
        """Return a copy without ``table``, so that it can be serialised to executors."""
        return replace(self, table=None)

    def encode(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return each text's token ids and log shares, assuming unlisted tokens occur once."""
        keys, indices = self._look_up(texts)
        return keys.with_values(self.ids.take(indices)), self.log_shares.take(indices)

    def encode_with_unlisted(
        self, texts: pa.Array
    ) -> tuple[Ragged, np.ndarray, pa.ListArray]:
        """Like ``encode``, plus the ``key`` and count (``uses``) of each text's unlisted tokens."""
        keys, indices = self._look_up(texts)
        unlisted = _term_frequencies(keys.where(indices < 0))
        return (
            keys.with_values(self.ids.take(indices)),
            self.log_shares.take(indices),
            unlisted,
        )

    def _look_up(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        keys = split_tokens(texts).keys
        return keys, self.keys.get_indexer(keys.values)


def build_vocabulary(docs: DataFrame, size: int, min_frequency: float) -> Vocabulary:
    """Count all tokens in the corpus and assign ids to the ``size`` most frequent.

    Only those, and tokens with a frequency of at least ``min_frequency``, are collected to the
    driver. All counts stay in a table until the application ends, so ``min_frequency`` does not
    affect any probability. Frequency ties are broken by token hash.
    """
    partial_counts = docs.select(text_column().alias("text")).mapInArrow(
        _count_tokens, _COUNTS
    )
    # Spark copies a batch of texts whenever its buffers grow, so small batches are cheaper.
    with setting(
        docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", SLICE_SIZE
    ):
        counts = materialize(
            partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
        )
    n_distinct, n_tokens = counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    frequent = counts.where(F.col("count") >= min_frequency * n_tokens).toArrow()
    if len(frequent) < min(size, n_distinct):
        hashed = counts.withColumn("hash", F.arrow_udf(_hash_keys, "long")("key"))
        frequent = hashed.orderBy(F.desc("count"), "hash").limit(size).toArrow()
    frequent = frequent.take(np.argsort(key_hashes(frequent["key"].to_numpy())))

    keys = frequent["key"].to_numpy()
    key_counts = frequent["count"].to_numpy()
    top_k = np.argsort(-key_counts, kind="stable")[:size]
    ids = np.full(len(keys) + 1, RARE_TOKEN_ID, np.int32)
    ids[top_k] = np.arange(1, len(top_k) + 1)
    # Add a pseudo-count of one for tokens that never occur in the corpus.
    id_counts = np.concatenate(
        [[n_tokens + 1 - key_counts[top_k].sum()], key_counts[top_k]]
    )
    log_shares = np.log(np.append(key_counts, 1) / id_counts[ids]).astype(np.float32)
    table = counts if len(keys) < n_distinct else None
    return Vocabulary(id_counts, pd.Index(keys), ids, log_shares, table)


def _term_frequencies(keys: Ragged) -> pa.ListArray:
    """Return each text's distinct tokens and their counts."""
    codes, unique_keys = pd.factorize(keys.values)
    pairs, counts = np.unique(
        keys.owners * len(unique_keys) + codes, return_counts=True
    )
    text_indices, codes = np.divmod(pairs, len(unique_keys))
    offsets = pa.array(
        np.searchsorted(text_indices, np.arange(len(keys) + 1)), pa.int32()
    )
    tokens = pa.StructArray.from_arrays([unique_keys[codes], counts], ["key", "uses"])
    return pa.ListArray.from_arrays(offsets, tokens)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for row_slice in slices(batch["text"]):
            buffer.append(split_tokens(batch["text"][row_slice]).keys.values)
            if sum(map(len, buffer)) >= _TOKENS_AT_ONCE:
                yield _aggregate_counts(buffer)
                buffer = []
    if buffer:
        yield _aggregate_counts(buffer)


def _aggregate_counts(key_arrays: list[np.ndarray]) -> pa.RecordBatch:
    keys = np.concatenate(key_arrays)
    keys.sort()
    starts = np.flatnonzero(mark_run_starts(keys))
    return pa.record_batch(
        {"key": keys[starts], "count": np.diff(starts, append=len(keys))}
    )


def _hash_keys(keys: pa.Array) -> pa.Array:
    return pa.array(key_hashes(keys.to_numpy()))

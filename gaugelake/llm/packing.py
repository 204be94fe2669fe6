"""Packing tokenised documents into fixed-length sequences with best-two-fit bin packing.

Only documents longer than a sequence are split. Chunks are hash-partitioned into pools, so that
each pool has the corpus's length distribution and is packed independently. A sequence is filled
greedily; then its smallest chunk is swapped for two unpacked ones that fill it better (Friesen and
Langston, "Analysis of a Compound Bin Packing Algorithm", 1991).
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.bpe.tokenizer import BpeTokenizer
from gaugelake.llm.common.batches import slices, temp_column_name, text_column
from gaugelake.llm.common.ragged import Ragged
from gaugelake.operators.skew import repartition_by_keys

SEQUENCE_TOKENS = 2048
# Each pool wastes about one sequence, and a task holds at most two pools' worth of sequences.
POOL_DOCUMENTS = 8192

# A sequence id is the pool id followed by this many bits for the index within the pool.
_SEQUENCE_BITS = 28


def chunk_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split into chunks of up to ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start``, ``length`` and ``ids`` as
    little-endian unsigned 32-bit integers. Only a document's first chunk can be short. A null or
    empty text yields just ``end_id``. Null ids and duplicate rows get no special handling, and
    other columns are ignored.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"]):
                ids = tokenizer.encode(batch["text"][row_slice])
                terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id).astype(
                    "<u4"
                )
                n_full, remainder = np.divmod(ids.lengths, capacity)
                first_length = Ragged.from_lengths(
                    np.repeat(remainder + 1, n_full + 1), n_full + 1
                )
                chunk_indices = first_length.positions
                lengths = np.where(chunk_indices == 0, first_length.values, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(first_length.owners),
                        "piece": chunk_indices.astype(np.int32),
                        "start": first_length.values
                        + chunk_indices * capacity
                        - lengths,
                        "length": lengths,
                        "ids": Ragged.from_lengths(terminated_ids, lengths).to_binary(),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_column().alias("text"))
    return texts.mapInArrow(
        split, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame,
    n_documents: int,
    capacity: int = SEQUENCE_TOKENS,
    pool_documents: int = POOL_DOCUMENTS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    ``chunks`` requires ``doc_id``, ``piece`` and ``length``; other columns are passed through.
    ``n_documents`` is the approximate number of source documents. The result is independent of the
    input partitioning, so task retries are deterministic.
    """
    chunks = chunks.drop("sequence_id", "offset")
    n_pools = math.ceil(max(n_documents, 1) / pool_documents)
    pool_col = temp_column_name("pool")
    hash_col = temp_column_name("turn")

    def pack_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        # A pool is only large enough to be packed in parts when many duplicate rows skew it.
        for table in _rebatch(batches, 2 * pool_documents):
            sequences, offsets = best_two_fit(table["length"].to_numpy(), capacity)
            ids = (
                (table[pool_col].to_numpy() << _SEQUENCE_BITS) + n_sequences + sequences
            )
            n_sequences += sequences.max() + 1
            packed = table.drop_columns([pool_col, hash_col]).append_column(
                "sequence_id", [ids]
            )
            yield from packed.append_column("offset", [offsets]).to_batches()

    # Each chunk index has its own pools, so that no pool holds two chunks of the same document.
    pool_id = F.col("piece").cast("long") * n_pools + F.pmod(hash_col, F.lit(n_pools))
    return (
        repartition_by_keys(
            chunks.withColumn(hash_col, F.xxhash64(F.struct("*"))).withColumn(
                pool_col, pool_id
            ),
            [pool_col],
        )
        .sortWithinPartitions(pool_col, hash_col)
        .groupBy(pool_col)
        .applyInArrow(
            pack_pool, f"{chunks.schema.toDDL()}, sequence_id long, offset long"
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Apply ``chunk_documents`` and then ``pack_chunks``. Empty input returns no rows."""
    return pack_chunks(
        chunk_documents(docs, tokenizer, capacity, end_id), docs.count(), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based sequence index and offset of each chunk of 1 to ``capacity`` tokens."""
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    unpacked = np.bincount(lengths, minlength=capacity + 1)
    bins = []
    while unpacked.any():
        bins.append(_fill_sequence(unpacked, capacity))

    # Chunks of equal length are interchangeable, so assign them to that length's slots in order.
    slots = Ragged.from_lists(bins, np.int64)
    starts = np.cumsum(slots.values) - slots.values
    slot_indices = np.empty(len(lengths), np.int64)
    slot_indices[np.argsort(lengths, kind="stable")] = np.argsort(
        slots.values, kind="stable"
    )
    sequences = slots.owners[slot_indices]
    return sequences, starts[slot_indices] - starts[slots.offsets[sequences]]


def _fill_sequence(unpacked: np.ndarray, capacity: int) -> list[int]:
    """Select one sequence's chunk lengths and decrement ``unpacked``, the counts by length."""
    selected, gap = [], capacity
    while len(candidates := np.flatnonzero(unpacked[: gap + 1])):
        selected.append(candidates[-1])
        unpacked[selected[-1]] -= 1
        gap -= selected[-1]
    # Never swap out the largest chunk: it would fit no better in another sequence.
    pair = _best_pair(unpacked, gap + selected[-1]) if gap and len(selected) > 1 else []
    if sum(pair) > selected[-1]:
        unpacked[selected.pop()] += 1
        np.subtract.at(unpacked, pair, 1)
        selected += pair
    return selected


def _best_pair(unpacked: np.ndarray, gap: int) -> list[int]:
    """Return the lengths of the two chunks that best fill ``gap``, or ``[]`` if no pair fits."""
    lengths = np.flatnonzero(unpacked[:gap])
    smaller = lengths[2 * lengths <= gap]
    larger = lengths[np.searchsorted(lengths, gap - smaller, side="right") - 1]
    totals = np.where((larger > smaller) | (unpacked[smaller] > 1), smaller + larger, 0)
    if not totals.any():
        return []
    # Break ties in favour of the most balanced pair, which saves small chunks for small gaps.
    best = np.flatnonzero(totals == totals.max())[-1]
    return [larger[best], smaller[best]]


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``size`` rows; the last table may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while len(table) >= size:
            yield table[:size]
            table = table[size:]
        buffer = table.to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)

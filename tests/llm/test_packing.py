"""Test that sequence packing preserves all tokens, respects capacity and needs little padding."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugelake.llm import packing
from gaugelake.llm.bpe.tokenizer import tokenizer_path
from gaugelake.llm.queries import PACKING_TOKENIZER
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    collect_row_counts,
    with_conflicting_columns,
)


def validate_and_count_sequences(placements, capacity):
    """Check (sequence, offset, length) triples for gaps, overlaps and overflow."""
    end_offsets = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == end_offsets[sequence]
        end_offsets[sequence] += length
    assert max(end_offsets.values(), default=0) <= capacity
    return len(end_offsets)


@given(st.lists(st.integers(1, 30), max_size=80))
def test_arbitrary_lengths_are_packed_without_gaps(lengths):
    sequences, offsets = packing.best_two_fit(np.array(lengths, np.int64), 30)
    assert (
        validate_and_count_sequences(zip(sequences, offsets, lengths), 30)
        <= 2 * sum(lengths) / 30 + 1
    )


def test_replaces_smallest_chunk_with_better_fitting_pair():
    # Greedy packing alone gives 5 + 4, 4 + 3 + 2, and a third sequence for the last 2.
    sequences, _ = packing.best_two_fit(np.array([5, 4, 4, 3, 2, 2]), 10)
    assert sequences.tolist() == [0, 1, 1, 0, 0, 1]


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError):
        packing.best_two_fit(np.array([11]), 10)


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, byte_tokenizer):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    capacity = 512
    rows = make_edge_case_rows() + [
        (200 + count, " a" * count) for count in (510, 511, 512, 1023)
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    packed_df = packing.pack_documents(docs, byte_tokenizer, capacity)

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, chunk_index, start, ids[start:end].tobytes()] += 1

    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.collect()
    validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in chunks], capacity
    )
    assert expected == Counter(
        (*row[:3], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in chunks
    )


def test_pooled_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    lengths = sorted(
        min(2048, round(rng.lognormvariate(6, 0.9)) + 1) for _ in range(9000)
    )
    rows = [
        (index if index % 3 else None, 0, length)
        for index, length in enumerate(lengths)
    ]
    # Identical rows are assigned to the same pool.
    rows += [(0, 0, 512)] * 4000
    chunks_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    baseline, repartitioned = (
        collect_row_counts(packing.pack_chunks(df, len(rows), pool_documents=1000))
        for df in (chunks_df, chunks_df.repartition(5))
    )
    assert baseline == repartitioned
    num_sequences = validate_and_count_sequences(
        [(row[3], row[4], row[2]) for row in baseline.elements()], 2048
    )
    assert num_sequences <= 1.01 * math.ceil(sum(row[2] for row in rows) / 2048)

"""Test that full-table queries match their reference SQL or digests and handle empty tables."""

import hashlib
import math
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gaugelake.llm import queries
from gaugelake.llm.bpe.tokenizer import tokenizer_path
from gaugelake.llm.pii.patterns import PATTERNS, find_pattern_spans
from gaugelake.sql import has_statement, read_query_sql
from tests.llm.corpora import collect_row_counts

QUERIES = [
    queries.near_duplicate_components,
    queries.quality_verdicts,
    queries.packed_pieces,
    queries.shard_assignments,
    queries.personal_data_spans,
    queries.token_round_trips,
    queries.language_predictions,
    queries.exact_duplicate_groups,
    queries.url_verdicts,
    queries.pseudo_likelihoods,
]
TABLES = ("documents", "pages")


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", list(filter(has_statement, QUERIES)))
def test_query_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(read_query_sql(query))
        assert result_df.columns == expected.columns
        assert collect_row_counts(result_df) == Counter(expected.fetchall())


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_produce_no_rows(spark, sample_dir, tmp_path, query):
    for name in (f"{table}.parquet" for table in TABLES):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_token_digests(spark, sample_dir, texts):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = Counter()
    for doc_id, text in texts.items():
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        expected[
            doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded)
        ] += 1
    assert collect_row_counts(queries.token_round_trips(spark, sample_dir)) == expected


def test_chunk_checksums_and_sequence_count(spark, sample_dir, texts):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    ids = {
        doc_id: [*reference_tokenizer.encode(text).ids, 0]
        for doc_id, text in texts.items()
    }
    rows = queries.packed_pieces(spark, sample_dir).collect()
    num_tokens = sum(map(len, ids.values()))
    for row in rows:
        chunk = ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in chunk)
        )
    assert sum(row.length for row in rows) == num_tokens
    assert len({row.sequence_id for row in rows}) <= math.ceil(num_tokens / 2048) + 1


def test_span_counts_and_digests(spark, sample_dir, texts):
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_pattern_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span.kind == kind for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_shard_checksums(spark, sample_dir, texts):
    actual = collect_row_counts(
        queries.shard_assignments(spark, sample_dir), "doc_id", "text_crc32", "law"
    )
    assert actual == Counter(
        (doc_id, zlib.crc32(text.encode()), "bytes") for doc_id, text in texts.items()
    )

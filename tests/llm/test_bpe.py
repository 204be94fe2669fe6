"""Tests that BPE encoding and decoding match the ``tokenizers`` library."""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugelake.llm.bpe.coding import decode_documents, encode_documents
from gaugelake.llm.bpe.merging import SHORT_WORD_PARTS
from gaugelake.llm.bpe.tokenizer import BpeTokenizer, tokenizer_path
from gaugelake.llm.queries import PACKING_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0\x85\x1c'sStdΣσİe\u0301ß1½.,?\u3000",
    "  ",
    "'ll",
    "<|endoftext|>",
    "</w>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, PACKING_TOKENIZER])
def pair(request):
    path = tokenizer_path(request.param)
    return BpeTokenizer(path), Tokenizer.from_file(path)


def assert_tokenizers_agree(pair, texts):
    tokenizer, reference = pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts, pa.string())).to_arrow()
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_matches_reference_on_sample_and_edge_case_texts(pair, sample_dir):
    sample_texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    assert_tokenizers_agree(pair, sample_texts + EDGE_CASE_TEXTS[1:])


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(TEXT_STRATEGY, max_size=8))
def test_matches_reference_on_arbitrary_texts(pair, texts):
    assert_tokenizers_agree(pair, texts)


def test_matches_reference_around_short_word_threshold(pair):
    rng = random.Random(0)
    lengths = [*range(SHORT_WORD_PARTS - 3, SHORT_WORD_PARTS + 4), 5000]
    alphabets = ("a", "ab", "etaoinshr", "é漢")
    assert_tokenizers_agree(
        pair, ["".join(rng.choices(a, k=n)) for n in lengths for a in alphabets]
    )


def test_matches_reference_after_cache_reset(pair, monkeypatch):
    monkeypatch.setattr("gaugelake.llm.bpe.tokenizer.MEMO_CHUNKS", 2)
    for text in ("one two three", "three four five", "one five"):
        assert_tokenizers_agree(pair, [text])


def test_decode_matches_reference_on_arbitrary_ids(pair):
    tokenizer, reference = pair
    rng = random.Random(0)
    ids = [
        rng.choices(range(limit), k=20) for limit in (300, 60_000) for _ in range(50)
    ]
    assert tokenizer.decode(pa.array(ids)).to_pylist() == reference.decode_batch(
        ids, False
    )
    assert tokenizer.decode(pa.array([None, [], [None, -1]])).to_pylist() == [
        "",
        "",
        "",
    ]


def test_round_trip_preserves_edge_case_documents(spark, byte_tokenizer):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    rows = decode_documents(
        encode_documents(docs, byte_tokenizer), byte_tokenizer
    ).collect()
    assert [(row.doc_id, row.decoded) for row in rows] == [
        (i, t or "") for i, t in make_edge_case_rows()
    ]


def test_rejects_unsupported_tokenizer_options(tmp_path):
    with open(tokenizer_path(WORD_TOKENIZER), encoding="utf-8") as file:
        spec = json.load(file)
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError):
        BpeTokenizer(str(tmp_path / "dropout.json"))

"""Test that token counting is exact and cheap per distinct token, using synthetic texts."""

from collections import Counter
from unittest.mock import Mock

import pyarrow as pa
import pytest
import xxhash

from gaugelake.llm.masked_lm import vocabulary
from tests.llm.corpora import make_documents_df


def collect_count_batches(*texts):
    batches = vocabulary._count_tokens(
        pa.record_batch({"text": [text]}) for text in texts
    )
    return [batch.to_pydict() for batch in batches]


def test_only_long_tokens_are_hashed_individually(monkeypatch):
    hash_functions = ["xxh3_64_digest", "xxh3_64_intdigest"]
    for name in hash_functions:
        monkeypatch.setattr(xxhash, name, Mock(wraps=getattr(xxhash, name)))
    (batch,) = collect_count_batches(" ".join(f"w{n} thermometer" for n in range(500)))
    assert sorted(batch["count"]) == [1] * 500 + [500]
    assert sum(getattr(xxhash, name).call_count for name in hash_functions) == 1


def test_task_preaggregates_counts_across_batches():
    (batch,) = collect_count_batches("a b precipitation", "", "A precipitation", "a")
    assert sorted(batch["count"]) == [1, 2, 3]


def test_task_flushes_at_token_limit_without_losing_counts(monkeypatch):
    monkeypatch.setattr(vocabulary, "_TOKENS_AT_ONCE", 6)
    partial_counts = [
        Counter(dict(zip(batch["key"], batch["count"])))
        for batch in collect_count_batches(*["a a b"] * 5)
    ]
    assert [counts.total() for counts in partial_counts] == [6, 6, 3]
    assert sorted(sum(partial_counts, Counter()).values()) == [5, 10]


@pytest.mark.parametrize("min_frequency", [0, 0.5])
def test_token_ids_break_frequency_ties_by_hash(spark, min_frequency):
    words = ["\0", *(letter * length for letter in "aé語" for length in range(1, 12))]
    words.sort(
        key=lambda word: int.from_bytes(xxhash.xxh3_64_digest(word), "big", signed=True)
    )
    text = " ".join(words)
    vocab = vocabulary.build_vocabulary(
        make_documents_df(spark, [(1, text)]), 20, min_frequency
    )
    ids, _ = vocab.encode(pa.array([text]))
    assert ids.values.tolist() == [*range(1, 21), *[vocabulary.RARE_TOKEN_ID] * 14]

"""Test the masked language model's normalization, bidirectional context and text ranking."""

import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from gaugelake.llm.common.batches import SLICE_SIZE
from gaugelake.llm.masked_lm.network import Architecture, WindowNetwork
from gaugelake.llm.masked_lm.scoring import score_documents
from gaugelake.llm.masked_lm.training import (
    TrainingConfig,
    _masked_batches,
    train_masked_model,
)
from gaugelake.llm.masked_lm.vocabulary import build_vocabulary
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)


def generate_paired_words(rng, num_pairs):
    """Generate synthetic text in which each ``a<n>`` is followed by the matching ``b<n>``."""
    return " ".join(f"a{n} b{n}" for n in rng.choices(range(40), k=num_pairs))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = make_documents_df(
        spark, [(n, generate_paired_words(rng, 200)) for n in range(600)]
    ).coalesce(3)
    return train_masked_model(docs, TrainingConfig(masked_share=1, batch_tokens=256))


@pytest.fixture
def network():
    untrained = WindowNetwork.untrained(
        np.arange(12, 0, -1) ** 3, Architecture(2, 3, 4, 5)
    )
    weights = np.random.default_rng(0).normal(0, 0.5, len(untrained.weights))
    return replace(untrained, weights=weights)


def test_probabilities_sum_to_one(network):
    scores = network.log_probabilities(np.tile([3, 12, 0, 7], (12, 1)), np.arange(12))
    assert np.exp(scores).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    windows = np.random.default_rng(1).integers(13, size=(36, 4))
    targets = np.arange(36) % 12

    def log_likelihood(delta):
        perturbed = replace(network, weights=network.weights + delta)
        return perturbed.log_probabilities(windows, targets).sum()

    steps = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (log_likelihood(step) - log_likelihood(-step)) / 2e-6 for step in steps
    ]
    assert network.gradient(windows, targets) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_perplexity_ranks_held_out_texts_by_fluency(spark, model):
    rng = random.Random(1)
    fluent = generate_paired_words(rng, 300)
    shuffled = " ".join(rng.sample(fluent.split(), 600))
    docs = make_documents_df(
        spark, enumerate([fluent, shuffled, generate_text(rng, 600)])
    )
    perplexities = [row.perplexity for row in score_documents(docs, model).collect()]
    # With unidirectional context, half of the tokens would have 40 equally likely values.
    assert perplexities[0] < math.sqrt(40) / 3
    assert min(perplexities[1:]) > 80


def test_log_likelihood_sums_token_scores_per_document(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).coalesce(1)
    rows = score_documents(docs, model).collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_rows()
    for row in rows:
        ids, log_shares = model.vocabulary.encode(pa.array([row.text or ""]))
        scores = (
            model.network.log_probabilities(model.network.windows(ids), ids.values)
            + log_shares
        )
        assert row.n_tokens == len(scores)
        assert row.log_likelihood == pytest.approx(scores.sum(), rel=1e-4)
        assert (row.perplexity is None) == (row.n_tokens == 0)


def test_rare_tokens_share_one_id_weighted_by_frequency(spark):
    docs = make_documents_df(spark, [(1, "A a a a a, b b b"), (2, "c c d"), (3, None)])
    vocabulary = build_vocabulary(docs, size=1, min_frequency=0.1)
    ids, log_shares = vocabulary.encode(pa.array(["a b c d new"]))
    assert vocabulary.counts.tolist() == [8, 5] and ids.values.tolist() == [
        1,
        0,
        0,
        0,
        0,
    ]
    assert np.exp(log_shares) == pytest.approx([1, 3 / 8, 2 / 8, 1 / 8, 1 / 8])


def test_out_of_vocabulary_tokens_are_scored_by_corpus_frequency(spark):
    corpus_df = make_documents_df(spark, [(1, "a " * 90 + "b " * 7 + "c c d")])
    model = train_masked_model(
        corpus_df, TrainingConfig(vocabulary_size=1, min_frequency=0.1, rounds=1)
    )
    docs = make_documents_df(
        spark, enumerate(["b", "c", "d", "new", "b b c", "new new new"])
    )
    scores = {
        row.text: row.log_likelihood for row in score_documents(docs, model).collect()
    }
    assert len(model.vocabulary.keys) == 1
    likelihood_ratios = [math.exp(scores[token] - scores["new"]) for token in "bcd"]
    assert likelihood_ratios == pytest.approx([7, 2, 1], rel=1e-4)
    assert math.exp(scores["b b c"] - scores["new new new"]) == pytest.approx(
        7 * 7 * 2, rel=1e-4
    )


def test_scores_are_independent_of_min_frequency(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).coalesce(2)
    scores = []
    for min_frequency in (0, 0.5):
        config = TrainingConfig(
            vocabulary_size=20, min_frequency=min_frequency, rounds=1
        )
        model = train_masked_model(docs, config)
        scored_df = score_documents(docs, model)
        assert scored_df.columns == [*docs.columns, "log_likelihood", "perplexity"]
        assert collect_row_counts(scored_df, "doc_id", "text") == collect_row_counts(
            docs, "doc_id", "text"
        )
        metrics_df = scored_df.orderBy("doc_id", "text").select(
            "n_tokens", "log_likelihood", "perplexity"
        )
        scores.append(np.array(metrics_df.collect(), float))
        assert score_documents(docs.limit(0), model).collect() == []
    assert scores[1] == pytest.approx(scores[0], rel=1e-5, nan_ok=True)


def test_every_token_is_a_training_target_once_by_default(model):
    rng = random.Random(2)
    texts = pa.array(
        [generate_paired_words(rng, num_pairs) for num_pairs in (0, 1, 5000)]
    )
    batches = _masked_batches(
        [pa.record_batch({"text": texts})], model, TrainingConfig(), seed=0
    )
    examples = np.concatenate([np.column_stack(batch) for batch in batches])
    ids, _ = model.vocabulary.encode(texts)
    expected = np.column_stack([model.network.windows(ids), ids.values])
    assert len(examples) == 10_002
    assert sorted(examples.tolist()) == sorted(expected.tolist())


def test_scoring_workers_receive_bounded_batches(spark, monkeypatch):
    def slice_with_size_check(texts):
        if texts.nbytes > 2 * SLICE_SIZE:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return [slice(0, len(texts))]

    corpus_df = make_documents_df(spark, [(1, "a " * 90 + "b")])
    model = train_masked_model(
        corpus_df, TrainingConfig(vocabulary_size=1, min_frequency=0.1, rounds=1)
    )
    text_expr = "concat('a b ', repeat('c', 10000), id) AS text"
    docs = spark.range(1_000, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    monkeypatch.setattr("gaugelake.llm.common.batches.slices", slice_with_size_check)
    assert score_documents(docs, model).where("n_tokens = 3").count() == 1_000

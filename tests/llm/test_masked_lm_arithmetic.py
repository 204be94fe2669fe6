"""Test the masked model's vectorized code for overhead and correctness on synthetic data."""

import cProfile
import pstats
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from gaugelake.llm.common.words import split_terms
from gaugelake.llm.masked_lm import training, vocabulary
from gaugelake.llm.masked_lm.network import Architecture, WindowNetwork


def make_random_network(weight_std, dtype):
    untrained = WindowNetwork.untrained(
        np.arange(30, 0, -1) ** 6, Architecture(2, 4, 5, 12)
    )
    weights = np.random.default_rng(0).normal(0, weight_std, len(untrained.weights))
    return replace(untrained, weights=weights.astype(dtype))


def make_random_examples(vocab_size, count):
    rng = np.random.default_rng(1)
    return rng.integers(vocab_size + 1, size=(count, 4)), rng.integers(
        vocab_size, size=count
    )


def reference_log_probability(network, window, target):
    layers = network.layers(network.weights.astype(float))
    hidden = np.maximum(
        layers.embeddings[window].ravel() @ layers.hidden + layers.hidden_bias, 0
    )
    class_id = np.searchsorted(network.bounds, target, side="right") - 1
    start, end = network.bounds[class_id : class_id + 2]
    log_prob = 0
    for output_weights, label in (layers.classes, class_id), (
        layers.tokens[start:end],
        target - start,
    ):
        logits = output_weights[:, :-1] @ hidden + output_weights[:, -1]
        log_prob += logits[label] - np.logaddexp.reduce(logits)
    return log_prob


@pytest.mark.parametrize("method", ["gradient", "log_probabilities"])
def test_function_calls_per_additional_class_are_bounded(method):
    def count_calls(num_classes):
        network = WindowNetwork.untrained(
            np.ones(480), Architecture(classes=num_classes)
        )
        profile = cProfile.Profile()
        profile.runcall(getattr(network, method), *make_random_examples(480, 2_000))
        return pstats.Stats(profile).total_calls

    assert count_calls(48) - count_calls(8) <= 4 * 40


@pytest.mark.parametrize("has_vector_exp", [True, False])
@pytest.mark.parametrize("spread", [0.5, 1, 8])
def test_log_probabilities_match_reference_for_small_and_large_logits(
    monkeypatch, spread, has_vector_exp
):
    monkeypatch.setattr(
        "gaugelake.llm.masked_lm.softmax._HAS_VECTOR_EXP", has_vector_exp
    )
    network, (windows, targets) = make_random_network(
        spread, np.float32
    ), make_random_examples(30, 200)
    expected = [
        reference_log_probability(network, *example)
        for example in zip(windows, targets)
    ]
    scores = network.log_probabilities(windows, targets)
    assert scores == pytest.approx(expected, rel=1e-5, abs=1e-4)
    assert np.isfinite(network.gradient(windows, targets)).all()


def test_gradient_with_even_embedding_size_and_classes_without_targets():
    network, (windows, targets) = make_random_network(0.5, float), make_random_examples(
        30, 9
    )

    def log_likelihood(delta):
        perturbed = replace(network, weights=network.weights + delta)
        return sum(
            reference_log_probability(perturbed, *example)
            for example in zip(windows, targets)
        )

    steps = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (log_likelihood(step) - log_likelihood(-step)) / 2e-6 for step in steps
    ]
    assert network.gradient(windows, targets) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_adagrad_step_updates_every_weight():
    gradient = np.random.default_rng(2).normal(size=100_000)
    weights = np.ones_like(gradient)
    accumulator = np.ones_like(gradient)
    training._adagrad_step(weights, accumulator, gradient, 0.05)
    np.testing.assert_allclose(accumulator, 1 + gradient**2)
    np.testing.assert_allclose(weights, 1 + 0.05 * gradient / np.sqrt(1 + gradient**2))


@pytest.mark.parametrize("count", [0, 1, 2, 500])
def test_byte_based_tokenization_matches_regex_tokenization(count):
    characters = (
        "aZ09_.@[`{/: \t\n\v\f\r\0\x1c\x7fÉİß\u0301\xa0—½語。\U0001f600\U00010400"
    )
    fragments = [*characters, "abcdefg", "abcdefgh"]
    rng = random.Random(3)
    texts = [
        "cut off",
        "",
        " ",
        *("".join(rng.choices(fragments, k=n % 40)) for n in range(498)),
    ]
    texts = pa.array(texts)[1 : 1 + count]
    actual = vocabulary.split_tokens(texts)
    expected = split_terms(texts, r"[^\pL\pM\pN]", r" \0 ")
    assert actual.codes.offsets.tolist() == expected.codes.offsets.tolist()
    assert actual.distinct.take(actual.codes.values) == expected.distinct.take(
        expected.codes.values
    )
    assert len(actual.distinct.unique()) == len(actual.distinct)

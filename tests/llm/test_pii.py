"""Test PII detection and redaction. All addresses, numbers and keys are synthetic test data."""

import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugelake.llm.common.ragged import Ragged
from gaugelake.llm.pii.crf import Crf
from gaugelake.llm.pii.detection import find_personal_data, redact_personal_data
from gaugelake.llm.pii.examples import (
    generate_labelled_examples,
    generate_synthetic_sentences,
)
from gaugelake.llm.pii.patterns import find_pattern_spans
from gaugelake.llm.pii.tagger import train_tagger
from gaugelake.llm.tables import read_documents
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    collect_row_counts,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"a@._-+ (é😀",
    "b.c",
    "1",
    "255",
    "256",
    "007",
    "1.2.",
    "+1 (555) ",
    "4" + "1" * 15,
]
REDACTION_CASES = {
    "😀 mail jo.b7@mail.example.com, or": "😀 mail [EMAIL], or",
    "write to zoë@example.org today": "write to [EMAIL] today",
    "from 192.0.2.17 and 192.0.2.317": "from [IP] and 192.0.2.317",
    "host 2001:0db8:85a3:0000:0000:8a2e:0370:7334 is up": "host [IP] is up",
    "pay 4111 1111 1111 1111 not 4111111111111112": "pay [CARD] not 4111111111111112",
    "call +1 (202) 555-0143 or 202-555-0199 now": "call [PHONE] or [PHONE] now",
    "number 078-05-1120 was issued": "number [SSN] was issued",
    "send it to DE89370400440532013000 soon": "send it to [IBAN] soon",
    'key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"': 'key = "[SECRET]"',
    "Version 2.0 of 2019-05-01 cost $12.50": "Version 2.0 of 2019-05-01 cost $12.50",
}


def reference_pii_matches(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_card(value):
        luhn_terms = [
            2 * d - 9 * (d > 4) if i % 2 else d
            for i, d in enumerate(extract_digits(value)[::-1])
        ]
        return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]


def score_all_paths(crf, features):
    emissions = crf.weights[features].sum(axis=1)
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(crf.transitions[transition] for transition in pairwise([0, *path, 0]))
        for path in product(range(len(crf.transitions)), repeat=len(features))
    }


@pytest.fixture
def toy_field():
    rng = np.random.default_rng(0)
    lengths = [3, 1, 5, 2, 5, 4]
    sequences = Ragged.from_lengths(rng.integers(6, size=(sum(lengths), 2)), lengths)
    return Crf(rng.normal(size=(6, 3)), rng.normal(size=(3, 3))), sequences


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert find_pattern_spans(text) == reference_pii_matches(text)


def test_long_near_matches_produce_no_spans():
    assert (
        find_pattern_spans(f"{'a' * 300_000} @ {'1' * 300_000} 1.2.3.{'9' * 9000}")
        == []
    )


def test_viterbi_finds_highest_scoring_path(toy_field):
    crf, sequences = toy_field
    decoded = sequences.with_values(crf.decode(sequences))
    for index in range(len(sequences)):
        scores = score_all_paths(crf, sequences[index])
        assert tuple(decoded[index]) == max(scores, key=scores.get)


def test_crf_gradients_match_finite_differences(toy_field):
    crf, sequences = toy_field
    labels = sequences.with_values(np.arange(len(sequences.values)) % 3)

    def log_likelihood():
        scores = [
            score_all_paths(crf, sequences[index]) for index in range(len(sequences))
        ]
        log_normalizers = [
            np.logaddexp.reduce(list(paths.values())) for paths in scores
        ]
        return sum(
            paths[tuple(labels[index])] for index, paths in enumerate(scores)
        ) - sum(log_normalizers)

    baseline = log_likelihood()
    gradients = crf.gradients(sequences, labels.values)
    for params, gradient in zip((crf.weights, crf.transitions), gradients):
        for param_index in np.ndindex(params.shape):
            params[param_index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[param_index], abs=1e-4
            )
            params[param_index] -= 1e-6


def test_precision_and_recall_on_held_out_sentences(tagger):
    texts, expected = zip(*generate_synthetic_sentences(500, seed=99))
    predicted = tagger.find(list(texts))
    true_positives = sum(len(set(a) & set(b)) for a, b in zip(expected, predicted))
    assert true_positives >= 0.95 * sum(
        map(len, expected)
    ) and true_positives >= 0.95 * sum(map(len, predicted))


def test_redaction_masks_pii_and_preserves_edge_case_rows(spark, tagger):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, make_edge_case_rows() + list(enumerate(REDACTION_CASES, 200))
        )
    )
    redacted_df = redact_personal_data(docs, tagger)
    assert redacted_df.columns == docs.columns
    expected = make_edge_case_rows() + list(enumerate(REDACTION_CASES.values(), 200))
    assert collect_row_counts(redacted_df, "doc_id", "text") == Counter(expected)


def test_tagger_detects_secrets_and_adjacent_card_numbers(spark, sample_dir, tagger):
    docs = read_documents(spark, sample_dir).unionByName(
        make_documents_df(spark, make_edge_case_rows()[:13])
    )
    for row in find_personal_data(with_conflicting_columns(docs), tagger).collect():
        text = row.text or ""
        secret_spans = [
            ("secret", *match.span(1))
            for match in re.finditer('"([0-9a-fA-F]{40})"', text)
        ]
        card_candidates = re.finditer("[0-9]{16}", text)
        card_spans = [
            ("card", *match.span())
            for match in card_candidates
            if reference_pii_matches(match.group())
        ]
        pattern_spans = reference_pii_matches(text)
        assert [span[:3] for span in row.spans if span.by_pattern] == pattern_spans
        assert {span[:3] for span in row.spans} == {
            *pattern_spans,
            *card_spans,
            *secret_spans,
        }


def test_tagger_trained_on_empty_input_finds_no_spans(spark):
    untrained = train_tagger(generate_labelled_examples(spark, count=0))
    assert untrained.find(["call 202-555-0199", ""]) == [[], []]

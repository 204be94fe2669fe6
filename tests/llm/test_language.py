"""Test word-based language identification with n-gram backoff for unseen words."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from gaugelake.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from gaugelake.llm.queries import language_predictions
from gaugelake.llm.tables import read_documents
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    """Train on two synthetic languages with disjoint alphabets; the rarer one has a loanword."""
    rng = random.Random(0)
    rows = [(n, generate_text(rng, 40, "abcde"), "ab") for n in range(30)]
    rows += [
        (n, generate_text(rng, 40, "vwxyz") + " abcabcabc", "vw") for n in range(20)
    ]
    rows += [(0, "qqq " * 500, None), (1, None, "ab")]
    return train_language_model(make_documents_df(spark, rows))


def predict(model, *texts):
    languages, scores = model.predict(pa.array(texts))
    return list(zip(languages.to_pylist(), scores.to_pylist()))


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions_df = language_predictions(spark, sample_dir).join(
        read_documents(spark, sample_dir), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred for row in predictions_df.where("held_out").collect()
    ]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.96 * len(is_correct)


def test_known_word_takes_precedence_over_character_ngrams(model):
    assert [language for language, _ in predict(model, "ABCabcabc!", "cbacbacba")] == [
        "vw",
        "ab",
    ]


def test_unseen_words_back_off_to_ngrams_and_unigrams(model):
    (ngram_language, _), (unigram_language, score) = predict(
        model, "vwxyzzyxwvvw", "qzq"
    )
    assert ngram_language == unigram_language == "vw" and score > 0.5


def test_texts_without_known_features_score_zero(model):
    assert predict(model, "", "12 ?! \u0301", "漢字 qqq") == [
        ("und", 0),
        ("und", 0),
        ("ab", 0),
    ]


def test_long_text_is_not_truncated(model):
    assert predict(model, "abc " * 50_000 + "xyz " * 150_000)[0][0] == "vw"


def test_training_sample_size_is_bounded(spark):
    rng = random.Random(0)
    docs = make_documents_df(
        spark, [(n, generate_text(rng, 1) + "word", "ab") for n in range(2000)]
    )
    assert (
        50
        < len(train_language_model(docs, documents_per_language=100).tables[0].keys)
        < 150
    )


def test_handles_edge_case_rows(spark, model):
    rows = identify_languages(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())), model
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_rows()
    for row in rows:
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= 1


def test_language_filter_with_and_without_training_labels(spark, model):
    docs = make_documents_df(spark, [(1, "abc bad"), (2, "漢字"), (3, "42"), (4, None)])
    assert collect_row_counts(
        filter_by_language_score(docs, model), "doc_id"
    ) == Counter([(1,)])
    unlabelled_model = train_language_model(docs)
    assert collect_row_counts(
        filter_by_language_score(docs, unlabelled_model), "doc_id"
    ) == Counter([(1,), (2,)])
    assert predict(unlabelled_model, "abc") == [("und", 0)]

"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. Other words are
scored by their longest in-vocabulary n-grams (Jauhiainen, Lindén and Jauhiainen, "HeLI, a
Word-Based Backoff Method for Language Identification", 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.batches import (
    batch_udf_column,
    slices,
    text_column,
    with_fields,
)
from gaugelake.llm.common.ragged import Ragged
from gaugelake.llm.common.words import (
    Words,
    as_list,
    code_points,
    split_terms,
    window_hashes,
)
from gaugelake.operators.skew import repartition_by_keys
from gaugelake.sinks.scratch import cached

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_NGRAM_LENGTH = 4
# A feature unseen in a language is scored as this many times rarer than the rarest known feature.
UNSEEN_FACTOR = 10

_WORDS = 0
_SAMPLE_BUCKETS = 1 << 40


@dataclass(frozen=True)
class FeatureTable:
    """Lookup table from word or n-gram hashes to the ``languages`` they occur in.

    ``gains`` holds the corresponding log frequencies, relative to that of an unseen feature.
    """

    keys: pd.Index
    languages: Ragged
    gains: Ragged

    def score(
        self, features: Ragged, n_languages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's mean gain per language over known features, and whether it has any."""
        indices = features.with_values(self.keys.get_indexer(features.values))
        known = indices.where(indices.values >= 0)
        entries = known.expand(self.languages)
        flat_indices = entries.owners * n_languages + entries.values
        gains = known.expand(self.gains).values
        sums = np.bincount(flat_indices, gains, len(known) * n_languages).reshape(
            -1, n_languages
        )
        return sums / np.maximum(known.lengths, 1)[:, None], known.lengths > 0


@dataclass(frozen=True)
class LanguageModel:
    """Holds ``languages`` (most frequent first) and ``tables`` (words, then each n-gram length)."""

    languages: list[str]
    tables: list[FeatureTable]

    def predict(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's predicted language and a confidence score from 0 to 1.

        The score is that language's probability times the fraction of words that could be scored.
        """
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), pa.repeat(0.0, len(texts))
        words = _split_letter_words(texts)
        scores, is_scored = self._score_words(words)
        codes = words.codes
        totals = np.column_stack(
            [codes.with_values(col[codes.values]).sums() for col in scores.T]
        )
        n_scored = codes.with_values(is_scored[codes.values]).sums()
        # Words are not independent evidence, so confidence grows only with sqrt(word count).
        margins = (totals - totals.max(axis=1)[:, None]) / np.sqrt(
            np.maximum(n_scored, 1)
        )[:, None]
        confidence = (
            n_scored / np.maximum(codes.lengths, 1) / np.exp(margins).sum(axis=1)
        )
        predictions = pa.array(self.languages).take(totals.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
            has_letter, confidence, 0
        )

    def _score_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's scores, and whether it or any of its n-grams is known."""
        word_features = Ragged(words.hashes(), np.arange(len(words.distinct) + 1))
        scores, is_scored = self.tables[_WORDS].score(
            word_features, len(self.languages)
        )
        for length in range(len(self.tables) - 1, 0, -1):
            unscored = np.flatnonzero(~is_scored)
            table = self.tables[length]
            ngrams = _ngram_hashes(words.distinct.take(unscored), length)
            scores[unscored], is_scored[unscored] = table.score(
                ngrams, len(self.languages)
            )
        return scores, is_scored


def train_language_model(
    labelled_docs: DataFrame,
    documents_per_language: int = 5_000,
    max_entries: int = 2_000_000,
) -> LanguageModel:
    """Train a model on the ``text`` of a bounded sample of rows with a non-null ``lang``.

    About ``documents_per_language`` full texts per language are sampled by hash, or all if there are
    fewer. Duplicates count once. Rare features are dropped so that no feature table can exceed
    ``max_entries``, regardless of how many languages share it.
    """
    rows = labelled_docs.where("lang IS NOT NULL").select(
        "lang", text_column().alias("text")
    )
    doc_counts = dict(rows.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it is no column of languages"
        )
    languages = sorted(
        doc_counts, key=lambda language: (-doc_counts[language], language)
    )
    if not languages:
        return LanguageModel([], [])

    lang_id = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    rates = F.lit(
        [documents_per_language / doc_counts[language] for language in languages]
    )
    is_sampled = (
        F.pmod(F.xxhash64("text"), F.lit(_SAMPLE_BUCKETS))
        < F.get(rates, lang_id) * _SAMPLE_BUCKETS
    )
    sample = rows.where(is_sampled).select(lang_id.alias("language"), "text").distinct()
    counts = (
        repartition_by_keys(sample, ["text"])
        .mapInArrow(_count_features, "language int, length int, key long, count long")
        .groupBy("language", "length", "key")
        .agg(F.sum("count").alias("count"))
    )
    with cached(counts):
        totals = counts.groupBy("language", "length").agg(F.sum("count").alias("total"))
        features = (
            counts.join(F.broadcast(totals), ["language", "length"])
            .select(
                "language",
                "length",
                "key",
                (F.col("count") / F.col("total")).alias("share"),
            )
            .where(F.col("share") >= len(languages) / max_entries)
            .toArrow()
        )
    by_length = (
        features.filter(pc.field("length") == n) for n in range(MAX_NGRAM_LENGTH + 1)
    )
    return LanguageModel(languages, list(map(_build_feature_table, by_length)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, using only each row's full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model was
    trained without labels. Texts in an unknown script get the most frequent language with score 0;
    ties also go to the more frequent language. Duplicate rows are kept, and empty input returns an
    empty DataFrame.
    """
    schema = "lang_pred string, score double"
    return with_fields(docs, batch_udf_column(text_column(), model.predict, schema))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows whose language is identified with at least ``min_score``, unchanged.

    If the model was trained without labels, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(text_column().rlike(r"\pL"))

    def is_identified(texts: pa.Array) -> list[pa.Array]:
        predictions, scores = model.predict(texts)
        return [
            pc.and_(
                pc.not_equal(predictions, UNDETERMINED),
                pc.greater_equal(scores, min_score),
            )
        ]

    return docs.where(
        batch_udf_column(text_column(), is_identified, "kept boolean")["kept"]
    )


def _split_letter_words(texts: pa.Array) -> Words:
    return split_terms(texts, r"[^\pL\pM]+", " ")


def _ngram_hashes(words: pa.Array, length: int) -> Ragged:
    """Hash each word's character n-grams, padding both ends with a space except for unigrams."""
    padding = " " if length > 1 else ""
    chars = code_points([f"{padding}{word}{padding}" for word in as_list(words)])
    is_full_ngram = chars.positions <= (chars.lengths - length)[chars.owners]
    return chars.with_values(window_hashes(chars.values, length)).where(is_full_ngram)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in slices(texts):
                for length, (keys, counts) in enumerate(
                    _extract_features(_split_letter_words(texts[chunk]))
                ):
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(keys)),
                            "length": np.full(len(keys), length, np.int32),
                            "key": keys,
                            "count": counts.astype(np.int64),
                        }
                    ).filter(counts > 0)


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and counts for the words, then for their n-grams by increasing length."""
    counts = words.counts()
    yield words.hashes(), counts
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        ngrams = _ngram_hashes(words.distinct, length)
        indices, keys = pd.factorize(ngrams.values)
        yield keys, np.bincount(indices, counts[ngrams.owners], len(keys))


def _build_feature_table(features: pa.Table) -> FeatureTable:
    sorted_features = features.sort_by("key")
    keys, lengths = np.unique(sorted_features["key"].to_numpy(), return_counts=True)
    frequencies = sorted_features["share"].to_numpy()
    gains = np.log(UNSEEN_FACTOR * frequencies / frequencies.min(initial=1)).astype(
        np.float32
    )
    languages = Ragged.from_lengths(
        sorted_features["language"].to_numpy().astype(np.int16), lengths
    )
    return FeatureTable(pd.Index(keys), languages, languages.with_values(gains))

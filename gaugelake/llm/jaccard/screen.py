"""Deduplicate identical texts and prune those that cannot have a near-duplicate.

A shingle unique to one text is in no intersection, and most texts consist largely of such shingles.
Once a text has more of them than the similarity threshold allows, it can only match its own exact
duplicates. This keeps most of the corpus out of the similarity join.

A lower bound on that count is enough, so this step counts only the shingles with the lowest hashes,
across all documents. Texts that cannot be pruned enter the join with their full shingle sets.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.batches import slices, text_column
from gaugelake.llm.common.rows import row_key
from gaugelake.llm.jaccard.shingles import Similarity, shingle_sets
from gaugelake.llm.text_measures import has_word
from gaugelake.sinks.scratch import materialize

TEXT_KEY = ("text_hash", "text_check")

# Sample enough shingles to prune a text when roughly this fraction of them is unique to it.
MIN_UNIQUE_FRACTION = 0.6


def text_key() -> list[Column]:
    """Return two independent hashes, 96 bits in total, that identify a text.

    A text without words does not match even its exact duplicates, so its key includes ``doc_id``.
    """
    text = F.coalesce("text", F.lit(""))
    hash_inputs = text, F.when(~has_word(text), F.col("doc_id"))
    hashes = F.xxhash64(*hash_inputs), F.hash(*hash_inputs)
    return [value.alias(name) for name, value in zip(TEXT_KEY, hashes)]


def prefilter_texts(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each distinct text's key, set ``size`` and ``shingles`` (empty if it was pruned).

    ``copies`` is its row count, and ``first`` holds the ``row_key`` of the row with the lowest id.
    """
    sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"), row_key().alias("row_key")
    )
    texts = docs.groupBy(*text_key()).agg(
        F.count("*").alias("copies"),
        F.min(sort_key).alias("first"),
        F.first(text_column()).alias("text"),
    )

    def build_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch["text"]):
                rows = batch[chunk]
                sets = shingle_sets(rows["text"], similarity.words)
                sizes = sets.lengths
                unique_counts = rows["unique"].fill_null(0).to_numpy()
                shingles = sets.where(
                    similarity.holds(sizes - unique_counts, sizes)[sets.owners]
                )
                metadata = rows.drop_columns(["text", "unique"]).append_column(
                    "size", sizes
                )
                yield metadata.append_column("shingles", shingles.to_arrow())

    with_counts = texts.join(
        materialize(_count_unique_shingles(docs, similarity)), list(TEXT_KEY), "left"
    )
    schema = f"{texts.drop('text').schema.toDDL()}, size long, shingles array<long>"
    return with_counts.mapInArrow(build_shingle_sets, schema)


def _count_unique_shingles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return a lower bound (``unique``) on the number of shingles unique to each text."""
    sample_fraction = max(100 - similarity.percent, 5) / 100 / MIN_UNIQUE_FRACTION
    max_hash = (sample_fraction - 0.5) * 2**64

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch["text"]):
                sets = shingle_sets(batch["text"][chunk], similarity.words)
                sampled = sets.where(sets.values <= max_hash).to_arrow()
                yield batch[chunk].drop_columns("text").append_column("lowest", sampled)

    # Spark partially aggregates before the shuffle, so a shingle in every document causes no skew.
    return (
        docs.select(*text_key(), text_column().alias("text"))
        .mapInArrow(
            sample_shingles, "text_hash long, text_check int, lowest array<long>"
        )
        .select(*TEXT_KEY, F.explode("lowest").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("text_hash").alias("least"),
            *(F.max(name).alias(name) for name in TEXT_KEY),
        )
        .where("least = text_hash")
        .groupBy(*TEXT_KEY)
        .agg(F.count("*").alias("unique"))
    )

"""Batch scoring of DataFrames with a trained masked language model.

The network and frequent tokens are serialized with the tasks. Other tokens' counts are joined in.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.batches import (
    SLICE_SIZE,
    batch_udf_column,
    temp_column_name,
    text_column,
)
from gaugelake.llm.common.rows import row_key
from gaugelake.llm.masked_lm.training import MaskedModel
from gaugelake.session import setting
from gaugelake.sinks.scratch import materialize

# Maximum number of tokens per forward pass, regardless of text length.
_TOKENS_AT_ONCE = 1 << 14
_SCORE = "n_tokens long, log_likelihood double, unlisted array<struct<key: long, uses: long>>"


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Score each text by summing its tokens' log-probabilities given their surrounding context.

    Adds or replaces ``n_tokens``, ``log_likelihood`` (natural log) and ``perplexity`` (per token;
    lower is more similar to the corpus). A null or blank text has no tokens, log-likelihood 0 and
    null perplexity. Duplicate rows are kept and get identical scores, and empty input returns an
    empty DataFrame.

    If the vocabulary has unlisted (tail) tokens, the texts are scored eagerly and read again for the
    result, and row order is not preserved. Texts are shuffled only if ``text`` is used downstream.
    """
    vocab_head = model.vocabulary.head()
    token_counts = model.vocabulary.table
    network = model.network

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        ids, scores, unlisted = vocab_head.encode_with_unlisted(texts)
        windows = network.windows(ids)
        for start in range(0, len(scores), _TOKENS_AT_ONCE):
            chunk = slice(start, start + _TOKENS_AT_ONCE)
            scores[chunk] += network.log_probabilities(
                windows[chunk], ids.values[chunk]
            )
        return [
            pa.array(ids.lengths),
            pa.array(ids.with_values(scores).sums()),
            unlisted,
        ]

    partial_score = batch_udf_column(text_column(), score_batch, _SCORE)
    key_col = temp_column_name("row_key")
    score_col = temp_column_name("score")
    if token_counts is None:
        scored = docs.withColumn(score_col, partial_score)
    else:
        final_scores = _finalize_scores(docs, partial_score, token_counts).toDF(
            key_col, score_col
        )
        scored = docs.withColumn(key_col, row_key()).join(final_scores, key_col, "left")

    n_tokens = F.col(score_col)["n_tokens"]
    log_likelihood = F.col(score_col)["log_likelihood"]
    perplexity = F.exp(F.try_divide(-log_likelihood, n_tokens))
    output_columns = {
        "n_tokens": n_tokens,
        "log_likelihood": log_likelihood,
        "perplexity": perplexity,
    }
    return scored.withColumns(output_columns).drop(key_col, score_col)


def _finalize_scores(
    docs: DataFrame, partial_score: Column, token_counts: DataFrame
) -> DataFrame:
    """Return each ``row_key`` and its ``score``, with the log counts of unlisted tokens added."""
    scored = docs.select(row_key().alias("row_key"), partial_score.alias("score"))
    # Cap the Arrow batch size (10,000 texts by default): an executor holds several copies of a
    # batch in memory until its last text is scored.
    with setting(
        docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", SLICE_SIZE
    ):
        rows = materialize(
            scored.select(
                "row_key", "score.*", F.monotonically_increasing_id().alias("row")
            )
        )
    # Single-precision logarithms sum exactly as doubles, so aggregation order does not matter.
    log_count = F.log("count").cast("float").cast("double")
    # Most distinct tokens occur once and can be left out of the join, since log(1) = 0.
    repeated_tokens = token_counts.where(F.col("count") > 1).select(
        "key", log_count.alias("log_count")
    )
    adjustments = (
        rows.select("row", F.inline("unlisted"))
        .join(repeated_tokens, "key")
        .groupBy("row")
        .agg(F.sum(F.col("uses") * F.col("log_count")).alias("gain"))
    )
    log_likelihood = F.col("log_likelihood") + F.coalesce("gain", F.lit(0.0))
    score = F.struct("n_tokens", log_likelihood.alias("log_likelihood"))
    return (
        rows.join(adjustments, "row", "left")
        .groupBy("row_key")
        .agg(F.max(score).alias("score"))
    )

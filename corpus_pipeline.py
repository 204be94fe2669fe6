"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input schema and
modify values only to redact PII. Each stage's output is checkpointed as Parquet under
``spark.checkpoint.dir``, so losing an executor never recomputes an earlier stage. Every stage
accepts an empty table, extra columns, and nulls in any column.

When run as a script, it saves each stage's output to a directory and can resume an interrupted run.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm.bpe.tokenizer import BpeTokenizer, tokenizer_path
from gaugelake.llm.common.batches import temp_column_name
from gaugelake.llm.common.steps import shuffles_released
from gaugelake.llm.exact_dedup import drop_exact_duplicates
from gaugelake.llm.jaccard.join import drop_near_duplicates
from gaugelake.llm.language import filter_by_language_score, train_language_model
from gaugelake.llm.packing import pack_documents
from gaugelake.llm.pii.detection import redact_personal_data
from gaugelake.llm.pii.examples import generate_labelled_examples
from gaugelake.llm.pii.tagger import train_tagger
from gaugelake.llm.queries import PACKING_TOKENIZER
from gaugelake.llm.stages import run_stages
from gaugelake.llm.tables import read_documents
from gaugelake.session import get_spark_session
from gaugelake.sinks.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled rows and drop texts that match no known language.

    Also drops null texts and texts with no letters. Rows with a null ``lang`` are scored as usual.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on case-insensitive text, keeping the largest id. Null text counts as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each cluster.

    Texts with no words match nothing and are kept; identical rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute ``n_chars`` where the text changed. No rows are dropped."""
    original_text_col = temp_column_name("original")
    tagger = train_tagger(generate_labelled_examples(spark))
    redacted_df = redact_personal_data(
        docs.withColumn(original_text_col, F.col("text")), tagger
    )
    n_chars = F.when(
        F.col("text") != F.col(original_text_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids, checksum and position.

    A null or empty text becomes a single end-of-document token.
    """
    chunks_df = pack_documents(docs, BpeTokenizer(tokenizer_path(PACKING_TOKENIZER)))
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("pii", redact),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    df = read_documents(spark, sf_dir)
    with shuffles_released(spark):
        for _, stage in STAGES:
            df = materialize(stage(spark, df, sf_dir))
    return df


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print one JSON line per stage with its row count and path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="where the stages' results are kept")
    options = parser.parse_args(arguments)
    spark = get_spark_session("corpus pipeline")
    for report in run_stages(spark, STAGES, options.tables_dir, options.output_dir):
        print(json.dumps(report._asdict()))


if __name__ == "__main__":
    main()

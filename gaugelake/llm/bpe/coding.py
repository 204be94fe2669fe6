"""Encode and decode DataFrames without a shuffle, preserving all other columns."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.bpe.tokenizer import BpeTokenizer
from gaugelake.llm.common.batches import batch_udf_column, text_column, with_fields


def encode_documents(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of the full ``text``.

    Null or empty text yields an empty array. Duplicate rows are preserved, and empty input
    returns an empty DataFrame.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        return [tokenizer.encode(texts).to_arrow()]

    return with_fields(docs, batch_udf_column(text_column(), encode, "ids array<int>"))


def decode_documents(encoded_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, including special tokens.

    A null or empty array yields an empty string. Null or unknown ids are skipped.
    """

    def decode(ids: pa.Array) -> list[pa.Array]:
        return [tokenizer.decode(ids)]

    return with_fields(
        encoded_df, batch_udf_column(F.col("ids"), decode, "decoded string")
    )


def encode_and_decode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add ``ids`` and ``decoded`` columns to show what is lost in a tokenizer round trip.

    Both are computed per slice in one Python worker; separate UDFs would double memory usage.
    """

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts).to_arrow()
        return [ids, tokenizer.decode(ids)]

    return with_fields(
        docs,
        batch_udf_column(text_column(), round_trip, "ids array<int>, decoded string"),
    )

"""Compact row keys that identify documents even when ids are null or duplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.llm.common.batches import temp_column_name


def row_key(*extra_cols: Column) -> Column:
    """Return a non-null composite key of ``doc_id`` and a hash of the text and ``extra_cols``."""
    content_hash = F.xxhash64(F.isnull("text"), "text", *extra_cols)
    return F.struct(F.col("doc_id").alias("doc_id"), content_hash.alias("content"))


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, unchanged, for each ``row_key`` in ``keys``."""
    key_col = temp_column_name("row_key")
    row_number_col = temp_column_name("copy")
    join_keys = keys.select(F.col("row_key").alias(key_col))
    # Match the key types exactly so that the join reuses the window's shuffle.
    keyed = docs.withColumn(key_col, row_key().cast(join_keys.schema[key_col].dataType))
    # Spark also drops duplicates map-side, before that shuffle.
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    deduplicated = keyed.withColumn(row_number_col, row_number).where(
        F.col(row_number_col) == 1
    )
    return deduplicated.join(join_keys, key_col, "left_semi").drop(
        key_col, row_number_col
    )

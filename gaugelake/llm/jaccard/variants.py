"""Deduplicate *variants*: texts that differ only in shingles found in no other text.

Pages generated from one template differ in little more than a serial number or a date. Such shingles
are in no intersection, so variants of equal size match the same texts. If they also match each
other, one can represent them all in the similarity join, as with exact duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.evaluation import let
from gaugelake.llm.jaccard.screen import TEXT_KEY
from gaugelake.llm.jaccard.shingles import Similarity


def assign_variant_keys(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Add a 128-bit key (``name``) shared by identical sets and by variants that match."""
    unique_shingles = (
        texts.select(*TEXT_KEY, F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.max(name).alias(name) for name in TEXT_KEY)
        )
        .where("holders = 1")
        .groupBy(*TEXT_KEY)
        .agg(F.collect_list("shingle").alias("own"))
    )
    size = F.col("size")
    n_unique = F.array_size("own")
    variants_match = similarity.holds(size - n_unique, size + n_unique)
    key_shingles = F.when(variants_match, F.array_except("shingles", "own")).otherwise(
        F.col("shingles")
    )
    variant_key = let(
        key_shingles, lambda col: F.struct(F.xxhash64(col, size), F.xxhash64(size, col))
    )
    return (
        texts.join(unique_shingles, list(TEXT_KEY), "left")
        .withColumn("name", variant_key)
        .drop("own")
    )


def deduplicate_variants(keyed_texts: DataFrame) -> DataFrame:
    """Return one row per variant key, with total ``copies`` and an arbitrary text's ``shingles``."""
    return (
        keyed_texts.groupBy("name", "size")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("first").alias("first"),
            F.first("shingles").alias("shingles"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )

"""Detection of files uploaded more than once, which would load duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions import rules
from gaugelake.operators.landing import parse_landing_lines
from gaugelake.operators.skew import salted_join
from gaugelake.sinks.scratch import materialize
from gaugelake.sources.tables import InputTables

FILE_DEDUP_KEY = ("folder", "delivery", "line_count", "fingerprint")


def duplicate_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the landing files that duplicate an earlier file in the same delivery."""
    return find_duplicate_files(InputTables(spark, tables_dir).landing_lines())


def find_duplicate_files(landing_lines: DataFrame) -> DataFrame:
    """Return each file whose content matches an earlier file in the same folder and delivery.

    ``original_file_id`` is the first to arrive, and ``rows_doubled`` counts the rows the duplicate
    adds to Silver. File names are ignored. Files are compared by two 64-bit hashes of their
    numbered lines, combined with an order-independent XOR so that no text is shuffled.
    """
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line_text")) for seed in (1, 2)
    )
    files = materialize(
        parse_landing_lines(landing_lines, keep_blank=True)
        .groupBy("file_id", "folder", "delivery")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.count("*").alias("line_count"),
            F.array(*hashes).alias("fingerprint"),
            F.count_if(rules.is_clean() & rules.in_own_folder()).alias("rows_doubled"),
        )
    )
    originals = files.groupBy(*FILE_DEDUP_KEY).agg(
        F.min(F.struct("arrived_at", "file_id"))["file_id"].alias("original_file_id")
    )
    return (
        salted_join(files, originals, FILE_DEDUP_KEY, ["file_id"])
        .where(F.col("file_id") != F.col("original_file_id"))
        .select(
            "file_id",
            "folder",
            "delivery",
            "original_file_id",
            "line_count",
            "rows_doubled",
        )
    )

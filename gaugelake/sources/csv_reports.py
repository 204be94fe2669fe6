"""Readers for raw reports, stored as headerless CSV with eight fields.

Batch reads, file streams and the landing table all use ``parse_lines``, so lines are parsed
consistently across sources.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.csv_fields import parse_int, split_fields
from gaugelake.functions.evaluation import evaluate_once
from gaugelake.periods import Month
from gaugelake.schemas import BRONZE
from gaugelake.sinks.files import FileSystem

_SCHEME_AND_AUTHORITY = "^[^/]*(//[^/]*)?"
# Spark decompresses files with these extensions. Reports compress at a ratio of about 6:1.
_COMPRESSED = (".bz2", ".deflate", ".gz", ".lz4", ".snappy", ".zst")
_COMPRESSION_RATIO = 6


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop the rows whose ``line_text`` is empty or all spaces; they are not reports."""
    return lines.where(F.ltrim("line_text") != "")


def parse_lines(lines: DataFrame, keep_corrupt: bool = False) -> DataFrame:
    """Parse ``line_text`` and add the eight Bronze columns.

    Malformed lines never fail the read. Empty and missing fields become null, as does a ``value``
    that is not a 32-bit integer; extra fields are ignored. With ``keep_corrupt``, a
    ``corrupt_record`` column holds lines with an unparseable value or the wrong number of fields.
    """
    fields = split_fields(F.col("line_text"), limit=len(BRONZE) + 1)
    raw_columns = {
        name: F.nullif(F.get("fields", i), F.lit(""))
        for i, name in enumerate(BRONZE.names)
    }
    columns = {**raw_columns, "value": parse_int(raw_columns["value"])}
    if keep_corrupt:
        is_unparseable = raw_columns["value"].isNotNull() & columns["value"].isNull()
        is_corrupt = is_unparseable | (F.size("fields") != len(BRONZE))
        columns["corrupt_record"] = F.when(is_corrupt, F.col("line_text"))
    return (
        lines.withColumn("fields", evaluate_once(fields))
        .withColumns(columns)
        .drop("fields")
    )


class CsvFiles:
    """All files under ``path``, regardless of extension. They are listed once, on construction."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._text = spark.read.text(path, recursiveFileLookup=True)
        self.path = FileSystem(spark, path).qualified(path)

    def lines(self) -> DataFrame:
        """Return the non-blank lines in a ``line_text`` column."""
        return drop_blank_lines(self._text.toDF("line_text"))

    def names(self) -> list[str]:
        """Return the sorted file paths, without scheme and authority."""
        return sorted(
            re.sub(_SCHEME_AND_AUTHORITY, "", uri) for uri in self._text.inputFiles()
        )

    def total_bytes(self) -> int:
        """Return the total size of the files in bytes."""
        return self._text._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()

    def text_bytes(self) -> int:
        """Return the uncompressed size in bytes, which is estimated if any file is compressed."""
        files = self._text.inputFiles()
        ratios = [
            _COMPRESSION_RATIO if uri.endswith(_COMPRESSED) else 1 for uri in files
        ]
        return self.total_bytes() * sum(ratios) // max(len(ratios), 1)


def read_reports(
    spark: SparkSession, path: str, keep_corrupt: bool = False
) -> DataFrame:
    """Read every file under ``path`` as Bronze rows."""
    return parse_lines(CsvFiles(spark, path).lines(), keep_corrupt).drop("line_text")


def stream_reports(
    spark: SparkSession, landing_path: str, batch_bytes: int
) -> DataFrame:
    """Stream files under ``landing_path`` as Bronze rows with ``folder`` and ``file`` columns."""
    month_folder = F.regexp_extract(
        "_metadata.file_path", r".*/([0-9]{4}/[0-9]{2}/)", 1
    )
    lines = (
        spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        # Copied files can keep their old timestamps, and by default Spark skips week-old files.
        .option("maxFileAge", "36500d")
        .text(landing_path, recursiveFileLookup=True)
        .select(
            F.col("value").alias("line_text"),
            F.concat(F.lit("landing/"), month_folder).alias("folder"),
            F.regexp_replace("_metadata.file_path", _SCHEME_AND_AUTHORITY, "").alias(
                "file"
            ),
        )
    )
    return parse_lines(drop_blank_lines(lines)).drop("line_text")


def month_folder_path(landing_path: str, month: Month) -> str:
    """Return the landing zone directory for ``month``."""
    return f"{landing_path.rstrip('/')}/{month.year:04d}/{month.month:02d}"


def list_delivered_months(spark: SparkSession, landing_path: str) -> list[Month]:
    """Return the months that have a directory in the landing zone, in chronological order."""
    pattern = f"{landing_path.rstrip('/')}/[1-9][0-9][0-9][0-9]/{{0[1-9],1[0-2]}}"
    paths = FileSystem(spark, landing_path).glob(pattern)
    return [Month(*map(int, path.split("/")[-2:])) for path in paths]

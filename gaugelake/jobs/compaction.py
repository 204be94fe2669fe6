"""Compaction of the small files that streaming and repair jobs write to Silver."""

import logging
import math
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gaugelake.jobs.inventory import list_data_files
from gaugelake.periods import Month
from gaugelake.schemas import BIGINT, INT, schema
from gaugelake.sinks.lakehouse import SERIES_SORT_COLUMNS, silver_table
from gaugelake.sinks.table import MONTH_PARTITION_COLUMNS, ParquetTable
from gaugelake.sources.records import from_records

log = logging.getLogger(__name__)

MAX_FILE_BYTES = 100 * 10**6
# Range partition boundaries are sampled, so files may exceed the target size by this factor.
OVERSIZE_FACTOR = 1.25

FILE_COUNTS = schema(year=INT, month=INT, files_before=BIGINT, files_after=BIGINT)


def compact_silver(
    spark: SparkSession, silver_path: str, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Rewrite monthly partitions with poorly sized files, and return file counts for every month.

    A partition is rewritten if a file is well over ``max_file_bytes`` or several are under half of
    it. The result is a single file, or files of roughly half to all of that size. Row data is
    unchanged. If the previous run was interrupted, its pending work is completed first.
    """
    silver = silver_table(spark, silver_path)
    silver.recover()
    initial_stats = current_stats = pending_stats = _collect_file_stats(
        silver, max_file_bytes
    )
    # Sorting rows into different files changes their compressed size, so a partition may need
    # another pass. Repeat for as long as its deviation from the target size decreases.
    while target_counts := _target_file_counts(pending_stats, max_file_bytes):
        _rewrite_months(silver, target_counts)
        previous_stats, current_stats = current_stats, _collect_file_stats(
            silver, max_file_bytes
        )
        pending_stats = {
            month: row
            for month, row in current_stats.items()
            if row.misfit < previous_stats[month].misfit
        }
    file_counts = [
        {
            **month._asdict(),
            "files_before": initial_stats[month].file_count,
            "files_after": row.file_count,
        }
        for month, row in sorted(current_stats.items())
    ]
    return from_records(spark, file_counts, FILE_COUNTS)


def _collect_file_stats(silver: ParquetTable, max_file_bytes: int) -> dict[Month, Row]:
    """Return file stats per month; ``misfit`` totals the bytes under or over the target range."""
    file_size = F.col("length")
    shortfall = F.greatest(max_file_bytes / 2 - file_size, F.lit(0))
    excess = F.greatest(file_size - OVERSIZE_FACTOR * max_file_bytes, F.lit(0))
    # Allow one undersized file: either a small partition or the remainder of a large one.
    size_deviation = (F.sum(shortfall) - F.max(shortfall) + F.sum(excess)).alias(
        "misfit"
    )
    totals = F.count("*").alias("file_count"), F.sum(file_size).alias("stored_bytes")
    stats_df = (
        list_data_files(silver)
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(*totals, size_deviation)
    )
    return {Month(row.year, row.month): row for row in stats_df.collect()}


def _target_file_counts(
    file_stats: dict[Month, Row], max_file_bytes: int
) -> dict[Month, int]:
    return {
        month: math.ceil(row.stored_bytes / max_file_bytes)
        for month, row in file_stats.items()
        if row.misfit
    }


def _rewrite_months(silver: ParquetTable, target_counts: dict[Month, int]) -> None:
    """Rewrite small partitions in one batch, and large ones individually to limit extra storage."""
    small_months = [
        month for month, num_files in target_counts.items() if num_files == 1
    ]
    if small_months:
        silver.rewrite(
            silver.read(small_months),
            small_months,
            lambda rows: rows.repartition(*MONTH_PARTITION_COLUMNS),
        )
        log.info("compacted %d months into one file each", len(small_months))
    for month, num_files in sorted(target_counts.items()):
        if num_files > 1:
            silver.rewrite(
                silver.read([month]), [month], partial(_repartition_by_range, num_files)
            )
            log.info("compacted %s into %d files", month, num_files)


def _repartition_by_range(files: int, rows: DataFrame) -> DataFrame:
    # Use the row index as a final tiebreaker, so that even identical rows can be split across files.
    return rows.withColumn("position", F.col("_metadata.row_index")).repartitionByRange(
        files, *SERIES_SORT_COLUMNS, "position"
    )

"""Load CSV reports into Silver: a one-time archive backfill, then incremental monthly loads."""

import logging
import math
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions import rules
from gaugelake.functions.dates import month_number
from gaugelake.operators.cleaning import silver_columns, with_dates_in, with_month
from gaugelake.periods import ARCHIVE_YEARS, Month, Period, YearRange, format_months
from gaugelake.sinks.journal import Partition
from gaugelake.sinks.lakehouse import silver_table
from gaugelake.sinks.load_log import LoadLog, LoadSource
from gaugelake.sinks.table import MONTH_PARTITION_COLUMNS, ParquetTable
from gaugelake.sources.csv_reports import CsvFiles, parse_lines

log = logging.getLogger(__name__)

PROCESSED, SKIPPED = "processed", "skipped"

# Target CSV input size per output file: about ten million rows, sorted by a single task.
CSV_BYTES_PER_FILE = 400 * 2**20


class LoadConflictError(RuntimeError):
    """Raised when a load would lose or duplicate rows written by another load."""


@dataclass(frozen=True)
class LoadReport:
    """Outcome and metrics of a load. ``rows_read`` counts the non-blank lines."""

    outcome: str
    rows_read: int = 0
    rows_written: int = 0
    months_removed: tuple[Month, ...] = ()

    @property
    def rows_filtered(self) -> int:
        """The number of rows dropped as invalid or outside the load period."""
        return self.rows_read - self.rows_written

    @property
    def pct_filtered(self) -> float:
        """The dropped rows as a percentage of rows read."""
        return 100 * self.rows_filtered / max(self.rows_read, 1)

    def __str__(self) -> str:
        if self.outcome == SKIPPED:
            return f"{SKIPPED}: already in Silver; reprocess the month to replace it"
        removed_suffix = (
            f"; removed {format_months(self.months_removed)}"
            if self.months_removed
            else ""
        )
        return (
            f"{self.outcome}: {self.rows_read:,} rows read, {self.rows_written:,} written, "
            f"{self.rows_filtered:,} filtered ({self.pct_filtered:.1f}%){removed_suffix}"
        )


def backfill(
    spark: SparkSession,
    source_path: str,
    silver_path: str,
    year_start: int = ARCHIVE_YEARS.first,
    year_end: int = ARCHIVE_YEARS.last,
    reprocess: bool = False,
    replace_all: bool = False,
) -> LoadReport:
    """Load the archive's clean reports for a range of years into Silver.

    Only month partitions that receive rows are overwritten, so a rerun completes an interrupted
    backfill without duplicating rows or modifying other years or months appended since.

    Reports can arrive months late, so the source must include every file with rows for these years.
    To guard against a partial source, ``reprocess`` is required if it has rows for a month loaded
    from another source. With ``replace_all``, every month that receives no rows is deleted, even
    outside the range, leaving Silver in the same state as after an initial load.
    """
    years = YearRange(year_start, year_end)
    source = CsvFiles(spark, source_path)
    silver = silver_table(spark, silver_path)
    silver.recover()
    if replace_all:
        previous_months = silver.partitions_of(silver.read())
        all_partitions = silver.all_stored().union(
            years.months(), silver.journal.in_doubt()
        )
        report = _load(source, silver, years, replacing=all_partitions)
        removed_months = sorted(set(previous_months) - silver.loaded(previous_months))
        report = replace(
            report, months_removed=tuple(Month(*month) for month in removed_months)
        )
    else:
        if not reprocess:
            _validate_source_coverage(source, silver, years)
        report = _load(source, silver, years)
    log.info("backfill of %d to %d %s", year_start, year_end, report)
    return report


def append_month(
    spark: SparkSession,
    source_path: str,
    silver_path: str,
    year: int,
    month: int,
    reprocess: bool = False,
) -> LoadReport:
    """Load one month's landing files into Silver, dropping rows dated in other months.

    A month that is already loaded is skipped without reading the files, so retries are idempotent.
    A month partially written by an interrupted job does not count as loaded. With ``reprocess``,
    the month is always overwritten, even if no rows remain after cleaning.
    """
    period = Month.checked(year, month)
    silver = silver_table(spark, silver_path)
    silver.recover()
    if not reprocess and silver.is_loaded(period):
        report = LoadReport(SKIPPED)
    else:
        report = _load(CsvFiles(spark, source_path), silver, period, replacing=[period])
    log.info("%s %s", period, report)
    return report


def _validate_source_coverage(
    source: CsvFiles, silver: ParquetTable, years: YearRange
) -> None:
    """Raise if the source would overwrite months loaded from another source, or has rows for
    months that were backfilled from a different part of the archive."""
    other_source_months = {
        month
        for month, load_source in LoadLog(silver).origins().items()
        if not load_source.lies_within(source.path)
        and (month in years.months() or not load_source.files)
    }
    if not other_source_months:
        return
    # The extra scan of the source runs only when a conflict is possible.
    source_rows = _parse_and_clean(
        source.lines(),
        YearRange(min(other_source_months).year, max(other_source_months).year),
    )
    if conflicts := silver.loaded(
        other_source_months.intersection(silver.partitions_of(source_rows))
    ):
        months = format_months(Month(*month) for month in conflicts)
        raise LoadConflictError(
            f"{source.path} has rows of months that were loaded from elsewhere: {months}. Load a "
            "folder that holds both sources, or run again with reprocess if this one is complete."
        )


def _load(
    source: CsvFiles,
    silver: ParquetTable,
    period: Period,
    replacing: Collection[Partition] = (),
) -> LoadReport:
    """Write the source files to Silver and count their rows in a single pass.

    Months that receive rows are overwritten, as are those in ``replacing`` even if they receive none.
    """
    months = period.months()
    total_bytes = source.total_bytes()
    load_source = LoadSource(
        source.path, total_bytes, source.names() if len(months) == 1 else []
    )

    # Split large months by station hash rather than input order. Each file then holds complete
    # station-months, which downstream partial aggregations reduce about 30x before the shuffle.
    file_count = source.text_bytes() // CSV_BYTES_PER_FILE + 1
    files_per_month = math.ceil(file_count / len(months))
    file_key = month_number().cast("bigint") * files_per_month + F.pmod(
        F.xxhash64("station_id"), F.lit(files_per_month)
    )
    num_partitions = max(file_count, silver.spark.sparkContext.defaultParallelism)

    def rebalance_for_write(rows: DataFrame) -> DataFrame:
        # Drop derivable columns to reduce shuffle size. Clean rows have no q_flag.
        pruned = rows.withColumn("file", file_key).drop(
            "q_flag", "country_code", *MONTH_PARTITION_COLUMNS
        )
        rebalanced = with_month(pruned.hint("rebalance", num_partitions, "file"))
        return silver_columns(
            rebalanced.withColumn("q_flag", F.lit(None).cast("string"))
        )

    metrics = Observation()
    is_first_row_in_task = F.monotonically_increasing_id() % 2**33 == 0
    lines = (
        source.lines()
        .withColumn("task", F.when(is_first_row_in_task, F.spark_partition_id()))
        .observe(
            metrics,
            F.count("*").alias("lines"),
            F.collect_list("task").alias("task_runs"),
        )
    )
    rows_written = silver.replace(
        _parse_and_clean(lines, period),
        replacing or months,
        rebalance_for_write,
        keep_unwritten=not replacing,
        on_written=lambda partitions: LoadLog(silver).add(
            partitions.union(replacing), load_source
        ),
    )
    # A task retried after executor loss double-counts its lines, and Spark reports no observed
    # metrics for a scan with no output. In either case, fall back to a separate count.
    is_count_exact = rows_written and len(metrics.get["task_runs"]) == len(
        set(metrics.get["task_runs"])
    )
    rows_read = metrics.get["lines"] if is_count_exact else source.lines().count()
    return LoadReport(PROCESSED, rows_read, rows_written)


def _parse_and_clean(lines: DataFrame, period: Period) -> DataFrame:
    return silver_columns(
        with_dates_in(parse_lines(lines), period).where(rules.is_clean())
    )

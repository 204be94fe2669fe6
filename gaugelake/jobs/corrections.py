"""Maintain the current values table: one row per station, day and element, with corrections."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.elements import TRACKED
from gaugelake.functions import rules
from gaugelake.operators.cleaning import READING_KEY
from gaugelake.operators.landing import ARRIVAL_ORDER, parse_landing_lines
from gaugelake.operators.series import pack_months, unpack_days
from gaugelake.periods import ALL_YEARS, Month, YearRange
from gaugelake.schemas import BIGINT, DATE, INT, STRING, schema
from gaugelake.sinks.lakehouse import SERIES_SORT_COLUMNS
from gaugelake.sinks.scratch import cached, scratch_path
from gaugelake.sinks.table import MONTH_PARTITION_COLUMNS, ParquetTable
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope

log = logging.getLogger(__name__)

CURRENT_VALUES = schema(
    station_id=STRING,
    obs_date=DATE,
    element=STRING,
    value=INT,
    source_file_id=BIGINT,
    year=INT,
    month=INT,
)


def silver_correction_upsert(
    spark: SparkSession,
    tables_dir: str,
    table_path: str | None = None,
    scope: ReportScope = ARCHIVE_SCOPE,
) -> DataFrame:
    """Upsert landing zone corrections into the current values table and return its rows.

    The table is first initialized from the archive if it is missing, empty or partially written.
    """
    tables = InputTables(spark, tables_dir, scope)
    table = current_values_table(
        spark, table_path or scratch_path(spark, "current-values")
    )
    table.recover()
    if table.journal.in_doubt() or table.read().isEmpty():
        initialize_current_values(tables.silver(), table.path, scope.years)
    correction_years = YearRange(scope.years.first, scope.feed_years.last)
    apply_corrections(tables.landing_lines(), table.path, correction_years)
    return table.read().drop(*MONTH_PARTITION_COLUMNS)


def current_values_table(spark: SparkSession, table_path: str) -> ParquetTable:
    """Return the current values table stored at ``table_path``."""
    return ParquetTable(
        spark, table_path, CURRENT_VALUES, MONTH_PARTITION_COLUMNS, SERIES_SORT_COLUMNS
    )


def initialize_current_values(
    silver: DataFrame, table_path: str, years: YearRange
) -> int:
    """Overwrite ``years`` with the maximum Silver value per key and return the row count."""
    valid_rows = silver.where((F.col("station_id") != "") & rules.in_years(years))
    max_values = unpack_days(pack_months(valid_rows, TRACKED))
    rows = max_values.withColumn("source_file_id", F.lit(None).cast(BIGINT))
    return current_values_table(silver.sparkSession, table_path).replace(
        rows, years.months()
    )


def apply_corrections(
    landing_lines: DataFrame, table_path: str, years: YearRange = ALL_YEARS
) -> list[Month]:
    """Merge landing reports into the table and return the months that were rewritten.

    Reports are deduplicated to the latest arrival per key across all folders and deliveries. A
    report with a quality flag deletes the row; any other report is upserted.
    """
    is_valid = (
        rules.has_station()
        & rules.has_value()
        & rules.is_element()
        & rules.in_years(years)
    )
    report = F.struct(*ARRIVAL_ORDER, "value", rules.passed_qc().alias("passed"))
    changes = (
        parse_landing_lines(landing_lines)
        .where(is_valid)
        .groupBy(*READING_KEY, *MONTH_PARTITION_COLUMNS)
        .agg(F.max(report).alias("last"))
        .select(
            *READING_KEY,
            *MONTH_PARTITION_COLUMNS,
            "last.value",
            "last.passed",
            F.col("last.file_id").alias("source_file_id"),
        )
    )
    table = current_values_table(landing_lines.sparkSession, table_path)
    with cached(changes):
        rewritten_partitions = table.merge(
            changes, changes.where("passed"), on=READING_KEY
        )
    log.info("corrections merged into %d months", len(rewritten_partitions))
    return [Month(*partition) for partition in rewritten_partitions]

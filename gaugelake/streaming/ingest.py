"""Streaming ingestion of reports into Silver and into a deduplicated readings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugelake.functions import rules
from gaugelake.jobs.silver import LoadConflictError
from gaugelake.operators.cleaning import silver_columns, with_dates
from gaugelake.operators.landing import parse_landing_lines
from gaugelake.periods import Month, format_months
from gaugelake.schemas import DATE, INT, STRING, schema
from gaugelake.sinks.files import FileSystem
from gaugelake.sinks.lakehouse import SERIES_SORT_COLUMNS, silver_table
from gaugelake.sinks.load_log import LoadLog
from gaugelake.sinks.scratch import cached
from gaugelake.sinks.table import MONTH_PARTITION_COLUMNS, ParquetTable
from gaugelake.sources.csv_reports import (
    list_delivered_months,
    month_folder_path,
    stream_reports,
)
from gaugelake.sources.records import from_records
from gaugelake.streaming.runner import (
    BATCH_BYTES,
    ExactlyOnceAppender,
    StreamState,
    run_incremental_stream,
)

DISTINCT_READINGS_SCHEMA = schema(
    station_id=STRING, obs_date=DATE, element=STRING, value=INT, year=INT, month=INT
)


def start_silver_stream(
    spark: SparkSession,
    landing_path: str,
    silver_path: str,
    state: StreamState,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Append each CSV file that arrives in a ``YYYY/MM`` directory of ``landing_path`` to Silver.

    As in the monthly load, only clean rows dated within their directory's month are written.
    Files already processed by a monthly load are skipped. To avoid duplicates, the first start
    raises ``LoadConflictError`` if Silver already contains a delivered month from another source.
    """
    silver = silver_table(spark, silver_path)
    if not state.has_started(spark):
        _check_no_conflicting_months(silver, landing_path)
    append_batch = ExactlyOnceAppender(silver, state)

    def append_unprocessed_files(batch_df: DataFrame, batch_id: int) -> None:
        load_sources = LoadLog(silver).origins().values()
        loaded_files = [
            {"file": file} for source in load_sources for file in source.files
        ]
        unprocessed_df = batch_df.join(
            from_records(spark, loaded_files, schema(file=STRING)), "file", "left_anti"
        )
        append_batch(silver_columns(unprocessed_df), batch_id)

    reports_df = with_dates(stream_reports(spark, landing_path, batch_bytes))
    valid_df = reports_df.where(rules.is_clean() & rules.in_own_folder())
    return state.for_each_batch(valid_df, append_unprocessed_files)


def stream_distinct_observations(
    spark: SparkSession, tables_dir: str, work_path: str | None = None
) -> DataFrame:
    """Stream the landing table and return its deduplicated readings."""
    table_path = run_incremental_stream(
        spark, tables_dir, start_distinct_readings, work_path
    )
    return (
        _distinct_readings_table(spark, table_path)
        .read()
        .drop(*MONTH_PARTITION_COLUMNS)
    )


def start_distinct_readings(
    lines: DataFrame, table_path: str, state: StreamState
) -> StreamingQuery:
    """Start a stream that appends readings deduplicated by station, date, element and value.

    Duplicates can arrive arbitrarily late, so deduplication keys can never expire. To avoid an
    unbounded state store, each micro-batch is anti-joined against the target table, reading only
    the months present in the batch. Replays are idempotent because their rows already exist.
    """
    table = _distinct_readings_table(lines.sparkSession, table_path)
    readings_df = (
        parse_landing_lines(lines)
        .where(rules.is_clean() & rules.has_station() & rules.in_own_folder())
        .select(*DISTINCT_READINGS_SCHEMA.names)
    )

    def append_new_readings(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df.distinct()) as incoming_df:
            existing_df = table.read(table.partitions_of(incoming_df))
            table.append(
                incoming_df.join(
                    existing_df, DISTINCT_READINGS_SCHEMA.names, "left_anti"
                )
            )

    return state.for_each_batch(readings_df, append_new_readings)


def _check_no_conflicting_months(silver: ParquetTable, landing_path: str) -> None:
    landing_path = FileSystem(silver.spark, landing_path).qualified(landing_path)
    source_paths = {
        month: load.source for month, load in LoadLog(silver).origins().items()
    }
    unmatched_months = [
        month
        for month in list_delivered_months(silver.spark, landing_path)
        if source_paths.get(month) != month_folder_path(landing_path, month)
    ]
    if conflicts := silver.partitions_of(silver.read(unmatched_months)):
        raise LoadConflictError(
            f"Silver already holds rows of {format_months(Month(*month) for month in conflicts)}, but not "
            f"from a load of {landing_path}. Reprocess those months before starting the stream."
        )


def _distinct_readings_table(spark: SparkSession, table_path: str) -> ParquetTable:
    return ParquetTable(
        spark,
        table_path,
        DISTINCT_READINGS_SCHEMA,
        MONTH_PARTITION_COLUMNS,
        SERIES_SORT_COLUMNS,
    )

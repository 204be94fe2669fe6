"""Streaming feed monitoring: data quality metrics by arrival date and station record alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugelake.functions import rules
from gaugelake.functions.dates import utc_date
from gaugelake.functions.units import severity
from gaugelake.operators.landing import parse_landing_lines
from gaugelake.operators.series import MONTH_KEY, SERIES_KEY, day_bit
from gaugelake.periods import ALL_YEARS, YearRange
from gaugelake.schemas import BIGINT, BOOLEAN, DATE, INT, STRING, schema
from gaugelake.sinks.scratch import cached
from gaugelake.sinks.table import MONTH_PARTITION_COLUMNS, ParquetTable
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope
from gaugelake.streaming.runner import (
    ExactlyOnceAppender,
    StreamState,
    run_incremental_stream,
)

LINE_COUNT_FIELDS = dict(
    rows_read=BIGINT, rows_kept=BIGINT, rows_misrouted=BIGINT, rows_unclean=BIGINT
)
FILE_ARRIVALS_SCHEMA = schema(
    arrival_date=DATE, file_id=BIGINT, **LINE_COUNT_FIELDS, year=INT, month=INT
)
DAILY_ARRIVALS_SCHEMA = schema(
    arrival_date=DATE,
    file_count=BIGINT,
    **LINE_COUNT_FIELDS,
    alert=BOOLEAN,
    year=INT,
    month=INT,
)

STATION_RECORDS_SCHEMA = schema(
    station_id=STRING, element=STRING, month=INT, record_value=INT
)
ALERTS_SCHEMA = schema(
    file_id=BIGINT,
    line_no=BIGINT,
    station_id=STRING,
    obs_date=DATE,
    element=STRING,
    value=INT,
    record_value=INT,
)
# Minimum observed days in a calendar month, across all years, for an extreme to count as a record.
MIN_DAYS_PER_RECORD = 60


def stream_arrival_quality(
    spark: SparkSession, tables_dir: str, work_path: str | None = None
) -> DataFrame:
    """Stream the landing table and return file, line and rejection counts by arrival date."""
    table_path = run_incremental_stream(
        spark, tables_dir, start_arrival_quality, work_path
    )
    return (
        ParquetTable(spark, table_path, DAILY_ARRIVALS_SCHEMA, MONTH_PARTITION_COLUMNS)
        .read()
        .drop(*MONTH_PARTITION_COLUMNS)
    )


def start_arrival_quality(
    lines: DataFrame, table_path: str, state: StreamState
) -> StreamingQuery:
    """Start a stream that counts accepted, misrouted and invalid lines per UTC arrival date.

    ``alert`` is set while a load would accept fewer than half of a day's lines. Counts are first
    stored per file, so a file that spans micro-batches is still counted once.
    """
    spark = lines.sparkSession
    table = ParquetTable(
        spark, table_path, DAILY_ARRIVALS_SCHEMA, MONTH_PARTITION_COLUMNS
    )
    state_table = ParquetTable(
        spark,
        f"{state.path}/file_arrivals",
        FILE_ARRIVALS_SCHEMA,
        MONTH_PARTITION_COLUMNS,
    )
    append_batch = ExactlyOnceAppender(state_table, state)

    def update_daily_counts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_file_arrivals(batch_df)) as arrivals:
            affected_months = state_table.partitions_of(arrivals)
            append_batch(arrivals, batch_id)
        daily_counts = (
            state_table.read(affected_months)
            .groupBy("arrival_date", *MONTH_PARTITION_COLUMNS)
            .agg(
                F.count_distinct("file_id").alias("file_count"),
                *(F.sum(name).alias(name) for name in LINE_COUNT_FIELDS),
            )
            .withColumn("alert", F.col("rows_kept") * 2 < F.col("rows_read"))
        )
        table.replace(daily_counts, affected_months)

    return state.for_each_batch(lines, update_daily_counts)


def stream_record_alerts(
    spark: SparkSession,
    tables_dir: str,
    work_path: str | None = None,
    scope: ReportScope = ARCHIVE_SCOPE,
) -> DataFrame:
    """Stream the landing table and return the readings that break a historical station record."""
    history = InputTables(spark, tables_dir, scope).silver()
    start_query = partial(start_record_alerts, history=history, years=scope.feed_years)
    return ParquetTable(
        spark,
        run_incremental_stream(spark, tables_dir, start_query, work_path),
        ALERTS_SCHEMA,
    ).read()


def start_record_alerts(
    lines: DataFrame,
    table_path: str,
    state: StreamState,
    history: DataFrame,
    years: YearRange = ALL_YEARS,
) -> StreamingQuery:
    """Start a stream that appends an alert per valid reading that breaks a station record.

    Records are computed per calendar month from the Silver rows in ``history`` on the first run
    and then stay fixed, so an erroneous reading cannot suppress later genuine alerts.
    """
    station_records = ParquetTable(
        lines.sparkSession, f"{state.path}/records", STATION_RECORDS_SCHEMA
    )
    if not station_records.is_intact():
        station_records.replace(_compute_station_records(history))
    # The records table grows with the station network, so let Spark pick the join strategy by
    # size. In a shuffle join, it also splits skewed partitions from high-volume stations.
    alerts = (
        parse_landing_lines(lines)
        .where(rules.is_clean() & rules.in_years(years))
        .join(station_records.read(), [*SERIES_KEY, "month"])
        .where(severity(F.col("value")) > severity(F.col("record_value")))
        .select(*ALERTS_SCHEMA.names)
        .hint("rebalance")
    )
    return state.start(alerts.writeStream.format("parquet").option("path", table_path))


def _aggregate_file_arrivals(lines: DataFrame) -> DataFrame:
    return (
        parse_landing_lines(lines)
        .withColumns(
            {"is_clean": rules.is_clean(), "is_at_home": rules.in_own_folder()}
        )
        .groupBy(utc_date("arrived_at").alias("arrival_date"), "file_id")
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(F.col("is_clean") & F.col("is_at_home")).alias("rows_kept"),
            F.count_if(F.col("is_clean") & ~F.col("is_at_home")).alias(
                "rows_misrouted"
            ),
            F.count_if(~F.col("is_clean")).alias("rows_unclean"),
        )
        .withColumns({"year": F.year("arrival_date"), "month": F.month("arrival_date")})
    )


def _compute_station_records(history: DataFrame) -> DataFrame:
    return (
        history.where(rules.has_station())
        .groupBy(*MONTH_KEY)
        .agg(
            F.bit_count(F.bit_or(day_bit())).alias("days"),
            F.max(severity(F.col("value"))).alias("severity"),
        )
        .groupBy(*SERIES_KEY, "month")
        .agg(
            F.sum("days").alias("days"),
            severity(F.max("severity")).cast("int").alias("record_value"),
        )
        .where(F.col("days") >= MIN_DAYS_PER_RECORD)
    )

"""Rebuild Silver by replaying the run request history, and log each request's outcome.

Requests are not executed sequentially. Their outcomes are derived from line counts per delivery and
arrival time, so the landing zone is scanned twice and each month is written once, in its final
state, regardless of how often it was retried or reprocessed.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.functions import rules
from gaugelake.jobs.silver import PROCESSED, SKIPPED
from gaugelake.operators.cleaning import silver_columns
from gaugelake.operators.landing import parse_landing_lines
from gaugelake.schemas import BIGINT, INT, STRING, TIMESTAMP, schema
from gaugelake.sinks.lakehouse import Lakehouse, silver_table
from gaugelake.sinks.scratch import scratch_path
from gaugelake.sinks.table import ParquetTable
from gaugelake.sources.tables import InputTables

INVALID, NO_INPUT = "invalid", "no_input"
REQUEST_ORDER = ("requested_at", "request_id")

REQUEST_LOG = schema(
    request_id=BIGINT,
    requested_at=TIMESTAMP,
    origin=STRING,
    year=INT,
    month=INT,
    delivery=INT,
    outcome=STRING,
    rows_written=BIGINT,
    silver_rows=BIGINT,
)


def run_request_replay(
    spark: SparkSession, tables_dir: str, base_path: str | None = None
) -> DataFrame:
    """Replay all run requests and return each one's outcome and resulting Silver row count."""
    tables = InputTables(spark, tables_dir)
    base_path = base_path or scratch_path(spark, "lakehouse")
    request_log = replay_requests(
        tables.run_requests(),
        tables.landing_lines(),
        Lakehouse(base_path).silver_path,
        posixpath.join(base_path, "request_log"),
    )
    return request_log.select("request_id", "outcome", "rows_written", "silver_rows")


def replay_requests(
    run_requests: DataFrame, landing_lines: DataFrame, silver_path: str, log_path: str
) -> DataFrame:
    """Replay requests from an empty state, write the months they load and return the stored log.

    A line is visible to a request if it was in the month's folder as of the request time. A request
    is invalid if its period is invalid, skipped if the month has rows and ``reprocess`` is not set,
    and has no input if no line is visible. Otherwise, the highest visible delivery replaces the month.
    """
    spark = run_requests.sparkSession
    request_log = ParquetTable(spark, log_path, REQUEST_LOG)
    request_log.replace(
        _with_outcomes(_with_visible_deliveries(run_requests, landing_lines))
    )

    latest_loads = (
        request_log.read()
        .where(F.col("outcome") == PROCESSED)
        .groupBy("year", "month")
        .agg(F.max(F.struct(*REQUEST_ORDER, "delivery")).alias("last"))
        .select("year", "month", "last.*")
    )
    folder = rules.landing_folder(F.col("year"), F.col("month")).alias("folder")
    # Safe to broadcast: there is at most one small row per calendar month.
    visible_lines = landing_lines.join(
        F.broadcast(latest_loads.select(folder, "delivery", "requested_at")),
        ["folder", "delivery"],
    ).where(F.col("arrived_at") <= F.col("requested_at"))
    valid_rows = parse_landing_lines(visible_lines).where(
        rules.is_clean() & rules.in_own_folder()
    )
    silver = silver_table(spark, silver_path)
    silver.replace(silver_columns(valid_rows), silver.partitions_of(latest_loads))
    return request_log.read()


def _with_visible_deliveries(
    run_requests: DataFrame, landing_lines: DataFrame
) -> DataFrame:
    """Add the highest ``delivery`` visible to each request and the row count it would write."""
    arrivals = (
        parse_landing_lines(landing_lines, keep_blank=True)
        .groupBy("folder", "delivery", "arrived_at")
        .agg(F.count_if(rules.is_clean() & rules.in_own_folder()).alias("rows_offered"))
    )
    requests = run_requests.select(
        *REQUEST_ORDER,
        "origin",
        F.col("run_year").alias("year"),
        F.col("run_month").alias("month"),
        F.coalesce("reprocess", F.lit(False)).alias("reprocess"),
    )
    folder_year, folder_month = rules.folder_period(F.col("folder"))
    is_visible = (
        (F.col("year") == folder_year)
        & (F.col("month") == folder_month)
        & (F.col("arrived_at") <= F.col("requested_at"))
    )
    # An inner join lets Spark broadcast the small requests table, which avoids skew by month.
    visible_deliveries = (
        arrivals.join(requests, is_visible)
        .groupBy("request_id", "delivery")
        .agg(F.sum("rows_offered").alias("rows_offered"))
        .groupBy("request_id")
        .agg(
            F.max("delivery").alias("delivery"),
            F.max_by("rows_offered", "delivery").alias("rows_offered"),
        )
    )
    return requests.join(visible_deliveries, "request_id", "left").fillna(
        {"rows_offered": 0}
    )


def _with_outcomes(requests: DataFrame) -> DataFrame:
    """Add each request's outcome and the running Silver row count."""
    month_window = Window.partitionBy("year", "month").orderBy(*REQUEST_ORDER)
    preceding_frame = (Window.unboundedPreceding, -1)

    # Each reprocess request starts a new generation (``era``) of its month. Within it, requests run
    # until one writes rows, so the month is loaded if any earlier request had rows to write.
    generation = F.count_if("reprocess").over(month_window)
    generation_window = Window.partitionBy("year", "month", "era").orderBy(
        *REQUEST_ORDER
    )
    is_loaded = (
        F.max("rows_offered").over(generation_window.rowsBetween(*preceding_frame)) > 0
    )
    is_valid = F.col("year").isNotNull() & F.coalesce("month", F.lit(0)).between(1, 12)
    outcome = (
        F.when(~is_valid, INVALID)
        .when(is_loaded, SKIPPED)
        .when(F.col("delivery").isNull(), NO_INPUT)
        .otherwise(PROCESSED)
    )

    rows_written = F.when(F.col("outcome") == PROCESSED, F.col("rows_offered"))
    rows_replaced = F.last(rows_written, ignorenulls=True).over(
        month_window.rowsBetween(*preceding_frame)
    )
    row_delta = F.coalesce(rows_written - F.coalesce(rows_replaced, F.lit(0)), F.lit(0))
    # An unpartitioned window is safe: there are only a few requests per month at any data volume.
    silver_row_count = F.sum("growth").over(Window.orderBy(*REQUEST_ORDER))
    return (
        requests.withColumn("era", generation)
        .withColumn("outcome", outcome)
        .withColumns(
            {"rows_written": F.coalesce(rows_written, F.lit(0)), "growth": row_delta}
        )
        .withColumn("silver_rows", silver_row_count)
    )

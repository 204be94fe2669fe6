"""Define and query the log of monthly runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.schemas import BIGINT, INT, STRING, TIMESTAMP, schema
from gaugelake.sinks.table import ParquetTable

# A run is incomplete if its steps succeeded but Gold was built from months that may lack rows.
STATUSES = SUCCEEDED, INCOMPLETE, FAILED = "succeeded", "incomplete", "failed"

RUN_RECORDS = schema(
    year=INT,
    month=INT,
    status=STRING,
    append_outcome=STRING,
    rows_read=BIGINT,
    rows_written=BIGINT,
    rows_filtered=BIGINT,
    silver_rows=BIGINT,
    temperature_rows=BIGINT,
    precipitation_rows=BIGINT,
    coverage_rows=BIGINT,
    error=STRING,
    request_id=BIGINT,
    origin=STRING,
    requested_at=TIMESTAMP,
    finished_at=TIMESTAMP,
)


def run_log_table(spark: SparkSession, runs_path: str) -> ParquetTable:
    """Return the run log table, which has one record per run and month."""
    return ParquetTable(spark, runs_path, RUN_RECORDS)


def list_runs(
    spark: SparkSession,
    runs_path: str,
    status: str | None = None,
    max_results: int = 50,
) -> DataFrame:
    """List the latest runs, optionally filtered by status so the limit does not hide failures.

    ``position`` is 1-based, and ``status_runs`` is the total number of runs with that status in
    the log.
    """
    if status not in (None, *STATUSES):
        raise ValueError(f"status must be one of {STATUSES}, not {status!r}")
    runs = run_log_table(spark, runs_path).read()
    if status:
        runs = runs.where(F.col("status") == status)
    status_counts = runs.groupBy("status").agg(F.count("*").alias("status_runs"))
    sort_order = list(
        map(F.desc, ("requested_at", "request_id", "finished_at", "year", "month"))
    )
    latest_runs = (
        runs.join(status_counts, "status").orderBy(*sort_order).limit(max_results)
    )
    position = F.row_number().over(Window.orderBy(*sort_order)).alias("position")
    return latest_runs.select(position, *RUN_RECORDS.names, "status_runs")

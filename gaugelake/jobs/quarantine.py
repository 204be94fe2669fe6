"""Quarantine landing lines that fail validation so they can be inspected and resubmitted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions import rules
from gaugelake.operators.landing import parse_landing_lines
from gaugelake.schemas import BIGINT, INT, STRING, schema
from gaugelake.sinks.scratch import scratch_path
from gaugelake.sinks.table import MONTH_PARTITION_COLUMNS, ParquetTable
from gaugelake.sources.tables import InputTables

QUARANTINE = schema(
    file_id=BIGINT,
    line_no=BIGINT,
    folder=STRING,
    line_text=STRING,
    reason=STRING,
    year=INT,
    month=INT,
)


def rejected_line_quarantine(
    spark: SparkSession, tables_dir: str, table_path: str | None = None
) -> DataFrame:
    """Quarantine the landing zone's rejected lines and return the quarantine table."""
    landing_lines = InputTables(spark, tables_dir).landing_lines()
    return quarantine_lines(
        landing_lines, table_path or scratch_path(spark, "quarantine")
    )


def quarantine_lines(landing_lines: DataFrame, table_path: str) -> DataFrame:
    """Write the rejected lines of complete landing folders and return the full quarantine table.

    Lines are partitioned by their folder's month (year and month 0 for an invalid folder name).
    Reruns are idempotent: they overwrite those partitions, even if no lines are rejected, and
    preserve the lines of folders that have since expired.
    """
    partition_columns = dict(
        zip(
            MONTH_PARTITION_COLUMNS,
            map(F.zeroifnull, rules.folder_period(F.col("folder"))),
        )
    )
    table = ParquetTable(
        landing_lines.sparkSession, table_path, QUARANTINE, MONTH_PARTITION_COLUMNS
    )
    months = table.partitions_of(
        landing_lines.select("folder").distinct().withColumns(partition_columns)
    )
    table.replace(
        find_rejected_lines(landing_lines).withColumns(partition_columns), months
    )
    return table.read().drop(*MONTH_PARTITION_COLUMNS)


def find_rejected_lines(landing_lines: DataFrame) -> DataFrame:
    """Return each line that its monthly load rejects, with the first validation rule it fails."""
    reason = (
        F.when(~rules.has_date(), "bad_date")
        .when(~rules.passed_qc(), "failed_qc")
        .when(~rules.has_value(), "no_value")
        .when(~rules.is_element(), "untracked_element")
        .when(~rules.in_own_folder(), "wrong_month")
    )
    return (
        parse_landing_lines(landing_lines)
        .select("file_id", "line_no", "folder", "line_text", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )

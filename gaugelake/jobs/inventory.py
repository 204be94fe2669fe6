"""Summarize Silver by month partition, as a first diagnostic after a failure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.dates import days_in_month
from gaugelake.operators.series import day_bit
from gaugelake.schemas import BIGINT, BOOLEAN, INT, schema
from gaugelake.sinks.lakehouse import months_in_doubt, silver_table
from gaugelake.sinks.table import MONTH_PARTITION_COLUMNS, ParquetTable
from gaugelake.sources.records import from_records

DATA_FILES = schema(year=INT, month=INT, length=BIGINT)
MONTH_IN_DOUBT_SCHEMA = schema(year=INT, month=INT, in_doubt=BOOLEAN)


def silver_inventory(spark: SparkSession, silver_path: str) -> DataFrame:
    """Return the row count, missing day count, file count and size of each Silver month.

    ``in_doubt`` flags a month that an interrupted job may have left incomplete, and that the next
    run will therefore reload. This function is read-only.
    """
    silver = silver_table(spark, silver_path)
    row_stats = (
        silver.read()
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.bit_count(F.bit_or(day_bit())).alias("days"),
        )
    )
    file_stats = (
        list_data_files(silver)
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(F.count("*").alias("file_count"), F.sum("length").alias("stored_bytes"))
    )
    in_doubt_records = [
        {**month._asdict(), "in_doubt": True} for month in months_in_doubt(silver)
    ]
    return (
        row_stats.join(file_stats, list(MONTH_PARTITION_COLUMNS), "full")
        .join(
            from_records(spark, in_doubt_records, MONTH_IN_DOUBT_SCHEMA),
            list(MONTH_PARTITION_COLUMNS),
            "full",
        )
        .fillna(0)
        .fillna(False)
        .withColumn("missing_days", days_in_month() - F.col("days"))
        .select(
            *MONTH_PARTITION_COLUMNS,
            "row_count",
            "missing_days",
            "file_count",
            "stored_bytes",
            "in_doubt"
        )
        .orderBy(*MONTH_PARTITION_COLUMNS)
    )


def list_data_files(table: ParquetTable) -> DataFrame:
    """Return the year, month and ``length`` of each data file without reading its contents."""
    reader = table.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
    files = reader.load(table.path)
    if not set(MONTH_PARTITION_COLUMNS) <= set(files.columns):
        return from_records(table.spark, [], DATA_FILES)
    return files.select(*DATA_FILES.names)

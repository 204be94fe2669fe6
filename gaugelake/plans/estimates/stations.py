"""Approximate distinct station counts using HyperLogLog sketches.

Only fixed-size sketches are shuffled, never station ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from gaugelake.functions import rules
from gaugelake.functions.dates import month_number
from gaugelake.schemas import BIGINT, INT, STRING, schema
from gaugelake.sinks.scratch import cached, scratch_path
from gaugelake.sinks.table import MONTH_PARTITION_COLUMNS, ParquetTable
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope

# 2**14 registers take at most 16 KB and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
WINDOW_MONTHS = 12

MONTHLY_SKETCHES_SCHEMA = schema(
    country_code=STRING, month=INT, row_count=BIGINT, stations=BinaryType(), year=INT
)


def approx_station_coverage(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Estimate the archive's distinct stations and station days per year."""
    return estimate_coverage(InputTables(spark, tables_dir, scope).silver())


def estimate_coverage(silver: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct stations and station days per year."""
    return silver.groupBy("year").agg(
        F.count("*").alias("total_records"),
        F.hll_sketch_estimate(_station_sketch()).alias("active_stations"),
        F.hll_sketch_estimate(_station_sketch("obs_date")).alias("station_days"),
    )


def approx_rolling_active_stations(
    spark: SparkSession,
    tables_dir: str,
    sketch_path: str | None = None,
    scope: ReportScope = ARCHIVE_SCOPE,
) -> DataFrame:
    """Write the archive's monthly sketches and estimate rolling 12-month active station counts."""
    sketch_path = sketch_path or scratch_path(spark, "station-sketches")
    write_monthly_sketches(InputTables(spark, tables_dir, scope).silver(), sketch_path)
    return rolling_active_stations(spark, sketch_path)


def write_monthly_sketches(silver: DataFrame, sketch_path: str) -> None:
    """Write one sketch per country and month, overwriting the months present in ``silver``.

    For an incremental load, pass only the new month of Silver; history need not be rescanned.
    """
    sketches = (
        silver.where(rules.has_station())
        .groupBy(rules.country_code(), "year", "month")
        .agg(F.count("*").alias("row_count"), _station_sketch().alias("stations"))
    )
    with cached(sketches):
        _sketch_table(silver.sparkSession, sketch_path).merge(
            sketches, sketches, on=MONTH_PARTITION_COLUMNS
        )


def rolling_active_stations(spark: SparkSession, sketch_path: str) -> DataFrame:
    """Return monthly and rolling 12-month distinct station estimates per country."""
    window = (
        Window.partitionBy("country_code")
        .orderBy(month_number())
        .rangeBetween(1 - WINDOW_MONTHS, Window.currentRow)
    )
    return (
        _sketch_table(spark, sketch_path)
        .read()
        .select(
            "country_code",
            "year",
            "month",
            F.sum("row_count").over(window).alias("records_12m"),
            F.hll_sketch_estimate("stations").alias("stations_month"),
            F.hll_sketch_estimate(F.hll_union_agg("stations").over(window)).alias(
                "stations_12m"
            ),
        )
    )


def _station_sketch(*extra_key_columns: str) -> Column:
    key_hash = F.when(rules.has_station(), F.xxhash64("station_id", *extra_key_columns))
    return F.hll_sketch_agg(key_hash, HLL_LG_CONFIG_K)


def _sketch_table(spark: SparkSession, sketch_path: str) -> ParquetTable:
    return ParquetTable(
        spark, sketch_path, MONTHLY_SKETCHES_SCHEMA, partition_by=("year",)
    )

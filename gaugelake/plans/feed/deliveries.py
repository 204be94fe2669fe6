"""Delivery checks: misrouted files, arrival delays and changes made by corrections."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.functions import rules
from gaugelake.functions.dates import SECONDS_PER_DAY, utc_date
from gaugelake.operators.cleaning import READING_KEY
from gaugelake.operators.landing import is_first_delivery, parse_landing_lines
from gaugelake.sources.tables import InputTables

# The monthly run is scheduled for 06:00 UTC on the 2nd of the following month.
RUN_DAY, RUN_HOUR = 2, 6


def misrouted_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the landing files that contain records dated outside their folder's month."""
    return find_misrouted_files(InputTables(spark, tables_dir).landing_lines())


def find_misrouted_files(landing_lines: DataFrame) -> DataFrame:
    """Return each file with lines dated outside its folder's month, including invalid lines.

    ``main_period`` is the file's most frequent month, with ties broken by the earliest.
    ``wrong_folder`` distinguishes a misplaced file from one with a few late-arriving records.
    """
    period_counts = (
        parse_landing_lines(landing_lines)
        .where(rules.has_date())
        .groupBy("file_id", "folder", "year", "month")
        .agg(F.count("*").alias("lines"))
        .withColumn("misrouted", ~rules.in_own_folder())
    )
    main_period = F.min(F.struct(-F.col("lines"), "year", "month", "misrouted"))
    return (
        period_counts.groupBy("file_id", "folder")
        .agg(
            F.sum("lines").alias("dated_lines"),
            F.sum(F.when(F.col("misrouted"), F.col("lines"))).alias("misrouted_lines"),
            F.format_string(
                "%04d-%02d", main_period["year"], main_period["month"]
            ).alias("main_period"),
            main_period["misrouted"].alias("wrong_folder"),
        )
        .where(F.col("misrouted_lines") > 0)
    )


def delivery_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the readings added, removed or changed by each month's latest correction."""
    return compare_deliveries(InputTables(spark, tables_dir).landing_lines())


def compare_deliveries(landing_lines: DataFrame) -> DataFrame:
    """Return the readings that differ between each folder's lowest and highest delivery number.

    Both deliveries are filtered by the load rules and deduplicated to the maximum value per station,
    day and element. If the newer one has no valid rows, every reading is reported as removed.
    """
    corrected_folders = (
        landing_lines.groupBy("folder")
        .agg(F.min("delivery").alias("old"), F.max("delivery").alias("new"))
        .where(F.col("old") < F.col("new"))
        .where(rules.folder_period(F.col("folder"))[1].between(1, 12))
    )
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_type = (
        F.when(old_value.isNull(), "added")
        .when(new_value.isNull(), "removed")
        .otherwise("changed")
    )
    # Safe to broadcast: there is at most one small row per calendar month.
    delivery_lines = landing_lines.join(F.broadcast(corrected_folders), "folder").where(
        F.col("delivery").isin(F.col("old"), F.col("new"))
    )
    return (
        parse_landing_lines(delivery_lines)
        .where(rules.is_clean() & rules.has_station() & rules.in_own_folder())
        .groupBy(*READING_KEY)
        .agg(_max_delivery_value("old"), _max_delivery_value("new"))
        .where(~old_value.eqNullSafe(new_value))
        .withColumn("change_type", change_type)
    )


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure arrival delays and count records that miss their monthly run, per landing folder."""
    return profile_delays(InputTables(spark, tables_dir).landing_lines())


def profile_delays(landing_lines: DataFrame) -> DataFrame:
    """Return each folder's exact median, 99th percentile and maximum delay in days.

    Covers valid records from first deliveries, regardless of observation month. Percentiles are
    computed from a histogram of delays to avoid sorting each folder's records.
    """
    run_date = F.date_add(F.last_day("obs_date"), RUN_DAY)
    run_epoch_seconds = (
        F.unix_date(run_date).cast("bigint") * SECONDS_PER_DAY + RUN_HOUR * 3600
    )
    delay_counts = (
        parse_landing_lines(landing_lines)
        .where(is_first_delivery() & rules.is_clean())
        .groupBy(
            "folder", F.datediff(utc_date("arrived_at"), "obs_date").alias("delay")
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(
                F.col("arrived_at") > F.timestamp_seconds(run_epoch_seconds)
            ).alias("missed"),
        )
    )
    folder_window = Window.partitionBy("folder")
    cumulative_counts = delay_counts.withColumns(
        {
            "rows_so_far": F.sum("rows").over(folder_window.orderBy("delay")),
            "all_rows": F.sum("rows").over(folder_window),
        }
    )
    return cumulative_counts.groupBy("folder").agg(
        F.sum("rows").alias("row_count"),
        _delay_percentile(50).alias("median_days"),
        _delay_percentile(99).alias("p99_days"),
        F.max("delay").alias("max_days"),
        F.sum("missed").alias("missed_run_rows"),
    )


def _max_delivery_value(version: str) -> Column:
    return F.max(F.when(F.col("delivery") == F.col(version), F.col("value"))).alias(
        f"{version}_value"
    )


def _delay_percentile(percent: int) -> Column:
    reaches_percentile = F.col("rows_so_far") * 100 >= F.col("all_rows") * percent
    return F.min(F.when(reaches_percentile, F.col("delay")))

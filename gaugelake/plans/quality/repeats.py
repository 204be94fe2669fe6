"""Duplicate readings in Silver and the bias they introduce in Gold."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.elements import TRACKED
from gaugelake.functions import rules
from gaugelake.functions.arrays import array_count, array_sum
from gaugelake.functions.units import WIDE_INTEGER, rounded_mean
from gaugelake.operators.cleaning import READING_KEY
from gaugelake.operators.series import (
    MONTH_KEY,
    day_bit,
    is_day_bit_set,
    mask_daily_values,
    pack_months,
)
from gaugelake.sinks.scratch import materialize
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope


def repeated_observations(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """List the archive's station-days with multiple clean reports for the same element."""
    return find_repeats(InputTables(spark, tables_dir, scope).silver())


def find_repeats(silver: DataFrame) -> DataFrame:
    """Return each duplicated (station, day, element) key with its value range and sources.

    One distinct value indicates harmless duplicates; more indicate conflicting reports. Most days
    have a single report, so a cheap first scan filters those out and only candidates are grouped.
    """
    # Materializing the candidate list lets Spark broadcast it if it is small. Otherwise both sides
    # use a plain shuffle, and Spark splits partitions skewed by a high-volume station.
    candidates = (
        silver.join(
            materialize(_find_candidate_duplicate_days(silver)), list(MONTH_KEY)
        )
        .where(is_day_bit_set("suspect_days"))
        .withColumn("source", F.nullif("s_flag", F.lit("")))
    )
    by_value = [*READING_KEY, "value"]
    by_source = [*READING_KEY, "source"]
    return (
        candidates.groupingSets([by_value, by_source], *READING_KEY, "value", "source")
        .agg(F.count("*").alias("rows"))
        .groupBy(*READING_KEY)
        .agg(
            F.sum(F.when(rules.has_value(), F.col("rows"))).alias("row_count"),
            F.count("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sort_array(F.collect_list("source")).alias("sources"),
        )
        .where(F.col("row_count") > 1)
    )


def gold_mean_bias(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Measure how much duplicates and implausible values bias the archive's annual Gold means."""
    return measure_mean_bias(InputTables(spark, tables_dir, scope).silver())


def measure_mean_bias(silver: DataFrame) -> DataFrame:
    """Compare Gold's row-level mean with the mean of plausible station-days, per year and element.

    Gold weights all rows equally, so a shared station id or an unflagged -9999 can bias it.
    ``daily_mean`` counts each station-day once, excluding missing station ids and implausible
    values; ``bias`` is ``row_mean - daily_mean``. All three are in degrees or millimetres, rounded
    to two decimals.
    """
    months = pack_months(
        silver.fillna({"station_id": ""}),
        TRACKED,
        F.count("*").alias("rows"),
        F.sum("value").alias("value_sum"),
    )
    day_values = F.col("day_values")
    record_count = F.sum("rows")
    station_days = F.sum(array_count(day_values))
    return (
        mask_daily_values(
            months,
            lambda value: (F.col("station_id") != "") & rules.is_plausible(value),
        )
        .groupBy("year", "element")
        .agg(
            record_count.alias("record_count"),
            station_days.alias("station_days"),
            _mean(F.col("value_sum"), record_count).alias("row_mean"),
            _mean(array_sum(day_values), station_days).alias("daily_mean"),
        )
        .withColumn("bias", F.round(F.col("row_mean") - F.col("daily_mean"), 2))
    )


def _find_candidate_duplicate_days(silver: DataFrame) -> DataFrame:
    """Return the station-months that contain duplicates, with a bitmask of candidate days.

    Candidates are the days with an even report count if those account for all excess rows, which
    holds unless a day has three or more reports. Otherwise every reported day is a candidate.
    """
    reported_days = F.bit_or(day_bit())
    even_count_days = reported_days.bitwiseXOR(F.bit_xor(day_bit()))
    duplicate_count = F.count("*") - F.bit_count(reported_days)
    candidate_days = F.when(
        duplicate_count == F.bit_count(even_count_days), even_count_days
    )
    return (
        silver.where(rules.has_station())
        .groupBy(*MONTH_KEY)
        .agg(candidate_days.otherwise(reported_days).alias("suspect_days"))
        .where(F.col("suspect_days") != 0)
    )


def _mean(partial_sums: Column, count: Column) -> Column:
    return F.when(
        count > 0, rounded_mean(F.sum(partial_sums.cast(WIDE_INTEGER)), count)
    )

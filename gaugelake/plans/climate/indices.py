"""Annual climate indices per station. Values are not adjusted for missing days."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.elements import PRCP, TEMPERATURES, TMAX, TMIN, WET_DAY_TENTHS
from gaugelake.operators.series import pack_months, build_station_days, unpack_days
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope

# Thresholds in reported units (tenths): heavy precipitation is at least 10 mm, a summer day is above
# 25 C, a tropical night above 20 C, and heating and cooling degree days use a base of 18 C.
HEAVY_DAY_TENTHS = 100
SUMMER_DAY_TENTHS = 250
TROPICAL_NIGHT_TENTHS = 200
DEGREE_DAY_BASE_TENTHS = 180


def annual_precipitation_indices(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Compute flood and drought indicators for each station and year of the archive."""
    return compute_precipitation_indices(InputTables(spark, tables_dir, scope).silver())


def compute_precipitation_indices(silver: DataFrame) -> DataFrame:
    """Return wet and heavy day counts, maximum 1-day and 5-day totals, and the longest dry spell.

    Each year is computed independently. Negative values are treated as missing, and a missing day
    breaks both a five-day sum and a dry spell.
    """
    value = F.col("value")
    epoch_day = F.unix_date("obs_date")
    is_wet = value >= WET_DAY_TENTHS
    date_window = Window.partitionBy("station_id", "year").orderBy("obs_date")
    five_day_sum = F.when(
        epoch_day - F.lag(epoch_day, 4).over(date_window) == 4,
        F.sum(value).over(date_window.rowsBetween(-4, 0)),
    )
    follows_dry_day = (
        F.lag(F.when(~is_wet, epoch_day)).over(date_window).eqNullSafe(epoch_day - 1)
    )
    spell_start = F.max(F.when(~F.col("follows_dry_day"), epoch_day)).over(date_window)

    monthly_df = pack_months(silver.where(value >= 0), [PRCP]).repartition(
        "station_id", "year"
    )
    return (
        unpack_days(monthly_df)
        .withColumns({"five_day_sum": five_day_sum, "follows_dry_day": follows_dry_day})
        .withColumn(
            "dry_days", F.when(is_wet, 0).otherwise(epoch_day - spell_start + 1)
        )
        .groupBy("station_id", "year")
        .agg(
            F.count("*").cast("int").alias("days_reported"),
            _count_days_if(is_wet).alias("wet_days"),
            _count_days_if(value >= HEAVY_DAY_TENTHS).alias("heavy_days"),
            (F.sum(F.when(is_wet, value).otherwise(0)) / 10).alias("wet_total_mm"),
            (F.max(value) / 10).alias("max_1day_mm"),
            (F.max("five_day_sum") / 10).alias("max_5day_mm"),
            F.max("dry_days").alias("longest_dry_days"),
        )
    )


def annual_temperature_indices(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Compute frost and heat counts and degree days for each station and year of the archive."""
    return compute_temperature_indices(InputTables(spark, tables_dir, scope).silver())


def compute_temperature_indices(silver: DataFrame) -> DataFrame:
    """Return frost, ice, summer and tropical-night counts, and heating and cooling degree days.

    Only days with both temperatures present and TMIN <= TMAX are included.
    """
    tmax = F.col(TMAX).cast("bigint")
    tmin = F.col(TMIN)
    twentieths_above_base = tmax + tmin - 2 * DEGREE_DAY_BASE_TENTHS
    return (
        build_station_days(silver, TEMPERATURES)
        .where(tmin <= tmax)
        .groupBy("station_id", "year")
        .agg(
            F.count("*").cast("int").alias("paired_days"),
            _count_days_if(tmin < 0).alias("frost_days"),
            _count_days_if(tmax < 0).alias("ice_days"),
            _count_days_if(tmax > SUMMER_DAY_TENTHS).alias("summer_days"),
            _count_days_if(tmin > TROPICAL_NIGHT_TENTHS).alias("tropical_nights"),
            (F.sum(F.greatest(-twentieths_above_base, F.lit(0))) / 20).alias(
                "heating_degree_days"
            ),
            (F.sum(F.greatest(twentieths_above_base, F.lit(0))) / 20).alias(
                "cooling_degree_days"
            ),
            (F.sum(tmax - tmin) / (F.count("*") * 10)).alias("mean_range_c"),
        )
    )


def _count_days_if(condition: Column) -> Column:
    return F.count_if(condition).cast("int")

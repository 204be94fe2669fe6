"""Drought and flood risk relative to each station's rainfall history."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.elements import PRCP
from gaugelake.functions import rules
from gaugelake.functions.arrays import array_count, array_sum
from gaugelake.functions.dates import month_number
from gaugelake.operators.series import (
    MIN_DAYS_PER_MEAN,
    MIN_DAYS_PER_YEAR,
    mask_daily_values,
    pack_months,
)
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope

# Minimum years of data required to fit a distribution.
MIN_YEARS_PER_FIT = 5
EULER_GAMMA = 0.5772156649015329


def drought_index(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Compute the three-month drought index (SPI) for each station and month of the archive."""
    return standardise_precipitation(InputTables(spark, tables_dir, scope).silver())


def standardise_precipitation(silver: DataFrame, window_months: int = 3) -> DataFrame:
    """Return the standardised precipitation index over a trailing window of ``window_months``.

    ``spi`` is in standard deviations, so it is comparable across climates: below -1 is a drought,
    below -2 an extreme one. The window's daily mean is scored with the Wilson-Hilferty approximation
    against a gamma distribution with the mean and variance of the same months in all years. Every
    month in the window needs enough daily values, and seasons with zero variance are excluded.
    """
    rolling_window = (
        Window.partitionBy("station_id")
        .orderBy(month_number())
        .rangeBetween(1 - window_months, 0)
    )
    season_window = Window.partitionBy("station_id", "month")
    rate = F.col("mm_per_day")
    normal = F.col("normal_mm_per_day")
    cube_root_variance = F.col("variance") / (9 * normal * normal)
    return (
        _aggregate_monthly_precipitation(silver)
        .where(F.col("days") >= MIN_DAYS_PER_MEAN)
        .withColumns(
            {
                "mm_per_day": F.sum("total").over(rolling_window)
                / (F.sum("days").over(rolling_window) * 10),
                "months": F.count("*").over(rolling_window),
            }
        )
        .where(F.col("months") == window_months)
        .withColumns(
            {
                "normal_mm_per_day": F.avg(rate).over(season_window),
                "variance": F.var_samp(rate).over(season_window),
                "years": F.count("*").over(season_window),
            }
        )
        .where((F.col("years") >= MIN_YEARS_PER_FIT) & (F.col("variance") > 0))
        .withColumn(
            "spi",
            (F.cbrt(rate / normal) - 1 + cube_root_variance)
            / F.sqrt(cube_root_variance),
        )
        .select("station_id", "year", "month", rate, normal, "spi")
    )


def rainfall_return_levels(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Estimate each station's 2-, 10- and 50-year return levels for daily rainfall."""
    return estimate_return_levels(InputTables(spark, tables_dir, scope).silver())


def estimate_return_levels(
    silver: DataFrame, return_periods: Sequence[int] = (2, 10, 50)
) -> DataFrame:
    """Fit a Gumbel distribution to each station's annual maxima by the method of moments.

    These levels are used to size drains and culverts. Years with too few daily values may lack the
    true maximum and are excluded. Estimates for periods far beyond ``year_count`` are imprecise.
    """
    annual_max_mm = F.col("wettest") / 10
    scale = F.stddev_samp(annual_max_mm) * math.sqrt(6) / math.pi
    mode = F.avg(annual_max_mm) - EULER_GAMMA * scale
    return_levels = (
        (mode - scale * math.log(-math.log(1 - 1 / years))).alias(f"level_{years}y_mm")
        for years in return_periods
    )
    return (
        _aggregate_monthly_precipitation(silver)
        .groupBy("station_id", "year")
        .agg(F.sum("days").alias("days"), F.max("wettest").alias("wettest"))
        .where(F.col("days") >= MIN_DAYS_PER_YEAR)
        .groupBy("station_id")
        .agg(
            F.count("*").cast("int").alias("year_count"),
            F.max(annual_max_mm).alias("wettest_mm"),
            *return_levels,
        )
        .where(F.col("year_count") >= MIN_YEARS_PER_FIT)
    )


def _aggregate_monthly_precipitation(silver: DataFrame) -> DataFrame:
    """Return the count, sum and maximum of plausible daily values per station and month."""
    day_values = F.col("day_values")
    return mask_daily_values(pack_months(silver, [PRCP]), rules.is_plausible).select(
        "station_id",
        "year",
        "month",
        array_count(day_values).alias("days"),
        array_sum(day_values).alias("total"),
        F.array_max(day_values).alias("wettest"),
    )

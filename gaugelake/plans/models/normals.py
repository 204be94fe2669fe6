"""Station temperature normals, per calendar month and as a fitted seasonal cycle."""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.elements import TEMPERATURES
from gaugelake.functions.clipping import clip_outliers
from gaugelake.functions.evaluation import evaluate_once
from gaugelake.operators.series import SERIES_KEY, build_daily_series, pack_months
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope

DAYS_PER_CYCLE = 365.25


def clipped_normals(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Compute outlier-robust monthly temperature normals from the archive."""
    return compute_sigma_clipped_normals(InputTables(spark, tables_dir, scope).silver())


def compute_sigma_clipped_normals(
    silver: DataFrame, num_stddevs: int = 3, min_days: int = 20
) -> DataFrame:
    """Return the sigma-clipped mean and standard deviation per series and calendar month.

    Values more than ``num_stddevs`` standard deviations from the mean are removed iteratively until
    convergence; ``rounds`` counts the iterations that removed any. A group has at most 31 values
    per year, so all iterations run within a single row and need no additional shuffle.
    """
    return (
        pack_months(silver, TEMPERATURES)
        .groupBy(*SERIES_KEY, "month")
        .agg(F.collect_list("day_values").alias("years"))
        .withColumn("values", evaluate_once(F.array_compact(F.flatten("years"))))
        .where(F.size("values") >= min_days)
        .withColumn("kept", clip_outliers(F.col("values"), num_stddevs))
        .select(
            *SERIES_KEY,
            "month",
            F.size("values").alias("day_count"),
            F.col("kept.count").alias("kept_count"),
            (F.col("kept.mean") / 10).alias("normal_c"),
            (F.col("kept.stddev") / 10).alias("stddev_c"),
            F.col("kept.passes").alias("rounds"),
        )
    )


def seasonal_cycle_fit(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Fit an annual temperature cycle to each station in the archive."""
    return fit_seasonal_cycle(InputTables(spark, tables_dir, scope).silver())


def fit_seasonal_cycle(silver: DataFrame, min_days_of_year: int = 300) -> DataFrame:
    """Fit ``level_c + cos_c * cos(angle) + sin_c * sin(angle)`` to each temperature series.

    The period is one year. A series must cover ``min_days_of_year`` distinct days of the year to
    avoid extrapolation. Least squares is solved in closed form from covariances.
    """
    angle = 2 * math.pi * F.col("day") / DAYS_PER_CYCLE
    terms = {"cos": F.cos(angle), "sin": F.sin(angle), "temp": F.col("value") / 10}
    covariances = (
        F.covar_pop(left, right).alias(f"{left}_{right}")
        for left, right in combinations_with_replacement(terms, 2)
    )
    moments = (
        build_daily_series(silver, TEMPERATURES)
        .withColumn("day", F.dayofyear("obs_date"))
        .withColumns(terms)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("day_count"),
            _count_distinct_days().alias("days_of_year"),
            *(F.avg(term).alias(f"mean_{term}") for term in terms),
            *covariances,
        )
        .where(F.col("days_of_year") >= min_days_of_year)
    )
    return (
        moments.selectExpr("*", "cos_cos * sin_sin - cos_sin * cos_sin AS determinant")
        .selectExpr(
            "*",
            "try_divide(cos_temp * sin_sin - sin_temp * cos_sin, determinant) AS cos_c",
            "try_divide(sin_temp * cos_cos - cos_temp * cos_sin, determinant) AS sin_c",
        )
        .selectExpr(
            *SERIES_KEY,
            "day_count",
            "mean_temp - cos_c * mean_cos - sin_c * mean_sin AS level_c",
            "cos_c",
            "sin_c",
            "hypot(cos_c, sin_c) AS amplitude_c",
            "sqrt(greatest(temp_temp - cos_c * cos_temp - sin_c * sin_temp, 0)) AS rmse_c",
        )
    )


def _count_distinct_days() -> Column:
    """Count distinct ``day`` values with a bitmap of six 64-bit words to avoid a second pass."""
    bit_count_exprs = (
        f"bit_count(bit_or(if(day div 64 = {word_index}, shiftleft(1L, day % 64), 0)))"
        for word_index in range(6)
    )
    return F.expr(" + ".join(bit_count_exprs))

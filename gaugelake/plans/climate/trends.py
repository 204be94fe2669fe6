"""Temperature anomalies and warming trends."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.elements import TEMPERATURES
from gaugelake.functions.arrays import array_median
from gaugelake.operators.gold import GOLD_TABLES
from gaugelake.operators.series import (
    MONTH_KEY,
    SERIES_KEY,
    compute_monthly_means,
    with_anomalies,
)
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope


def temperature_trend_statistics(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Fit a trend to the archive's annual Gold temperatures."""
    return fit_network_trend(InputTables(spark, tables_dir, scope).silver())


def fit_network_trend(silver: DataFrame) -> DataFrame:
    """Aggregate Silver rows to annual Gold temperatures and apply ``fit_annual_trend``."""
    return fit_annual_trend(
        GOLD_TABLES["annual_temperature_trends"].from_silver(silver)
    )


def fit_annual_trend(annual_temperatures: DataFrame) -> DataFrame:
    """Return the least-squares trend and the warmest and coldest years per Gold table element.

    The slope and ``r_squared`` are null with fewer than two years. ``r_squared`` is also null if
    the temperature is constant.
    """
    # Gold values are whole hundredths, so decimal sums are exact and a flat trend is exactly 0.
    year = F.col("year").cast("decimal(4,0)")
    temp_hundredths = F.round(F.col("avg_temp_c") * 100).cast("decimal(12,0)")

    def scaled_covariance(left: Column, right: Column) -> Column:
        return (F.count("*") * F.sum(left * right) - F.sum(left) * F.sum(right)).cast(
            "double"
        )

    covariance = scaled_covariance(year, temp_hundredths)
    year_variance = scaled_covariance(year, year)
    temp_variance = scaled_covariance(temp_hundredths, temp_hundredths)
    return annual_temperatures.groupBy("element").agg(
        F.count("*").cast("int").alias("year_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.try_divide(covariance, year_variance * 10).alias("slope_c_per_decade"),
        F.try_divide(covariance * covariance, year_variance * temp_variance).alias(
            "r_squared"
        ),
        F.min(F.struct(-temp_hundredths, "year"))["year"].alias("warmest_year"),
        F.min(F.struct(temp_hundredths, "year"))["year"].alias("coldest_year"),
    )


def station_monthly_anomalies(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Return monthly temperature anomalies for each station in the archive."""
    return compute_anomalies(InputTables(spark, tables_dir, scope).silver())


def compute_anomalies(silver: DataFrame) -> DataFrame:
    """Return each monthly mean temperature with the station's climate normal and the anomaly."""
    anomalies = with_anomalies(compute_monthly_means(silver, TEMPERATURES))
    return anomalies.select(
        *MONTH_KEY, "mean_c", "normal_c", "normal_years", "anomaly_c"
    )


def station_warming_trends(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Estimate each station's rate of warming over the archive."""
    return estimate_warming(InputTables(spark, tables_dir, scope).silver())


def estimate_warming(silver: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Return the seasonal Theil-Sen slope (median pairwise slope) for each series.

    Only the same calendar month is compared across years, so seasonality and gaps cannot create a
    spurious trend, and the median is robust to outliers. Slopes are computed in one array per
    calendar month, bounded by the number of years (45 for a decade) regardless of input row count.
    """
    years = F.sort_array(F.collect_list(F.struct("year", "value_sum", "day_count")))
    slopes = F.col("slopes")
    return (
        compute_monthly_means(silver, TEMPERATURES)
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, "month")
        .agg(years.alias("years"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum(F.size("years")).cast("int").alias("month_count"),
            F.flatten(F.collect_list(_pairwise_slopes(F.col("years")))).alias("slopes"),
        )
        .where(F.size(slopes) >= min_pairs)
        .select(
            *SERIES_KEY,
            "month_count",
            F.size(slopes).alias("pair_count"),
            F.size(F.filter(slopes, lambda slope: slope > 0)).alias("rising_pairs"),
            F.size(F.filter(slopes, lambda slope: slope < 0)).alias("falling_pairs"),
            array_median(slopes).alias("slope_c_per_decade"),
        )
    )


def _pairwise_slopes(years: Column) -> Column:
    """Return pairwise slopes in tenths of a degree per year (degrees per decade), with exact signs."""

    def slope(earlier: Column, later: Column) -> Column:
        numerator = (
            later["value_sum"] * earlier["day_count"]
            - earlier["value_sum"] * later["day_count"]
        )
        return numerator / (
            earlier["day_count"]
            * later["day_count"]
            * (later["year"] - earlier["year"])
        )

    def slopes_from_earlier_years(later: Column, index: Column) -> Column:
        return F.transform(
            F.slice(years, 1, index), lambda earlier: slope(earlier, later)
        )

    return F.flatten(F.transform(years, slopes_from_earlier_years))

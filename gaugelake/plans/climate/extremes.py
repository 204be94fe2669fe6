"""Weather extremes: rankings, record-breaking days and heat waves."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.elements import PLAUSIBLE_RANGE, PRCP, TEMPERATURES, TMAX, TMIN, TRACKED
from gaugelake.functions import rules
from gaugelake.functions.evaluation import evaluate_once
from gaugelake.functions.units import to_standard_units, severity
from gaugelake.operators.series import (
    SERIES_KEY,
    first_date_of,
    mask_daily_values,
    pack_months,
    peak_value,
    unpack_days,
)
from gaugelake.operators.skew import top_n_per_group
from gaugelake.operators.streaks import find_streaks
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope

# The per-station percentile above which a day is hot, and the minimum sample size to compute it.
HOT_PERCENTILE, MIN_DAYS_FOR_THRESHOLD = 90, 365


def extreme_days_top(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Rank each country's ten hottest, coldest, wettest and snowiest days in the archive."""
    return rank_extreme_days(InputTables(spark, tables_dir, scope).silver())


def rank_extreme_days(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the most extreme station days per country and element.

    Implausible temperatures and dry days are excluded. Ties are broken by earliest date, then by
    lowest station ID.
    """
    monthly_df = mask_daily_values(
        pack_months(silver, TRACKED).withColumn("country_code", rules.country_code()),
        lambda value: F.when(
            rules.is_element(TEMPERATURES), value.between(*PLAUSIBLE_RANGE[TMAX])
        ).otherwise(value > 0),
    )
    group_keys = ["country_code", "element"]
    # The top N days must fall in the top N months by peak value, so only those are unpacked.
    month_order = [
        severity(peak_value()).desc(),
        first_date_of(peak_value()),
        "station_id",
    ]
    top_months = top_n_per_group(monthly_df, group_keys, month_order, count).drop(
        "rank"
    )
    day_order = [severity(F.col("value")).desc(), "obs_date", "station_id"]
    return top_n_per_group(
        unpack_days(top_months), group_keys, day_order, count
    ).select(
        *group_keys,
        F.col("rank").alias("day_rank"),
        "station_id",
        "obs_date",
        to_standard_units(F.col("value")).alias("amount"),
    )


def record_breaking_days(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """List the archive's days that broke a station's heat, cold or rain record for the month."""
    return find_broken_records(InputTables(spark, tables_dir, scope).silver())


def find_broken_records(silver: DataFrame, min_prior_years: int = 3) -> DataFrame:
    """Return the days that set a new record for their station, element and calendar month.

    Tying a record doesn't count. Short series break records almost daily, so at least
    ``min_prior_years`` of history for that calendar month are required.
    """
    calendar_month_window = Window.partitionBy(*SERIES_KEY, "month")
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_years_window = calendar_month_window.orderBy("year").rowsBetween(
        *preceding_frame
    )
    prior_days_window = calendar_month_window.orderBy("obs_date").rowsBetween(
        *preceding_frame
    )

    # Only unpack months whose peak is more extreme than that of all prior years.
    record_months = (
        pack_months(silver, [TMAX, TMIN, PRCP])
        .withColumn("best", _record_sort_key(peak_value(), first_date_of(peak_value())))
        .withColumns(
            {
                "record": F.max("best").over(prior_years_window),
                "years": F.count("*").over(prior_years_window),
            }
        )
        .where(F.col("years") >= min_prior_years)
        .where(F.col("best.severity") > F.col("record.severity"))
    )
    daily_sort_key = _record_sort_key(F.col("value"), F.col("obs_date"))
    return (
        unpack_days(record_months)
        .withColumn(
            "record",
            F.greatest("record", F.max(daily_sort_key).over(prior_days_window)),
        )
        .where(severity(F.col("value")) > F.col("record.severity"))
        .select(
            *SERIES_KEY,
            "obs_date",
            to_standard_units(F.col("value")).alias("amount"),
            to_standard_units(severity(F.col("record.severity"))).alias(
                "previous_record"
            ),
            F.date_from_unix_date(-F.col("record.earliness")).alias("previous_date"),
        )
    )


def heat_waves(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Detect heat waves in the archive."""
    return find_heat_waves(InputTables(spark, tables_dir, scope).silver())


def find_heat_waves(silver: DataFrame, min_days: int = 3) -> DataFrame:
    """Return each streak of at least ``min_days`` with TMAX above the station's 90th percentile.

    The percentile is exact. It is computed by collecting each station's packed months into one
    row, whose size is bounded by the number of months covered.
    """
    values = F.col("values")
    percentile_index = F.ceil(F.size(values) * HOT_PERCENTILE / 100).cast("int")
    monthly_df = (
        pack_months(silver, [TMAX])
        .groupBy("station_id")
        .agg(F.collect_list(F.struct("year", "month", "day_values")).alias("months"))
        .withColumn(
            "values", evaluate_once(F.array_compact(F.flatten("months.day_values")))
        )
        .where(F.size(values) >= MIN_DAYS_FOR_THRESHOLD)
        .withColumn(
            "threshold",
            evaluate_once(F.element_at(F.sort_array(values), percentile_index)),
        )
        .select("station_id", "threshold", F.inline("months"))
    )
    value = F.col("value").cast("bigint")
    threshold = F.col("threshold")
    return find_streaks(
        unpack_days(monthly_df).where(value > threshold),
        ["station_id"],
        min_days,
        (F.max(threshold) / 10).alias("threshold_c"),
        (F.max(value) / 10).alias("peak_c"),
        F.min(F.struct(-value, "obs_date"))["obs_date"].alias("peak_date"),
        (F.sum(value - threshold) / 10).alias("excess_c"),
    )


def _record_sort_key(value: Column, obs_date: Column) -> Column:
    """Return a sort key whose maximum is the most extreme reading, with ties to the earliest."""
    return F.struct(
        severity(value).alias("severity"), (-F.unix_date(obs_date)).alias("earliness")
    )

"""Daily and monthly time series per station.

Silver can hold any number of reports per station and day; a series keeps only the maximum value.
Every series starts from ``pack_months``, the only step that shuffles reports. It aggregates them
map-side, and afterwards group sizes are bounded by the calendar, which removes skew: a station that
sends a third of all reports has twelve rows per element and year, like any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.elements import TMIN
from gaugelake.functions import rules
from gaugelake.functions.arrays import array_count, array_sum
from gaugelake.functions.dates import month_start
from gaugelake.functions.evaluation import evaluate_once
from gaugelake.sinks.scratch import materialize

SERIES_KEY = ("station_id", "element")
MONTH_KEY = (*SERIES_KEY, "year", "month")
DAYS_OF_MONTH = range(1, 32)
# This many months unpack to about 750,000 rows, which a task can sort in under 100 MB.
MONTHS_PER_TASK = 25_000

# Minimum daily values for a monthly mean, and minimum years of means for a climate normal.
MIN_DAYS_PER_MEAN = 20
MIN_YEARS_PER_NORMAL = 3
# A year with fewer daily values than this may be missing its extremes.
MIN_DAYS_PER_YEAR = 300


def pack_months(
    silver: DataFrame, elements: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per station, element and month, with its daily values in ``day_values``.

    The array has 31 entries in reported units, starting at the 1st, with null for unreported days.
    ``extra_aggs`` are additional aggregate expressions over the month's reports.
    """
    daily_max_sql = ", ".join(
        f"max(value) FILTER (WHERE day = {day})" for day in DAYS_OF_MONTH
    )
    return (
        silver.where(rules.has_station() & rules.is_element(elements))
        .withColumn("day", F.dayofmonth("obs_date"))
        .groupBy(*MONTH_KEY)
        .agg(F.expr(f"array({daily_max_sql})").alias("day_values"), *extra_aggs)
    )


def mask_daily_values(
    monthly_df: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Set daily values that do not satisfy ``predicate`` to null."""
    masked_values = F.transform(
        "day_values", lambda value: F.when(predicate(value), value)
    )
    return monthly_df.withColumn("day_values", evaluate_once(masked_values))


def unpack_days(monthly_df: DataFrame, only: Column | bool = True) -> DataFrame:
    """Explode ``day_values`` into one row per reported day, with ``obs_date`` and ``value``.

    Partitioning is preserved. To run a window over days, repartition ``monthly_df`` first, which
    shuffles thirty times fewer rows. The ``only`` filter can compare adjacent days: it may
    reference ``day_values`` as well as the current day's ``value`` and ``day_index``.
    """
    return (
        monthly_df.select("*", F.posexplode("day_values").alias("day_index", "value"))
        .where(F.col("value").isNotNull() & only)
        .withColumn("obs_date", _date_at(F.col("day_index")))
        .drop("day_values", "day_index")
    )


def build_daily_series(silver: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Return one row per station, element and day, partitioned for windows over ``SERIES_KEY``.

    Spark would size partitions from the packed months, which are much smaller than the exploded
    rows. The months are therefore materialized eagerly and counted to set the number of partitions.
    """
    monthly_df = materialize(pack_months(silver, elements))
    default_parallelism = silver.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(monthly_df.count() // MONTHS_PER_TASK + 1, default_parallelism)
    return unpack_days(monthly_df.repartition(num_partitions, *SERIES_KEY))


def pivot_elements(monthly_df: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Pivot to one row per station and month, with one column of daily values per element."""
    return monthly_df.groupBy("station_id", "year", "month").agg(
        *(
            F.max(F.when(F.col("element") == element, F.col("day_values"))).alias(
                element
            )
            for element in elements
        )
    )


def build_station_days(silver: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Return one row per station and day, with one value column per element.

    The rows are partitioned for windows and aggregations over ``station_id``.
    """
    monthly_df = pivot_elements(
        pack_months(silver, elements).repartition("station_id"), elements
    )
    day_index = F.col("day_index")
    return (
        monthly_df.withColumn("day_index", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .select(
            "station_id",
            "year",
            _date_at(day_index).alias("obs_date"),
            *(F.get(element, day_index).alias(element) for element in elements),
        )
        .dropna(how="all", subset=list(elements))
    )


def peak_value() -> Column:
    """Return a packed month's most extreme value: the minimum for TMIN, otherwise the maximum."""
    is_tmin = F.col("element") == TMIN
    return F.when(is_tmin, F.array_min("day_values")).otherwise(
        F.array_max("day_values")
    )


def first_date_of(value: Column, values_col: str = "day_values") -> Column:
    """Return the first date on which ``value`` occurs in a packed month."""
    return _date_at(F.array_position(values_col, value).cast("int") - 1)


def compute_monthly_means(silver: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Return each station's mean temperature ``mean_c`` for months with enough daily values.

    ``value_sum`` and ``day_count`` are included for comparisons that must be exact.
    """
    monthly_stats = F.struct(
        array_sum(F.col("day_values")).alias("value_sum"),
        array_count(F.col("day_values")).alias("day_count"),
    )
    return (
        pack_months(silver, elements)
        .select(*MONTH_KEY, F.inline(F.array(monthly_stats)))
        .where(F.col("day_count") >= MIN_DAYS_PER_MEAN)
        .withColumn("mean_c", F.col("value_sum") / (F.col("day_count") * 10))
    )


def with_anomalies(
    monthly_means: DataFrame, min_years: int = MIN_YEARS_PER_NORMAL
) -> DataFrame:
    """Add the climate normal per station, element and calendar month, and each mean's anomaly.

    Rows whose normal is based on fewer than ``min_years`` years are dropped.
    """
    calendar_month_window = Window.partitionBy(*SERIES_KEY, "month")
    return (
        monthly_means.withColumns(
            {
                "normal_c": F.avg("mean_c").over(calendar_month_window),
                "normal_years": F.count("*").over(calendar_month_window).cast("int"),
            }
        )
        .where(F.col("normal_years") >= min_years)
        .withColumn("anomaly_c", F.col("mean_c") - F.col("normal_c"))
    )


def day_bit() -> Column:
    """Return the day-of-month bitmask for ``obs_date``; the 1st is the least significant bit."""
    return F.expr("shiftleft(1, dayofmonth(obs_date) - 1)")


def is_day_bit_set(bitmask: Column | str) -> Column:
    """Return whether the bit for ``obs_date`` is set in ``bitmask``."""
    return F.getbit(bitmask, F.dayofmonth("obs_date") - 1) == 1


def aggregate_day_bitmasks(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate reported days into a ``day_bits`` mask. ``keys`` must include year and month."""
    day_bits = F.bit_or(day_bit()).alias("day_bits")
    return silver.where(rules.has_station()).groupBy(*keys).agg(day_bits)


def explode_day_bitmask(monthly_df: DataFrame, bitmask: Column) -> DataFrame:
    """Explode each month into one row per day set in ``bitmask``, with that day as ``obs_date``."""
    return (
        monthly_df.withColumn("day_index", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .where(F.getbit(bitmask, F.col("day_index")) == 1)
        .withColumn("obs_date", _date_at(F.col("day_index")))
        .drop("day_index")
    )


def _date_at(day_index: Column) -> Column:
    return F.date_add(month_start(), day_index)

"""Detect sensor faults that the source did not flag, using only each station's own series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.elements import PLAUSIBLE_RANGE, TEMPERATURES, TMAX, TMIN, TRACKED
from gaugelake.operators.series import (
    SERIES_KEY,
    pack_months,
    build_station_days,
    unpack_days,
)
from gaugelake.operators.streaks import find_streaks
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope

# A spike is at least this many tenths of a degree above, or below, both adjacent days.
SPIKE_TENTHS = 200
MIN_DAYS_IN_MONTH = 28


def implausible_values(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """List the archive's daily values that are out of range, inconsistent or one-day spikes."""
    return find_implausible_values(InputTables(spark, tables_dir, scope).silver())


def find_implausible_values(silver: DataFrame) -> DataFrame:
    """Return one row per daily value and failed check.

    Checks are evaluated independently, and a check passes if a required input is missing.
    """
    checks = [
        *(
            (
                element,
                "out_of_range",
                ~F.col(element).between(*PLAUSIBLE_RANGE[element]),
            )
            for element in TRACKED
        ),
        (TMIN, "min_above_max", F.col(TMIN) > F.col(TMAX)),
        *((element, "spike", F.col(f"{element}_spike")) for element in TEMPERATURES),
    ]
    check_results = [
        F.struct(
            F.lit(element).alias("element"),
            F.lit(name).alias("check_name"),
            F.col(element).alias("value"),
            is_failure.alias("fails"),
        )
        for element, name, is_failure in checks
    ]
    return (
        build_station_days(silver, TRACKED)
        .withColumns(
            {f"{element}_spike": _is_spike(element) for element in TEMPERATURES}
        )
        .where(F.greatest(*(is_failure for _, _, is_failure in checks)))
        .select("station_id", "obs_date", F.inline(F.array(*check_results)))
        .where("fails")
        .drop("fails")
    )


def stuck_sensor_runs(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """List the archive's sensors that reported the same temperature for a week or longer."""
    return find_stuck_sensors(InputTables(spark, tables_dir, scope).silver())


def find_stuck_sensors(silver: DataFrame, min_days: int = 7) -> DataFrame:
    """Return each run of at least ``min_days`` consecutive days with the same temperature."""
    index = F.col("day_index")
    matches_adjacent_day = F.col("value").isin(
        F.get("day_values", index - 1), F.get("day_values", index + 1)
    )
    may_be_month_boundary = (index == 0) | (index >= MIN_DAYS_IN_MONTH - 1)
    # Most days differ from both adjacent days, so they can be filtered out before the sort.
    candidates = unpack_days(
        pack_months(silver, TEMPERATURES).repartition(*SERIES_KEY),
        only=matches_adjacent_day | may_be_month_boundary | (min_days <= 1),
    )
    runs = find_streaks(candidates, [*SERIES_KEY, "value"], min_days)
    return runs.withColumn("temp_c", F.col("value") / 10).drop("value")


def _is_spike(element: str) -> Column:
    station_window = Window.partitionBy("station_id").orderBy("obs_date")
    span_days = F.datediff(
        F.lead("obs_date").over(station_window), F.lag("obs_date").over(station_window)
    )
    value = F.col(element).cast("bigint")
    rise = value - F.lag(element).over(station_window)
    fall = value - F.lead(element).over(station_window)
    is_peak = (rise >= SPIKE_TENTHS) & (fall >= SPIKE_TENTHS)
    is_dip = (rise <= -SPIKE_TENTHS) & (fall <= -SPIKE_TENTHS)
    return (span_days == 2) & (is_peak | is_dip)

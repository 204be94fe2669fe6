"""Daily and monthly station summaries for analysts, in degrees Celsius and millimetres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.elements import PRCP, SNOW, TMAX, TMIN, TRACKED
from gaugelake.functions import rules
from gaugelake.functions.arrays import array_count, array_sum
from gaugelake.functions.units import temperature_columns
from gaugelake.operators.series import (
    first_date_of,
    pack_months,
    pivot_elements,
    build_station_days,
)
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope


def station_daily_table(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Return the archive as one row per station and day, with elements pivoted into columns."""
    return build_daily_summary(InputTables(spark, tables_dir, scope).silver())


def build_daily_summary(silver: DataFrame) -> DataFrame:
    """Return each station's daily values. A missing element is null, never zero."""
    return build_station_days(silver, TRACKED).select(
        "station_id",
        "obs_date",
        rules.country_code(),
        *temperature_columns(F.col(TMAX), F.col(TMIN)),
        (F.col(PRCP) / 10).alias("prcp_mm"),
        F.col(SNOW).cast("double").alias("snow_mm"),
    )


def station_monthly_summary(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Summarise the archive by station and month."""
    return summarise_months(InputTables(spark, tables_dir, scope).silver())


def summarise_months(silver: DataFrame) -> DataFrame:
    """Return means, extremes, totals and reported day counts per station and month."""
    tmax, tmin, prcp, snow = map(F.col, (TMAX, TMIN, PRCP, SNOW))
    max_prcp = F.array_max(prcp)
    return pivot_elements(pack_months(silver, TRACKED), TRACKED).select(
        "station_id",
        "year",
        "month",
        F.try_divide(array_sum(tmax), array_count(tmax) * 10).alias("mean_tmax_c"),
        (F.array_max(tmax) / 10).alias("highest_tmax_c"),
        F.try_divide(array_sum(tmin), array_count(tmin) * 10).alias("mean_tmin_c"),
        (F.array_min(tmin) / 10).alias("lowest_tmin_c"),
        (array_sum(prcp) / 10).alias("prcp_mm"),
        array_sum(snow).cast("double").alias("snow_mm"),
        *(
            array_count(F.col(element)).alias(f"{element.lower()}_days")
            for element in TRACKED
        ),
        F.when(max_prcp > 0, first_date_of(max_prcp, PRCP)).alias("wettest_date"),
    )

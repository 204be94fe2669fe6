"""Daily temperature series with short gaps interpolated and flagged."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.elements import TEMPERATURES
from gaugelake.operators.series import SERIES_KEY, build_daily_series
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope


def temperature_gap_fill(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Return the archive's daily temperatures with gaps of up to three days filled."""
    return fill_temperature_gaps(InputTables(spark, tables_dir, scope).silver())


def fill_temperature_gaps(silver: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Return daily temperatures with gaps of up to ``max_gap_days`` linearly interpolated.

    Longer gaps are left entirely unfilled because weather is too variable to interpolate them.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("obs_date")
    step_days = F.col("step_days")
    offset = F.col("offset")
    days_to_fill = F.when(step_days <= max_gap_days + 1, step_days - 1).otherwise(0)
    delta_tenths = F.when(
        offset > 0, F.col("step_tenths") * offset / step_days
    ).otherwise(0)
    return (
        build_daily_series(silver, TEMPERATURES)
        .withColumns(
            {
                "step_days": F.datediff(
                    F.lead("obs_date").over(series_window), "obs_date"
                ),
                "step_tenths": F.lead("value").over(series_window)
                - F.col("value").cast("bigint"),
            }
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), days_to_fill)))
        .select(
            *SERIES_KEY,
            F.date_add("obs_date", offset).alias("obs_date"),
            ((F.col("value") + delta_tenths) / 10).alias("temp_c"),
            (offset > 0).alias("is_filled"),
        )
    )

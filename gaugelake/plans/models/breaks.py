"""Single-station detection of temperature breakpoints, e.g. from a relocation or sensor change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.elements import TMAX
from gaugelake.functions.dates import month_start
from gaugelake.functions.segmentation import find_breaks
from gaugelake.operators.series import compute_monthly_means, with_anomalies
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope


def temperature_break_points(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Detect persistent level shifts in the archive's maximum temperatures."""
    return detect_breakpoints(InputTables(spark, tables_dir, scope).silver())


def detect_breakpoints(
    silver: DataFrame, min_months: int = 12, min_score: float = 4.0
) -> DataFrame:
    """Return the start month, shift and score of each breakpoint in monthly TMAX anomalies.

    Each station's anomalies are collected into one array with an entry per month. ``depth`` is 1
    for the strongest breakpoint, 2 for those in the segments on either side of it, and so on.
    """
    month_entry = F.struct(month_start().alias("start"), "anomaly_c")
    breakpoints = find_breaks(F.col("months.anomaly_c"), min_months, min_score)
    return (
        with_anomalies(
            compute_monthly_means(silver, [TMAX]).repartition("station_id"), min_years=1
        )
        .groupBy("station_id")
        .agg(F.sort_array(F.collect_list(month_entry)).alias("months"))
        .select("station_id", "months", F.inline(breakpoints))
        .select(
            "station_id",
            F.get("months.start", "position").alias("break_month"),
            F.col("shift").alias("shift_c"),
            "score",
            "depth",
        )
    )

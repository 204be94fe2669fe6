"""Streaks of consecutive calendar days, such as heat waves and wet spells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_streaks(
    daily_df: DataFrame, keys: Sequence[str], min_days: int, *extra_aggs: Column
) -> DataFrame:
    """Return each maximal streak of consecutive days that lasts at least ``min_days``.

    ``daily_df`` must have one row per ``keys`` and ``obs_date``. The result has the keys,
    ``start_date``, ``end_date``, ``days`` and ``extra_aggs`` computed over the streak.
    """
    # Gaps and islands: date minus row number is constant within a streak, so it serves as its ID.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("obs_date"))
    return (
        daily_df.withColumn("streak", F.unix_date("obs_date") - row_number)
        .groupBy(*keys, "streak")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            *extra_aggs,
        )
        .where(F.col("days") >= min_days)
        .drop("streak")
    )

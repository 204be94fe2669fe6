"""Spatial outlier detection: compare temperatures with same-day values at nearby stations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.elements import TMAX
from gaugelake.functions.arrays import array_count, array_median
from gaugelake.functions.evaluation import evaluate_once
from gaugelake.operators.nearest import find_nearest_neighbours, get_station_positions
from gaugelake.operators.series import pack_months, unpack_days
from gaugelake.operators.skew import hint_shuffle_join, salted_join
from gaugelake.sinks.scratch import materialize
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope

NEIGHBOURS, RADIUS_M = 5, 100_000
MIN_NEIGHBOUR_VALUES = 2


def neighbour_outliers(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Flag the archive's daily maximum temperatures that are outliers among their neighbours."""
    tables = InputTables(spark, tables_dir, scope)
    return find_neighbour_outliers(tables.silver(), tables.stations())


def find_neighbour_outliers(
    silver: DataFrame, stations: DataFrame, tolerance_tenths: int = 80
) -> DataFrame:
    """Return each daily TMAX that differs from its neighbours' median by more than the tolerance.

    Neighbours are selected per year from the stations that report TMAX in that year.
    """
    months = materialize(pack_months(silver, [TMAX]))
    active_years = hint_shuffle_join(months.select("station_id", "year").distinct())
    neighbour_pairs = find_nearest_neighbours(
        active_years.join(get_station_positions(stations), "station_id"),
        NEIGHBOURS,
        RADIUS_M,
        ["year"],
    )
    # Salt the join: co-located stations all share the same few neighbours, skewing the join key.
    neighbour_months = (
        salted_join(
            hint_shuffle_join(
                materialize(
                    neighbour_pairs.select("station_id", "year", "neighbour_id")
                )
            ),
            months.withColumnRenamed("station_id", "neighbour_id"),
            on=["neighbour_id", "year"],
            spread_by=["station_id"],
        )
        .groupBy("station_id", "year", "month")
        .agg(F.collect_list("day_values").alias("neighbour_months"))
    )
    value = F.col("value").cast("bigint")
    neighbour_values = F.col("others")
    # The median lies between the min and max, so this cheap prefilter drops nearly every day.
    max_deviation = F.greatest(
        value - F.array_min(neighbour_values), F.array_max(neighbour_values) - value
    )
    return (
        unpack_days(
            months.join(
                hint_shuffle_join(neighbour_months), ["station_id", "year", "month"]
            )
        )
        .withColumn("others", evaluate_once(_same_day_neighbour_values()))
        .where(max_deviation > tolerance_tenths)
        .withColumn("median", evaluate_once(array_median(neighbour_values)))
        .where(F.abs(value - F.col("median")) > tolerance_tenths)
        .select(
            "station_id",
            "obs_date",
            (value / 10).alias("tmax_c"),
            (F.col("median") / 10).alias("neighbour_median_c"),
            array_count(neighbour_values).alias("neighbour_count"),
        )
        .where(F.col("neighbour_count") >= MIN_NEIGHBOUR_VALUES)
    )


def _same_day_neighbour_values() -> Column:
    day_index = F.dayofmonth("obs_date") - 1
    return F.array(
        *(F.get(F.get("neighbour_months", n), day_index) for n in range(NEIGHBOURS))
    )

"""Climate zones: stations clustered by temperature mean and variability, and wet-day frequency."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.elements import PRCP, TMAX, WET_DAY_TENTHS
from gaugelake.functions import rules
from gaugelake.operators.kmeans import refine_clusters
from gaugelake.operators.series import pack_months, unpack_days
from gaugelake.sinks.scratch import materialize
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope

FEATURES = ("mean_tmax_c", "stddev_tmax_c", "wet_share")


def climate_zones(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Cluster the archive's stations into five climate zones."""
    return assign_zones(InputTables(spark, tables_dir, scope).silver())


def assign_zones(
    silver: DataFrame, num_zones: int = 5, min_days: int = 300
) -> DataFrame:
    """Return the features and ``zone`` of each station with ``min_days`` of both TMAX and PRCP.

    K-means runs on the standardised features. It is initialised from equal-sized buckets of
    stations ordered by mean TMAX, so the result is deterministic and the clusters are at least as
    compact as that conventional temperature zoning.
    """
    station_features = materialize(
        _compute_climate_features(silver, min_days)
        .orderBy("mean_tmax_c", "station_id")
        .withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    standardised = _standardise_features(station_features)
    points = station_features.withColumns(standardised)
    zone = refine_clusters(
        points,
        list(standardised),
        _distributed_ntile(station_features, num_zones),
        num_zones,
    )
    return points.select("station_id", *FEATURES, zone.alias("zone"))


def _compute_climate_features(silver: DataFrame, min_days: int) -> DataFrame:
    """Compute station features from integer sums, so identical inputs give identical features."""
    value = F.col("value").cast("bigint")
    tmax = F.when((F.col("element") == TMAX) & rules.is_plausible(), value)
    prcp = F.when(F.col("element") == PRCP, value)
    tmax_count, tmax_sum = F.count(tmax), F.sum(tmax)
    return (
        unpack_days(pack_months(silver, [TMAX, PRCP]))
        .groupBy("station_id")
        .agg(
            F.least(tmax_count, F.count(prcp)).alias("days"),
            F.try_divide(tmax_sum, tmax_count * 10).alias("mean_tmax_c"),
            F.try_divide(
                F.sqrt(tmax_count * F.sum(tmax * tmax) - tmax_sum * tmax_sum),
                tmax_count * 10,
            ).alias("stddev_tmax_c"),
            F.try_divide(F.count_if(prcp >= WET_DAY_TENTHS), F.count(prcp)).alias(
                "wet_share"
            ),
        )
        .where(F.col("days") >= min_days)
        .drop("days")
    )


def _standardise_features(station_features: DataFrame) -> dict[str, Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    feature_stats = station_features.agg(
        *(
            F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
            for name in FEATURES
        )
    ).first()
    return {
        f"standard_{name}": (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    }


def _distributed_ntile(sorted_rows: DataFrame, num_buckets: int) -> Column:
    """Compute a zero-based ``ntile`` from partition sizes, avoiding a single-partition window."""
    partition_stats = sorted(
        sorted_rows.groupBy("part").agg(F.min("serial"), F.count("*")).collect()
    )
    if not partition_stats:
        return F.lit(0)
    cumulative_counts = [
        0,
        *itertools.accumulate(count for _, _, count in partition_stats),
    ]
    offsets = [
        rows_before - min_id
        for (_, min_id, _), rows_before in zip(partition_stats, cumulative_counts)
    ]
    offset_by_partition = F.map_from_arrays(
        F.lit([part for part, _, _ in partition_stats]), F.lit(offsets)
    )
    row_index = F.col("serial") + offset_by_partition[F.col("part")]

    bucket_size, remainder = divmod(cumulative_counts[-1], num_buckets)
    bucket_starts = [
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, num_buckets)
    ]
    return sum(((row_index >= start).cast("int") for start in bucket_starts), F.lit(0))

"""Spatial aggregation and interpolation of station temperatures."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.elements import TEMPERATURES, TMAX
from gaugelake.functions import sphere
from gaugelake.operators.series import compute_monthly_means, with_anomalies
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope


def area_weighted_anomaly(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Return the archive's network-wide monthly temperature anomalies, weighted by area."""
    tables = InputTables(spark, tables_dir, scope)
    return weight_anomalies_by_area(tables.silver(), tables.stations())


def weight_anomalies_by_area(
    silver: DataFrame, stations: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Average the anomalies per grid cell, then take the area-weighted mean across cells.

    This gives densely and sparsely observed regions of the same size equal weight.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    station_cells = stations.where(
        sphere.has_valid_coordinates() & (latitude < 90) & (longitude < 180)
    ).select(
        "station_id",
        F.floor(latitude / cell_degrees).alias("cell_row"),
        F.floor(longitude / cell_degrees).alias("cell_column"),
    )
    area_weight = F.cos(F.radians((F.col("cell_row") + 0.5) * cell_degrees))
    return (
        with_anomalies(
            compute_monthly_means(silver, TEMPERATURES).join(
                station_cells, "station_id"
            )
        )
        .groupBy("year", "month", "element", "cell_row", "cell_column")
        .agg(F.avg("anomaly_c").alias("anomaly_c"), F.count("*").alias("stations"))
        .groupBy("year", "month", "element")
        .agg(
            (F.sum(F.col("anomaly_c") * area_weight) / F.sum(area_weight)).alias(
                "anomaly_c"
            ),
            F.count("*").alias("cell_count"),
            F.sum("stations").alias("station_count"),
        )
    )


def gridded_temperature_field(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Interpolate the archive's monthly mean maximum temperatures onto a one-degree grid."""
    tables = InputTables(spark, tables_dir, scope)
    return interpolate_to_grid(tables.silver(), tables.stations())


def interpolate_to_grid(
    silver: DataFrame, stations: DataFrame, radius_m: int = 100_000
) -> DataFrame:
    """Return the mean TMAX of stations within ``radius_m``, per whole-degree grid point and month.

    Uses inverse distance weighting (IDW) with power 2, with distances clamped to at least 1 km.
    """
    weight = 1 / F.pow(F.greatest(F.col("distance_m") / 1000, F.lit(1.0)), 2)
    return (
        compute_monthly_means(silver, [TMAX])
        .join(_find_grid_points_in_radius(stations, radius_m), "station_id")
        .groupBy("grid_lat", "grid_lon", "year", "month")
        .agg(
            (F.sum(F.col("mean_c") * weight) / F.sum(weight)).alias("tmax_c"),
            F.count("*").alias("station_count"),
        )
    )


def _find_grid_points_in_radius(stations: DataFrame, radius_m: int) -> DataFrame:
    """Find each station's nearby grid points via a bounding box: two or three, more near a pole."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    angular_radius = (radius_m + 1) / sphere.EARTH_RADIUS_M
    half_height = math.degrees(angular_radius)
    covers_pole = F.abs(latitude) + half_height >= 90
    half_width = F.when(covers_pole, 180.0).otherwise(
        F.degrees(F.asin(math.sin(angular_radius) / F.cos(F.radians(latitude))))
    )
    grid_lats = F.sequence(
        F.floor(latitude - half_height), F.floor(latitude + half_height)
    )
    min_lon = F.floor(longitude - half_width)
    grid_lons = F.sequence(
        min_lon, F.least(F.floor(longitude + half_width), min_lon + 359)
    )
    distance = sphere.distance_m(
        sphere.position(latitude, longitude),
        sphere.position(F.col("grid_lat"), F.col("grid_lon")),
    )
    return (
        stations.where(sphere.has_valid_coordinates())
        .withColumn("grid_lat", F.explode(grid_lats.cast("array<int>")))
        .where(F.abs("grid_lat") < 90)
        .withColumn("grid_lon", F.explode(grid_lons.cast("array<int>")))
        .withColumn("grid_lon", F.pmod(F.col("grid_lon") + 180, F.lit(360)) - 180)
        .select("station_id", "grid_lat", "grid_lon", distance.alias("distance_m"))
        .where(F.col("distance_m") <= radius_m)
    )

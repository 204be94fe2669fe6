"""Spatial proximity between stations. Stations without valid coordinates are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.operators.components import connected_components
from gaugelake.operators.contacts import count_neighbours_within
from gaugelake.operators.nearest import find_nearest_neighbours, get_station_positions
from gaugelake.operators.skew import salted_join
from gaugelake.sinks.scratch import materialize
from gaugelake.sources.tables import InputTables


def nearest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each registered station's five nearest neighbours within 100 km."""
    return find_nearest_stations(InputTables(spark, tables_dir).stations())


def find_nearest_stations(
    stations: DataFrame, num_neighbours: int = 5, radius_m: int = 100_000
) -> DataFrame:
    """Return each station's nearest neighbours, ranked by distance in whole metres, then by id."""
    return find_nearest_neighbours(
        get_station_positions(stations), num_neighbours, radius_m
    )


def station_proximity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group registered stations into connected components, linking stations up to 15 km apart."""
    return group_by_proximity(InputTables(spark, tables_dir).stations())


def group_by_proximity(stations: DataFrame, radius_m: int = 15_000) -> DataFrame:
    """Return each station's group id (the minimum member id), group size and neighbour count.

    This lets a dense local network be counted as one site. Station-level edges are counted but
    never materialized: connected components run on grid cells, whose number is bounded by the
    Earth's surface area.
    """
    station_positions = get_station_positions(stations)
    locations = materialize(
        station_positions.groupBy("position").agg(
            F.count("*").alias("stations"), F.min("station_id").alias("spot_id")
        )
    )
    neighbour_counts = materialize(count_neighbours_within(locations, radius_m))
    components = connected_components(
        neighbour_counts.select("site", "other_site")
    ).toDF("site", "group_id")

    location_link_counts = (
        neighbour_counts.groupBy("spot_id", "site")
        .agg((F.sum("stations") - 1).alias("link_count"))
        .join(locations, "spot_id")
    )
    grouped_locations = materialize(
        salted_join(
            location_link_counts, components, ["site"], ["spot_id"], "left"
        ).withColumn("group_id", F.coalesce("group_id", "site"))
    )
    group_sizes = grouped_locations.groupBy("group_id").agg(
        F.sum("stations").alias("group_size")
    )
    locations_with_size = salted_join(
        grouped_locations, group_sizes, ["group_id"], ["spot_id"]
    )
    return salted_join(
        station_positions, locations_with_size, ["position"], ["station_id"]
    ).select("station_id", "group_id", "group_size", "link_count")

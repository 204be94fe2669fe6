"""Exact k-nearest-neighbour search for stations, without an all-pairs comparison per region.

A fixed grid would compare every pair of stations in a dense city. Instead, the search radius adapts
to local density: a multi-resolution 3D grid gives the smallest cell that holds enough stations, and
the distance to that cell's farthest corner is an upper bound on the distance to the k nearest.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions import sphere
from gaugelake.functions.sphere import AXES
from gaugelake.operators.skew import top_n_per_group, hint_shuffle_join, salted_join
from gaugelake.sinks.scratch import materialize


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Return ``station_id`` and ``position`` for registered stations with valid coordinates."""
    position = sphere.position(F.col("latitude"), F.col("longitude"))
    return stations.where(sphere.has_valid_coordinates()).select(
        "station_id", position.alias("position")
    )


def find_nearest_neighbours(
    station_positions: DataFrame, k: int, radius_m: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return up to ``k`` nearest neighbours of each station, at most ``radius_m`` away.

    Neighbours must match on the ``within`` columns. Distances are rounded to whole metres, and
    ties are broken by lowest ID. The result has the ``within`` columns, ``station_id``,
    ``neighbour_rank``, ``neighbour_id`` and ``distance_m``.
    """
    location_key = [*within, "position"]
    # Co-located stations share one search. Fetch one extra candidate to allow for the self-match.
    num_candidates = k + 1
    candidates = materialize(
        top_n_per_group(
            station_positions, location_key, ["station_id"], num_candidates
        ).drop("rank")
    )

    max_level = math.ceil(math.log2(radius_m + 1))
    cell_size_m = (radius_m + 1) / F.pow(2, "level")
    cell_key = [*within, "level", "cube"]
    grid_index = candidates.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(max_level)))
    ).withColumn("cube", sphere.grid_cell(F.col("position"), cell_size_m))

    search_radii = _with_search_radius(
        _find_finest_dense_levels(grid_index, within, num_candidates, max_level),
        cell_size_m,
        radius_m,
    )
    candidate_cells = grid_index.withColumnsRenamed(
        {"station_id": "neighbour_id", "position": "there"}
    )
    search_cells = _explode_search_cells(search_radii, cell_size_m)
    distance = sphere.distance_m(F.col("position"), F.col("there"))
    pairs_in_radius = (
        salted_join(
            hint_shuffle_join(candidate_cells), search_cells, cell_key, ["neighbour_id"]
        )
        .withColumn("distance_m", sphere.round_to_metres(distance))
        .where(F.col("distance_m") <= F.least("reach_m", F.lit(radius_m)))
        .select(*location_key, "neighbour_id", "distance_m")
    )
    distance_order = ["distance_m", "neighbour_id"]
    nearest_by_location = top_n_per_group(
        pairs_in_radius, location_key, distance_order, num_candidates
    ).drop("rank")

    neighbours = salted_join(
        hint_shuffle_join(station_positions),
        nearest_by_location,
        location_key,
        ["station_id"],
    ).where(F.col("station_id") != F.col("neighbour_id"))
    return top_n_per_group(
        neighbours, [*within, "station_id"], distance_order, k
    ).select(
        *within,
        "station_id",
        F.col("rank").alias("neighbour_rank"),
        "neighbour_id",
        "distance_m"
    )


def _find_finest_dense_levels(
    grid_index: DataFrame, within: Sequence[str], min_stations: int, max_level: int
) -> DataFrame:
    """Return each location's finest ``level`` with at least ``min_stations`` in its cell, or -1."""
    cell_key = [*within, "level", "cube"]
    sparse_cell_bounds = (
        top_n_per_group(grid_index, cell_key, ["station_id"], min_stations)
        .withColumn("stations", F.count("*").over(Window.partitionBy(*cell_key)))
        .where(F.col("stations") < min_stations)
        .select(*within, "position", (F.col("level") - 1).alias("level"))
    )
    default_bounds = grid_index.where(F.col("level") == max_level).select(
        *sparse_cell_bounds.columns
    )
    return (
        sparse_cell_bounds.unionByName(default_bounds)
        .groupBy(*within, "position")
        .agg(F.min("level").alias("level"))
    )


def _with_search_radius(
    locations: DataFrame, cell_size_m: Column, radius_m: int
) -> DataFrame:
    """Add each location's search radius and select a ``level`` with cells of about that size."""
    cell_offsets = [F.pmod(F.col("position")[axis], cell_size_m) for axis in AXES]
    far_corner_m = sphere.arc_m(
        F.greatest(offset, cell_size_m - offset) for offset in cell_offsets
    )
    upper_bound_m = F.least(F.when(F.col("level") >= 0, far_corner_m), F.lit(radius_m))
    # Pad by one metre to include stations that tie after distances are rounded.
    return locations.withColumns(
        {
            "reach_m": upper_bound_m + 1,
            "level": F.greatest(F.col("level") - 1, F.lit(0)),
        }
    )


def _explode_search_cells(locations: DataFrame, cell_size_m: Column) -> DataFrame:
    """Explode each location into the cells its radius overlaps at its level, about 3 per axis."""
    for axis in AXES:
        min_index, max_index = (
            F.floor((F.col("position")[axis] + sign * F.col("reach_m")) / cell_size_m)
            for sign in (-1, 1)
        )
        locations = locations.withColumn(
            axis, F.explode(F.sequence(min_index, max_index))
        )
    return locations.withColumn("cube", F.struct(*AXES)).drop(*AXES)

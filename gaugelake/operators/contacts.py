"""Count neighbouring stations within a radius, without enumerating all station pairs.

Stations are bucketed into 3D grid cells, which are compared by bounding box. Cell pairs entirely
within the radius are counted in bulk, and pairs entirely outside it are pruned. Only pairs on the
boundary are subdivided and compared again, until each cell has few enough points.
"""

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions import sphere
from gaugelake.functions.sphere import AXES
from gaugelake.operators.skew import salted_join, repartition_by_keys
from gaugelake.sinks.scratch import materialize

# Cells with at most this many points are compared point by point.
MAX_LEAF_POINTS = 64
# The cell side length halves with each level.
CELL_KEY = ("level", "cube")


def count_neighbours_within(points: DataFrame, radius_m: int) -> DataFrame:
    """Count stations within ``radius_m`` (rounded to metres) of each point, including its own.

    ``points`` has one row per ``position``, with its number of ``stations`` and their smallest id
    as ``spot_id``. Top-level cells are small enough that all their stations are neighbours. Such a
    cell is a *site*, identified by its smallest id. The result has one row per ``spot_id`` and
    ``other_site`` in range, with the point's own ``site`` and the ``stations`` in range there.
    """
    # The diagonal of a cube is 1.73 times its side, and an arc is a little longer than its chord.
    site_side_m = radius_m / 1.9

    def assign_cells(level: int) -> DataFrame:
        cell = sphere.grid_cell(F.col("position"), site_side_m / 2**level)
        return points.withColumns({"level": F.lit(level), "cube": cell})

    pairs = _adjacent_cell_pairs(
        _summarize_cells(assign_cells(0)), math.ceil((radius_m + 1) / site_side_m)
    )
    strategy = _choose_count_strategy(radius_m)
    levels = []
    while True:
        classified = pairs.withColumns(
            {"level": F.lit(len(levels)), "method": strategy}
        )
        levels.append(materialize(classified.dropna(subset="method")))
        boundary_pairs = levels[-1].where(F.col("method") == "halve")
        if boundary_pairs.isEmpty():
            break
        pairs = _subdivide_cell_pairs(
            boundary_pairs, _summarize_cells(assign_cells(len(levels)))
        )

    pairs = reduce(DataFrame.union, levels)
    cell_points = reduce(DataFrame.union, map(assign_cells, range(len(levels))))
    return (
        _count_by_cell(pairs, cell_points)
        .unionByName(_count_pointwise(pairs, cell_points, radius_m))
        .groupBy("spot_id", "site", "other_site")
        .agg(F.sum("stations").alias("stations"))
    )


def _summarize_cells(cell_points: DataFrame) -> DataFrame:
    """Return each occupied ``cube``, its ``least_id``, and a ``box`` with its bounds and counts."""
    position = F.col("position")
    box = F.struct(
        F.col("cube"),
        F.struct(*(F.min(position[axis]).alias(axis) for axis in AXES)).alias("low"),
        F.struct(*(F.max(position[axis]).alias(axis) for axis in AXES)).alias("high"),
        F.count("*").alias("spots"),
        F.sum("stations").alias("stations"),
    )
    return cell_points.groupBy("cube").agg(
        F.min("spot_id").alias("least_id"), box.alias("box")
    )


def _adjacent_cell_pairs(cells: DataFrame, max_offset: int) -> DataFrame:
    """Pair each cell (``here``) with those within ``max_offset`` on every axis (``there``)."""
    left = (
        repartition_by_keys(cells, ["least_id"])
        .select("least_id", "box")
        .toDF("site", "here")
    )
    for axis in AXES:
        index = F.col("here.cube")[axis]
        left = left.withColumn(
            axis, F.explode(F.sequence(index - max_offset, index + max_offset))
        )
    right = cells.withColumnsRenamed({"least_id": "other_site", "box": "there"})
    return (
        left.withColumn("cube", F.struct(*AXES))
        .join(right, "cube")
        .select("site", "other_site", "here", "there")
    )


def _choose_count_strategy(radius_m: int) -> Column:
    """Return the counting strategy for a cell pair, or null if the cells are out of range."""
    left, right = F.col("here"), F.col("there")
    below = [right["low"][axis] - left["high"][axis] for axis in AXES]
    above = [left["low"][axis] - right["high"][axis] for axis in AXES]
    min_distance_m = sphere.arc_m(
        F.greatest(*gaps, F.lit(0.0)) for gaps in zip(below, above)
    )
    max_distance_m = sphere.arc_m(itertools.starmap(F.least, zip(below, above)))
    return (
        F.when(sphere.round_to_metres(min_distance_m) > radius_m, None)
        .when(sphere.round_to_metres(max_distance_m) <= radius_m, "wholesale")
        .when(
            F.greatest(left["spots"], right["spots"]) <= MAX_LEAF_POINTS, "spot_by_spot"
        )
        .otherwise("halve")
    )


def _subdivide_cell_pairs(pairs: DataFrame, finer_cells: DataFrame) -> DataFrame:
    """Replace both cells of each pair with their non-empty child cells (up to eight each)."""
    parent = F.struct(
        *(F.shiftright(F.col("cube")[axis], 1).alias(axis) for axis in AXES)
    )
    children = finer_cells.select(parent.alias("parent"), "box")
    pairs = repartition_by_keys(pairs, ["here.cube", "there.cube"])
    for side in ("here", "there"):
        pairs = (
            pairs.withColumn("parent", F.col(side)["cube"])
            .join(children, "parent")
            .withColumn(side, F.col("box"))
            .select("site", "other_site", "here", "there")
        )
    return pairs


def _count_by_cell(pairs: DataFrame, cell_points: DataFrame) -> DataFrame:
    neighbour_counts = (
        pairs.where(F.col("method") == "wholesale")
        .groupBy("site", "other_site", "level", F.col("here.cube").alias("cube"))
        .agg(F.sum("there.stations").alias("stations"))
    )
    points = cell_points.select(*CELL_KEY, "spot_id")
    return salted_join(points, neighbour_counts, CELL_KEY, ["spot_id"]).drop(*CELL_KEY)


def _count_pointwise(
    pairs: DataFrame, cell_points: DataFrame, radius_m: int
) -> DataFrame:
    leaf_pairs = (
        pairs.where(F.col("method") == "spot_by_spot")
        .withColumns({"cube": F.col("here.cube"), "other_cube": F.col("there.cube")})
        .select("site", "other_site", *CELL_KEY, "other_cube")
    )
    # Pairs are symmetric, so one side covers all the cells involved.
    leaves = (
        salted_join(
            cell_points, leaf_pairs.select(*CELL_KEY).distinct(), CELL_KEY, ["spot_id"]
        )
        .groupBy(*CELL_KEY)
        .agg(F.collect_list(F.struct("spot_id", "position", "stations")).alias("spots"))
    )
    distance = sphere.distance_m(F.col("spot.position"), F.col("other.position"))
    return (
        repartition_by_keys(leaf_pairs, CELL_KEY)
        .join(leaves, list(CELL_KEY))
        .join(
            leaves.toDF("level", "other_cube", "other_spots"), ["level", "other_cube"]
        )
        .withColumn("spot", F.explode("spots"))
        .withColumn("other", F.explode("other_spots"))
        .where(sphere.round_to_metres(distance) <= radius_m)
        .select("spot.spot_id", "site", "other_site", "other.stations")
    )

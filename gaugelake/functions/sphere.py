"""Positions and distances on a spherical Earth.

A position is a Cartesian ``struct<x, y, z>`` in metres from the Earth's centre. Grids over these
positions have no discontinuity at the antimeridian and do not narrow towards the poles.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """True if the coordinates are in range, which excludes null, NaN and sentinels like -999.9."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def position(latitude: Column, longitude: Column) -> Column:
    """Convert coordinates in degrees to a Cartesian position, ignoring longitude at the poles."""
    lat_rad = F.radians(latitude)
    lon_rad = F.when(F.abs(latitude) < 90, F.radians(longitude)).otherwise(0.0)
    return F.struct(
        (EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_M * F.sin(lat_rad)).alias("z"),
    )


def arc_m(offsets: Iterable[Column]) -> Column:
    """Return the great-circle distance between two points that differ by ``offsets`` per axis."""
    dx, dy, dz = offsets
    half_chord = F.sqrt(dx * dx + dy * dy + dz * dz) / (2 * EARTH_RADIUS_M)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(half_chord, F.lit(1.0)))


def distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the unrounded great-circle distance between two positions."""
    return arc_m(point_a[axis] - point_b[axis] for axis in AXES)


def round_to_metres(distance: Column) -> Column:
    """Round a distance to the nearest metre using half-up rounding."""
    return F.floor(distance + 0.5).cast("int")


def grid_cell(point: Column, cell_size_m: Column | float) -> Column:
    """Return the ``struct<x, y, z>`` index of the cubic grid cell containing a position."""
    return F.struct(*(F.floor(point[axis] / cell_size_m).alias(axis) for axis in AXES))

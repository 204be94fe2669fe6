"""Unit conversion and rounding.

Reported values are integers. They are summed as integers and divided once at the end, so results
are independent of row order and partitioning, even at rounding ties.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.elements import SNOW, TMIN

# Wide enough for sums and products of 32-bit values that would overflow a bigint.
WIDE_INTEGER = "decimal(38,0)"


def to_tenths(value: Column) -> Column:
    """Convert a reported value, or a sum of values, to tenths of a degree or millimetre."""
    return value * F.when(F.col("element") == SNOW, 10).otherwise(1).cast("bigint")


def to_standard_units(value: Column) -> Column:
    """Convert a reported value, or a sum of values, to degrees Celsius or millimetres."""
    return to_tenths(value).cast("double") / 10


def severity(value: Column) -> Column:
    """Negate TMIN values so that a larger result is more extreme for every element.

    This function is its own inverse.
    """
    return value * F.when(F.col("element") == TMIN, -1).otherwise(1).cast("bigint")


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide an integer by a positive integer in exact arithmetic, rounding half away from zero."""
    magnitude = F.call_function(
        "div", F.abs(dividend.cast(WIDE_INTEGER)) * 2 + divisor, divisor * 2
    )
    return F.when(dividend < 0, -magnitude).otherwise(magnitude)


def rounded_mean(value_sum: Column, row_count: Column) -> Column:
    """Return the mean of reported values in degrees or millimetres, rounded to two decimals."""
    return (
        rounded_quotient(to_tenths(value_sum.cast(WIDE_INTEGER)) * 10, row_count) / 100
    )


def temperature_columns(tmax: Column, tmin: Column) -> list[Column]:
    """Return the daily maximum, minimum, mean and range in degrees from reported TMAX and TMIN."""
    return [
        (tmax / 10).alias("tmax_c"),
        (tmin / 10).alias("tmin_c"),
        ((tmax.cast("bigint") + tmin) / 20).alias("tmean_c"),
        ((tmax.cast("bigint") - tmin) / 10).alias("range_c"),
    ]

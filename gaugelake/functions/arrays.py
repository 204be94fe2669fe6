"""Statistics over short arrays, such as one month of daily values. Null entries are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.functions.evaluation import let


def array_count(values: Column) -> Column:
    """Count the non-null entries. Returns 0 for a null array."""
    return F.coalesce(F.array_size(F.array_compact(values)), F.lit(0))


def array_sum(values: Column, sum_type: str = "bigint") -> Column:
    """Sum the entries as ``sum_type``. Returns null for a null array."""
    zero = F.lit(0).cast(sum_type)
    return F.aggregate(values, zero, lambda acc, value: acc + F.coalesce(value, zero))


def array_median(values: Column) -> Column:
    """Return the median of the non-null entries, or null if there are none."""

    def median_of_sorted(sorted_values: Column) -> Column:
        lower = F.get(sorted_values, F.shiftright(F.size(sorted_values) - 1, 1))
        upper = F.get(sorted_values, F.shiftright(F.size(sorted_values), 1))
        return (lower.cast("double") + upper) / 2

    return let(F.sort_array(F.array_compact(values)), median_of_sorted)

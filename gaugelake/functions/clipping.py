"""Sigma clipping for short integer arrays, using exact arithmetic."""

import math
from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def clip_outliers(values: Column, num_stddevs: int) -> Column:
    """Drop values more than ``num_stddevs`` standard deviations from the mean until convergence.

    Returns the ``count``, ``mean`` and population ``stddev`` of the remaining values, and the
    number of ``passes`` that removed outliers. Uses a pandas UDF because Spark expressions cannot
    loop until a condition holds, and because Python integers do not overflow when squared.
    """

    def sigma_clip(sorted_values: list[int]) -> tuple[int, float, float, int]:
        total = sum(sorted_values)
        sum_squares = sum(value * value for value in sorted_values)
        passes = 0
        while True:
            count = len(sorted_values)
            # Scaled by the count, the mean is ``total`` and the stddev is sqrt(scaled_variance).
            scaled_variance = count * sum_squares - total * total
            threshold = math.isqrt(scaled_variance * num_stddevs**2)
            start = bisect_left(
                sorted_values, total - threshold, key=lambda value: value * count
            )
            end = bisect_right(
                sorted_values, total + threshold, key=lambda value: value * count
            )
            outliers = sorted_values[:start] + sorted_values[end:]
            if not outliers:
                return count, total / count, math.sqrt(scaled_variance) / count, passes
            sorted_values = sorted_values[start:end]
            total -= sum(outliers)
            sum_squares -= sum(value * value for value in outliers)
            passes += 1

    @F.pandas_udf("count int, mean double, stddev double, passes int")
    def sigma_clip_udf(batch: pd.Series) -> pd.DataFrame:
        stats = [sigma_clip(sorted_values.tolist()) for sorted_values in batch]
        return pd.DataFrame(stats, columns=["count", "mean", "stddev", "passes"])

    return sigma_clip_udf(F.sort_array(values))

"""Changepoint detection in short series using binary segmentation.

Spark expressions cannot recurse, so the search runs in pandas UDFs. The functions are nested so
that Spark serialises them with the tasks, and executors do not need this package installed.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores within this tolerance are treated as tied, to allow for floating-point error.
SCORE_TOLERANCE = 1e-9


def find_breaks(series: Column, min_segment_size: int, min_score: float) -> Column:
    """Return the changepoints in a numeric array column. See ``break_search`` for details."""
    detect_changepoints = break_search(min_segment_size, min_score)

    @F.pandas_udf(
        "array<struct<position: int, shift: double, score: double, depth: int>>"
    )
    def changepoints_udf(batch: pd.Series) -> pd.Series:
        return batch.map(detect_changepoints)

    return changepoints_udf(series)


def break_search(
    min_segment_size: int, min_score: float
) -> Callable[[np.ndarray], list[dict]]:
    """Return a function that lists the changepoints of a series, ordered by position.

    Splitting a segment into m left and n right entries, each at least ``min_segment_size``, gives a
    ``score`` of ``abs(shift) * sqrt(m * n / (m + n))``, where ``shift`` is the right mean minus the
    left mean. The best split (the earliest on ties) is a changepoint if it scores above
    ``min_score``; both sides are then searched recursively at the next ``depth``. ``position`` is
    the number of entries before the changepoint.
    """

    def detect_changepoints(
        values: np.ndarray, offset: int = 0, depth: int = 1
    ) -> list[dict]:
        if len(values) < 2 * min_segment_size:
            return []
        n_left = np.arange(min_segment_size, len(values) - min_segment_size + 1)
        n_right = len(values) - n_left
        cumsum = np.cumsum(values)
        shifts = (cumsum[-1] - cumsum[n_left - 1]) / n_right - cumsum[
            n_left - 1
        ] / n_left
        scores = np.abs(shifts) * np.sqrt(n_left * n_right / len(values))
        best_idx = np.argmax(scores >= scores.max() - SCORE_TOLERANCE)
        if scores[best_idx] <= min_score + SCORE_TOLERANCE:
            return []
        split = int(n_left[best_idx])
        return [
            *detect_changepoints(values[:split], offset, depth + 1),
            dict(
                position=offset + split,
                shift=shifts[best_idx],
                score=scores[best_idx],
                depth=depth,
            ),
            *detect_changepoints(values[split:], offset + split, depth + 1),
        ]

    return detect_changepoints

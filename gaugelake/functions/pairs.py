"""Changepoint detection on the difference between two stations' monthly series."""

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.functions.segmentation import break_search

# Floor on the noise estimate, so that rounding alone never produces a changepoint.
MIN_NOISE_C = 0.05
# Median absolute month-to-month difference of Gaussian noise, in standard deviations.
MEDIAN_CHANGE = 0.954
# Cap each month's deviation from the rolling median, so one outlier cannot cause a changepoint.
MAX_STRAY, STRAY_WINDOW_MONTHS = 3.0, 7


def find_pairwise_breaks(
    target: Column, reference: Column, min_segment_size: int, min_score: float
) -> Column:
    """Return the ``start`` and ``shift_c`` of each changepoint in ``target`` minus ``reference``.

    Each series is a struct of the arrays ``numbers`` (see ``month_number``) and ``temps``; the two
    must overlap by more than a year. ``min_score`` is in standard errors. Each shift is measured
    between adjacent segments only, so that the shifts sum to the series' total correction.
    """

    def normalise_diffs(
        diffs: np.ndarray, month_of_year: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return deseasonalised, outlier-clipped differences in noise units, and the noise level."""
        diffs = (
            diffs
            - np.bincount(month_of_year, diffs)[month_of_year]
            / np.bincount(month_of_year)[month_of_year]
        )
        # Estimate noise from first differences so that level shifts do not inflate it. Correct for
        # the noise absorbed by the seasonal means, which take one degree of freedom each.
        dof_correction = np.sqrt(
            1 - np.count_nonzero(np.bincount(month_of_year)) / len(month_of_year)
        )
        noise_c = max(
            np.median(np.abs(np.diff(diffs))) / MEDIAN_CHANGE / dof_correction,
            MIN_NOISE_C,
        )

        half_window = STRAY_WINDOW_MONTHS // 2
        windows = sliding_window_view(
            np.pad(diffs, half_window, mode="reflect"), STRAY_WINDOW_MONTHS
        )
        rolling_median = np.sort(windows)[:, half_window] / noise_c
        return (
            np.clip(
                diffs / noise_c, rolling_median - MAX_STRAY, rolling_median + MAX_STRAY
            ),
            noise_c,
        )

    detect_changepoints = break_search(min_segment_size, min_score)

    def compare_series(left: tuple, right: tuple) -> list[dict]:
        common_months, left_idx, right_idx = np.intersect1d(
            left.numbers, right.numbers, assume_unique=True, return_indices=True
        )
        diffs, noise_c = normalise_diffs(
            left.temps[left_idx] - right.temps[right_idx], common_months % 12
        )
        splits = [changepoint["position"] for changepoint in detect_changepoints(diffs)]
        shifts = np.diff(
            [segment.mean() * noise_c for segment in np.split(diffs, splits)]
        )
        return [
            dict(start=common_months[split], shift_c=shift)
            for split, shift in zip(splits, shifts)
        ]

    @F.pandas_udf("array<struct<start: int, shift_c: double>>")
    def changepoints_udf(
        left_batch: pd.DataFrame, right_batch: pd.DataFrame
    ) -> pd.Series:
        return pd.Series(
            map(compare_series, left_batch.itertuples(), right_batch.itertuples()),
            dtype=object,
        )

    return changepoints_udf(target, reference)

"""Next-day maximum temperature forecasts for each station.

The forecast is the previous day's value plus a mean-reversion term. A linear regression learns the
weight of each trailing mean, over windows from days to months. The model has no per-station terms,
so it also applies to stations not seen in training.
"""

import logging
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.elements import TMAX
from gaugelake.functions import rules
from gaugelake.operators.series import SERIES_KEY, build_daily_series
from gaugelake.periods import LAST_TRAINING_YEAR
from gaugelake.plans.models.scorecard import write_model_metrics
from gaugelake.sinks.scratch import materialize
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope

log = logging.getLogger(__name__)

TRAILING_DAYS = (2, 7, 30, 90, 365)
MEAN_REVERSION_FEATURES = [f"pull_{days}" for days in TRAILING_DAYS]
# Larger deviations from the 30-day trailing mean are probably data errors, so they are clipped.
MAX_DEPARTURE_C = 12.0


class Forecast(NamedTuple):
    """Holdout predictions, with the RMSE of the model and of the previous-day baseline."""

    predictions: DataFrame
    model_rmse_c: float | None
    previous_day_rmse_c: float | None


def next_day_tmax_forecast(
    spark: SparkSession,
    tables_dir: str,
    scorecard_path: str | None = None,
    scope: ReportScope = ARCHIVE_SCOPE,
) -> DataFrame:
    """Train on the years up to 2017, write holdout metrics, and return forecasts for later years."""
    metrics = forecast_next_day(
        InputTables(spark, tables_dir, scope).silver()
    )._asdict()
    predictions = metrics.pop("predictions")
    write_model_metrics(spark, scorecard_path, "next_day_tmax_forecast", **metrics)
    return predictions


def forecast_next_day(
    silver: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> Forecast:
    """Predict TMAX for each station day after the training period that has a previous-day reading."""
    features = materialize(_build_features(silver))
    is_training = F.col("year") <= last_training_year
    predicted = F.col("base_c") + _fit_change_model(features.where(is_training))
    predictions = features.where(~is_training).select(
        "station_id",
        "obs_date",
        "actual_c",
        "previous_c",
        predicted.alias("predicted_c"),
    )
    metrics = predictions.agg(_rmse("predicted_c"), _rmse("previous_c")).first()
    log.info("held-out RMSE in degrees: model %s, previous day %s", *metrics)
    return Forecast(predictions, *metrics)


def _build_features(silver: DataFrame) -> DataFrame:
    """Build features for each day with a previous-day reading, using strictly earlier days."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day")

    def trailing_mean(days: int) -> Column:
        # Subtract cumulative sums: unlike a sliding frame, the cost is independent of window size.
        end_window, start_window = (
            series_window.rangeBetween(Window.unboundedPreceding, -1 - offset)
            for offset in (0, days)
        )
        total = F.sum("value").over(end_window) - F.zeroifnull(
            F.sum("value").over(start_window)
        )
        count = F.count("*").over(end_window) - F.count("*").over(start_window)
        return F.try_divide(total, count * 10)

    previous = F.col("previous_c")
    mean_30d = F.col("mean_30")
    base = F.greatest(
        mean_30d - MAX_DEPARTURE_C, F.least(previous, mean_30d + MAX_DEPARTURE_C)
    )
    return (
        build_daily_series(silver, [TMAX])
        .where(rules.is_plausible())
        .withColumn("day", F.unix_date("obs_date"))
        .select(
            "station_id",
            "obs_date",
            "year",
            (F.col("value") / 10).alias("actual_c"),
            trailing_mean(1).alias("previous_c"),
            *(trailing_mean(days).alias(f"mean_{days}") for days in TRAILING_DAYS),
        )
        .where(previous.isNotNull())
        .withColumn("base_c", base)
        .withColumns(
            {
                name: F.col(f"mean_{days}") - base
                for name, days in zip(MEAN_REVERSION_FEATURES, TRAILING_DAYS)
            }
        )
        .drop(*(f"mean_{days}" for days in TRAILING_DAYS))
    )


def _fit_change_model(training: DataFrame) -> Column:
    """Fit a regression for ``actual_c - base_c`` and return its prediction as a column expression."""
    change = F.col("actual_c") - F.col("base_c")
    # LinearRegression rejects a constant label, which includes the single-row case.
    if not training.agg(F.stddev(change)).first()[0]:
        return F.lit(0.0)
    vectors = VectorAssembler(
        inputCols=MEAN_REVERSION_FEATURES, outputCol="features"
    ).transform(training)
    regression = LinearRegression(solver="normal", fitIntercept=False, regParam=1e-3)
    model = regression.fit(vectors.withColumn("label", change))
    return sum(
        F.col(name) * float(weight)
        for name, weight in zip(MEAN_REVERSION_FEATURES, model.coefficients)
    )


def _rmse(prediction_column: str) -> Column:
    return F.sqrt(F.avg(F.pow(F.col(prediction_column) - F.col("actual_c"), 2)))

"""Predict the probability that a report fails quality control before the source has checked it.

A logistic regression is trained with historical QC flags as labels. The QC features are derived
from values only, never from flags. They have low cardinality, so the model is fitted to distinct
feature combinations weighted by count, and the cost per iteration is independent of report volume.
"""

import logging
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.elements import TEMPERATURES, TMAX, TMIN
from gaugelake.functions import rules
from gaugelake.operators.cleaning import READING_KEY, filter_to_period
from gaugelake.operators.series import MONTH_KEY, is_day_bit_set, pack_months
from gaugelake.periods import LAST_TRAINING_YEAR, YearRange
from gaugelake.plans.models.scorecard import write_model_metrics
from gaugelake.sinks.scratch import materialize
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope

log = logging.getLogger(__name__)

QC_FEATURES = ["impossible", "departure", "downpour", "stuck", "crossed"]
# Sources are hashed into this many buckets, which also handles sources unseen in training.
NUM_SOURCE_BUCKETS = 64


class ScreeningResult(NamedTuple):
    """The scored held-out reports and the area under their ROC curve."""

    scores: DataFrame
    area_under_roc: float | None


def qc_failure_model(
    spark: SparkSession,
    tables_dir: str,
    scorecard_path: str | None = None,
    scope: ReportScope = ARCHIVE_SCOPE,
) -> DataFrame:
    """Train on the archive's flags through 2017, score later years, and store the held-out AUC."""
    scores, area_under_roc = screen_reports(
        InputTables(spark, tables_dir).bronze(), scope.years
    )
    write_model_metrics(
        spark, scorecard_path, "qc_failure_model", area_under_roc=area_under_roc
    )
    return scores


def screen_reports(
    bronze: DataFrame,
    years: YearRange,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> ScreeningResult:
    """Return each report after the training years with its label and a ``score`` from 0 to 1."""
    context = materialize(_compute_monthly_context(_label_reports(bronze, years)))
    examples = _build_features(_label_reports(bronze, years), context)
    is_held_out = (F.col("year") > last_training_year).alias("held_out")
    weighted_examples = materialize(
        examples.groupBy(is_held_out, "failed", "source_group", *QC_FEATURES).count()
    )
    score = _fit_score_model(weighted_examples.where(~F.col("held_out"))).alias("score")
    area_under_roc = _area_under_roc(
        weighted_examples.where("held_out").select(score, "failed", "count")
    )
    log.info("held-out area under the ROC curve: %s", area_under_roc)
    # Date strings sort chronologically, so this filter lets the scan skip the training years.
    held_out_reports = _label_reports(
        bronze.where(F.col("obs_date") >= f"{last_training_year + 1:04d}"), years
    )
    scores = _build_features(held_out_reports, context).select(
        *READING_KEY, "value", "failed", score
    )
    return ScreeningResult(scores, area_under_roc)


def _label_reports(bronze: DataFrame, years: YearRange) -> DataFrame:
    """Return the reports in ``years`` with a ``failed`` label for their QC outcome."""
    return (
        filter_to_period(bronze, years)
        .where(rules.has_station() & rules.has_value() & rules.is_element())
        .withColumn("failed", ~rules.passed_qc())
    )


def _build_features(reports: DataFrame, context: DataFrame) -> DataFrame:
    """Add QC features to the reports. Only temperatures need the join to the monthly context."""
    is_temperature = rules.is_element(TEMPERATURES)
    # The context has one row per join key, so a hash join avoids sorting the reports. Both sides
    # use a plain shuffle, so Spark can split partitions skewed by a high-volume station.
    temperatures = reports.where(is_temperature).join(
        context.hint("shuffle_hash"), list(MONTH_KEY)
    )
    empty_bitmasks = dict.fromkeys(["stuck_days", "crossed_days"], F.lit(0))
    non_temperatures = reports.where(~is_temperature).withColumns(empty_bitmasks)
    return _with_qc_features(
        temperatures.unionByName(non_temperatures, allowMissingColumns=True)
    )


def _compute_monthly_context(reports: DataFrame) -> DataFrame:
    """Return each station-month's mean temperature and bitmasks of stuck and TMIN > TMAX days."""
    plausible_mean = F.avg(F.when(rules.is_plausible(), F.col("value"))).alias("usual")
    month_window = Window.partitionBy("station_id", "year", "month")
    day_values_by_element = {
        element: F.max(F.when(F.col("element") == element, F.col("day_values"))).over(
            month_window
        )
        for element in TEMPERATURES
    }
    repeat_count_sql = " + ".join(
        f"int(get(day_values, day + {offset}) <=> day_values[day])"
        for offset in (-2, -1, 1, 2)
    )
    return (
        pack_months(reports, TEMPERATURES, plausible_mean)
        .withColumns(day_values_by_element)
        .select(
            *MONTH_KEY,
            "usual",
            _day_bitmask_where(f"{repeat_count_sql} >= 2").alias("stuck_days"),
            _day_bitmask_where(f"{TMIN}[day] > {TMAX}[day]").alias("crossed_days"),
        )
    )


def _day_bitmask_where(condition: str) -> Column:
    """Return a bitmask of the days matching a SQL condition on the zero-based index ``day``."""
    bitmask_sql = f"aggregate(sequence(0, 30), 0, (bits, day) -> if({condition}, bits | 1 << day, bits))"
    return F.expr(bitmask_sql)


def _with_qc_features(reports: DataFrame) -> DataFrame:
    """Add ``QC_FEATURES`` and ``source_group`` to reports that already have monthly context."""
    is_temperature = rules.is_element(TEMPERATURES)
    abs_deviation_c = F.abs(F.col("value") - F.col("usual")) / 10
    log_scaled_value = 2 * F.log2("value")
    return reports.withColumns(
        {
            "impossible": (~rules.is_plausible()).cast("int"),
            "departure": _bucketize(
                F.when(is_temperature, abs_deviation_c), harmless=6, damning=16
            ),
            "downpour": _bucketize(
                F.when(~is_temperature, log_scaled_value), harmless=12, damning=22
            ),
            "stuck": is_day_bit_set("stuck_days").cast("int"),
            "crossed": is_day_bit_set("crossed_days").cast("int"),
            "source_group": F.pmod(F.hash("s_flag"), F.lit(NUM_SOURCE_BUCKETS)),
        }
    )


def _bucketize(value: Column, harmless: int, damning: int) -> Column:
    """Floor ``value``, clamp it to ``[harmless, damning]`` and return its zero-based bucket."""
    return (
        F.least(F.greatest(F.floor(value), F.lit(harmless)), F.lit(damning)) - harmless
    )


def _fit_score_model(weighted_examples: DataFrame) -> Column:
    """Fit a count-weighted logistic regression and return its probability as an expression."""
    if not _has_both_classes(weighted_examples):
        return F.lit(0.5)
    source_one_hot = F.expr(
        f"transform(sequence(0, {NUM_SOURCE_BUCKETS - 1}), n -> int(n = source_group))"
    )
    features = F.concat(F.array(*QC_FEATURES), source_one_hot)
    training_data = weighted_examples.select(
        array_to_vector(features.cast("array<double>")).alias("features"),
        F.col("failed").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-3).fit(
        training_data
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = (
        sum(F.col(feature) * weight for feature, weight in zip(QC_FEATURES, weights))
        + F.get(F.lit(weights[len(QC_FEATURES) :]), "source_group")
        + model.intercept
    )
    return 1 / (1 + F.exp(-log_odds))


def _area_under_roc(predictions: DataFrame) -> float | None:
    if not _has_both_classes(predictions):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count", numBins=0
    )
    return evaluator.evaluate(
        predictions.withColumn("label", F.col("failed").cast("double"))
    )


def _has_both_classes(examples: DataFrame) -> bool:
    return examples.select("failed").distinct().count() == 2

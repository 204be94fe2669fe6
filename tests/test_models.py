"""Fitted models against brute-force fits and held-out years. Hand-written readings are made up."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gaugelake.periods import ARCHIVE_YEARS
from gaugelake.plans.models import forecast, network_effects, zones
from gaugelake.plans.models.screening import screen_reports
from gaugelake.reports import TOPICS
from gaugelake.reports import REPORTS
from gaugelake.schemas import BRONZE
from gaugelake.sources.tables import InputTables
from gaugelake.sql import has_statement, with_common_ctes
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.made_up import days, make_df, make_report, make_silver_df


@pytest.fixture(scope="module")
def fitted(spark, tables_dir):
    """The rows of every model that SQL cannot state, by name. They are fitted side by side."""

    def fit(model):
        return collect_sorted_rows(model(spark, tables_dir))

    models = [model for model in TOPICS["models"] if not has_statement(model)]
    with ThreadPoolExecutor() as threads:
        results = {model.__name__: threads.submit(fit, model) for model in models}
    return lambda name: results[name].result()


def run_reference_sql(select, tables_dir):
    return run_sql(with_common_ctes(select), tables_dir)


def query_to_pandas(columns, source, tables_dir):
    rows = run_reference_sql(f"SELECT {', '.join(columns)} FROM {source}", tables_dir)
    return pd.DataFrame(rows, columns=columns)


def test_the_seasonal_cycle_is_the_least_squares_fit(fitted, tables_dir):
    columns = ["station_id", "element", "dayofyear(obs_date)", "value"]
    daily = query_to_pandas(
        columns, "daily WHERE element IN ('TMAX', 'TMIN')", tables_dir
    )
    expected = []
    for key, series in daily.groupby(["station_id", "element"]):
        day = series["dayofyear(obs_date)"]
        degrees = series.value / 10
        if day.nunique() >= 300:
            angle = 2 * np.pi * day / 365.25
            terms = np.column_stack([np.ones(len(day)), np.cos(angle), np.sin(angle)])
            fit = np.linalg.lstsq(terms, degrees)[0]
            rmse = np.sqrt(np.mean((degrees - terms @ fit) ** 2))
            expected.append((*key, len(day), *fit, math.hypot(*fit[1:]), rmse))

    assert_same_rows(fitted("seasonal_cycle_fit"), expected)


def test_year_effects_are_the_smallest_least_squares_solution(fitted, tables_dir):
    monthly = query_to_pandas(
        ["station_id", "element", "year", "month", "mean_c"], "monthly", tables_dir
    )
    expected = []
    for element, means in monthly.groupby("element"):
        terms = pd.get_dummies(means.year, dtype=float).assign(mean_c=means.mean_c)
        terms -= terms.groupby([means.station_id, means.month]).transform("mean")
        effects = np.linalg.lstsq(
            terms.drop(columns="mean_c"), terms.mean_c, rcond=1e-9
        )[0]
        for (year, of_year), effect in zip(means.groupby("year").mean_c, effects):
            adjusted = means.mean_c.mean() + effect
            expected.append((year, element, len(of_year), of_year.mean(), adjusted))

    assert_same_rows(fitted("network_adjusted_temperature"), expected, tolerance=1e-6)


def test_closing_a_cold_station_is_not_taken_for_warming(spark):
    # Made-up Januaries. No station links 2014 to the other years, so nothing speaks for an effect.
    readings = [
        ("warm", 2010, 200),
        ("warm", 2011, 200),
        ("cold", 2010, 0),
        ("lone", 2014, 400),
    ]
    reports = [
        make_report(station, day, "TMAX", value)
        for station, year, value in readings
        for day in days(date(year, 1, 1), date(year, 1, 20))
    ]
    adjusted = network_effects.adjust_for_network(
        make_silver_df(spark, reports), ARCHIVE_YEARS
    )
    assert_same_rows(
        collect_sorted_rows(adjusted.select("year", "raw_temp_c", "adjusted_temp_c")),
        [(2010, 10.0, 20.0), (2011, 20.0, 20.0), (2014, 40.0, 20.0)],
    )


def test_zones_are_settled_and_tighter_than_bands_of_temperature(fitted, tables_dir):
    select = """
        SELECT station_id, mean, deviation, wet_share
        FROM (SELECT station_id, avg(value) / 10 AS mean, stddev_pop(value) / 10 AS deviation
              FROM plausible WHERE element = 'TMAX' GROUP BY ALL HAVING count(*) >= 300)
        JOIN (SELECT station_id, avg((value >= 10)::INT) AS wet_share
              FROM daily WHERE element = 'PRCP' GROUP BY ALL HAVING count(*) >= 300)
            USING (station_id)
    """
    rows = fitted("climate_zones")
    assert_same_rows([row[:-1] for row in rows], run_reference_sql(select, tables_dir))
    assert {row[-1] for row in rows} == set(range(min(5, len(rows))))
    if not rows:
        return

    stations = pd.DataFrame(rows, columns=["station_id", *zones.FEATURES, "zone"])
    stations = stations.sort_values(["mean_tmax_c", "station_id"])
    features = stations[list(zones.FEATURES)]
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    centres = pd.DataFrame(points).groupby(stations.zone.to_numpy()).mean().to_numpy()
    nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == stations.zone) >= 0.98
    bands = [band for band in np.array_split(points, 5) if len(band)]
    spread_in_bands = sum(((band - band.mean(axis=0)) ** 2).sum() for band in bands)
    assert ((points - centres[stations.zone]) ** 2).sum() <= spread_in_bands + 1e-9


def test_stations_with_the_same_climate_share_one_zone(spark):
    warmth = [100] * 8 + [101, 300]
    reports = [
        make_report(f"S{number}", "20150101", element, value)
        for number, tenths in enumerate(warmth)
        for element, value in (("TMAX", tenths), ("PRCP", 0))
    ]
    assigned = zones.assign_zones(make_silver_df(spark, reports), min_days=1)
    pairs = collect_sorted_rows(assigned.select("zone", "mean_tmax_c").distinct())
    assert [zone for zone, _ in pairs] == [0, 1, 2]


def test_every_held_out_day_that_follows_a_reported_one_is_forecast(fitted, tables_dir):
    select = """
        SELECT station_id, today.obs_date, today.value / 10, before.value / 10
        FROM plausible today JOIN plausible before USING (station_id, element)
        WHERE element = 'TMAX' AND today.year >= 2018 AND before.obs_date = today.obs_date - 1
    """
    rows = fitted("next_day_tmax_forecast")
    assert_same_rows([row[:-1] for row in rows], run_reference_sql(select, tables_dir))
    assert all(math.isfinite(row[-1]) for row in rows)


def test_the_forecast_beats_the_previous_day_without_seeing_the_future(
    spark, sample_dir
):
    silver = InputTables(spark, sample_dir).silver()
    result = forecast.forecast_next_day(silver)
    *_, actual, previous, predicted = map(
        np.array, zip(*collect_sorted_rows(result.predictions))
    )
    errors = [
        np.sqrt(np.mean((guess - actual) ** 2)) for guess in (predicted, previous)
    ]
    assert [result.model_rmse_c, result.previous_day_rmse_c] == pytest.approx(errors)
    assert result.model_rmse_c <= 0.96 * result.previous_day_rmse_c

    day = date(2018, 7, 1)
    zeroed = F.when(F.col("obs_date") < day, F.col("value")).otherwise(0)
    blinded = forecast.forecast_next_day(silver.withColumn("value", zeroed))
    assert_same_rows(
        *(
            collect_sorted_rows(
                each.predictions.where(F.col("obs_date") == day).drop("actual_c")
            )
            for each in (blinded, result)
        )
    )


def test_with_too_little_to_learn_from_the_forecast_is_the_previous_day(spark):
    readings = {"20170101": 10, "20170102": 30, "20180101": 50, "20180102": 90}
    silver = make_silver_df(
        spark, [make_report("A", day, "TMAX", value) for day, value in readings.items()]
    )
    predictions = forecast.forecast_next_day(silver).predictions
    assert collect_sorted_rows(predictions) == [("A", date(2018, 1, 2), 9.0, 5.0, 5.0)]


def test_every_held_out_report_is_scored(fitted, tables_dir):
    select = """
        SELECT station_id, obs_date, element, value, coalesce(q_flag, '') <> '' FROM dated
        WHERE year IN (2018, 2019) AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')
          AND station_id IS NOT NULL AND value IS NOT NULL
    """
    rows = fitted("qc_failure_model")
    assert_same_rows([row[:-1] for row in rows], run_reference_sql(select, tables_dir))
    assert all(0 <= row[-1] <= 1 for row in rows)


def test_scores_rank_failures_first_without_seeing_their_flags(spark, sample_dir):
    bronze = InputTables(spark, sample_dir).bronze()
    result = screen_reports(bronze, ARCHIVE_YEARS)
    scores = pd.DataFrame(
        collect_sorted_rows(result.scores), columns=result.scores.columns
    )
    failed = scores.failed.sum()
    passed = (~scores.failed).sum()
    wins = scores.score.rank()[scores.failed].sum() - failed * (failed + 1) / 2
    assert result.area_under_roc == pytest.approx(wins / (failed * passed))
    assert result.area_under_roc >= 0.8

    unflagged = bronze.withColumn(
        "q_flag", F.when(F.col("obs_date") < "2018", F.col("q_flag"))
    )
    blind_scores = collect_sorted_rows(
        screen_reports(unflagged, ARCHIVE_YEARS).scores.drop("failed")
    )
    assert_same_rows(
        blind_scores, collect_sorted_rows(result.scores.drop("failed")), tolerance=1e-6
    )


def test_without_a_failure_to_learn_from_all_scores_are_even(spark):
    reports = [
        make_report("A", "20150101", "TMAX", 1),
        make_report("B", "20190101", "TMAX", 999, "X"),
    ]
    result = screen_reports(make_df(spark, reports, BRONZE), ARCHIVE_YEARS)
    assert (
        collect_sorted_rows(result.scores.select("score")),
        result.area_under_roc,
    ) == ([(0.5,)], None)


def test_homogenisation_returns_every_plausible_monthly_mean(fitted, tables_dir):
    select = """
        SELECT station_id, element, year, month, avg(value) / 10
        FROM (SELECT station_id, element, year, month, obs_date, max(value) AS value FROM silver
              WHERE element IN ('TMAX', 'TMIN') AND value BETWEEN -900 AND 600 GROUP BY ALL)
        WHERE station_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 20
    """
    rows = fitted("homogenised_temperature")
    assert_same_rows([row[:5] for row in rows], run_reference_sql(select, tables_dir))


def test_each_model_stores_its_held_out_quality(spark, awkward_dir, tmp_path):
    for name in ("next_day_tmax_forecast", "qc_failure_model"):
        REPORTS[name](spark, awkward_dir, str(tmp_path))
    measures = collect_sorted_rows(spark.read.parquet(str(tmp_path)).select("measure"))
    assert measures == [
        ("area_under_roc",),
        ("model_rmse_c",),
        ("previous_day_rmse_c",),
    ]

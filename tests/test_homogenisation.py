"""Tests for homogenisation on widely separated synthetic station clusters with injected shifts."""

import random
from datetime import date

import pytest

from gaugelake.periods import ARCHIVE_YEARS
from gaugelake.plans.models.homogenisation import homogenise
from gaugelake.schemas import STATIONS
from gaugelake.sinks.scratch import materialize
from tests.made_up import days, make_df, make_report, make_silver_df
from tests.query_plans import physical_plan, written_tables

LATITUDES = {
    **{f"dense {number}": 70 + number / 10 for number in range(7)},
    **{f"split {number}": 35.0 for number in range(4)},
    **{f"sparse closed {number}": 0.0 for number in range(8)},
    **{"sparse moved": 0.0, "sparse far": 2.0, "sparse farther": 3.0},
    "remote": -40.0,
}
INJECTED_SHIFTS = {
    "dense 0": [((2013, 5), 1.5)],
    "dense 1": [((2012, 1), -1.0), ((2016, 9), 2.0)],
    "split 2": [((2015, 1), 2.0)],
    "split 3": [((2015, 1), 2.0)],
    "sparse moved": [((2016, 1), 2.0)],
}


def expected_adjustment(station_id, month):
    return sum(
        shift for start, shift in INJECTED_SHIFTS.get(station_id, ()) if month < start
    )


def adjustment_error_c(row):
    return row.adjustment_c - expected_adjustment(row.station_id, (row.year, row.month))


@pytest.fixture(scope="module")
def network(spark):
    """Return Silver and station DataFrames. All stations share their weather and a 2014 warming."""
    rng = random.Random(11)
    months = ARCHIVE_YEARS.months()
    base_temps = {
        month: rng.gauss(10, 3) + 2 * (month.year >= 2014) for month in months
    }
    bronze_rows = []
    for station_id in LATITUDES:
        for month in months[:30] if "closed" in station_id else months:
            temp_c = (
                base_temps[month]
                + rng.gauss(0, 0.2)
                - expected_adjustment(station_id, month)
            )
            obs_dates = days(date(*month, 1), date(*month, 20))
            bronze_rows += [
                make_report(station_id, day, "TMAX", round(temp_c * 10))
                for day in obs_dates
            ]
    station_rows = [
        (station_id, latitude, 8.0, None, None)
        for station_id, latitude in LATITUDES.items()
    ]
    return make_silver_df(spark, bronze_rows), make_df(spark, station_rows, STATIONS)


@pytest.fixture(scope="module")
def months_in(network):
    """Provide a function that returns the homogenised monthly rows for a station cluster."""
    rows = homogenise(*network).collect()
    return lambda cluster: [row for row in rows if row.station_id.startswith(cluster)]


def test_removes_injected_shifts_and_preserves_shared_warming(months_in):
    rows = months_in("dense")
    assert len(rows) == 7 * 120
    for row in rows:
        assert abs(adjustment_error_c(row)) <= 0.15
        assert row.homogenised_c == pytest.approx(row.raw_c + row.adjustment_c)
        assert row.break_count == len(INJECTED_SHIFTS.get(row.station_id, ()))
        assert row.neighbour_count == 5


def test_station_without_neighbours_is_not_adjusted(months_in):
    actual = [(row.adjustment_c, row.neighbour_count) for row in months_in("remote")]
    assert actual == [(0, 0)] * 120


def test_detects_relocation_after_nearest_stations_have_closed(months_in):
    assert {row.station_id for row in months_in("sparse") if row.break_count} == {
        "sparse moved"
    }


def test_adjusts_only_one_pair_when_break_attribution_is_ambiguous(months_in):
    rows = months_in("split")
    errors = [adjustment_error_c(row) for row in rows if row.year < 2015]
    assert max(errors) - min(errors) < 0.15
    assert len({row.station_id for row in rows if row.break_count}) == 2


def test_break_detection_iterates_until_convergence(network, monkeypatch):
    passes = []

    def select_one_break(candidates_df):
        passes.append(candidates_df)
        return candidates_df.orderBy("station_id", "start").limit(1)

    monkeypatch.setattr(
        "gaugelake.plans.models.homogenisation._without_rivals", select_one_break
    )
    silver_df, stations_df = network
    rows = homogenise(
        silver_df.where("station_id NOT LIKE 'split%'"), stations_df
    ).collect()
    assert len(passes) >= 4
    assert max(abs(adjustment_error_c(row)) for row in rows) <= 0.15


def test_network_tables_are_not_broadcast(spark, network):
    silver_df, stations_df = (
        materialize(df.where("station_id LIKE 'split%'")) for df in network
    )
    with written_tables(spark) as intermediate_dfs:
        result_df = homogenise(silver_df, stations_df)
    assert len(intermediate_dfs) >= 6
    assert not any(
        "BroadcastExchange" in physical_plan(df)
        for df in [*intermediate_dfs, result_df]
    )

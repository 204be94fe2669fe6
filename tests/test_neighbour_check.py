"""Tests for neighbour-based outlier detection. All stations and readings are synthetic."""

from datetime import date

from gaugelake.plans.quality.neighbour_check import find_neighbour_outliers
from gaugelake.schemas import STATIONS
from gaugelake.sinks.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.made_up import make_df, make_report, make_silver_df
from tests.query_plans import physical_plan, written_tables


def test_finds_neighbour_outliers_without_broadcast(spark):
    tmax_by_station = {"A": 300, "B": 100, "C": 110, "D": 120}
    silver_df = make_silver_df(
        spark,
        [
            make_report(station, "20150101", "TMAX", tmax_by_station[station])
            for station in tmax_by_station
        ],
    )
    stations_df = make_df(
        spark,
        [(station, 50.0, 8.0, None, None) for station in tmax_by_station],
        STATIONS,
    )
    materialized_dfs = materialize(silver_df), materialize(stations_df)
    with written_tables(spark) as intermediate_dfs:
        outliers_df = find_neighbour_outliers(*materialized_dfs)
    assert collect_sorted_rows(outliers_df) == [("A", date(2015, 1, 1), 30.0, 11.0, 3)]
    assert not any(
        "BroadcastExchange" in physical_plan(df)
        for df in [*intermediate_dfs, outliers_df]
    )

"""Tests that compare analyses of small synthetic datasets with hand-calculated results."""

from datetime import date

import pytest

from gaugelake.plans.climate.hazards import (
    estimate_return_levels,
    standardise_precipitation,
)
from gaugelake.plans.climate.seasons import find_frost_free_seasons
from gaugelake.plans.feed.duplicates import find_duplicate_files
from gaugelake.plans.network.register import suggest_id_repairs
from gaugelake.plans.quality.repeats import measure_mean_bias
from gaugelake.schemas import LANDING_LINES, STATIONS
from tests.comparison import collect_sorted_rows
from tests.made_up import (
    days,
    make_df,
    make_landing_rows,
    make_report,
    make_silver_df,
    utc,
)


def test_drought_index(spark):
    # Daily totals of 1 to 5 mm have mean 3 and variance 2.5, so with s = 2.5 / 81 the index of the
    # driest year is (cbrt(1 / 3) - 1 + s) / sqrt(s) = -0.27577 / 0.17568.
    reports = [
        make_report("A", day, "PRCP", 10 * (year - 2010))
        for year in range(2011, 2016)
        for day in days(date(year, 1, 1), date(year, 3, 31))
    ]
    rows = collect_sorted_rows(
        standardise_precipitation(make_silver_df(spark, reports))
    )
    assert [row[:5] for row in rows] == [
        ("A", 2010 + mm, 3, mm, 3) for mm in range(1, 6)
    ]
    assert [row[5] for row in rows] == pytest.approx(
        [-1.57, -0.544, 0.176, 0.749, 1.232], abs=1e-3
    )


def test_rainfall_return_levels(spark):
    # Annual maxima of 10 to 50 mm have standard deviation 15.811, giving Gumbel scale 12.328 and
    # mode 22.884. Return levels are mode + k * scale for k = 0.3665, 2.2504 and 3.9019.
    # The incomplete year 2016 is excluded.
    reports = [
        make_report("A", day, "PRCP", 100 * (day.year - 2010) if day.day == 1 else 0)
        for day in days(date(2011, 1, 1), date(2016, 3, 1))
    ]
    [row] = collect_sorted_rows(estimate_return_levels(make_silver_df(spark, reports)))
    assert row == pytest.approx(("A", 5, 50, 27.40, 50.63, 70.99), abs=0.01)


def test_frost_free_seasons_in_both_hemispheres(spark):
    frost_dates = {
        "N": [
            date(2015, 3, 1),
            date(2015, 4, 30),
            date(2015, 10, 1),
            date(2015, 12, 1),
        ],
        "S": [date(2015, 9, 30), date(2016, 5, 1)],
    }
    date_ranges = {
        "N": (date(2015, 1, 1), date(2015, 12, 31)),
        "S": (date(2015, 7, 1), date(2016, 6, 30)),
    }
    reports = [
        make_report(station, day, "TMIN", -1 if day in frost_dates[station] else 0)
        for station, date_range in date_ranges.items()
        for day in days(*date_range)
    ]
    stations_df = make_df(spark, [("S", -30.0, 0.0, None, None)], STATIONS)
    assert collect_sorted_rows(
        find_frost_free_seasons(make_silver_df(spark, reports), stations_df)
    ) == [
        ("N", 2015, 365, date(2015, 4, 30), date(2015, 10, 1), 31 + 30 + 31 + 31 + 30),
        (
            "S",
            2015,
            366,
            date(2015, 9, 30),
            date(2016, 5, 1),
            31 + 30 + 31 + 31 + 29 + 31 + 30,
        ),
    ]


def test_gold_mean_bias(spark):
    # The four rows sum to -960 degrees; the two plausible station-days are 10 and 20 degrees.
    readings = [(1, 100), (1, 100), (2, 200), (3, -10_000)]
    reports = [
        make_report("A", date(2015, 1, day), "TMAX", value) for day, value in readings
    ]
    assert collect_sorted_rows(measure_mean_bias(make_silver_df(spark, reports))) == [
        (2015, "TMAX", 4, 2, -240, 15, -255)
    ]


def test_duplicate_files(spark):
    content = ["A,20200101,TMAX,1", "junk", "A,20200102,TMAX,2"]
    lines = [
        *make_landing_rows(9, 1, utc(2020, 2, 1), content),
        *make_landing_rows(2, 1, utc(2020, 2, 2), content),
        *make_landing_rows(3, 1, utc(2020, 2, 3), content[::-1]),
        *make_landing_rows(4, 1, utc(2020, 2, 4), content, delivery=2),
    ]
    duplicates_df = find_duplicate_files(make_df(spark, lines, LANDING_LINES))
    assert collect_sorted_rows(duplicates_df) == [(2, "landing/2020/01/", 1, 9, 3, 2)]


def test_station_id_repairs(spark):
    raw_ids = ["AA1", " AA1", "aa1", "aa1", "zz9", "bb2"]
    reports = [
        make_report(station_id, date(2015, 1, day), "TMAX", 1)
        for day, station_id in enumerate(raw_ids, 1)
    ]
    station_rows = [
        (station_id, None, None, None, None) for station_id in ("AA1", "BB2", "bb2")
    ]
    repairs_df = suggest_id_repairs(
        make_silver_df(spark, reports), make_df(spark, station_rows, STATIONS)
    )
    assert collect_sorted_rows(repairs_df) == [
        (" AA1", "AA1", True, False, 1, date(2015, 1, 2), date(2015, 1, 2)),
        ("aa1", "AA1", False, True, 2, date(2015, 1, 3), date(2015, 1, 4)),
    ]

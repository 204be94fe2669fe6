"""Tests for Bronze-to-Silver filtering and transformation. All observations are synthetic."""

from datetime import date

import pytest

from gaugelake.operators.cleaning import to_silver, with_dates, with_dates_in
from gaugelake.periods import ARCHIVE_YEARS, Month, YearRange
from gaugelake.schemas import BRONZE, SILVER
from tests.comparison import collect_sorted_rows
from tests.made_up import INVALID_DATES, days, make_df, make_report, make_silver_df
from tests.query_plans import settings


def parse_date_strings(spark, date_strings, add_dates):
    bronze_df = make_df(
        spark, [make_report(text, text, "TMAX", 1) for text in date_strings], BRONZE
    )
    return dict(
        collect_sorted_rows(add_dates(bronze_df).select("station_id", "obs_date"))
    )


@pytest.mark.parametrize("year", [1, 1582, 1900, 2000, 2015, 2016, 9999])
def test_parsing_and_calendar_lookup_accept_exactly_the_valid_dates(spark, year):
    date_strings = [
        f"{year:04d}{month:02d}{day:02d}" for month in range(14) for day in range(33)
    ]
    valid_dates = {
        day.isoformat().replace("-", ""): day
        for day in days(*YearRange(year, year).span())
    }
    expected = {text: valid_dates.get(text) for text in date_strings}

    assert parse_date_strings(spark, date_strings, with_dates) == expected
    lookup_result = parse_date_strings(
        spark, date_strings, lambda df: with_dates_in(df, YearRange(year, year))
    )
    assert lookup_result == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_dates_parse_to_null_without_raising(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_date_strings(spark, INVALID_DATES, with_dates) == dict.fromkeys(
            INVALID_DATES
        )


def test_keeps_only_valid_rows_in_year_range(spark):
    valid_rows = [
        make_report("first day", "20100101", "TMAX", 1),
        make_report("last day", "20191231", "TMIN", 1),
        make_report("empty flag", "20150101", "PRCP", 1, q_flag=""),
        make_report("sentinel", "20150101", "SNOW", -9999),
        make_report("sentinel", "20150101", "SNOW", -9999),
    ]
    rejected_rows = [
        make_report("too early", "20091231", "TMAX", 1),
        make_report("too late", "20200101", "TMAX", 1),
        make_report("no date", None, "TMAX", 1),
        make_report("flagged", "20150101", "TMAX", 1, q_flag="G"),
        make_report("space as flag", "20150101", "TMAX", 1, q_flag=" "),
        make_report("no value", "20150101", "TMAX", None),
        make_report("untracked", "20150101", "SNWD", 1),
        make_report("lower case", "20150101", "tmax", 1),
        make_report("no element", "20150101", None, 1),
    ]
    silver_df = to_silver(
        make_df(spark, valid_rows + rejected_rows, BRONZE), ARCHIVE_YEARS
    )
    assert collect_sorted_rows(silver_df.select("station_id")) == sorted(
        row[:1] for row in valid_rows
    )


def test_silver_preserves_fields_and_adds_country_year_and_month(spark):
    observation = ("PRCP", 7, "T", None, "a", "0700")
    silver_df = make_silver_df(
        spark,
        [(station_id, "20160229", *observation) for station_id in (None, "q", " qm1")],
    )

    assert silver_df.schema.simpleString() == SILVER.simpleString()
    fields = (date(2016, 2, 29), *observation)
    assert collect_sorted_rows(silver_df) == [
        (None, *fields, None, 2016, 2),
        (" qm1", *fields, " q", 2016, 2),
        ("q", *fields, "q", 2016, 2),
    ]


@pytest.mark.parametrize(
    "year, month",
    [(None, 1), (2020, None), (2020, 0), (2020, 13), (0, 1), ("2020", 1), (True, 1)],
)
def test_rejects_invalid_months(year, month):
    with pytest.raises(ValueError):
        Month.checked(year, month)


def test_year_range_rejects_start_after_end():
    with pytest.raises(ValueError):
        YearRange(2019, 2010)


def test_previous_month_handles_year_boundary():
    assert Month.before(date(2021, 1, 2)) == Month.parse("2020-12")
    assert Month.before(date(2021, 3, 31)) == Month(2021, 2)

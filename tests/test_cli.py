"""Tests for the command-line interface. All CSV lines are synthetic."""

from datetime import date, datetime, timezone
from pathlib import Path

import pytest

from gaugelake.cli import COMMANDS, main
from gaugelake.periods import Month
from gaugelake.reports import REPORTS
from gaugelake.sinks.lakehouse import silver_table
from gaugelake.sources.csv_reports import month_folder_path
from tests.made_up import (
    days,
    make_landing_rows,
    make_report,
    make_silver_df,
    utc,
    write_lines,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout with spaces removed."""

    def run_command(*arguments):
        main(arguments)
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert "--conf" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        "monthly-run --base_path lake --year 2020",
        "update-gold --silver_path a --gold_path b --changed_months 2020-13",
        "report --name no_such_report --tables_dir tables",
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2


@pytest.mark.usefixtures("spark")
def test_append_month_skips_loaded_month_unless_reprocessing(lake, capsys):
    write_lines(Path(lake.landing_path, "a.csv"), "A,20200101,TMAX,1,,,,", "junk")
    path_args = ["--source_path", lake.landing_path, "--silver_path", lake.silver_path]
    for extra_args in ([], [], ["--reprocess"]):
        main(
            ["append-month", *path_args, "--year", "2020", "--month", "01", *extra_args]
        )

    load_output, skip_output, reprocess_output = capsys.readouterr().out.splitlines()
    assert (
        load_output
        == reprocess_output
        == "processed: 2 rows read, 1 written, 1 filtered (50.0%)"
    )
    assert skip_output.startswith("skipped")


def test_cli_loads_repairs_and_validates_lakehouse_end_to_end(lake, run):
    base_dir = Path(lake.base_path)
    silver_args = ("--silver_path", lake.silver_path)
    gold_args = ("--gold_path", lake.gold_path)
    archive_args = ("--source_path", str(base_dir / "archive"))
    tables_args = ("--tables_dir", str(base_dir))
    last_month = Month.before(datetime.now(timezone.utc).date())
    month_dir = Path(month_folder_path(lake.landing_path, last_month))
    write_lines(month_dir / "a.csv", f"A,{last_month.span()[0]:%Y%m%d},TMAX,1")
    write_lines(base_dir / "archive" / "a.csv", "A,20190601,TMAX,2")
    write_tables(
        base_dir,
        landing_lines=make_landing_rows(1, 1, utc(2020, 2, 1), ["A,20190602,TMAX,3"]),
    )

    run("backfill", *archive_args, *silver_args)
    run("scheduled-run", "--base_path", str(base_dir))
    assert "|succeeded|processed|1|1|0|2|" in run(
        "run-history", "--runs_path", lake.runs_path
    )
    run("recover-late-rows", *tables_args, *silver_args, *gold_args)
    assert "|2019|TMAX|2|5|2|" in run("check-gold", *silver_args, *gold_args)
    assert "|2019|1|1|2|2|false|[6]|true|" in run(
        "reconcile", *archive_args, *silver_args, *gold_args
    )
    assert "|2019|6|2|1|" in run("compact", *silver_args)
    assert "|2019|6|2|28|1|" in run("inventory", *silver_args)
    assert "2Silverrows" in run(
        "update-gold", *silver_args, *gold_args, "--changed_months", "2019-06"
    )
    stream_args = (
        "--stream_name",
        "stream_station_latest",
        "--work_path",
        str(base_dir / "latest"),
    )
    assert "|A|TMAX|2019-06-02|3|1|" in run("stream-table", *stream_args, *tables_args)


def test_report_is_printed_and_written(spark, awkward_dir, tmp_path, capsys):
    output_path = str(tmp_path / "result")
    main(
        [
            "report",
            "--name",
            "snow_seasons",
            "--tables_dir",
            awkward_dir,
            "--output_path",
            output_path,
        ]
    )
    assert "first_snow" in capsys.readouterr().out
    assert not spark.read.parquet(output_path).isEmpty()


def test_report_reads_stored_silver_only_when_requested(spark, lake, run):
    def make_tmax_rows(*dates):
        return [make_report("A", day, "TMAX", 1) for day in dates]

    write_tables(
        Path(lake.base_path), bronze_observations=make_tmax_rows("20150101", "20150201")
    )
    silver_table(spark, lake.silver_path).append(
        make_silver_df(spark, make_tmax_rows("20210101", "20210111"))
    )
    report_args = (
        "report",
        "--name",
        "station_reporting_gaps",
        "--tables_dir",
        lake.base_path,
    )
    assert "|2015-01-02|2015-01-31|30" in run(*report_args)
    assert "|2021-01-02|2021-01-10|9" in run(
        *report_args, "--stored_silver", lake.silver_path
    )
    assert REPORTS["station_reporting_gaps"](spark, lake.base_path).count() == 1


def test_commands_include_years_after_archive(spark, lake, run):
    february_dates = days(date(2015, 2, 1), date(2015, 2, 20))
    history_dates = [
        day.replace(year=year) for day in february_dates for year in (2015, 2016, 2021)
    ]
    lines = [
        "A,20210226,TMAX,90",
        "A,20210226,TMIN,10",
        "A,20210227,PRCP,20",
        "A,20210228,PRCP,30",
    ]
    tables_dir = write_tables(
        Path(lake.base_path),
        bronze_observations=[
            make_report("A", day, "TMAX", 50) for day in history_dates
        ],
        landing_lines=make_landing_rows(1, 12, utc(2021, 3, 1), lines),
    )
    tables_args = ("--tables_dir", tables_dir)
    report_args = ("--name", "gold_annual_temperature_trends")

    def run_stream(name):
        work_args = ("--work_path", f"{tables_dir}/{name}")
        return run("stream-table", "--stream_name", name, *work_args, *tables_args)

    assert "|2021|TMAX|5.0|" in run("report", *report_args, *tables_args)
    assert "|2021|" not in run(
        "report", *report_args, *tables_args, "--last_year", "2020"
    )
    assert REPORTS["gold_annual_temperature_trends"](spark, tables_dir).count() == 2
    assert "|60|60|0|" in run("audit-cleaning", *tables_args)
    assert "|A|2021-02-28|PRCP|30|1|" in run(
        "current-values", *tables_args, "--first_year", "2021"
    )
    lake_args = ("--silver_path", lake.silver_path, "--gold_path", lake.gold_path)
    assert "4Silverrows" in run("recover-late-rows", *tables_args, *lake_args)
    assert "|A|2021-02-27|2021-02-28|2|5.0|" in run_stream("stream_wet_spells")
    assert "|A|2021-02-26|9.0|1.0|" in run_stream("stream_temperature_pairs")
    assert "|A|2021-02-26|TMAX|90|50|" in run_stream("stream_record_alerts")

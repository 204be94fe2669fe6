"""End-to-end pipeline tests covering retries, run logs and restarts. All CSV lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from gaugelake.jobs import runs
from gaugelake.jobs.history import list_runs, run_log_table
from gaugelake.jobs.silver import PROCESSED, SKIPPED, append_month
from gaugelake.jobs.trends import trend_history_table
from gaugelake.periods import Month
from gaugelake.sinks.lakehouse import gold_table
from gaugelake.sources.csv_reports import month_folder_path
from tests.comparison import collect_sorted_rows
from tests.made_up import write_lines
from tests.stops import stopped_while_publishing


def write_delivery(lake, year, month):
    """Write two valid reports and one QC-flagged report to the month's landing folder."""
    folder = month_folder_path(lake.landing_path, Month(year, month))
    day = f"{year}{month:02d}15"
    write_lines(
        Path(folder, "a.csv"),
        f"A,{day},TMAX,1",
        f"A,{day},PRCP,2",
        f"A,{day},SNOW,3,,X",
    )
    return folder


def read_gold_record_counts(spark, lake):
    coverage_df = gold_table(spark, lake.gold_path, "station_coverage").read()
    return collect_sorted_rows(coverage_df.select("year", "total_records"))


def read_run_records(spark, lake):
    run_log_df = run_log_table(spark, lake.runs_path).read()
    return collect_sorted_rows(
        run_log_df.drop("request_id", "origin", "requested_at", "finished_at")
    )


def test_historical_load_is_idempotent(spark, lake):
    archive_dir = write_delivery(lake, 2015, 6)
    for _ in range(2):
        result = runs.historical_load(
            spark, archive_dir, lake.silver_path, lake.gold_path
        )
        assert (result.silver.rows_read, result.gold.silver_rows) == (3, 2)
        assert read_gold_record_counts(spark, lake) == [(2015, 2)]


def test_gold_is_not_built_if_the_backfill_fails(spark, lake):
    with pytest.raises(AnalysisException):
        runs.historical_load(spark, lake.landing_path, lake.silver_path, lake.gold_path)
    assert not Path(lake.gold_path).exists()


def test_monthly_run_loads_silver_refreshes_gold_and_logs_run(spark, lake):
    write_delivery(lake, 2020, 1)
    runs.monthly_run(spark, lake.base_path, 2020, 1)

    assert read_gold_record_counts(spark, lake) == [(2020, 2)]
    assert read_run_records(spark, lake) == [
        (2020, 1, "succeeded", PROCESSED, 3, 2, 1, 2, 1, 1, 1, None)
    ]


@pytest.mark.parametrize("year, month", [(2020, 13), (None, 1)])
def test_invalid_month_is_rejected_before_any_write(spark, lake, year, month):
    with pytest.raises(ValueError):
        runs.monthly_run(spark, lake.base_path, year, month)
    assert not Path(lake.base_path).exists()


def test_failing_step_is_retried_twice_then_logged_as_failed(spark, lake, monkeypatch):
    retry_delays = []
    monkeypatch.setattr(runs, "sleep", retry_delays.append)
    with pytest.raises(AnalysisException):
        runs.monthly_run(spark, lake.base_path, 2020, 6)

    assert retry_delays == [120, 240]
    assert not Path(lake.gold_path).exists()
    [(year, month, status, *_, error)] = read_run_records(spark, lake)
    assert (year, month, status) == (2020, 6, "failed")
    assert "landing/2020/06" in error


def test_retry_loads_files_that_arrive_during_backoff(spark, lake, monkeypatch):
    monkeypatch.setattr(runs, "sleep", lambda seconds: write_delivery(lake, 2020, 6))
    assert runs.monthly_run(spark, lake.base_path, 2020, 6).silver.rows_written == 2


def test_monthly_run_recovers_from_crash_in_each_step(spark, lake):
    append_month(spark, write_delivery(lake, 2019, 12), lake.silver_path, 2019, 12)
    write_delivery(lake, 2020, 1)
    for table_path in (lake.silver_path, f"{lake.gold_path}/station_coverage"):
        with stopped_while_publishing(table_path):
            runs.monthly_run(spark, lake.base_path, 2020, 1)

    assert runs.monthly_run(spark, lake.base_path, 2020, 1).silver.outcome == SKIPPED
    assert read_gold_record_counts(spark, lake) == [(2019, 2), (2020, 2)]


def test_catch_up_loads_only_missing_months_that_have_ended(spark, lake):
    append_month(spark, write_delivery(lake, 2020, 7), lake.silver_path, 2020, 7)
    write_delivery(lake, 2020, 6)
    write_delivery(lake, 2999, 1)
    result = runs.load_missed_months(spark, lake.base_path)

    outcomes = {str(month): load.outcome for month, load in result.loads.items()}
    assert outcomes == {"2020-06": PROCESSED, "2020-07": SKIPPED}
    assert read_gold_record_counts(spark, lake) == [(2020, 4)]
    assert [record[:4] for record in read_run_records(spark, lake)] == [
        (2020, 6, "succeeded", PROCESSED),
        (2020, 7, "succeeded", SKIPPED),
    ]


def test_status_filter_finds_failed_run_after_later_successes(spark, lake):
    with pytest.raises(AnalysisException):
        runs.monthly_run(spark, lake.base_path, 2020, 1, retry_seconds=0)
    for month in (2, 3, 4):
        write_delivery(lake, 2020, month)
    runs.load_missed_months(spark, lake.base_path)

    def get_latest_runs(status):
        runs_df = list_runs(spark, lake.runs_path, status, max_results=2)
        return collect_sorted_rows(
            runs_df.select("position", "month", "origin", "status_runs")
        )

    assert get_latest_runs(None) == [(1, 4, "catch-up", 3), (2, 3, "catch-up", 3)]
    assert get_latest_runs("failed") == [(1, 1, "manual", 1)]


def test_each_run_stores_trend_over_all_years_without_duplicates(spark, lake):
    write_lines(Path(lake.landing_path, "2020/01/a.csv"), "A,20200101,TMAX,100")
    write_lines(Path(lake.landing_path, "2022/01/a.csv"), "A,20220101,TMAX,104")
    for year in (2020, 2022, 2022):
        runs.monthly_run(spark, lake.base_path, year, 1)

    trend_history_df = trend_history_table(spark, lake.gold_path).read()
    trends = collect_sorted_rows(
        trend_history_df.select("load_year", "last_year", "slope_c_per_decade")
    )
    assert trends == [(2020, 2020, None), (2022, 2022, 2.0)]

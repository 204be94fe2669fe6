"""Consecutive jobs on one lakehouse neither lose nor duplicate rows. All lines are synthetic."""

from pathlib import Path

import pytest

from gaugelake.jobs import runs
from gaugelake.jobs.compaction import compact_silver
from gaugelake.jobs.history import run_log_table
from gaugelake.jobs.late_rows import recover_late_rows
from gaugelake.jobs.silver import (
    PROCESSED,
    SKIPPED,
    LoadConflictError,
    append_month,
    backfill,
)
from gaugelake.periods import Month
from gaugelake.schemas import LANDING_LINES
from gaugelake.sinks.files import FileSystem
from gaugelake.sinks.lakehouse import read_silver_month, silver_table
from gaugelake.streaming.ingest import start_silver_stream
from gaugelake.streaming.runner import StreamState
from tests.comparison import collect_sorted_rows
from tests.made_up import (
    make_df,
    make_landing_rows,
    make_report,
    make_silver_df,
    utc,
    write_lines,
)
from tests.stops import SimulatedCrash, stopped_while_publishing

JUNE = Month(2020, 6)


@pytest.fixture
def silver(spark, lake):
    return silver_table(spark, lake.silver_path)


def make_csv_lines(year, month, days=range(1, 31)):
    return [f"A,{year}{month:02d}{day:02d},TMAX,{day}" for day in days]


def write_delivery(lake, month, days=range(1, 31), file_name="a.csv"):
    folder = Path(lake.landing_path, f"2020/{month:02d}")
    write_lines(folder / file_name, *make_csv_lines(2020, month, days))
    return str(folder)


def recover_two_june_rows(spark, lake):
    late_rows = make_landing_rows(1, 7, utc(2020, 8, 1), make_csv_lines(*JUNE, [1, 2]))
    recover_late_rows(make_df(spark, late_rows[:1], LANDING_LINES), lake.silver_path)
    recover_late_rows(make_df(spark, late_rows, LANDING_LINES), lake.silver_path)


def run_silver_stream(spark, lake):
    state = StreamState(f"{lake.base_path}/state")
    start_silver_stream(
        spark, lake.landing_path, lake.silver_path, state
    ).awaitTermination()


def read_run_statuses(spark, lake):
    return collect_sorted_rows(
        run_log_table(spark, lake.runs_path).read().select("month", "status", "error")
    )


def test_compacted_late_rows_do_not_mark_month_as_loaded(spark, lake, silver):
    recover_two_june_rows(spark, lake)
    assert collect_sorted_rows(compact_silver(spark, silver.path)) == [(*JUNE, 2, 1)]
    append_month(spark, write_delivery(lake, 6), silver.path, *JUNE)
    assert silver.read().count() == 30 and silver.is_loaded(JUNE)


def test_late_rows_do_not_mark_emptied_month_as_loaded(spark, lake, silver):
    for days in ([1], []):
        append_month(
            spark, write_delivery(lake, 6, days), silver.path, *JUNE, reprocess=True
        )
    recover_two_june_rows(spark, lake)
    append_month(spark, write_delivery(lake, 6), silver.path, *JUNE)
    assert silver.read().count() == 30


def test_partially_written_month_stays_in_doubt_after_compaction_crash(
    spark, lake, silver
):
    with stopped_while_publishing(silver.path):
        append_month(spark, write_delivery(lake, 6), silver.path, *JUNE)
    for day in ("20200601", "20200602"):
        silver.append(make_silver_df(spark, [make_report("A", day, "TMAX", 1)]))
    with stopped_while_publishing(silver.path):
        compact_silver(spark, silver.path)
    compact_silver(spark, silver.path)

    append_month(spark, write_delivery(lake, 6), silver.path, *JUNE)
    assert silver.read().count() == 30


def test_crash_while_resolving_one_month_keeps_other_months_in_doubt(
    silver, monkeypatch
):
    original_write_text = FileSystem.write_text

    def write_empty_file_and_crash(fs, path, _text):
        original_write_text(fs, path, "")
        raise SimulatedCrash

    silver.journal.doubt([JUNE, (2020, 7)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "write_text", write_empty_file_and_crash)
        silver.journal.settle(silver.journal.open_notes(), [JUNE])
    assert silver.journal.in_doubt() == {JUNE, (2020, 7)}


def test_backfill_rejects_archive_parts_with_overlapping_months(
    spark, tmp_path, silver
):
    archive_dir = tmp_path / "archive"
    write_lines(archive_dir / "2014.csv", *make_csv_lines(2014, 12))
    write_lines(
        archive_dir / "2015.csv",
        *make_csv_lines(2015, 1),
        *make_csv_lines(2014, 12, [31]),
    )
    write_lines(archive_dir / "2016.csv", *make_csv_lines(2016, 1))
    for year in (2014, 2016):
        backfill(spark, f"{archive_dir}/{year}*", silver.path)

    for year_start in (2010, 2015):
        with pytest.raises(LoadConflictError, match="2014-12"):
            backfill(spark, f"{archive_dir}/2015*", silver.path, year_start)
    assert silver.read().count() == 60
    backfill(spark, str(archive_dir), silver.path)
    assert silver.read().count() == 91


def test_replace_all_removes_stale_partitions_when_rerun_after_crash(
    spark, tmp_path, silver
):
    existing_reports = [
        make_report("A", day, "TMAX", 1) for day in ("20150101", "20160301", "20200601")
    ]
    silver.append(make_silver_df(spark, existing_reports))
    write_lines(tmp_path / "archive" / "a.csv", *make_csv_lines(2015, 1))
    with stopped_while_publishing(silver.path):
        backfill(spark, str(tmp_path / "archive"), silver.path, replace_all=True)

    load_result = backfill(
        spark, str(tmp_path / "archive"), silver.path, replace_all=True
    )
    assert str(load_result).endswith("removed 2016-03, 2020-06")
    assert collect_sorted_rows(silver.read().groupBy("year", "month").count()) == [
        (2015, 1, 30)
    ]
    assert not silver.is_loaded(JUNE) and not silver.journal.in_doubt()


def test_stream_skips_files_already_ingested_by_batch_load(spark, lake, silver):
    append_month(
        spark,
        write_delivery(lake, 6, range(1, 21), "first part.csv"),
        silver.path,
        *JUNE,
    )
    write_delivery(lake, 6, range(21, 26), "b.csv")
    run_silver_stream(spark, lake)
    assert silver.read().count() == 25

    append_month(
        spark, write_delivery(lake, 6, range(26, 31), "c.csv"), silver.path, *JUNE, True
    )
    run_silver_stream(spark, lake)
    assert silver.read().count() == 30


def test_stream_rejects_month_with_unknown_lineage(spark, lake, silver):
    silver.append(make_silver_df(spark, [make_report("A", "20200601", "TMAX", 1)]))
    write_delivery(lake, 6)
    with pytest.raises(LoadConflictError, match="2020-06"):
        run_silver_stream(spark, lake)


def test_catch_up_loads_late_files_and_ignores_expired_files(spark, lake, silver):
    folder = write_delivery(lake, 6, range(1, 21))
    append_month(spark, folder, silver.path, *JUNE)
    write_delivery(lake, 6, range(21, 31), "b.csv")
    assert append_month(spark, folder, silver.path, *JUNE).outcome == SKIPPED
    assert (
        runs.load_missed_months(spark, lake.base_path).loads[JUNE].outcome == PROCESSED
    )

    Path(folder, "a.csv").unlink()
    assert runs.load_missed_months(spark, lake.base_path).loads[JUNE].outcome == SKIPPED
    assert silver.read().count() == 30


def test_catch_up_failure_does_not_block_other_months(spark, lake, silver):
    append_month(spark, write_delivery(lake, 6), silver.path, *JUNE)
    Path(write_delivery(lake, 6, [1], "b.csv"), "a.csv").unlink()
    for month in (5, 7):
        write_delivery(lake, month)
    with pytest.raises(LoadConflictError):
        runs.load_missed_months(spark, lake.base_path)

    assert [record[1] for record in read_run_statuses(spark, lake)] == [
        "succeeded",
        "failed",
        "succeeded",
    ]
    assert silver.read().count() == 90


def test_run_is_marked_incomplete_when_another_month_is_in_doubt(
    spark, lake, silver, caplog
):
    with stopped_while_publishing(silver.path):
        append_month(spark, write_delivery(lake, 5), silver.path, 2020, 5)
    write_delivery(lake, 6)

    assert "incomplete for 2020-05" in str(
        runs.monthly_run(spark, lake.base_path, *JUNE)
    )
    assert read_run_statuses(spark, lake) == [
        (6, "incomplete", "Silver months in doubt: 2020-05")
    ]
    read_silver_month(spark, silver.path, 2020, 5)
    assert "may be incomplete: 2020-05" in caplog.text

"""Tests that streaming results are independent of batching, input order and restarts."""

import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gaugelake.reports import STREAMS
from gaugelake.schemas import INT, schema
from gaugelake.sinks.files import FileSystem
from gaugelake.sinks.lakehouse import silver_table
from gaugelake.sinks.table import ParquetTable
from gaugelake.sql import build_statement
from gaugelake.streaming.folding import MergeOnReadTable
from gaugelake.streaming.ingest import start_silver_stream
from gaugelake.streaming.runner import StreamState
from tests.comparison import (
    assert_matches_sql,
    collect_sorted_rows,
    run_checks_concurrently,
)
from tests.made_up import (
    append_to_table,
    make_edge_case_tables,
    get_data_file_mtimes,
    make_df,
    make_landing_rows,
    make_report,
    make_silver_df,
    utc,
    write_lines,
    write_tables,
)


def delete_last_commit(state_path):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    commits_dir = Path(state_path, "checkpoint", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        path.unlink(missing_ok=True)


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    tables = make_edge_case_tables()
    lines = tables.pop("landing_lines")
    random.Random(3).shuffle(lines)
    # Corrections arrive only in later batches, so they must retract previously written rows.
    early_mask = [
        delivery == 1 and n % 2 for n, (_, _, _, _, delivery, *_) in enumerate(lines)
    ]
    early_lines = [line for line, is_early in zip(lines, early_mask) if is_early]
    late_lines = [line for line, is_early in zip(lines, early_mask) if not is_early]
    base_dir = tmp_path_factory.mktemp("streams")

    def check_stream(name):
        stream = STREAMS[name]
        stream_dir = base_dir / name
        tables_dir = write_tables(stream_dir, **tables, landing_lines=early_lines)
        work_path = str(stream_dir / "work")
        assert_matches_sql(
            stream(spark, tables_dir, work_path), build_statement(stream), tables_dir
        )

        append_to_table(stream_dir, "landing_lines", late_lines[::2])
        stream(spark, tables_dir, work_path)
        delete_last_commit(f"{work_path}/state")
        append_to_table(stream_dir, "landing_lines", late_lines[1::2])
        assert_matches_sql(
            stream(spark, tables_dir, work_path), build_statement(stream), tables_dir
        )

    yield from run_checks_concurrently(request, check_stream)


@pytest.mark.parametrize(
    "name", ["stream_wet_spells", "stream_station_latest", "stream_temperature_pairs"]
)
def test_small_batch_rewrites_at_most_one_file(spark, tmp_path, name):
    initial_lines = [
        f"S{station},2020{month:02d}0{day},{element},50"
        for station, month, day in product(range(60), range(1, 13), (1, 2))
        for element in ("TMAX", "TMIN", "PRCP")
    ]
    tables_dir = write_tables(
        tmp_path, landing_lines=make_landing_rows(1, 12, utc(2021, 1, 1), initial_lines)
    )
    STREAMS[name](spark, tables_dir, str(tmp_path / "work"))
    mtimes_before = get_data_file_mtimes(tmp_path / "work" / "output").items()

    next_day_lines = [
        line.replace("1202,", "1203,") for line in initial_lines if "1202," in line
    ]
    append_to_table(
        tmp_path,
        "landing_lines",
        make_landing_rows(2, 12, utc(2021, 1, 2), next_day_lines),
    )
    result_df = STREAMS[name](spark, tables_dir, str(tmp_path / "work"))
    assert_matches_sql(result_df, build_statement(STREAMS[name]), tables_dir)
    assert (
        len(mtimes_before) >= 12
        and len(
            mtimes_before - get_data_file_mtimes(tmp_path / "work" / "output").items()
        )
        <= 1
    )
    has_state = (tmp_path / "work" / "state" / "checkpoint" / "state").exists()
    assert has_state == (name == "stream_station_latest")


def test_merge_on_read_table_compacts_at_write_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gaugelake.streaming.folding.WRITES_PER_FOLD", 3)
    backing_table = ParquetTable(
        spark, str(tmp_path), schema(value=INT, key=INT), ("key",)
    )
    max_value = F.max("value").alias("value")
    table = MergeOnReadTable(backing_table, lambda df: df.groupBy("key").agg(max_value))
    row_counts = []
    for value in (5, 9, 7, 8):
        table.upsert(make_df(spark, [(value, 1)], backing_table.schema), 0)
        row_counts.append(backing_table.read().count())
    assert row_counts == [1, 2, 1, 2] and collect_sorted_rows(table.read()) == [(1, 9)]


class TestSilverStream:
    """Tests for streaming ingestion into Silver, using synthetic CSV data."""

    @pytest.fixture
    def catch_up(self, spark, lake):
        def run_stream(**options):
            state = StreamState(f"{lake.base_path}/state")
            paths = (lake.landing_path, lake.silver_path)
            start_silver_stream(spark, *paths, state, **options).awaitTermination()
            return collect_sorted_rows(
                spark.read.parquet(lake.silver_path).select("month", "value")
            )

        january_lines = (
            "A,20200101,TMAX,1",
            "A,20200101,TMAX,1",
            "A,20200201,TMAX,9",
            '"junk',
        )
        write_lines(Path(lake.landing_path, "2020/01/a.csv"), *january_lines)
        write_lines(Path(lake.landing_path, "2020/02/a.csv"), "A,20200201,TMAX,2")
        return run_stream

    def test_ingests_each_file_exactly_once_and_preserves_batch_job_rows(
        self, spark, lake, catch_up
    ):
        history_df = make_silver_df(spark, [make_report("A", "20191231", "TMAX", 0)])
        silver_table(spark, lake.silver_path).append(history_df)
        assert catch_up(batch_bytes=1) == [(1, 1), (1, 1), (2, 2), (12, 0)]

        delete_last_commit(f"{lake.base_path}/state")
        write_lines(Path(lake.landing_path, "2020/01/late.csv"), "A,20200131,TMAX,3")
        assert catch_up() == [(1, 1), (1, 1), (1, 3), (2, 2), (12, 0)]

    def test_polling_stream_ingests_new_files_while_running(self, spark, lake):
        write_lines(Path(lake.landing_path, "2020/01/a.csv"), "A,20200101,TMAX,1")
        state = StreamState(f"{lake.base_path}/state", poll_seconds=1)
        query = start_silver_stream(spark, lake.landing_path, lake.silver_path, state)
        try:
            query.processAllAvailable()
            write_lines(
                upload_path := Path(lake.base_path, "upload.csv"), "A,20200102,TMAX,2"
            )
            upload_path.rename(Path(lake.landing_path, "2020/01/b.csv"))
            # The first call may return based on a file listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        assert collect_sorted_rows(
            spark.read.parquet(lake.silver_path).select("value")
        ) == [(1,), (2,)]

    def test_recovers_batch_interrupted_between_file_moves(self, catch_up, monkeypatch):
        original_move = FileSystem.move

        def move_then_fail(fs, source, target):
            original_move(fs, source, target)
            raise OSError("the store went away")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="went away"
        ):
            patch.setattr(FileSystem, "move", move_then_fail)
            catch_up()
        assert catch_up() == [(1, 1), (1, 1), (2, 2)]

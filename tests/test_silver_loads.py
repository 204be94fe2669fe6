"""Tests for the Silver backfill and monthly append, using synthetic CSV data."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Observation

from gaugelake.jobs import silver as silver_jobs
from gaugelake.jobs.silver import PROCESSED, SKIPPED, LoadReport, append_month, backfill
from gaugelake.sinks.lakehouse import read_silver_month, silver_table
from gaugelake.sinks.table import ParquetTable
from tests.comparison import collect_sorted_rows
from tests.made_up import get_data_file_mtimes, write_lines
from tests.query_plans import (
    physical_plan,
    settings,
    count_shuffled_rows,
    written_tables,
)
from tests.stops import stopped_while_publishing

ARCHIVE_VALUES = [1, 2, 2, 3]


def read_silver_values(spark, lake):
    return [
        value
        for (value,) in collect_sorted_rows(
            spark.read.parquet(lake.silver_path).select("value")
        )
    ]


def write_delivery(directory, *lines):
    write_lines(directory / "2020.csv001", *lines)
    return str(directory)


@pytest.fixture
def archive(tmp_path):
    archive_dir = tmp_path / "archive"
    write_lines(
        archive_dir / "2010.csv001",
        "A,20100101,TMAX,1,,,,",
        "",
        "junk",
        "A,20091231,TMAX,9",
    )
    write_lines(
        archive_dir / "2015.csv001",
        *["A,20150630,PRCP,2,,,,"] * 2,
        "A,20150631,PRCP,9,,,,",
    )
    write_lines(
        archive_dir / "2019.csv001", ",20191231,SNOW,3", "A,20191231,SNOW,9,,X,,"
    )
    return str(archive_dir)


@pytest.fixture
def loaded_lake(spark, archive, lake):
    backfill(spark, archive, lake.silver_path)
    return lake


def test_backfill_writes_snappy_parquet_by_month_and_reports_row_counts(
    spark, archive, lake
):
    report = backfill(spark, archive, lake.silver_path)

    assert str(report) == "processed: 8 rows read, 4 written, 4 filtered (50.0%)"
    assert read_silver_values(spark, lake) == ARCHIVE_VALUES
    files = sorted(get_data_file_mtimes(lake.silver_path))
    partition_dirs = [str(Path(file).parent) for file in files]
    assert partition_dirs == [
        "year=2010/month=1",
        "year=2015/month=6",
        "year=2019/month=12",
    ]
    metadata = pq.read_metadata(Path(lake.silver_path, files[0]))
    assert metadata.row_group(0).column(0).compression == "SNAPPY"


def test_interrupted_backfill_completes_on_retry_without_modifying_other_months(
    spark, tmp_path, archive, loaded_lake
):
    path = loaded_lake.silver_path
    append_month(
        spark,
        write_delivery(tmp_path / "january", "A,20200105,TMAX,4,,,,"),
        path,
        2020,
        1,
    )
    mtimes_before = [
        get_data_file_mtimes(f"{path}/year={year}") for year in (2010, 2020)
    ]
    with stopped_while_publishing(path, lost_folder=f"{path}/year=2019"):
        backfill(spark, archive, path, 2015, 2019)

    assert backfill(spark, archive, path, 2015, 2019).rows_written == 3
    assert read_silver_values(spark, loaded_lake) == [*ARCHIVE_VALUES, 4]
    assert [
        get_data_file_mtimes(f"{path}/year={year}") for year in (2010, 2020)
    ] == mtimes_before
    assert not silver_table(spark, path).journal.in_doubt()


def test_append_filters_to_target_month_and_preserves_history(
    spark, tmp_path, loaded_lake
):
    mtimes_before = get_data_file_mtimes(loaded_lake.silver_path)
    lines = ("A,20200229,TMAX,4,,,,", "A,20191231,TMAX,9,,,,", "A,20200301,TMAX,9,,,,")
    report = append_month(
        spark, write_delivery(tmp_path / "in", *lines), loaded_lake.silver_path, 2020, 2
    )

    assert report == LoadReport(PROCESSED, rows_read=3, rows_written=1)
    assert read_silver_values(spark, loaded_lake) == [*ARCHIVE_VALUES, 4]
    assert mtimes_before.items() < get_data_file_mtimes(loaded_lake.silver_path).items()


def test_append_skips_loaded_month_without_reading_source(spark, tmp_path, loaded_lake):
    mtimes_before = get_data_file_mtimes(loaded_lake.silver_path)
    report = append_month(
        spark, str(tmp_path / "missing"), loaded_lake.silver_path, 2015, 6
    )

    assert report == LoadReport(SKIPPED)
    assert "already in Silver" in str(report)
    assert get_data_file_mtimes(loaded_lake.silver_path) == mtimes_before


def test_append_reloads_partially_written_month(spark, tmp_path, loaded_lake):
    june_path = write_delivery(tmp_path / "june", "A,20150601,TMAX,5,,,,")
    with stopped_while_publishing(loaded_lake.silver_path):
        append_month(spark, june_path, loaded_lake.silver_path, 2015, 6, reprocess=True)

    assert (
        append_month(spark, june_path, loaded_lake.silver_path, 2015, 6).outcome
        == PROCESSED
    )
    assert (
        append_month(spark, june_path, loaded_lake.silver_path, 2015, 6).outcome
        == SKIPPED
    )
    assert read_silver_values(spark, loaded_lake) == [1, 3, 5]


@pytest.mark.parametrize("lines", [["A,20150601,TMAX,5,,X,,"], [" "], []])
def test_reprocess_without_valid_rows_deletes_month(
    spark, tmp_path, loaded_lake, lines
):
    june_path = write_delivery(tmp_path / "june", *lines)
    report = append_month(
        spark, june_path, loaded_lake.silver_path, 2015, 6, reprocess=True
    )

    assert report == LoadReport(PROCESSED, rows_read=sum(line != " " for line in lines))
    assert read_silver_values(spark, loaded_lake) == [1, 3]


def test_missing_landing_directory_fails_before_modifying_month(
    spark, tmp_path, loaded_lake
):
    with pytest.raises(AnalysisException):
        append_month(
            spark, str(tmp_path / "typo"), loaded_lake.silver_path, 2015, 6, True
        )
    assert silver_table(spark, loaded_lake.silver_path).is_loaded((2015, 6))


def test_large_month_is_split_into_files_clustered_by_station(
    spark, tmp_path, lake, monkeypatch
):
    lines = (
        f"S{n},202001{day:02d},TMAX,{n + day},,,,"
        for day in range(1, 32)
        for n in range(400)
    )
    monkeypatch.setattr(silver_jobs, "CSV_BYTES_PER_FILE", 50_000)
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        append_month(
            spark, write_delivery(tmp_path / "in", *lines), lake.silver_path, 2020, 1
        )

    assert len(get_data_file_mtimes(lake.silver_path)) > 1
    station_files_df = spark.read.parquet(lake.silver_path).select(
        "station_id", "_metadata.file_name"
    )
    assert (station_files_df.count(), station_files_df.distinct().count()) == (
        400 * 31,
        400,
    )


def test_skewed_station_day_is_split_across_tasks(spark, tmp_path, lake):
    for file_index in range(4):
        lines = (f"V,20200101,TMAX,{value},,,," for value in range(5_000))
        write_lines(tmp_path / "in" / f"2020.csv{file_index}", *lines)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, small_partition_conf):
        report = append_month(spark, str(tmp_path / "in"), lake.silver_path, 2020, 1)

    assert report == LoadReport(PROCESSED, rows_read=20_000, rows_written=20_000)
    assert len(get_data_file_mtimes(lake.silver_path)) >= 4


def test_rejected_lines_are_counted_but_not_shuffled(
    spark, tmp_path, lake, monkeypatch
):
    lines = (
        f"S{n},{2000 + n % 10 * 2}01{n % 28 + 1:02d},TMAX,{n}" for n in range(20_000)
    )
    original_writer = ParquetTable.writer
    written_dfs = []

    def spy_writer(table, df):
        written_dfs.append(df)
        return original_writer(table, df)

    monkeypatch.setattr(ParquetTable, "writer", spy_writer)
    report = backfill(
        spark, write_delivery(tmp_path / "in", *lines), lake.silver_path, 2010, 2010
    )
    assert report == LoadReport(PROCESSED, rows_read=20_000, rows_written=2_000)
    assert count_shuffled_rows(written_dfs[0]) == 2_000


def test_input_lines_are_recounted_after_task_retry(spark, archive, lake, monkeypatch):
    class DoubleCountingObservation(Observation):
        @property
        def get(self):
            return {name: 2 * value for name, value in super().get.items()}

    monkeypatch.setattr(silver_jobs, "Observation", DoubleCountingObservation)
    assert backfill(spark, archive, lake.silver_path).rows_read == 8


def test_read_silver_month_scans_only_requested_partition(spark, loaded_lake):
    june_df = read_silver_month(spark, loaded_lake.silver_path, 2015, 6)
    assert (
        collect_sorted_rows(june_df.select("value", "year", "month"))
        == [(2, 2015, 6)] * 2
    )
    assert all("/year=2015/month=6/" in file for file in june_df.inputFiles())
    assert (
        collect_sorted_rows(read_silver_month(spark, loaded_lake.silver_path, 2015, 7))
        == []
    )


def test_derived_columns_are_stored_but_not_shuffled(spark, tmp_path, lake):
    source_path = write_delivery(tmp_path / "in", "ABC,20150630,PRCP,2,T,,S,0700")
    with written_tables(spark) as written_dfs:
        backfill(spark, source_path, lake.silver_path)

    [exchange_input] = re.findall(
        r"\) Exchange\nInput.*", physical_plan(written_dfs[0])
    )
    assert not re.search("q_flag|country_code|year|month", exchange_input)
    assert collect_sorted_rows(silver_table(spark, lake.silver_path).read()) == [
        ("ABC", date(2015, 6, 30), "PRCP", 2, "T", None, "S", "0700", "AB", 2015, 6)
    ]

"""Tests for loading gzipped CSV files. All lines are synthetic."""

import gzip

from gaugelake.jobs.silver import append_month
from tests.made_up import get_data_file_mtimes
from tests.query_plans import settings


def test_gzipped_month_is_split_into_files_by_uncompressed_size(
    spark, tmp_path, lake, monkeypatch
):
    lines = (
        f"S{n},202001{day:02d},TMAX,{n + day}\n"
        for day in range(1, 32)
        for n in range(400)
    )
    source_path = tmp_path / "2020.csv.gz"
    source_path.write_bytes(gzip.compress("".join(lines).encode()))
    monkeypatch.setattr(
        "gaugelake.jobs.silver.CSV_BYTES_PER_FILE", source_path.stat().st_size + 1
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        result = append_month(spark, str(source_path), lake.silver_path, 2020, 1)

    assert result.rows_read == result.rows_written == 400 * 31
    assert len(get_data_file_mtimes(lake.silver_path)) > 1

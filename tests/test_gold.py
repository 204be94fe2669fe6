"""Tests for the Gold tables and the jobs that write them. All observations are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gaugelake.jobs.gold import describe_gold, read_all_gold, refresh_gold, update_gold
from gaugelake.operators.gold import GOLD_TABLES
from gaugelake.periods import Month
from gaugelake.sinks.lakehouse import silver_table
from tests.comparison import collect_sorted_rows
from tests.made_up import make_report, make_silver_df
from tests.stops import stopped_while_publishing

REPORTS = [
    make_report("AA1", "20190601", "TMAX", 301),
    make_report("AA1", "20190601", "TMAX", 301),
    make_report(None, "20190602", "TMAX", -9999),
    make_report("BB2", "20190603", "PRCP", 25),
    make_report("bb2", "20190603", "PRCP", -5),
    make_report(None, "20190603", "PRCP", 0),
    make_report("AA1", "20200101", "SNOW", 40),
    make_report("C", "20200301", "TMIN", -12),
]


@pytest.fixture
def silver(spark, lake):
    silver = silver_table(spark, lake.silver_path)
    silver.append(make_silver_df(spark, REPORTS))
    return silver


def read_stored_gold_rows(lake, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(Path(lake.gold_path, table_name)).to_pylist()
    ]


def test_refresh_writes_three_sorted_tables(spark, lake, silver):
    result = refresh_gold(spark, lake.silver_path, lake.gold_path, 2020, 3)

    assert read_stored_gold_rows(lake, "annual_temperature_trends") == [
        (2019, "TMAX", -313.23, -999.9, 30.1, 3),
        (2020, "TMIN", -1.2, -1.2, -1.2, 1),
    ]
    assert read_stored_gold_rows(lake, "monthly_precipitation") == [
        (2019, 6, "PRCP", 2.0, 0.67, 2, 3),
        (2020, 1, "SNOW", 40.0, 40.0, 1, 1),
    ]
    assert read_stored_gold_rows(lake, "station_coverage") == [
        (2019, 3, 6, ["PRCP", "TMAX"], 3),
        (2020, 2, 2, ["SNOW", "TMIN"], 2),
    ]
    assert (result.silver_rows, result.period) == (8, Month(2020, 3))
    assert result.table_rows == dict.fromkeys(GOLD_TABLES, 2)
    assert collect_sorted_rows(describe_gold(spark, lake.gold_path)) == [
        ("annual_temperature_trends", 2, 4, 2019, 2020),
        ("monthly_precipitation", 2, 4, 2019, 2020),
        ("station_coverage", 2, 8, 2019, 2020),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_mean_rounds_half_away_from_zero_regardless_of_partitioning(spark, partitions):
    # Twenty values summing to 201 tenths average 1.005, which has no exact float representation.
    values = [10] * 19 + [11]
    bronze_rows = [make_report("A", "20150101", "TMAX", value) for value in values]
    bronze_rows += [make_report("A", "20150101", "TMIN", -value) for value in values]
    silver_df = make_silver_df(spark, bronze_rows).repartition(partitions)

    gold_df = GOLD_TABLES["annual_temperature_trends"].from_silver(silver_df)
    assert collect_sorted_rows(gold_df.select("element", "avg_temp_c")) == [
        ("TMAX", 1.01),
        ("TMIN", -1.01),
    ]


def test_incremental_update_matches_full_refresh_and_reads_only_changed_year(
    spark, lake, silver
):
    refresh_gold(spark, lake.silver_path, lake.gold_path)
    changed_months = [Month(2020, 1), Month(2020, 3), Month(2020, 4)]
    corrected_rows = [
        make_report("C", "20200302", "TMIN", 5),
        make_report("D", "20200401", "PRCP", 7),
    ]
    silver.replace(make_silver_df(spark, corrected_rows), changed_months)
    refresh_gold(spark, lake.silver_path, f"{lake.base_path}/rebuilt")
    expected = collect_sorted_rows(read_all_gold(spark, f"{lake.base_path}/rebuilt"))

    # Add a corrupt file so that any job reading the 2019 partitions fails.
    Path(silver.folder((2019, 6)), "corrupt.parquet").write_text("not Parquet")
    for _ in range(2):
        assert (
            update_gold(
                spark, lake.silver_path, lake.gold_path, changed_months
            ).silver_rows
            == 2
        )
        assert collect_sorted_rows(read_all_gold(spark, lake.gold_path)) == expected


def test_update_rebuilds_gold_after_interrupted_refresh(spark, lake, silver):
    with stopped_while_publishing(f"{lake.gold_path}/station_coverage"):
        refresh_gold(spark, lake.silver_path, lake.gold_path)

    assert (
        update_gold(
            spark, lake.silver_path, lake.gold_path, [Month(2020, 3)]
        ).silver_rows
        == 8
    )
    assert [row[0] for row in read_stored_gold_rows(lake, "station_coverage")] == [
        2019,
        2020,
    ]


def test_refresh_removes_stale_rows(spark, lake, silver):
    refresh_gold(spark, lake.silver_path, lake.gold_path)
    silver.replace(make_silver_df(spark, []), [(2019, 6), (2020, 1), (2020, 3)])

    assert refresh_gold(spark, lake.silver_path, lake.gold_path).silver_rows == 0
    assert collect_sorted_rows(read_all_gold(spark, lake.gold_path)) == []


def test_refresh_raises_on_missing_silver_path(spark, lake):
    with pytest.raises(FileNotFoundError):
        refresh_gold(spark, lake.silver_path, lake.gold_path)
    assert not Path(lake.gold_path).exists()

"""Tests for the table audit, repair and maintenance jobs. All readings are synthetic."""

import random
from datetime import date
from pathlib import Path

import pytest

from gaugelake.jobs import catalog, corrections
from gaugelake.jobs.audit import cleaning_audit, compare_with_gold, reconcile_layers
from gaugelake.jobs.compaction import compact_silver
from gaugelake.jobs.expiry import find_unloaded_files
from gaugelake.jobs.gold import refresh_gold
from gaugelake.jobs.inventory import silver_inventory
from gaugelake.jobs.late_rows import recover_late_rows
from gaugelake.jobs.quarantine import quarantine_lines, rejected_line_quarantine
from gaugelake.jobs.replay import run_request_replay
from gaugelake.periods import Month, YearRange
from gaugelake.schemas import BRONZE, LANDING_LINES
from gaugelake.sinks.lakehouse import silver_table
from tests.comparison import collect_sorted_rows
from tests.made_up import (
    get_data_file_mtimes,
    make_df,
    make_landing_rows,
    make_report,
    make_silver_df,
    utc,
    write_tables,
)
from tests.stops import stopped_while_publishing

MAY = make_report("A", "20190531", "TMAX", 1)
JUNE = make_report("A", "20190601", "PRCP", 2)


@pytest.fixture
def silver(spark, lake):
    silver = silver_table(spark, lake.silver_path)
    silver.append(make_silver_df(spark, [MAY, JUNE]))
    return silver


def test_compaction_merges_small_files_and_recovers_from_crash(spark, silver):
    silver.append(make_silver_df(spark, [JUNE]))
    rows = collect_sorted_rows(silver.read())
    may_mtimes = get_data_file_mtimes(silver.folder((2019, 5)))
    assert collect_sorted_rows(compact_silver(spark, silver.path)) == [
        (2019, 5, 1, 1),
        (2019, 6, 2, 1),
    ]
    assert collect_sorted_rows(silver.read()) == rows
    assert get_data_file_mtimes(silver.folder((2019, 5))) == may_mtimes

    silver.append(make_silver_df(spark, [JUNE]))
    with stopped_while_publishing(silver.path, lost_folder=silver.folder((2019, 6))):
        compact_silver(spark, silver.path)
    compact_silver(spark, silver.path)
    assert collect_sorted_rows(silver.read()) == [*rows, rows[-1]]
    assert len(get_data_file_mtimes(silver.path)) == 2


def test_compaction_splits_large_partition_into_evenly_sized_files(spark, lake):
    rng = random.Random(1)
    reports = [
        make_report(f"S{n}", "20190601", "TMAX", rng.getrandbits(30))
        for n in range(20_000)
    ]
    silver = silver_table(spark, lake.silver_path)
    silver.writer(make_silver_df(spark, reports).repartition(20)).parquet(silver.path)
    rows = collect_sorted_rows(silver.read())
    compact_silver(spark, silver.path, max_file_bytes=60_000)

    sizes = [
        Path(silver.path, file).stat().st_size
        for file in get_data_file_mtimes(silver.path)
    ]
    assert len(sizes) > 1 and all(30_000 <= size <= 66_000 for size in sizes)
    assert collect_sorted_rows(silver.read()) == rows

    mtimes_before = get_data_file_mtimes(silver.path)
    compact_silver(spark, silver.path, max_file_bytes=2 * min(sizes))
    assert get_data_file_mtimes(silver.path) == mtimes_before


def test_compaction_detects_small_files_in_partition_with_oversized_file(spark, lake):
    rng = random.Random(1)
    reports = [
        make_report(f"S{n}", "20190601", "TMAX", rng.getrandbits(30))
        for n in range(40_000)
    ]
    silver = silver_table(spark, lake.silver_path)
    for batch, num_files in ((reports[8:], 1), (reports[:8], 8)):
        silver.writer(make_silver_df(spark, batch).repartition(num_files)).parquet(
            silver.path, "append"
        )
    compact_silver(spark, silver.path, max_file_bytes=60_000)

    sizes = sorted(
        Path(silver.path, file).stat().st_size
        for file in get_data_file_mtimes(silver.path)
    )
    assert 30_000 <= sizes[1] and sizes[-1] <= 75_000
    assert silver.read().count() == len(reports)


def test_finds_files_with_readings_missing_from_silver_before_expiry(spark, silver):
    loaded = "A,20190601,PRCP,2"
    revised = "A,20190531,TMAX,5"
    new = "B,20190601,PRCP,2"
    lines = make_landing_rows(
        1, 1, utc(2020, 1, 1, 23), [loaded, revised, new, new, f"{new},,X"]
    )
    lines += make_landing_rows(2, 1, utc(2020, 1, 2), [loaded])
    unloaded_df = find_unloaded_files(make_df(spark, lines, LANDING_LINES), silver.path)
    assert collect_sorted_rows(unloaded_df) == [
        (1, "landing/2020/01/", date(2020, 3, 1), 2, 1)
    ]


def test_quarantine_is_cleared_for_folder_without_rejected_lines(spark, tmp_path):
    def run_quarantine(*files):
        lines = [
            make_landing_rows(month, month, utc(2020, 3, 1), [text])[0]
            for month, text in files
        ]
        quarantined_df = quarantine_lines(
            make_df(spark, lines, LANDING_LINES), str(tmp_path)
        )
        return collect_sorted_rows(quarantined_df.select("line_text"))

    assert run_quarantine((1, "junk"), (2, "more")) == [("junk",), ("more",)]
    assert run_quarantine((1, "A,20200101,TMAX,1")) == [("more",)]


def test_late_row_recovery_is_idempotent_and_inserts_only_missing_rows(spark, silver):
    mtimes_before = get_data_file_mtimes(silver.path)
    late_lines = [
        "A,20190601,PRCP,9",
        "A,20190602,PRCP,3,T,,a,0700",
        ",20190603,PRCP,9",
    ]
    lines = make_landing_rows(2, 1, utc(2020, 2, 1), [*late_lines, "A,20200101,PRCP,9"])
    lines += make_landing_rows(1, 2, utc(2020, 3, 1), ["A,20190602,PRCP,9"])
    landing_df = make_df(spark, lines, LANDING_LINES)

    assert recover_late_rows(landing_df, silver.path).changed_months == [Month(2019, 6)]
    assert recover_late_rows(landing_df, silver.path).changed_months == []
    *_, inserted_row = stored_rows = collect_sorted_rows(silver.read())
    assert inserted_row == (
        "A",
        date(2019, 6, 2),
        "PRCP",
        3,
        "T",
        None,
        "a",
        "0700",
        "A",
        2019,
        6,
    )
    assert len(stored_rows) == 3
    assert mtimes_before.items() < get_data_file_mtimes(silver.path).items()


def test_late_rows_do_not_mark_month_as_loaded(spark, silver):
    lines = make_landing_rows(
        1, 7, utc(2020, 8, 1), ["A,20200630,PRCP,3", "A,20190602,PRCP,3"]
    )
    recover_late_rows(make_df(spark, lines, LANDING_LINES), silver.path)
    assert silver.is_loaded(Month(2019, 6))
    assert not silver.is_loaded(Month(2020, 6))


def test_corrections_recover_from_crash_and_leave_other_partitions_unchanged(
    spark, tmp_path
):
    table = corrections.current_values_table(spark, str(tmp_path / "current"))
    archive = [
        MAY,
        JUNE,
        make_report("B", "20190601", "PRCP", 3),
        make_report("C", "20190601", "PRCP", 4),
    ]
    corrections.initialize_current_values(
        make_silver_df(spark, archive), table.path, YearRange(2019, 2019)
    )
    may_mtimes = get_data_file_mtimes(table.folder((2019, 5)))
    revisions = ["A,20190601,PRCP,8", "A,20190601,PRCP,7"]
    changes = [*revisions, "B,20190601,PRCP,3,, ", "D,20200101,SNOW,5"]
    landing_df = make_df(
        spark, make_landing_rows(6, 1, utc(2020, 2, 1), changes), LANDING_LINES
    )

    with stopped_while_publishing(table.path, lost_folder=table.folder((2019, 6))):
        corrections.apply_corrections(landing_df, table.path)
    assert corrections.apply_corrections(landing_df, table.path) == [
        Month(2019, 6),
        Month(2020, 1),
    ]

    current_rows = collect_sorted_rows(
        table.read().select("station_id", "value", "source_file_id")
    )
    assert current_rows == [("A", 1, None), ("A", 7, 6), ("C", 4, None), ("D", 5, 6)]
    assert get_data_file_mtimes(table.folder((2019, 5))) == may_mtimes


def test_current_values_initialization_reruns_only_until_it_succeeds(spark, tmp_path):
    lines = make_landing_rows(6, 1, utc(2020, 2, 1), ["A,20190601,PRCP,7"])
    tables_dir = write_tables(
        tmp_path, bronze_observations=[MAY, JUNE], landing_lines=lines
    )
    table_path = str(tmp_path / "current")
    with stopped_while_publishing(table_path):
        corrections.silver_correction_upsert(spark, tables_dir, table_path)
    corrections.silver_correction_upsert(spark, tables_dir, table_path)
    may_mtimes = get_data_file_mtimes(f"{table_path}/year=2019/month=5")

    current_df = corrections.silver_correction_upsert(spark, tables_dir, table_path)
    assert collect_sorted_rows(current_df.select("value", "source_file_id")) == [
        (1, None),
        (7, 6),
    ]
    assert get_data_file_mtimes(f"{table_path}/year=2019/month=5") == may_mtimes


def test_quarantine_rerun_does_not_duplicate_lines(spark, awkward_dir, tmp_path):
    first_run_rows = collect_sorted_rows(
        rejected_line_quarantine(spark, awkward_dir, str(tmp_path))
    )
    assert (
        first_run_rows
        and collect_sorted_rows(
            rejected_line_quarantine(spark, awkward_dir, str(tmp_path))
        )
        == first_run_rows
    )


def test_each_audit_appends_one_row_to_audit_table(spark, awkward_dir, tmp_path):
    for _ in range(2):
        assert cleaning_audit(spark, awkward_dir, str(tmp_path)).count() == 1
    assert spark.read.parquet(str(tmp_path)).select("audit_id").distinct().count() == 2


def test_silver_row_count_matches_replay_log(spark, awkward_dir, lake):
    *_, (_, _, _, logged_row_count) = collect_sorted_rows(
        run_request_replay(spark, awkward_dir, lake.base_path)
    )
    counts_by_month = dict(
        collect_sorted_rows(
            spark.read.parquet(lake.silver_path).groupBy("month").count()
        )
    )
    assert set(counts_by_month) == {1, 2}
    assert sum(counts_by_month.values()) == logged_row_count


def test_reconciliation_detects_offsetting_missing_and_duplicated_months(
    spark, lake, silver
):
    refresh_gold(spark, lake.silver_path, lake.gold_path)
    silver.append(make_silver_df(spark, [JUNE]))
    flagged = make_report("A", "20190101", "TMAX", 1, "X")
    missing = make_report("A", "20190701", "TMAX", 1)
    bronze_df = make_df(spark, [flagged, MAY, JUNE, missing], BRONZE)

    findings_df = reconcile_layers(
        bronze_df, lake.silver_path, lake.gold_path, YearRange(2018, 2019)
    )
    assert collect_sorted_rows(findings_df) == [
        (2018, 0, 0, 0, 0, True, [], True),
        (2019, 4, 3, 3, 2, False, [6, 7], False),
    ]
    by_element_df = compare_with_gold(spark, lake.silver_path, lake.gold_path)
    assert collect_sorted_rows(by_element_df) == [
        (2019, "PRCP", 2, 4, 1),
        (2019, "TMAX", 1, 1, 1),
    ]


def test_inventory_reports_sparse_and_in_doubt_months(spark, silver):
    silver.append(
        make_silver_df(spark, [JUNE, make_report("A", "20190630", "PRCP", 2)])
    )
    with stopped_while_publishing(silver.path):
        silver.replace(make_silver_df(spark, []), [(2019, 6), (2019, 7)])

    inventory_df = silver_inventory(spark, silver.path)
    assert collect_sorted_rows(inventory_df.drop("stored_bytes")) == [
        (2019, 5, 1, 30, 1, False),
        (2019, 6, 3, 28, 2, True),
        (2019, 7, 0, 31, 0, True),
    ]
    bytes_on_disk = sum(
        Path(silver.path, file).stat().st_size
        for file in get_data_file_mtimes(silver.path)
    )
    assert inventory_df.groupBy().sum("stored_bytes").first()[0] == bytes_on_disk


def test_reregistering_tables_discovers_new_partitions(spark, lake, silver):
    refresh_gold(spark, lake.silver_path, lake.gold_path)
    paths = (lake.silver_path, lake.gold_path)
    assert catalog.register_tables(spark, "weather", *paths) == sorted(
        catalog.TABLE_NAMES
    )
    silver.append(make_silver_df(spark, [make_report("A", "20200101", "SNOW", 3)]))
    assert catalog.register_tables(spark, "weather", *paths) == sorted(
        catalog.TABLE_NAMES
    )

    assert collect_sorted_rows(
        catalog.count_registered_rows(spark, "weather", Month(2019, 6))
    ) == [
        ("annual_temperature_trends", 1, 0, None),
        ("monthly_precipitation", 1, 0, 1),
        ("silver_observations", 3, 3, 1),
        ("station_coverage", 1, 0, None),
    ]
    with pytest.raises(ValueError, match="already registered"):
        catalog.register_tables(spark, "weather", lake.base_path, lake.gold_path)


def test_rejects_sql_injection_in_database_name(spark, lake):
    with pytest.raises(ValueError):
        catalog.register_tables(
            spark, "a; DROP DATABASE b", lake.silver_path, lake.gold_path
        )

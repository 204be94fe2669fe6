"""Tests for Parquet table writes and recovery from interrupted writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gaugelake.schemas import INT, STRING, schema
from gaugelake.sinks.scratch import materialize, scratch_path
from gaugelake.sinks.table import ParquetTable
from tests.comparison import collect_sorted_rows
from tests.made_up import get_data_file_mtimes, make_df
from tests.stops import stopped_while_publishing

ENTRIES_SCHEMA = schema(key=STRING, value=INT, year=INT)
INITIAL_ROWS = [("a", 1, 2019), ("b", 2, 2020), ("c", 3, 2020)]


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path / "entries"), ENTRIES_SCHEMA, ("year",), ("key",)
    )
    table.append(make_df(spark, INITIAL_ROWS, ENTRIES_SCHEMA))
    return table


def test_missing_table_or_partition_reads_as_empty(spark, tmp_path, table):
    assert (
        collect_sorted_rows(
            ParquetTable(spark, str(tmp_path / "other"), ENTRIES_SCHEMA).read()
        )
        == []
    )
    assert collect_sorted_rows(table.read([(1999,)])) == []
    assert not table.is_loaded((1999,))


def test_replace_does_not_rewrite_other_partitions(spark, table):
    mtimes_2019 = get_data_file_mtimes(table.folder((2019,)))
    assert (
        table.replace(make_df(spark, [("d", 4, 2020)], ENTRIES_SCHEMA), [(2020,)]) == 1
    )
    assert collect_sorted_rows(table.read()) == [("a", 1, 2019), ("d", 4, 2020)]
    assert get_data_file_mtimes(table.folder((2019,))) == mtimes_2019


def test_replace_with_empty_input_clears_partition_unless_keep_unwritten(spark, table):
    empty_df = make_df(spark, [], ENTRIES_SCHEMA)
    table.replace(empty_df, [(2020,)], keep_unwritten=True)
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS

    table.replace(empty_df, [(2020,)])
    assert collect_sorted_rows(spark.read.parquet(table.path)) == INITIAL_ROWS[:1]
    assert not table.is_loaded((2020,))


def test_replace_on_partitioned_table_requires_explicit_partitions(spark, table):
    with pytest.raises(ValueError):
        table.replace(make_df(spark, [], ENTRIES_SCHEMA))


def test_merge_applies_inserts_updates_and_deletes_idempotently(spark, table):
    changes_df = make_df(
        spark, [("b", None, 2020), ("c", 30, 2020), ("d", 4, 2021)], ENTRIES_SCHEMA
    )
    for _ in range(2):
        assert table.merge(changes_df, changes_df.dropna(), on=["key"]) == [
            (2020,),
            (2021,),
        ]
        assert collect_sorted_rows(table.read()) == [
            ("a", 1, 2019),
            ("c", 30, 2020),
            ("d", 4, 2021),
        ]
    assert not list(Path(table.path, "_journal").iterdir())


def test_interrupted_write_leaves_only_target_partitions_uncommitted(spark, table):
    df = make_df(spark, INITIAL_ROWS[1:], ENTRIES_SCHEMA)
    with stopped_while_publishing(table.path):
        table.replace(df, [(2020,)])
    assert table.is_loaded((2019,)) and not table.is_loaded((2020,))

    table.replace(df, [(2020,)])
    assert table.is_loaded((2020,))


def test_recover_completes_interrupted_rewrite_from_staged_copy(table):
    doubled_df = table.read([(2020,)]).withColumn("value", F.col("value") * 2)
    with stopped_while_publishing(table.path, lost_folder=table.folder((2020,))):
        table.rewrite(doubled_df, [(2020,)])

    table.recover()
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, 2019),
        ("b", 4, 2020),
        ("c", 6, 2020),
    ]
    assert not table.journal.in_doubt()


def test_interrupted_merge_into_new_partition_completes_on_retry(spark, table):
    changes_df = make_df(spark, [("d", 4, 2021)], ENTRIES_SCHEMA)
    with stopped_while_publishing(table.path):
        table.merge(changes_df, changes_df, on=["key"])
    table.merge(changes_df, changes_df, on=["key"])
    assert table.is_loaded((2021,))


def test_recover_does_not_overwrite_newer_data_with_stale_staged_copy(spark, table):
    with stopped_while_publishing(table.path):
        table.rewrite(table.read([(2020,)]), [(2020,)])
    table.replace(make_df(spark, [("d", 4, 2020)], ENTRIES_SCHEMA), [(2020,)])

    table.recover()
    assert collect_sorted_rows(table.read([(2020,)])) == [("d", 4, 2020)]


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_path_requires_checkpoint_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, name, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(spark, "anything")

"""Scratch storage in the shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugelake.sinks.files import FileSystem, TempPath


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unused path under ``spark.checkpoint.dir``."""
    return _new_temp_path(spark, prefix).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet, deleted on application exit, and read them back.

    Unlike ``checkpoint()``, Parquet provides compression, column pruning and accurate size
    statistics. Size estimates would otherwise multiply with every join of an iterative algorithm.
    """
    spark = rows.sparkSession
    temp_dir = _new_temp_path(spark, "intermediate")
    rows.write.parquet(temp_dir.path)
    temp_dir.remove_on_exit()
    return spark.read.schema(rows.schema).parquet(temp_dir.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Spark recomputes any lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _new_temp_path(spark: SparkSession, prefix: str) -> TempPath:
    root = _get_scratch_root(spark)
    return TempPath(FileSystem(spark, root), root, prefix)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugelake-"))
    return sc.getCheckpointDir()

"""Run pipeline stages and checkpoint their outputs so that an interrupted run can resume."""

import posixpath
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gaugelake.llm.common.steps import shuffles_released
from gaugelake.llm.tables import documents_version, read_documents
from gaugelake.sinks.files import FileSystem, TempPath

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageReport(NamedTuple):
    """A stage's row counts, output path, and whether the output was reused from an earlier run."""

    name: str
    rows_in: int
    rows_out: int
    path: str
    was_reused: bool


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    tables_dir: str,
    output_dir: str,
) -> list[StageReport]:
    """Run ``stages`` on the documents in order, writing each result under ``output_dir``.

    A stage is skipped if one with the same name already completed there on the same input, so use a
    new ``output_dir`` after changing a stage's code or parameters. Each attempt writes to its own
    directory and is committed by a marker in ``_finished``. Nothing is overwritten or deleted.
    """
    output_dir = output_dir.rstrip("/")
    fs = FileSystem(spark, output_dir)
    df = read_documents(spark, tables_dir)
    data_version = documents_version(spark, tables_dir)
    rows_in, reports = df.count(), []
    for name, stage in stages:
        marker_path = f"{output_dir}/_finished/{name}-from-{data_version}"
        was_reused = fs.exists(marker_path)
        if not was_reused:
            attempt_path = TempPath(fs, output_dir, name).path
            with shuffles_released(spark):
                stage(spark, df, tables_dir).write.parquet(attempt_path)
            fs.publish_text(marker_path, posixpath.basename(attempt_path))
        data_version = fs.read_text(marker_path)
        path = f"{output_dir}/{data_version}"
        df = spark.read.parquet(path)
        reports.append(StageReport(name, rows_in, df.count(), path, was_reused))
        rows_in = reports[-1].rows_out
    return reports

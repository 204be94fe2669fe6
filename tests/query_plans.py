"""Helpers for inspecting query plans and temporarily overriding Spark configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a small query and return the total number of shuffle records written."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return _sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def written_tables(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written within the context, such as a job's intermediate tables."""
    df_class, written_dfs = type(spark.range(0)), []
    original_write = df_class.write.fget

    def capture_write(df: DataFrame) -> DataFrameWriter:
        written_dfs.append(df)
        return original_write(df)

    with patch.object(df_class, "write", property(capture_write)):
        yield written_dfs


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session configuration and restore the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _sum_shuffle_records(plan_node: JavaObject) -> int:
    metric = plan_node.metrics().get("shuffleRecordsWritten")
    children = plan_node.children()
    child_total = sum(
        _sum_shuffle_records(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)

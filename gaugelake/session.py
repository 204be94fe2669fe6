"""Spark session configuration for the lakehouse. The tuning does not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # The archive has tens of thousands of files of a few hundred kilobytes. Spark adds this cost
    # per file when packing files into tasks, so a low value gives fewer, larger tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Shuffle data is several times larger than the same rows in sorted Parquet.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # One station id can account for a large share of rows, so always split skewed join partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of stations, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
}

# Unattended jobs need neither the Spark UI nor the Python call site of each expression.
# Capturing the call site takes longer than building the expression itself.
HEADLESS_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``DEFAULT_SPARK_CONF``; cluster config and ``settings`` override it."""
    builder_conf = {**HEADLESS_SPARK_CONF, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=builder_conf).getOrCreate()
    )
    for name, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)

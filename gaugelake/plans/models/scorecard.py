"""Storage for each fitted model's evaluation metrics on its held-out years."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gaugelake.schemas import DOUBLE, STRING, TIMESTAMP, schema
from gaugelake.sinks.scratch import scratch_path
from gaugelake.sinks.table import ParquetTable
from gaugelake.sources.records import from_records

SCORECARD_SCHEMA = schema(
    model=STRING, measure=STRING, value=DOUBLE, measured_at=TIMESTAMP
)


def write_model_metrics(
    spark: SparkSession, table_path: str | None, model: str, **metrics: float | None
) -> None:
    """Append one row per metric to ``table_path``, which defaults to a new scratch directory."""
    rows = [
        {"model": model, "measure": name, "value": value}
        for name, value in metrics.items()
    ]
    scorecard = from_records(spark, rows, SCORECARD_SCHEMA).withColumn(
        "measured_at", F.current_timestamp()
    )
    ParquetTable(
        spark, table_path or scratch_path(spark, "scorecard"), SCORECARD_SCHEMA
    ).append(scorecard)

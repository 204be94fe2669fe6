"""Build small DataFrames from driver-side values, such as a job's row counts."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Convert ``records`` to a DataFrame, filling missing columns with null.

    Records are serialized with Arrow, so reading them starts no Python workers on the executors.
    """
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

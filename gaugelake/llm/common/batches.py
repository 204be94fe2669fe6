"""Apply NumPy functions to a column in size-bounded slices."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugelake.llm.common.ragged import mark_run_starts

# Intermediate arrays use roughly 30x the memory of the input text.
SLICE_SIZE = 2 << 20


def text_column(name: str = "text") -> Column:
    """Return a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def slices(values: pa.Array) -> Iterator[slice]:
    """Slice strings or lists at row boundaries, about every ``SLICE_SIZE`` bytes or elements."""
    length_fn = pc.list_value_length if values.type.num_fields else pc.binary_length
    # Add 1 per value so that the row count is bounded even when values are empty.
    ends = np.cumsum(length_fn(values).fill_null(0).to_numpy() + 1, dtype=np.int64)
    bounds = [
        *np.flatnonzero(mark_run_starts(ends // SLICE_SIZE)).tolist(),
        len(values),
    ]
    return (slice(start, end) for start, end in pairwise(bounds))


def batch_udf_column(
    column: Column, batch_fn: Callable[[pa.Array], Sequence[pa.Array]], schema_ddl: str
) -> Column:
    """Apply ``batch_fn`` per slice and return a ``schema_ddl`` struct of its output arrays."""
    schema = StructType.fromDDL(schema_ddl)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(batch):
                yield pa.StructArray.from_arrays(
                    list(batch_fn(batch[row_slice])), schema.names
                )

    # Mark as nondeterministic, or Spark would inline the UDF into filters and evaluate it twice.
    return F.arrow_udf(apply, schema).asNondeterministic()(column)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand the fields of ``struct`` into columns, replacing any with the same name."""
    temp_col = temp_column_name("fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = {
        name: F.col(temp_col)[name]
        for name in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_col)


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().int}"

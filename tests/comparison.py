"""Helpers for comparing Spark results with DuckDB reference queries."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.made_up import TABLE_SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "TIMESTAMP": "timestamp",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def run_sql(statement: str, tables_dir: str) -> list[tuple]:
    """Run a SQL statement in DuckDB against the Parquet tables in ``tables_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLE_SCHEMAS:
            path = Path(tables_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return _to_tuples(connection.sql(statement).to_arrow_table())


def assert_matches_sql(df: DataFrame, statement: str, tables_dir: str) -> None:
    """Assert that ``df`` has the query's column names, types and rows, ignoring row order."""
    expected_schema = run_sql(f"DESCRIBE {statement}", tables_dir)
    assert df.dtypes == [
        (name, SPARK_TYPES[duckdb_type]) for name, duckdb_type, *_ in expected_schema
    ]
    assert_same_rows(collect_sorted_rows(df), run_sql(statement, tables_dir))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(_to_tuples(df.toArrow()), key=_row_sort_key)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert multiset equality, with floats within ``tolerance``. ``actual`` must be sorted."""
    for actual_row, expected_row in zip(actual, sorted(expected, key=_row_sort_key)):
        if actual_row != expected_row:
            rows_match = all(
                _is_close(a, b, tolerance)
                for a, b in zip(actual_row, expected_row, strict=True)
            )
            assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check(name)`` for every selected test that uses the calling fixture.

    Test queries are too small to saturate Spark, so several in parallel take little longer than one.
    """
    tests = (
        test
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    )
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(check, name) for name in names}
    pool.shutdown(cancel_futures=True)


def _to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to row tuples, with all timestamps in UTC."""
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so floating-point error cannot misalign two results."""
    exact_values = [
        () if value is None or isinstance(value, float) else (value,) for value in row
    ]
    return exact_values, [value for value in row if isinstance(value, float)]

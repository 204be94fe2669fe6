"""Reference SQL that defines each query's expected result independently of the Spark code.

The statements run on DuckDB against views named after the input tables, and favor readability over
scalability. The tests compare every query with its reference statement.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_COMMON_CTES_PATH = Path(__file__).parent / "sources" / "common_tables.sql"


def build_statement(query: Callable) -> str:
    """Return the complete reference SQL for a query function, including the common CTEs."""
    return with_common_ctes(read_query_sql(query))


def has_statement(query: Callable) -> bool:
    """Return whether a query has reference SQL. Approximate queries and most models do not."""
    return _sql_file(query).exists()


def read_query_sql(query: Callable) -> str:
    """Read the ``.sql`` file named after a query function from its module's directory."""
    return _sql_file(query).read_text("utf-8")


def with_common_ctes(select_sql: str) -> str:
    """Wrap ``select_sql`` with the common CTEs, such as ``silver``, ``landed`` and ``daily``."""
    return f"{_COMMON_CTES_PATH.read_text('utf-8')}\nSELECT * FROM (\n{select_sql}\n)"


def _sql_file(query: Callable) -> Path:
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")

"""Helpers for evaluating an expensive expression once and reusing the result."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Return ``expr`` as a top-level column that downstream steps reuse instead of recomputing.

    Predicate pushdown inlines a column's expression into every filter that references it, so a
    parser followed by four rules would run five times. A single-element ``explode`` prevents this.
    """
    return F.explode(F.array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)`` with ``expr`` evaluated once, for use inside array functions."""
    return F.transform(F.array(expr), body)[0]

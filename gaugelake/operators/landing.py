"""Transformations for landing zone reports, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.cleaning import with_dates
from gaugelake.sources.csv_reports import drop_blank_lines, parse_lines

# Sort key for arrival order in the landing zone; together these columns uniquely identify a line.
ARRIVAL_ORDER = ("arrived_at", "file_id", "line_no")


def parse_landing_lines(
    landing_lines: DataFrame, keep_blank: bool = False
) -> DataFrame:
    """Return each line with its source metadata, parsed fields and date.

    Blank lines never pass validation. Set ``keep_blank`` to detect that a delivery has started.
    """
    return with_dates(
        parse_lines(landing_lines if keep_blank else drop_blank_lines(landing_lines))
    )


def is_first_delivery() -> Column:
    """Return whether the line belongs to a month's initial delivery rather than a correction."""
    return F.col("delivery") == 1

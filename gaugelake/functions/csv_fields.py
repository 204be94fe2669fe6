"""Column expressions for parsing CSV fields.

Spark's built-in CSV parser is avoided because it fails the whole job on a line with too many
fields, parses non-ASCII digits as numbers, and is slower in the common case of unquoted lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_AND_COMMA = r'\G((?:"[^"]*+")*+[^,]*+),'
_LINE_IN_QUOTES = r'(?md)^"(.*)"$'


def split_fields(line: Column, limit: int) -> Column:
    """Split a line on commas outside double quotes and unquote each field.

    Quotes inside a quoted field are escaped by doubling. Whitespace is not trimmed. The array has
    at most ``limit`` entries; the last holds the remainder of the line.
    """
    # A line never contains a newline, so newline is safe to use as a temporary field delimiter.
    newline_delimited = F.regexp_replace(line, _FIELD_AND_COMMA, "$1\n")
    unquoted = F.regexp_replace(newline_delimited, _LINE_IN_QUOTES, "$1")
    unescaped_fields = F.split(
        F.replace(unquoted, F.lit('""'), F.lit('"')), "\n", limit
    )
    return F.when(line.contains('"'), unescaped_fields).otherwise(
        F.split(line, ",", limit)
    )


def parse_int(field: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer. Returns null if invalid."""
    return F.when(field.rlike(r"\A[+-]?[0-9]+\z"), field.try_cast("int"))

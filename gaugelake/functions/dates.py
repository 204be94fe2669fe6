"""Column expressions for observation and arrival dates.

Results are independent of session settings such as ANSI mode, parser policy and time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse a yyyyMMdd string of exactly eight digits as a date. Returns null if invalid."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def format_date(date: Column) -> Column:
    """Format a date as yyyyMMdd, the format used in raw reports."""
    return F.translate(date.cast("string"), "-", "")


def month_start() -> Column:
    """Return the first day of the row's ``year`` and ``month``."""
    return F.make_date("year", "month", F.lit(1))


def days_in_month() -> Column:
    """Return the number of days in the row's ``month``."""
    return F.dayofmonth(F.last_day(month_start()))


def days_in_year() -> Column:
    """Return the number of days in the row's ``year``."""
    return F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))


def month_number() -> Column:
    """Return a sequential month index, so that windows can span year boundaries."""
    return F.col("year") * 12 + F.col("month") - 1


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )

"""Validation rules that determine which reports are loaded into Silver.

Rules never evaluate to null, so they are safe to negate and count. Strings are compared exactly,
with no trimming or case folding. Date rules require the columns added by ``cleaning.with_dates``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.elements import PLAUSIBLE_RANGE, TRACKED
from gaugelake.periods import Month, YearRange


def has_date() -> Column:
    """True if the report has a valid date."""
    return F.col("year").isNotNull()


def passed_qc() -> Column:
    """True if the quality flag is null or empty. Any other value fails, including a space."""
    return F.col("q_flag").isNull() | (F.col("q_flag") == "")


def has_value() -> Column:
    """True if the report's parsed value is not null."""
    return F.col("value").isNotNull()


def has_station() -> Column:
    """True if the station id is set. Silver keeps rows without one; station analyses skip them."""
    return F.col("station_id").isNotNull()


def is_element(elements: Sequence[str] = TRACKED) -> Column:
    """True if the report's element is one of ``elements``."""
    return F.col("element").isNotNull() & F.col("element").isin(*elements)


def passes_non_date_rules() -> Column:
    """True if the report passes the quality flag, value and element rules."""
    return passed_qc() & has_value() & is_element()


def is_clean() -> Column:
    """True if the report is valid for Silver, regardless of its period."""
    return passes_non_date_rules() & has_date()


def is_plausible(value: Column | None = None) -> Column:
    """True if ``value`` (default: the report's) is physically plausible. Not enforced in Silver."""
    value = F.col("value") if value is None else value
    range_checks = (
        F.when(F.col("element") == element, value.between(*bounds))
        for element, bounds in PLAUSIBLE_RANGE.items()
    )
    return F.coalesce(*range_checks, F.lit(False))


def in_years(years: YearRange) -> Column:
    """True if the report is dated within ``years``."""
    return has_date() & F.col("year").between(years.first, years.last)


def in_month(month: Month) -> Column:
    """True if the report is dated in ``month``."""
    return F.col("year").eqNullSafe(month.year) & F.col("month").eqNullSafe(month.month)


def in_own_folder() -> Column:
    """True if the report's landing folder matches its observation month."""
    return has_date() & F.col("folder").eqNullSafe(
        landing_folder(F.col("year"), F.col("month"))
    )


def landing_folder(year: Column, month: Column) -> Column:
    """Return a month's landing folder, ``landing/YYYY/MM/``."""
    padded_year = F.lpad(year.cast("string"), 4, "0")
    padded_month = F.lpad(month.cast("string"), 2, "0")
    return F.concat(
        F.lit("landing/"), padded_year, F.lit("/"), padded_month, F.lit("/")
    )


def folder_period(folder: Column) -> tuple[Column, Column]:
    """Extract the year and month from a landing folder path. Both are null for any other path."""
    pattern = r"\Alanding/([0-9]{4})/([0-9]{2})/\z"
    year, month = (
        F.regexp_extract(folder, pattern, group).try_cast("int") for group in (1, 2)
    )
    return year, month


def country_code() -> Column:
    """Return the report's country code: the first two characters of its station id."""
    return F.substring("station_id", 1, 2).alias("country_code")

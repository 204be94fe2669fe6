"""Calendar periods used to scope load jobs and analyses."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR, date, datetime, timezone
from typing import NamedTuple


class Month(NamedTuple):
    """A calendar month: the unit in which reports are delivered and Silver is stored."""

    year: int
    month: int

    @classmethod
    def checked(cls, year: int | None, month: int | None) -> Month:
        """Return a validated month, or raise ``ValueError`` if a part is missing or invalid."""
        _validate_date_part("year", year, MINYEAR, MAXYEAR)
        _validate_date_part("month", month, 1, 12)
        return cls(year, month)

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a ``YYYY-MM`` string, or raise ``ValueError`` if it is invalid."""
        year, _, month = text.partition("-")
        return cls.checked(int(year), int(month))

    @classmethod
    def before(cls, run_date: date) -> Month:
        """Return the last complete month before ``run_date``, which a scheduled run loads."""
        return (
            cls(run_date.year, run_date.month - 1)
            if run_date.month > 1
            else cls(run_date.year - 1, 12)
        )

    def span(self) -> tuple[date, date]:
        """Return the first and last dates of the month."""
        _, num_days = monthrange(*self)
        return date(*self, 1), date(*self, num_days)

    def months(self) -> list[Month]:
        """Return a list containing only this month, to match the ``YearRange`` interface."""
        return [self]

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


@dataclass(frozen=True)
class YearRange:
    """A range of calendar years from ``first`` to ``last``, inclusive."""

    first: int
    last: int

    def __post_init__(self) -> None:
        _validate_date_part("first year", self.first, MINYEAR, MAXYEAR)
        _validate_date_part("last year", self.last, self.first, MAXYEAR)

    @classmethod
    def to_date(cls, first: int | None = None, last: int | None = None) -> YearRange:
        """Return a range whose bounds default to the archive's first year and the current year."""
        return cls(first or ARCHIVE_YEARS.first, last or current_year())

    def span(self) -> tuple[date, date]:
        """Return the first and last dates of the range."""
        return date(self.first, 1, 1), date(self.last, 12, 31)

    def months(self) -> list[Month]:
        """Return every month of the range in chronological order."""
        years = range(self.first, self.last + 1)
        return [Month(year, month) for year in years for month in range(1, 13)]


Period = Month | YearRange


def format_months(months: Iterable[Month]) -> str:
    """Format months as a sorted, comma-separated string for use in messages."""
    return ", ".join(map(str, sorted(months)))


def _validate_date_part(
    name: str, value: object, min_value: int, max_value: int
) -> None:
    if (
        isinstance(value, bool)
        or not isinstance(value, int)
        or not min_value <= value <= max_value
    ):
        raise ValueError(
            f"{name} must be a whole number from {min_value} to {max_value}, not {value!r}"
        )


def current_year() -> int:
    """Return the current year in UTC."""
    return datetime.now(timezone.utc).year


# The years covered by the historical archive, and the first year delivered via the landing zone.
ARCHIVE_YEARS = YearRange(2010, 2019)
FIRST_FEED_YEAR = YearRange(2020, 2020)
# For filters that must match every year, no matter how long a stream runs.
ALL_YEARS = YearRange(MINYEAR, MAXYEAR)

# Train/test split: models are trained on the archive through this year and tested on later years.
LAST_TRAINING_YEAR = 2017

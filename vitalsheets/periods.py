"""Reporting periods: defaults derived from the run date, with optional user-supplied overrides.

Jobs take the run date as a parameter and never read the system clock, so runs are reproducible.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalsheets.functions.dates import start_of_day

log = logging.getLogger(__name__)

# Default number of years in multi-year statistics, including the year of the run date.
RECENT_YEARS = 3

# Input dates are day, month and year (2000-2099), separated by dots or hyphens.
INPUT_DATE_PATTERN = r"^(0[1-9]|[12][0-9]|3[01])[-.](0[1-9]|1[0-2])[-.](20[0-9]{2})"


class PeriodError(ValueError):
    """Raised when input starts with the date pattern but is not a valid date."""


@dataclass(frozen=True)
class Period:
    """An inclusive date range, which is empty if ``finish`` is before ``start``."""

    start: date
    finish: date

    @classmethod
    def default(cls, run_day: date) -> Period:
        """Return the completed months of the run date's year. The period is empty in January."""
        return cls(date(run_day.year, 1, 1), run_day.replace(day=1) - timedelta(days=1))

    @classmethod
    def recent_days(cls, run_day: date) -> Period:
        """Return the completed days of the last ``RECENT_YEARS`` calendar years."""
        return cls(
            date(run_day.year - RECENT_YEARS + 1, 1, 1), run_day - timedelta(days=1)
        )

    @classmethod
    def recent_months(cls, run_day: date) -> Period:
        """Return the completed months of the last ``RECENT_YEARS`` calendar years."""
        return cls(cls.recent_days(run_day).start, cls.default(run_day).finish)

    @classmethod
    def from_texts(
        cls, start_text: str | None, finish_text: str | None, run_day: date
    ) -> Period:
        """Parse a period from date strings, falling back to the default period for each bound."""
        default = cls.default(run_day)
        return cls(
            parse_date(start_text, default.start),
            parse_date(finish_text, default.finish),
        )

    def covers(self, other: Period) -> bool:
        """Return whether every day of ``other`` falls within this period."""
        is_empty = other.finish < other.start
        return is_empty or self.start <= other.start <= other.finish <= self.finish

    def contains(self, timestamp_col: str) -> Column:
        """Build a filter for this period. Comparing the raw column allows predicate pushdown."""
        day_after = self.finish + timedelta(days=1)
        return (F.col(timestamp_col) >= start_of_day(self.start)) & (
            F.col(timestamp_col) < start_of_day(day_after)
        )

    def month_starts(self) -> Column:
        """Return an array column with the first day of each month that overlaps the period."""
        first = F.lit(self.start.replace(day=1))
        last = F.lit(max(self.start, self.finish))
        months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
        return months if self.start <= self.finish else F.slice(months, 1, 0)


def parse_date(text: str | None, default: date) -> date:
    """Parse a user-supplied date.

    Input in an unrecognised format logs a warning and returns ``default``. Input that starts with
    the date pattern but is not a valid date, such as 31.02.2024, raises ``PeriodError``.
    """
    if not text:
        return default
    match = re.match(INPUT_DATE_PATTERN, text)
    if match is None:
        log.warning("%r is not of the form DD.MM.YYYY; keeping %s", text, default)
        return default
    if match.end() < len(text):
        raise PeriodError(f"{text!r} goes on after the date")
    day, month, year = map(int, match.groups())
    try:
        return date(year, month, day)
    except ValueError as error:
        raise PeriodError(f"{text!r} is not a calendar day") from error

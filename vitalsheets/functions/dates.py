"""Date and age expressions. Source timestamps are naive local times; nothing depends on a time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date format used in the report sheets.
SHEET_DATE_FORMAT = "dd.MM.yyyy"

OLDEST_AGE_BAND = 90

_SECONDS_IN_2000_YEARS = 730_485 * 86_400


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def format_sheet_date(timestamp: Column | str) -> Column:
    """Format a timestamp as a date for the report sheets."""
    return F.date_format(timestamp, SHEET_DATE_FORMAT)


def age_in_years(birth_date: Column | str, death_date: Column | str) -> Column:
    """Return the age in completed years, or null if the birth date is after the death date.

    In non-leap years, a 29 February birthday falls on 1 March.
    """
    birth_date = F.to_date(birth_date)
    death_date = F.to_date(death_date)
    before_birthday = _month_and_day(death_date) < _month_and_day(birth_date)
    return F.when(
        birth_date <= death_date,
        F.year(death_date) - F.year(birth_date) - before_birthday.cast("int"),
    )


def age_band(years: Column) -> Column:
    """Return the lower bound of the ten-year age band, or null if negative. The top band is open-ended."""
    return F.when(years >= 0, F.least(years - years % 10, F.lit(OLDEST_AGE_BAND)))


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between ``start`` and ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def to_event_time(timestamp_col: str) -> Column:
    """Convert a local timestamp to event time for watermarking: treat it as UTC and add 2,000 years.

    UTC avoids daylight saving transitions. The offset is needed because the watermark starts at
    1970, so rows with a placeholder date such as 1900 would be dropped as late data.
    """
    since_epoch = F.col(timestamp_col) - start_of_day(date(1970, 1, 1))
    return F.timestamp_seconds(
        since_epoch.cast("decimal(18, 6)") + _SECONDS_IN_2000_YEARS
    )


def _month_and_day(day: Column) -> Column:
    return F.month(day) * 100 + F.dayofmonth(day)

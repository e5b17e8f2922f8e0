"""Calendar parsing and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of the 12-hour text timestamps, "MM/dd/yyyy hh:mm:ss AM|PM", hour 01-12.
US_TIMESTAMP_PATTERN = r"^\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_timestamp(c: Column | str) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM|PM`` into ``timestamp_ntz``; anything else gives null.

    The fields are cut by position once the shape matches, and the value is built
    with ``try_make_timestamp_ntz``, so impossible dates (February 30, month 13) give
    null and the result never depends on the session time zone.
    """
    c = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    hour12 = part(12, 2)
    hour24 = hour12 % 12 + F.when(F.substring(c, 21, 2) == "PM", F.lit(12)).otherwise(F.lit(0))
    value = F.try_make_timestamp_ntz(
        years=part(7, 4),
        months=part(1, 2),
        days=part(4, 2),
        hours=hour24,
        mins=part(15, 2),
        secs=part(18, 2),
    )
    return F.when(c.rlike(US_TIMESTAMP_PATTERN), value)


def week_start(ts: Column | str) -> Column:
    """Monday on or before the date (ISO 8601 weeks start on Monday)."""
    return F.date_trunc("week", _col(ts)).cast("date")


def iso_year(d: Column | str) -> Column:
    """ISO 8601 week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def iso_week(d: Column | str) -> Column:
    """ISO 8601 week number, 1-53."""
    return F.weekofyear(_col(d)).cast("int")


def year_month(ts: Column | str) -> Column:
    """``YYYY-MM`` label of a date or timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def bucket_index(seq: Column | str, width: int = 10) -> Column:
    """Zero-based bucket of a one-based sequence number: 1..width give 0, and so on."""
    return F.floor((_col(seq) - 1) / F.lit(width)).cast("int")

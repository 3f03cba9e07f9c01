"""Date and time helpers for block timestamps.

Block timestamps are timezone-naive. ``date_format`` would apply the session time zone and shift
values that fall in a daylight-saving gap, so the formatters cast to string and take a substring.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_naive_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC to match block timestamps. Naive input is assumed to be UTC."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for comparison with block timestamps."""
    return F.lit(to_naive_utc(value).isoformat(sep=" ")).cast("timestamp_ntz")


def _timestamp_substring(timestamp_col: str, start: int, length: int) -> Column:
    return F.substring(F.col(timestamp_col).cast("string"), start, length)


def format_date(timestamp_col: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return _timestamp_substring(timestamp_col, 1, 10)


def format_hour_minute(timestamp_col: str) -> Column:
    """Format a timestamp as ``HH:mm``, truncating seconds."""
    return _timestamp_substring(timestamp_col, 12, 5)


def month_index(timestamp_col: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(timestamp_col) * 12 + F.month(timestamp_col) - 1


def format_month(month_index_col: Column | str) -> Column:
    """Format a :func:`month_index` as ``yyyy-MM``."""
    first_day = F.add_months(F.expr("make_date(0, 1, 1)"), month_index_col)
    return F.substring(first_day.cast("string"), 1, 7)


def enclosing_periods(month_index_col: Column | str) -> Column:
    """Return an array of a month's rollup periods: the month, its year and ``all``."""
    month = format_month(month_index_col)
    return F.array(month, F.substring(month, 1, 4), F.lit("all"))

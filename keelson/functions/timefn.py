"""Time expressions that do not depend on the session time zone.

Inventory timestamps are UTC instants; the rules compare their UTC calendar
dates, so dates are derived from epoch microseconds rather than from the
session's local time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_midnight(day: dt.date) -> Column:
    """Timestamp literal for 00:00 UTC of ``day``."""
    epoch_days = (day - dt.date(1970, 1, 1)).days
    return F.timestamp_micros(F.lit(epoch_days * MICROS_PER_DAY))


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return ((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND).cast("long")


def days_between(start: Column, end: Column) -> Column:
    """Fractional days from ``start`` to ``end`` as a double."""
    return ((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_DAY).cast("double")


def yyyymmdd(day: dt.date) -> str:
    return day.strftime("%Y%m%d")


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)

"""UTC calendar expressions on epoch seconds.

All parts come from the UTC day number, so nothing depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
# 1970-01-04, the first Sunday after the epoch, is day 3.
FIRST_SUNDAY_DAY = 3


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, m: int) -> Column:
    """Integer division rounding towards minus infinity, in exact integer arithmetic."""
    return ((x - F.pmod(x, F.lit(m))) / F.lit(m)).cast("long")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an epoch-seconds column."""
    return F.date_from_unix_date(floor_div(_col(ts), SECONDS_PER_DAY).cast("int"))


def rated_at(ts: str | Column) -> Column:
    """The instant of an epoch-seconds column."""
    return F.timestamp_seconds(_col(ts))


def utc_year(ts: str | Column) -> Column:
    return F.year(utc_date(ts)).cast("int")


def utc_month(ts: str | Column) -> Column:
    return F.month(utc_date(ts)).cast("int")


def utc_weekday(ts: str | Column) -> Column:
    """UTC day of the week, Sunday 1 to Saturday 7."""
    return F.dayofweek(utc_date(ts)).cast("int")


def nearest_sunday(ts: str | Column) -> Column:
    """Date of the Sunday midnight UTC nearest to ``ts``; exactly Wednesday noon rounds forward."""
    weeks = floor_div(_col(ts) + F.lit(SECONDS_PER_WEEK // 2 - FIRST_SUNDAY_DAY * SECONDS_PER_DAY), SECONDS_PER_WEEK)
    return F.date_from_unix_date((weeks * 7 + FIRST_SUNDAY_DAY).cast("int"))


def days_since_epoch(d: str | Column) -> Column:
    """Days from 1970-01-01 to a date column."""
    return F.unix_date(_col(d))


def utc_month_start(ts: str | Column) -> Column:
    """First day of the UTC calendar month of an epoch time in seconds, whatever the session's time zone."""
    return F.trunc(utc_date(ts), "month")

"""Calendar parts of UTC timestamps, as the marts expose them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def start_of_day(ts: Column | str) -> Column:
    """Midnight at the start of the timestamp's day, as a timestamp."""
    return F.date_trunc("day", _col(ts))


def start_of_month(ts: Column | str) -> Column:
    """00:00 on the first day of the timestamp's month, as a timestamp."""
    return F.date_trunc("month", _col(ts))


def start_of_hour(ts: Column | str) -> Column:
    """The timestamp truncated to its clock hour."""
    return F.date_trunc("hour", _col(ts))


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0 to 23 as a bigint."""
    return F.hour(_col(ts)).cast("long")


def day_of_week(ts: Column | str) -> Column:
    """Weekday counting Sunday as 0 through Saturday as 6, as a bigint."""
    return (F.dayofweek(_col(ts)) - 1).cast("long")


def utc_date(ts: Column | str) -> Column:
    """The timestamp's calendar date."""
    return F.to_date(_col(ts))


def status_flag(status: Column | str, value: str) -> Column:
    """True when the status equals ``value``; false, never null, otherwise."""
    return _col(status).eqNullSafe(F.lit(value))

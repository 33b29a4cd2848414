"""Publish times, calendar months and month labels."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


FULL_DATE = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
LOCAL_TIME = FULL_DATE + r"([T ][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]*)?)?)?\s*$"


def parse_iso_utc(text: Column) -> Column:
    """ISO 8601 text to a UTC wall-clock TIMESTAMP_NTZ; NULL if unreadable or without a full date.

    An offset such as ``+08:00`` gives an instant, counted from the epoch;
    text without one is UTC as it stands. So the session time zone and its
    clock changes take no part.
    """
    seconds = F.unix_micros(text.try_cast("timestamp")).cast("decimal(20,0)") / F.lit(1_000_000)
    instant = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=seconds.cast("decimal(18,6)"))
    return (F.when(text.rlike(LOCAL_TIME), text.try_cast("timestamp_ntz"))
            .when(text.rlike(FULL_DATE), instant))


def month_start(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a DATE."""
    return F.trunc(ts, "month")


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def months_between(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """First days of the calendar months from ``end`` back to ``start``, newest first."""
    lo, hi = as_date(start), as_date(end)
    months = []
    year, month = hi.year, hi.month
    while (year, month) >= (lo.year, lo.month):
        months.append(dt.date(year, month, 1))
        year, month = (year, month - 1) if month > 1 else (year - 1, 12)
    return months


def month_label(month: dt.date) -> str:
    """Column heading of a month: English name, underscore, year (``August_2024``)."""
    return f"{calendar.month_name[month.month]}_{month.year}"


def trailing_months(as_of: str | dt.date, months: int = 12) -> tuple[dt.date, dt.date]:
    """The ``months`` complete calendar months before ``as_of``'s month, as [lo, hi)."""
    day = as_date(as_of)
    hi = dt.date(day.year, day.month, 1)
    index = hi.year * 12 + hi.month - 1 - months
    lo = dt.date(index // 12, index % 12 + 1, 1)
    return lo, hi

"""Literal times and dates that do not depend on the session's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def as_date(value: str | dt.datetime | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.fromisoformat(value).date()


def days_before(value: str | dt.datetime | dt.date, days: int) -> dt.datetime:
    return as_datetime(value) - dt.timedelta(days=int(days))


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal (wall-clock time, no zone conversion)."""
    text = as_datetime(value).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: str | dt.datetime | dt.date) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")

"""Date expressions for budgets and recurring schedules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schedule frequencies and the step each adds to the run date.
FREQUENCIES = ("daily", "weekly", "biweekly", "monthly")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(_c(col).cast("date"), "month")


def next_run_after(day: Column | str, frequency: Column | str) -> Column:
    """The date a schedule moves to when it runs on ``day``.

    Daily adds 1 day, weekly 7, biweekly 14; monthly adds one calendar month,
    clamped to the last day of a shorter month (Jan 31 gives Feb 28 or 29).
    Frequencies compare without case and trailing spaces; unknown ones give NULL.
    """
    d = _c(day)
    f = F.lower(F.rtrim(_c(frequency)))
    return (F.when(f == "daily", F.date_add(d, 1))
            .when(f == "weekly", F.date_add(d, 7))
            .when(f == "biweekly", F.date_add(d, 14))
            .when(f == "monthly", F.add_months(d, 1)))

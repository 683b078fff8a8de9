"""Exact money expressions.

Amounts stay ``decimal(18,2)``. Sums widen to ``decimal(28,2)`` in Spark and
are cast back, so that later divisions do not round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.schemas import MONEY


def money(col: Column | str) -> Column:
    """Cast to ``decimal(18,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def round_money(col: Column | str) -> Column:
    """Round half up to cents and cast to ``decimal(18,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 2).cast(MONEY)


def sum_money(col: Column | str) -> Column:
    """Sum of money as ``decimal(18,2)``, 0.00 when there is nothing to sum."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def cents(col: Column | str) -> Column:
    """Whole cents as ``bigint`` of a ``decimal(18,2)`` amount."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * 100).cast("bigint")


def from_cents(col: Column | str) -> Column:
    """Inverse of ``cents``."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("decimal(20,0)") / 100).cast(MONEY)


def format_usd(col: Column | str) -> Column:
    """``$1,234.50``: dollar sign, comma thousands, two decimals.

    Negative amounts render as ``-$12.00``.
    """
    c = F.col(col) if isinstance(col, str) else col
    body = F.concat(F.lit("$"), F.format_number(F.abs(c), 2))
    return F.when(c < 0, F.concat(F.lit("-"), body)).otherwise(body)

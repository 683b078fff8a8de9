"""Monthly sums of transfers, stored beside the tables for reports on long histories.

There are two tables, in folders per month: ``by_tag`` holds what each user sent and received
under each tag, ``by_pair`` what each user sent to each other user. A report takes its rows from
``tag_rows`` or ``pair_rows`` and adds them up. These are the sums of the period's whole
months and the single transfers at its edges, or single transfers alone where no sums are
stored, so the totals are the same either way.

A tag stands in its first spelling, which has the same tag key as the others. Transfers
without a time have no month (NULL); as with single transfers, only reports without
bounds count them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import tag_key
from ledgerloom.functions.timeutil import as_datetime, date_lit, ts_lit
from ledgerloom.operators.common import SENT, legs
from ledgerloom.sources.tables import Wallet

TICK = dt.timedelta(microseconds=1)


def in_period(transfers: DataFrame, start=None, end=None) -> DataFrame:
    """Transfers from ``start`` to ``end``, both included."""
    if start is not None:
        transfers = transfers.filter(F.col("created_at") >= ts_lit(start))
    if end is not None:
        transfers = transfers.filter(F.col("created_at") <= ts_lit(end))
    return transfers


def _single_by_tag(transfers: DataFrame, direction: str | None = None) -> DataFrame:
    if direction is None:
        rows = legs(transfers, ["tag"])
    else:
        party = "sender_user_id" if direction == SENT else "recipient_user_id"
        rows = transfers.withColumn("user_id", F.col(party)).withColumn("direction", F.lit(direction))
    return rows.select(_month(), "user_id", "direction", "tag", "amount", _one())


def _single_by_pair(transfers: DataFrame) -> DataFrame:
    return transfers.select(_month(), "sender_user_id", "recipient_user_id", "amount", _one())


def _month():
    return F.trunc(F.col("created_at").cast("date"), "month").alias("month")


def _one():
    return F.lit(1).cast("bigint").alias("transfer_count")


def monthly_sums(transfers: DataFrame) -> dict[str, DataFrame]:
    """The two tables of sums; ``transfers`` holds each transfer once."""
    totals = F.sum("amount").alias("amount"), F.sum("transfer_count").alias("transfer_count")
    by_tag = (_single_by_tag(transfers).groupBy("month", "user_id", "direction", tag_key("tag").alias("key"))
              .agg(F.min("tag").alias("tag"), *totals).drop("key"))
    by_pair = _single_by_pair(transfers).groupBy("month", "sender_user_id", "recipient_user_id").agg(*totals)
    return {"by_tag": by_tag, "by_pair": by_pair}


def tag_rows(wallet: Wallet, direction: str | None = None, start=None, end=None) -> DataFrame:
    """``month``, ``user_id``, ``direction``, ``tag``, ``amount`` and ``transfer_count`` to add up, of one direction or both."""
    stored = wallet.sums.get("by_tag")
    if stored is not None and direction is not None:
        stored = stored.filter(F.col("direction") == direction)
    return _summed(wallet.transfers, stored, lambda rows: _single_by_tag(rows, direction), start, end)


def pair_rows(wallet: Wallet, start=None, end=None) -> DataFrame:
    """``month``, ``sender_user_id``, ``recipient_user_id``, ``amount`` and ``transfer_count`` to add up."""
    return _summed(wallet.transfers, wallet.sums.get("by_pair"), _single_by_pair, start, end)


def _summed(transfers: DataFrame, stored: DataFrame | None, single: Callable[[DataFrame], DataFrame], start, end) -> DataFrame:
    first, after = whole_months(start, end)
    if stored is None or (first is not None and after is not None and first >= after):
        return single(in_period(transfers, start, end))
    edges = []
    if first is not None:
        stored = stored.filter(F.col("month") >= date_lit(first))
        if first > as_datetime(start):
            edges.append((start, first - TICK))
    if after is not None:
        stored = stored.filter(F.col("month") < date_lit(after))
        if after <= as_datetime(end):
            edges.append((after, end))
    return reduce(DataFrame.unionByName, [single(in_period(transfers, *edge)) for edge in edges], stored)


def whole_months(start=None, end=None) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Start of the first month and end of the last one that lie in a period as a whole, None without a bound."""
    first = after = None
    if start is not None:
        first = _month_start(as_datetime(start))
        if first < as_datetime(start):
            first = _month_start(first + dt.timedelta(days=31))
    if end is not None:
        after = _month_start(as_datetime(end) + TICK)
    return first, after


def _month_start(time: dt.datetime) -> dt.datetime:
    return dt.datetime(time.year, time.month, 1)

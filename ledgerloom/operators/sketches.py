"""Approximate statistics that stay cheap on very large transfer tables.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
partial sketches merge on the map side, so no distinct values are shuffled,
repeated deliveries of a transfer cannot change the answer, and small sets are
kept as exact coupon lists, so a user with a handful of counterparties is
counted exactly while a hub's sketch stays a few kilobytes. Quantiles use
Spark's Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import tag_key
from ledgerloom.operators.common import legs

# log2 of the number of HLL buckets: relative error about 1.04 / sqrt(2^k).
PER_USER_LG_K = 12
PER_DAY_LG_K = 14
# Accuracy of the quantile summaries: rank error about n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_counterparties(transfers: DataFrame) -> DataFrame:
    """Estimated number of distinct users each user sent to or received from."""
    return (legs(transfers).groupBy("user_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("counterparty_user_id", PER_USER_LG_K))
                 .cast("bigint").alias("counterparties")))


def approx_daily_active_users(transfers: DataFrame) -> DataFrame:
    """Estimated distinct senders or recipients per calendar day."""
    return (legs(transfers).groupBy(F.to_date("created_at").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", PER_DAY_LG_K)).cast("bigint")
                 .alias("active_users")))


def approx_amount_quantiles(distinct_transfers: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per tag key.

    ``distinct_transfers`` must hold each transfer once (the count is exact).
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = (distinct_transfers.groupBy(tag_key("tag").alias("tag_key"))
           .agg(F.count(F.lit(1)).alias("transfer_count"), q.alias("_q")))
    return out.select("tag_key", "transfer_count",
                      *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                        for i, name in enumerate(("p50", "p90", "p99"))])


def approx_top_recipients(distinct_transfers: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy hitters: users receiving at least ``share`` of all transfers.

    Counts are summed per recipient with map-side combining (one small row
    per recipient and partition); the cut-off sits halfway between ``share``
    and ``share / 2``, so every user above ``share`` is returned and none below
    ``share / 2``.
    """
    per = distinct_transfers.groupBy(F.col("recipient_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("est_count"))
    total = per.agg(F.sum("est_count")).first()[0] or 0
    cutoff = total * share * 0.75
    return per.filter(F.col("est_count") >= F.lit(cutoff))

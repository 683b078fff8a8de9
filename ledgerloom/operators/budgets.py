"""Monthly budgets: spending against limits, status bands, month history.

A budget with a NULL tag is the user's overall budget and counts all their
outgoing spending; a tagged budget counts transfers whose tag matches it
without regard to case and trailing spaces; an 'Uncategorized' budget also
counts untagged transfers. Spending is summed per (user, month, tag key)
before it meets the budgets, so the join sees one row per key, not per
transfer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_money
from ledgerloom.functions.text import tag_key
from ledgerloom.functions.timeutil import ts_lit
from ledgerloom.operators.common import SENT
from ledgerloom.operators.monthly_sums import TICK, tag_rows
from ledgerloom.sources.tables import Wallet

OVERALL = "Overall"
UNCATEGORIZED_KEY = "uncategorized"


def _spend_key() -> Column:
    """Tag key of a transfer with untagged spending filed under 'uncategorized'."""
    return F.coalesce(tag_key("tag"), F.lit(UNCATEGORIZED_KEY))


def _spending(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Spending per ``group`` and key plus overall rows with key NULL.

    Each of the ``rows`` (transfers or sums of them) is exploded into its own key and the
    overall key (NULL), so one scan and one map-side-combined aggregation give both.
    """
    keys = F.explode(F.array(_spend_key(), F.lit(None).cast("string"))).alias("key")
    return rows.select(*group, "amount", keys).groupBy(*group, "key").agg(sum_money("amount").alias("spent"))


def percent_used(spent: Column, limit: Column) -> Column:
    """spent * 100 / limit rounded half up to one decimal."""
    return F.round(spent.cast("decimal(18,2)") * 100 / limit, 1).cast("decimal(22,1)")


def status_band(percent: Column) -> Column:
    return (F.when(percent > 90, F.lit("danger"))
            .when(percent > 75, F.lit("warning"))
            .otherwise(F.lit("ok")))


def _month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def budget_summary(wallet: Wallet, year: int, month: int) -> DataFrame:
    """Every budget's spending in the half-open month against its limit."""
    start, end = _month_bounds(year, month)
    t = wallet.transfers.filter((F.col("created_at") >= ts_lit(start)) & (F.col("created_at") < ts_lit(end)))
    spend = _spending(t.withColumnRenamed("sender_user_id", "user_id"), ["user_id"])
    b = wallet.budgets.withColumn("key", tag_key("tag"))
    joined = b.join(spend, (b["user_id"] == spend["user_id"]) & b["key"].eqNullSafe(spend["key"]), "left")
    rank_w = Window.partitionBy("user_id").orderBy(F.col("tag").isNotNull(), F.lower("tag"), "budget_id")
    return (joined
            .select(b["budget_id"], b["user_id"],
                    F.coalesce(b["tag"], F.lit(OVERALL)).alias("label"), b["monthly_limit"],
                    F.coalesce(spend["spent"], F.lit(0)).cast("decimal(18,2)").alias("spent"), b["tag"])
            .withColumn("remaining", (F.col("monthly_limit") - F.col("spent")).cast("decimal(18,2)"))
            .withColumn("percent_used", percent_used(F.col("spent"), F.col("monthly_limit")))
            .withColumn("rank", F.row_number().over(rank_w).cast("int"))
            .select("budget_id", "user_id", "label", "monthly_limit", "spent", "remaining",
                    "percent_used", "rank"))


def _spending_sql(where: str, by_month: bool) -> str:
    month = ", CAST(date_trunc('month', created_at) AS DATE) AS month" if by_month else ""
    month_g = ", month" if by_month else ""
    return f"""
t AS (SELECT DISTINCT * FROM transfers WHERE {where}),
pk AS (SELECT sender_user_id AS user_id{month}, coalesce(lower(rtrim(tag)), 'uncategorized') AS key,
              sum(amount) AS spent FROM t GROUP BY ALL),
sp AS (SELECT * FROM pk UNION ALL
       SELECT user_id{month_g}, CAST(NULL AS VARCHAR) AS key, sum(spent) FROM pk GROUP BY ALL)"""


BUDGET_SUMMARY_SQL = f"""
WITH {_spending_sql("created_at >= TIMESTAMP '2024-12-01' AND created_at < TIMESTAMP '2025-01-01'", False)},
j AS (SELECT b.budget_id, b.user_id, coalesce(b.tag, 'Overall') AS label, b.monthly_limit, b.tag,
             CAST(coalesce(sp.spent, 0) AS DECIMAL(18,2)) AS spent
      FROM budgets b LEFT JOIN sp ON sp.user_id = b.user_id AND sp.key IS NOT DISTINCT FROM lower(rtrim(b.tag)))
SELECT budget_id, user_id, label, monthly_limit, spent,
       CAST(monthly_limit - spent AS DECIMAL(18,2)) AS remaining,
       CAST(round(CAST(spent AS DECIMAL(38,10)) * 100 / monthly_limit, 1) AS DECIMAL(22,1)) AS percent_used,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY tag IS NOT NULL, lower(tag), budget_id) AS INTEGER) AS rank
FROM j
"""


def budget_status(summary: DataFrame) -> DataFrame:
    """Status band, progress capped at 100 and the amount left or over."""
    return summary.select(
        "budget_id", "user_id", status_band(F.col("percent_used")).alias("status"),
        F.least(F.col("percent_used"), F.lit(100).cast("decimal(22,1)")).cast("decimal(22,1)").alias("progress"),
        F.abs(F.col("remaining")).cast("decimal(18,2)").alias("amount"),
        (F.col("remaining") < 0).alias("is_over"))


BUDGET_STATUS_SQL = f"""
WITH s AS ({BUDGET_SUMMARY_SQL})
SELECT budget_id, user_id,
       CASE WHEN percent_used > 90 THEN 'danger' WHEN percent_used > 75 THEN 'warning' ELSE 'ok' END AS status,
       CAST(least(percent_used, 100.0) AS DECIMAL(22,1)) AS progress,
       CAST(abs(remaining) AS DECIMAL(18,2)) AS amount, remaining < 0 AS is_over
FROM s
"""


def budget_month_history(wallet: Wallet, year: int = 2024) -> DataFrame:
    """Every budget's spending, percent used and band in each month of ``year``."""
    spend = _spending(tag_rows(wallet, SENT, dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1) - TICK), ["user_id", "month"])
    months = F.sequence(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-01").cast("date"),
                        F.expr("INTERVAL 1 MONTH"))
    grid = (wallet.budgets.select("budget_id", "user_id", "monthly_limit", tag_key("tag").alias("key"))
            .withColumn("month", F.explode(months)))
    joined = grid.join(spend, (grid["user_id"] == spend["user_id"]) & (grid["month"] == spend["month"])
                       & grid["key"].eqNullSafe(spend["key"]), "left")
    spent = F.coalesce(spend["spent"], F.lit(0)).cast("decimal(18,2)")
    return (joined.select(grid["budget_id"], grid["month"], grid["user_id"], spent.alias("spent"),
                          grid["monthly_limit"])
            .withColumn("percent_used", percent_used(F.col("spent"), F.col("monthly_limit")))
            .withColumn("status", status_band(F.col("percent_used")))
            .select("budget_id", "month", "user_id", "spent", "percent_used", "status"))


BUDGET_MONTH_HISTORY_SQL = f"""
WITH {_spending_sql("created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'", True)},
m AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month),
g AS (SELECT b.*, m.month FROM budgets b CROSS JOIN m),
j AS (SELECT g.budget_id, g.month, g.user_id, g.monthly_limit, CAST(coalesce(sp.spent, 0) AS DECIMAL(18,2)) AS spent
      FROM g LEFT JOIN sp ON sp.user_id = g.user_id AND sp.month = g.month
                         AND sp.key IS NOT DISTINCT FROM lower(rtrim(g.tag))),
p AS (SELECT *, CAST(round(CAST(spent AS DECIMAL(38,10)) * 100 / monthly_limit, 1) AS DECIMAL(22,1)) AS percent_used FROM j)
SELECT budget_id, month, user_id, spent, percent_used,
       CASE WHEN percent_used > 90 THEN 'danger' WHEN percent_used > 75 THEN 'warning' ELSE 'ok' END AS status
FROM p
"""

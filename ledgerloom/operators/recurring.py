"""Recurring-payment views: schedule lists, due runs, forecasts and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import next_run_after
from ledgerloom.functions.money import sum_money
from ledgerloom.functions.timeutil import as_date, date_lit
from ledgerloom.operators.common import rank_within
from ledgerloom.sources.tables import Wallet

STEP_DAYS = {"daily": 1, "weekly": 7, "biweekly": 14}


def recurring_list(wallet: Wallet) -> DataFrame:
    """Each sender's schedules, active first then by next date, with the active count."""
    recipients = wallet.users.select(F.col("user_id").alias("recipient_user_id"),
                                     F.col("full_name").alias("recipient_name"),
                                     F.col("email").alias("recipient_email"))
    order = [F.col("is_active").desc_nulls_last(), F.col("next_run_date"), F.col("recurring_id")]
    ranked = rank_within(wallet.recurring.withColumnRenamed("sender_user_id", "user_id"), "user_id", order,
                         extra_aggs=[F.count_if(F.col("is_active")).alias("active_count")])
    return (ranked.join(recipients, "recipient_user_id", "left")
            .select("user_id", "recurring_id", "rank", "recipient_user_id", "recipient_name", "recipient_email",
                    "amount", "memo", "tag", "frequency", "next_run_date", "last_run_date", "is_active",
                    "active_count"))


RECURRING_LIST_SQL = """
SELECT r.sender_user_id AS user_id, r.recurring_id,
       CAST(row_number() OVER (PARTITION BY r.sender_user_id ORDER BY r.is_active DESC, r.next_run_date, r.recurring_id) AS INTEGER) AS rank,
       r.recipient_user_id, u.full_name AS recipient_name, u.email AS recipient_email, r.amount, r.memo, r.tag,
       r.frequency, r.next_run_date, r.last_run_date, r.is_active,
       count(*) FILTER (WHERE r.is_active) OVER (PARTITION BY r.sender_user_id) AS active_count
FROM recurring r LEFT JOIN users u ON u.user_id = r.recipient_user_id
"""


def due_recurring(wallet: Wallet, today) -> DataFrame:
    """Active schedules due on ``today`` and the date each moves to after running."""
    day = date_lit(today)
    return (wallet.recurring.filter(F.col("is_active") & (F.col("next_run_date") <= day))
            .select("recurring_id", "sender_user_id", "recipient_user_id", "amount", "frequency",
                    "next_run_date", next_run_after(day, F.col("frequency")).alias("following_date")))


DUE_RECURRING_SQL = """
SELECT recurring_id, sender_user_id, recipient_user_id, amount, frequency, next_run_date,
       CAST(CASE frequency WHEN 'daily' THEN DATE '2025-01-01' + INTERVAL 1 DAY
                           WHEN 'weekly' THEN DATE '2025-01-01' + INTERVAL 7 DAY
                           WHEN 'biweekly' THEN DATE '2025-01-01' + INTERVAL 14 DAY
                           WHEN 'monthly' THEN DATE '2025-01-01' + INTERVAL 1 MONTH END AS DATE) AS following_date
FROM recurring WHERE is_active AND next_run_date <= DATE '2025-01-01'
"""


def recurring_forecast(wallet: Wallet, start, end) -> DataFrame:
    """Every run each active schedule makes if the job runs daily from start to end.

    The first run is on max(next_run_date, start); after a run on d the next
    date is d plus the frequency's step, so later runs follow the same rule
    (monthly steps clamp to the month's end and keep drifting). Runs are
    generated per schedule as arrays; no funds are checked.
    """
    first_day, last_day = as_date(start), as_date(end)
    lo, hi = date_lit(first_day), date_lit(last_day)
    s = (wallet.recurring.filter(F.col("is_active") & F.col("frequency").isin(*STEP_DAYS, "monthly"))
         .withColumn("_d0", F.greatest(F.col("next_run_date"), lo))
         .filter(F.col("_d0") <= hi))
    step = F.when(F.col("frequency") == "daily", 1).when(F.col("frequency") == "weekly", 7).otherwise(14)
    by_days = F.transform(F.sequence(F.lit(0), F.floor(F.datediff(hi, F.col("_d0")) / step).cast("int")),
                          lambda k: F.date_add(F.col("_d0"), k * step))
    months = F.months_between(hi, F.col("_d0")).cast("int") + 1
    by_months = F.filter(
        F.aggregate(F.sequence(F.lit(1), months), F.array(F.col("_d0")),
                    lambda acc, _: F.concat(acc, F.array(F.add_months(F.element_at(acc, -1), 1)))),
        lambda d: d <= hi)
    runs = F.when(F.col("frequency") == "monthly", by_months).otherwise(by_days)
    return s.select("recurring_id", F.explode(runs).alias("run_date"), "sender_user_id",
                    "recipient_user_id", "amount")


def projected_balances(wallet: Wallet, start, end) -> DataFrame:
    """Balance after the forecast runs, the lowest balance on the way, and a short flag."""
    runs = recurring_forecast(wallet, start, end)
    flows = runs.select("run_date", F.inline(F.array(
        F.struct(F.col("sender_user_id").alias("user_id"), (-F.col("amount")).alias("delta")),
        F.struct(F.col("recipient_user_id").alias("user_id"), F.col("amount").alias("delta")))))
    per_day = flows.groupBy("user_id", "run_date").agg(sum_money("delta").alias("net"))
    acct = wallet.accounts.select("user_id", "balance")
    running = Window.partitionBy("user_id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    lowest = (per_day.join(acct, "user_id")
              .withColumn("_level", F.col("balance") + F.sum("net").over(running))
              .groupBy("user_id").agg(F.min("_level").alias("_low")))
    totals = (flows.groupBy("user_id")
              .agg(sum_money(F.when(F.col("delta") > 0, F.col("delta"))).alias("scheduled_in"),
                   sum_money(F.when(F.col("delta") < 0, -F.col("delta"))).alias("scheduled_out")))
    out = (acct.join(totals, "user_id", "left").join(lowest, "user_id", "left")
           .withColumn("scheduled_in", F.coalesce("scheduled_in", F.lit(0)).cast("decimal(18,2)"))
           .withColumn("scheduled_out", F.coalesce("scheduled_out", F.lit(0)).cast("decimal(18,2)"))
           .withColumn("projected", (F.col("balance") + F.col("scheduled_in") - F.col("scheduled_out"))
                       .cast("decimal(18,2)"))
           .withColumn("min_projected", F.least(F.col("balance"), F.coalesce("_low", F.col("balance")))
                       .cast("decimal(18,2)")))
    return (out.withColumn("short", F.col("min_projected") < 0)
            .select("user_id", "balance", "scheduled_in", "scheduled_out", "projected", "min_projected", "short"))

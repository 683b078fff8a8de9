"""Spending statistics over whole transfer tables.

Every function takes a deduplicated ``Wallet`` (each transfer once) and
returns one DataFrame keyed by user. Time bounds of the statistics are
inclusive on both ends. Aggregations are written so Spark combines partial
sums on the map side before shuffling by user, so a user who is party to a
large share of all transfers costs one small partial row per input partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_money
from ledgerloom.functions.text import tag_key
from ledgerloom.functions.timeutil import ts_lit
from ledgerloom.operators.common import RECEIVED, SENT, legs, rank_within, users_with_zero
from ledgerloom.operators.monthly_sums import pair_rows, tag_rows
from ledgerloom.session import checkpointed
from ledgerloom.sources.tables import Wallet

UNCATEGORIZED = "Uncategorized"


def flow_summary(wallet: Wallet, start=None, end=None) -> DataFrame:
    """Total sent, received and net flow per user, zeros for idle users."""
    per_user = (tag_rows(wallet, start=start, end=end).groupBy("user_id")
                .agg(sum_money(F.when(F.col("direction") == SENT, F.col("amount"))).alias("total_sent"),
                     sum_money(F.when(F.col("direction") == RECEIVED, F.col("amount"))).alias("total_received")))
    out = users_with_zero(wallet.users, per_user, ["total_sent", "total_received"])
    return out.withColumn("net_flow", (F.col("total_received") - F.col("total_sent")).cast("decimal(18,2)"))


FLOW_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
l AS (SELECT sender_user_id AS user_id, amount AS sent, CAST(0 AS DECIMAL(18,2)) AS received FROM t
      UNION ALL
      SELECT recipient_user_id, CAST(0 AS DECIMAL(18,2)), amount FROM t)
SELECT u.user_id,
       CAST(coalesce(sum(l.sent), 0) AS DECIMAL(18,2)) AS total_sent,
       CAST(coalesce(sum(l.received), 0) AS DECIMAL(18,2)) AS total_received,
       CAST(coalesce(sum(l.received), 0) - coalesce(sum(l.sent), 0) AS DECIMAL(18,2)) AS net_flow
FROM users u LEFT JOIN l ON l.user_id = u.user_id
GROUP BY u.user_id
"""


def _by_tag(rows: DataFrame) -> DataFrame:
    grouped = (rows
               .groupBy("user_id", tag_key("tag").alias("_key"))
               .agg(F.min("tag").alias("_raw"),
                    sum_money("amount").alias("total"),
                    F.sum("transfer_count").alias("transfer_count")))
    labelled = (grouped
                .withColumn("untagged", F.col("_key").isNull())
                .withColumn("tag", F.coalesce(F.col("_raw"), F.lit(UNCATEGORIZED))))
    w = Window.partitionBy("user_id").orderBy(F.col("total").desc(), F.col("tag").asc(),
                                              F.col("untagged").asc())
    return (labelled.withColumn("rank", F.row_number().over(w))
            .select("user_id", "tag", "untagged", "total", "transfer_count", "rank"))


def spend_by_tag(wallet: Wallet, start=None, end=None) -> DataFrame:
    """Outgoing total and count per sender and tag; untagged kept apart."""
    return _by_tag(tag_rows(wallet, SENT, start, end))


def income_by_tag(wallet: Wallet, start=None, end=None) -> DataFrame:
    """Incoming total and count per recipient and the sender's tag."""
    return _by_tag(tag_rows(wallet, RECEIVED, start, end))


def _by_tag_sql(party: str) -> str:
    return f"""
WITH t AS (SELECT DISTINCT * FROM transfers),
g AS (SELECT {party} AS user_id, lower(rtrim(tag)) AS k, min(tag) AS raw,
             CAST(sum(amount) AS DECIMAL(18,2)) AS total, count(*) AS transfer_count
      FROM t GROUP BY 1, 2),
l AS (SELECT user_id, coalesce(raw, 'Uncategorized') AS tag, k IS NULL AS untagged, total, transfer_count FROM g)
SELECT user_id, tag, untagged, total, transfer_count,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY total DESC, tag ASC, untagged ASC) AS INTEGER) AS rank
FROM l
"""


SPEND_BY_TAG_SQL = _by_tag_sql("sender_user_id")
INCOME_BY_TAG_SQL = _by_tag_sql("recipient_user_id")


def spend_by_counterparty(wallet: Wallet, start=None, end=None) -> DataFrame:
    """Outgoing total per (sender, recipient) with the recipient's name."""
    pairs = (pair_rows(wallet, start, end)
             .groupBy(F.col("sender_user_id").alias("user_id"), "recipient_user_id")
             .agg(sum_money("amount").alias("total")))
    names = wallet.users.select(F.col("user_id").alias("recipient_user_id"),
                                F.col("full_name").alias("recipient_name"))
    ranked = rank_within(pairs, "user_id", [F.col("total").desc(), F.col("recipient_user_id").asc()])
    return (ranked.join(names, "recipient_user_id", "left")
            .select("user_id", "recipient_user_id", "recipient_name", "total", "rank"))


SPEND_BY_COUNTERPARTY_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
p AS (SELECT sender_user_id AS user_id, recipient_user_id, CAST(sum(amount) AS DECIMAL(18,2)) AS total
      FROM t GROUP BY 1, 2)
SELECT p.user_id, p.recipient_user_id, u.full_name AS recipient_name, p.total,
       CAST(row_number() OVER (PARTITION BY p.user_id ORDER BY p.total DESC, p.recipient_user_id) AS INTEGER) AS rank
FROM p LEFT JOIN users u ON u.user_id = p.recipient_user_id
"""


def tag_share(by_tag: DataFrame) -> DataFrame:
    """Each tag's share of the user's total, whole percent and share before it."""
    per_user = Window.partitionBy("user_id")
    before = Window.partitionBy("user_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    with_total = by_tag.withColumn("_t", F.sum("total").over(per_user)).filter(F.col("_t") > 0)
    return (with_total
            .withColumn("share", F.col("total").cast("double") / F.col("_t").cast("double"))
            .withColumn("percent", F.round(F.col("total") * 100 / F.col("_t"), 0).cast("int"))
            .withColumn("cumulative_before", F.coalesce(F.sum("share").over(before), F.lit(0.0)))
            .select("user_id", "tag", "untagged", "rank", "share", "percent", "cumulative_before"))


TAG_SHARE_SQL = f"""
WITH s AS ({SPEND_BY_TAG_SQL}),
x AS (SELECT *, sum(total) OVER (PARTITION BY user_id) AS t FROM s)
SELECT user_id, tag, untagged, rank,
       CAST(total AS DOUBLE) / CAST(t AS DOUBLE) AS share,
       CAST(round(total * 100 / t) AS INTEGER) AS percent,
       coalesce(sum(CAST(total AS DOUBLE) / CAST(t AS DOUBLE)) OVER (
           PARTITION BY user_id ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)
         AS cumulative_before
FROM x WHERE t > 0
"""


def trailing_stats(wallet: Wallet, as_of, days: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """Sent, received and net per user for each trailing period (no upper bound).

    One scan bounded below by the longest period; each leg is exploded into
    the periods it falls in, so all periods aggregate in a single pass.
    """
    periods = sorted(set(int(d) for d in days))
    per = (legs(_in_trailing_periods(wallet.transfers, as_of, periods), ["days"]).groupBy("user_id", "days")
           .agg(sum_money(F.when(F.col("direction") == SENT, F.col("amount"))).alias("total_sent"),
                sum_money(F.when(F.col("direction") == RECEIVED, F.col("amount"))).alias("total_received")))
    grid = wallet.users.select("user_id", F.explode(F.array(*[F.lit(d) for d in periods])).alias("days"))
    out = grid.join(per, ["user_id", "days"], "left")
    for c in ("total_sent", "total_received"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)"))
    return (out.withColumn("net_flow", (F.col("total_received") - F.col("total_sent")).cast("decimal(18,2)"))
            .select("user_id", F.col("days").cast("int"), "total_sent", "total_received", "net_flow"))


def _in_trailing_periods(transfers: DataFrame, as_of, periods: Sequence[int]) -> DataFrame:
    """Each transfer once per trailing period (``days``) that it falls in."""
    as_of_dt = dt.datetime.fromisoformat(str(as_of))
    starts = {d: as_of_dt - dt.timedelta(days=d) for d in periods}
    inside = F.filter(F.array(*[F.lit(d) for d in periods]), lambda d: F.col("created_at") >= _period_start(d, starts))
    return (transfers.filter(F.col("created_at") >= ts_lit(starts[max(periods)]))
            .withColumn("days", F.explode(inside)))


def _period_start(d: Column, starts: dict[int, dt.datetime]) -> Column:
    expr = None
    for days, start in starts.items():
        expr = (F.when(d == days, ts_lit(start)) if expr is None
                else expr.when(d == days, ts_lit(start)))
    return expr


TRAILING_STATS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
p AS (SELECT unnest([7, 30, 90]) AS days),
l AS (SELECT sender_user_id AS user_id, amount AS sent, CAST(0 AS DECIMAL(18,2)) AS received, created_at FROM t
      UNION ALL SELECT recipient_user_id, CAST(0 AS DECIMAL(18,2)), amount, created_at FROM t),
a AS (SELECT l.user_id, p.days, sum(sent) AS s, sum(received) AS r
      FROM l JOIN p ON l.created_at >= TIMESTAMP '2025-01-01 00:00:00' - to_days(CAST(p.days AS INTEGER))
      GROUP BY 1, 2)
SELECT u.user_id, CAST(p.days AS INTEGER) AS days,
       CAST(coalesce(a.s, 0) AS DECIMAL(18,2)) AS total_sent,
       CAST(coalesce(a.r, 0) AS DECIMAL(18,2)) AS total_received,
       CAST(coalesce(a.r, 0) - coalesce(a.s, 0) AS DECIMAL(18,2)) AS net_flow
FROM users u CROSS JOIN p LEFT JOIN a ON a.user_id = u.user_id AND a.days = p.days
"""


def user_statistics(wallet: Wallet, user_ids: Sequence[int], as_of, days: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """The statistics screen of some users: one row per user, trailing period, section and rank.

    Sections: ``summary`` (Sent, Received, Net; also for users without transfers),
    ``spending`` and ``income`` by tag, ``recipients`` by name. Only the users'
    own transfers are read, once for all sections and periods.
    """
    ids, periods = sorted({int(u) for u in user_ids}), sorted({int(d) for d in days})
    moves = (legs(_in_trailing_periods(wallet.of_users(ids).transfers, as_of, periods), ["days", "tag"])
             .filter(F.col("user_id").isin(ids)))
    sums = [sum_money("amount").alias("total"), F.count(F.lit(1)).alias("transfer_count")]
    sent = F.col("direction") == SENT
    tags = (moves.groupBy("user_id", "days", "direction", tag_key("tag").alias("_key")).agg(F.min("tag").alias("_tag"), *sums)
            .select("user_id", "days", F.when(sent, "spending").otherwise("income").alias("section"),
                    F.coalesce("_tag", F.lit(UNCATEGORIZED)).alias("_tag"), F.col("_key").isNull().alias("_untagged"),
                    F.lit(None).cast("bigint").alias("_recipient"), "total", "transfer_count")
            .transform(checkpointed))
    recipients = (moves.filter(sent).groupBy("user_id", "days", F.col("counterparty_user_id").alias("_recipient")).agg(*sums)
                  .withColumn("section", F.lit("recipients")))
    listed = tags.unionByName(recipients, allowMissingColumns=True).withColumn("_list", F.struct("user_id", "days", "section"))
    ranked = rank_within(listed, "_list", [F.desc("total"), F.asc("_tag"), F.asc("_untagged"), F.asc("_recipient")])
    names = wallet.users.select(F.col("user_id").alias("_recipient"), "full_name")
    lists = (ranked.join(names, "_recipient", "left")
             .select("user_id", "days", "section", "rank", F.coalesce("_tag", "full_name").alias("label"), "total", "transfer_count"))

    def of(section: str, column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("section") == section, F.col(column))), F.lit(0))

    totals = tags.groupBy("user_id", "days").agg(*[of(s, c).alias(f"{s}_{c}") for s in ("spending", "income")
                                                   for c in ("total", "transfer_count")])
    grid = (wallet.spark.range(1).select(F.explode(F.array(*[F.lit(u).cast("bigint") for u in ids])).alias("user_id"))
            .withColumn("days", F.explode(F.array(*[F.lit(d) for d in periods]))))
    out, into = (F.coalesce(f"{s}_total", F.lit(0)) for s in ("spending", "income"))
    n_out, n_in = (F.coalesce(f"{s}_transfer_count", F.lit(0)) for s in ("spending", "income"))
    lines = [F.struct(F.lit(rank).alias("rank"), F.lit(label).alias("label"), total.cast("decimal(18,2)").alias("total"),
                      n.cast("bigint").alias("transfer_count"))
             for rank, label, total, n in ((1, "Sent", out, n_out), (2, "Received", into, n_in), (3, "Net", into - out, n_out + n_in))]
    summary = (grid.join(totals, ["user_id", "days"], "left")
               .select("user_id", "days", F.lit("summary").alias("section"), F.inline(F.array(*lines))))
    return summary.unionByName(lists)


USER_STATISTICS_SQL = """
WITH p AS (SELECT CAST(u AS BIGINT) AS user_id, CAST(d AS INTEGER) AS days
           FROM unnest([1, 2, 3, 4, 5, 6, 7, 8]) a(u) CROSS JOIN unnest([7, 30, 90]) b(d)),
t AS (SELECT DISTINCT * FROM transfers),
l AS (SELECT p.*, t.sender_user_id = p.user_id AS sent, t.recipient_user_id, t.amount, t.tag
      FROM p JOIN t ON p.user_id IN (t.sender_user_id, t.recipient_user_id)
       AND t.created_at >= TIMESTAMP '2025-01-01 00:00:00' - to_days(p.days)),
s AS (SELECT p.user_id, p.days, coalesce(sum(amount) FILTER (sent), 0) AS o, coalesce(sum(amount) FILTER (NOT sent), 0) AS i,
             count(*) FILTER (sent) AS no, count(*) FILTER (NOT sent) AS ni
      FROM p LEFT JOIN l ON l.user_id = p.user_id AND l.days = p.days GROUP BY 1, 2),
g AS (SELECT user_id, days, CASE WHEN sent THEN 'spending' ELSE 'income' END AS section,
             coalesce(min(tag), 'Uncategorized') AS label, lower(rtrim(tag)) IS NULL AS untagged, 0 AS other,
             sum(amount) AS total, count(*) AS n
      FROM l GROUP BY user_id, days, sent, lower(rtrim(tag))
      UNION ALL
      SELECT l.user_id, l.days, 'recipients', min(u.full_name), NULL, recipient_user_id, sum(amount), count(*)
      FROM l LEFT JOIN users u ON u.user_id = l.recipient_user_id WHERE sent GROUP BY l.user_id, l.days, recipient_user_id)
SELECT user_id, days, 'summary' AS section, 1 AS rank, 'Sent' AS label, CAST(o AS DECIMAL(18,2)) AS total, no AS transfer_count FROM s
UNION ALL SELECT user_id, days, 'summary', 2, 'Received', CAST(i AS DECIMAL(18,2)), ni FROM s
UNION ALL SELECT user_id, days, 'summary', 3, 'Net', CAST(i - o AS DECIMAL(18,2)), no + ni FROM s
UNION ALL SELECT user_id, days, section, CAST(row_number() OVER (PARTITION BY user_id, days, section ORDER BY total DESC,
    CASE WHEN section = 'recipients' THEN NULL ELSE label END, untagged, other) AS INTEGER), label, CAST(total AS DECIMAL(18,2)), n FROM g
"""


def monthly_spend_by_tag(wallet: Wallet) -> DataFrame:
    """Outgoing spending per sender, calendar month and tag (variants merged)."""
    grouped = (tag_rows(wallet, SENT)
               .groupBy("user_id", "month", tag_key("tag").alias("_key"))
               .agg(F.min("tag").alias("_raw"), sum_money("amount").alias("total"),
                    F.sum("transfer_count").alias("transfer_count")))
    return grouped.select("user_id", "month",
                          F.coalesce("_raw", F.lit(UNCATEGORIZED)).alias("tag"),
                          F.col("_key").isNull().alias("untagged"), "total", "transfer_count")


MONTHLY_SPEND_BY_TAG_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers)
SELECT sender_user_id AS user_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
       coalesce(min(tag), 'Uncategorized') AS tag, lower(rtrim(tag)) IS NULL AS untagged,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total, count(*) AS transfer_count
FROM t GROUP BY sender_user_id, date_trunc('month', created_at), lower(rtrim(tag))
"""


def daily_ledger_volume(wallet: Wallet) -> DataFrame:
    """System-wide count, total, largest amount and distinct parties per day."""
    return (wallet.transfers.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("transfer_count"),
                 sum_money("amount").alias("total_amount"),
                 F.max("amount").alias("max_amount"),
                 F.countDistinct("sender_user_id").alias("distinct_senders"),
                 F.countDistinct("recipient_user_id").alias("distinct_recipients")))


DAILY_LEDGER_VOLUME_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers)
SELECT CAST(created_at AS DATE) AS day, count(*) AS transfer_count,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount, max(amount) AS max_amount,
       count(DISTINCT sender_user_id) AS distinct_senders,
       count(DISTINCT recipient_user_id) AS distinct_recipients
FROM t GROUP BY 1
"""


def top_recipients(wallet: Wallet, k: int = 100) -> DataFrame:
    """The k users receiving the most money, with their share of all value."""
    per = (tag_rows(wallet, RECEIVED).groupBy("user_id")
           .agg(sum_money("amount").alias("received"), F.sum("transfer_count").alias("transfer_count"))
           .transform(checkpointed))
    grand_total = per.agg(F.sum("received")).first()[0]
    order = [F.col("received").desc(), F.col("user_id").asc()]
    top = per.orderBy(*order).limit(k)
    names = wallet.users.select("user_id", "full_name")
    share = (F.col("received").cast("double") / F.lit(float(grand_total)) if grand_total
             else F.lit(None).cast("double"))
    return (top.join(names, "user_id", "left")
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "user_id", "full_name", "received", "transfer_count",
                    share.alias("share")))


TOP_RECIPIENTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
r AS (SELECT recipient_user_id AS user_id, CAST(sum(amount) AS DECIMAL(18,2)) AS received,
             count(*) AS transfer_count FROM t GROUP BY 1),
k AS (SELECT *, row_number() OVER (ORDER BY received DESC, user_id) AS rnk FROM r)
SELECT CAST(rnk AS INTEGER) AS rank, k.user_id, u.full_name, received, transfer_count,
       CAST(received AS DOUBLE) / (SELECT CAST(sum(amount) AS DOUBLE) FROM t) AS share
FROM k LEFT JOIN users u ON u.user_id = k.user_id WHERE rnk <= 100
"""


def pair_net_positions(wallet: Wallet) -> DataFrame:
    """Totals each way and the net between every pair of users who transferred."""
    forward = F.col("sender_user_id") < F.col("recipient_user_id")

    def count(way: Column) -> Column:
        return F.coalesce(F.sum(F.when(way, F.col("transfer_count"))), F.lit(0))

    return (pair_rows(wallet).groupBy(F.least("sender_user_id", "recipient_user_id").alias("user_a"),
                      F.greatest("sender_user_id", "recipient_user_id").alias("user_b"))
            .agg(sum_money(F.when(forward, F.col("amount"))).alias("a_to_b"),
                 sum_money(F.when(~forward, F.col("amount"))).alias("b_to_a"),
                 count(forward).alias("a_to_b_count"),
                 count(~forward).alias("b_to_a_count"))
            .withColumn("net", (F.col("a_to_b") - F.col("b_to_a")).cast("decimal(18,2)"))
            .withColumn("reciprocal", (F.col("a_to_b_count") > 0) & (F.col("b_to_a_count") > 0)))


PAIR_NET_POSITIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
g AS (SELECT least(sender_user_id, recipient_user_id) AS user_a,
             greatest(sender_user_id, recipient_user_id) AS user_b,
             CAST(coalesce(sum(CASE WHEN sender_user_id < recipient_user_id THEN amount END), 0) AS DECIMAL(18,2)) AS a_to_b,
             CAST(coalesce(sum(CASE WHEN sender_user_id > recipient_user_id THEN amount END), 0) AS DECIMAL(18,2)) AS b_to_a,
             count(*) FILTER (WHERE sender_user_id < recipient_user_id) AS a_to_b_count,
             count(*) FILTER (WHERE sender_user_id > recipient_user_id) AS b_to_a_count
      FROM t GROUP BY 1, 2)
SELECT *, CAST(a_to_b - b_to_a AS DECIMAL(18,2)) AS net, a_to_b_count > 0 AND b_to_a_count > 0 AS reciprocal FROM g
"""


def user_activity_summary(wallet: Wallet) -> DataFrame:
    """First and last transfer, counts each way, counterparties and active days."""
    per = (legs(wallet.transfers).groupBy("user_id")
           .agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
                F.count_if(F.col("direction") == SENT).alias("sent_count"),
                F.count_if(F.col("direction") == RECEIVED).alias("received_count"),
                F.countDistinct("counterparty_user_id").alias("counterparties"),
                F.countDistinct(F.to_date("created_at")).alias("active_days")))
    return users_with_zero(wallet.users, per, [],
                           ["sent_count", "received_count", "counterparties", "active_days"]).select(
        "user_id", "first_at", "last_at", "sent_count", "received_count", "counterparties", "active_days")


USER_ACTIVITY_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
l AS (SELECT sender_user_id AS user_id, recipient_user_id AS cp, 1 AS s, 0 AS r, created_at FROM t
      UNION ALL SELECT recipient_user_id, sender_user_id, 0, 1, created_at FROM t)
SELECT u.user_id, min(l.created_at) AS first_at, max(l.created_at) AS last_at,
       CAST(coalesce(sum(l.s), 0) AS BIGINT) AS sent_count, CAST(coalesce(sum(l.r), 0) AS BIGINT) AS received_count,
       count(DISTINCT l.cp) AS counterparties, count(DISTINCT CAST(l.created_at AS DATE)) AS active_days
FROM users u LEFT JOIN l ON l.user_id = u.user_id GROUP BY u.user_id
"""


def tag_variants_report(wallet: Wallet) -> DataFrame:
    """Raw spellings of tags whose key (lower case, no trailing spaces) has several."""
    tx = (wallet.transfers.filter(F.col("tag").isNotNull()).groupBy(F.col("tag").alias("raw_tag"))
          .agg(F.count(F.lit(1)).alias("transfer_count")))
    bd = (wallet.budgets.filter(F.col("tag").isNotNull()).groupBy(F.col("tag").alias("raw_tag"))
          .agg(F.count(F.lit(1)).alias("budget_count")))
    raw = (tx.join(bd, "raw_tag", "full")
           .withColumn("tag_key", tag_key("raw_tag"))
           .withColumn("transfer_count", F.coalesce("transfer_count", F.lit(0)).cast("bigint"))
           .withColumn("budget_count", F.coalesce("budget_count", F.lit(0)).cast("bigint")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("tag_key"))
    return (raw.withColumn("_n", spellings).filter(F.col("_n") >= 2)
            .select("tag_key", "raw_tag", "transfer_count", "budget_count"))


TAG_VARIANTS_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
tx AS (SELECT tag AS raw_tag, count(*) AS transfer_count FROM t WHERE tag IS NOT NULL GROUP BY 1),
bd AS (SELECT tag AS raw_tag, count(*) AS budget_count FROM budgets WHERE tag IS NOT NULL GROUP BY 1),
r AS (SELECT coalesce(tx.raw_tag, bd.raw_tag) AS raw_tag,
             CAST(coalesce(transfer_count, 0) AS BIGINT) AS transfer_count,
             CAST(coalesce(budget_count, 0) AS BIGINT) AS budget_count
      FROM tx FULL OUTER JOIN bd ON tx.raw_tag = bd.raw_tag),
k AS (SELECT lower(rtrim(raw_tag)) AS tag_key, * FROM r)
SELECT tag_key, raw_tag, transfer_count, budget_count FROM k
WHERE tag_key IN (SELECT tag_key FROM k GROUP BY 1 HAVING count(*) >= 2)
"""


def dormant_accounts(wallet: Wallet, as_of, window_days: int = 90) -> DataFrame:
    """Accounts whose user made or received no transfer in the window before ``as_of``."""
    as_of_dt = dt.datetime.fromisoformat(str(as_of))
    since = as_of_dt - dt.timedelta(days=window_days)
    last = (legs(wallet.transfers.filter(F.col("created_at") < ts_lit(as_of_dt)))
            .groupBy("user_id").agg(F.max("created_at").alias("last_transfer_at")))
    return (wallet.accounts.select("user_id", "account_id", "balance")
            .join(last, "user_id", "left")
            .filter(F.col("last_transfer_at").isNull() | (F.col("last_transfer_at") < ts_lit(since)))
            .withColumn("idle_days", F.datediff(F.lit(as_of_dt.date().isoformat()).cast("date"),
                                                F.to_date("last_transfer_at")).cast("int")))


DORMANT_ACCOUNTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers WHERE created_at < TIMESTAMP '2025-01-01 00:00:00'),
l AS (SELECT sender_user_id AS user_id, created_at FROM t UNION ALL SELECT recipient_user_id, created_at FROM t),
m AS (SELECT user_id, max(created_at) AS last_transfer_at FROM l GROUP BY 1)
SELECT a.user_id, a.account_id, a.balance, m.last_transfer_at,
       CAST(date_diff('day', CAST(m.last_transfer_at AS DATE), DATE '2025-01-01') AS INTEGER) AS idle_days
FROM accounts a LEFT JOIN m ON m.user_id = a.user_id
WHERE m.last_transfer_at IS NULL OR m.last_transfer_at < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY
"""

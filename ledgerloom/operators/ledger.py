"""Ledger views and the double-entry building blocks.

Reads answer for every user at once. The audit trail is joined to users
through ``accounts`` (one account per user). Ranking per user keeps ties
deterministic by breaking them on ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_money
from ledgerloom.functions.timeutil import ts_lit
from ledgerloom.operators.common import (RECEIVED, SENT, global_positions, legs, rank_within,
                                        running_sum_within, top_n_per_key, users_with_zero)
from ledgerloom.operators.monthly_sums import tag_rows
from ledgerloom.sources.tables import Wallet

BALANCE_UPDATED = "BALANCE_UPDATED"


def recent_transfers(wallet: Wallet, n: int = 10) -> DataFrame:
    """Each user's n latest transfers, sent or received, newest first."""
    ranked = top_n_per_key(
        legs(wallet.transfers, extra=["memo"]), "user_id",
        [F.col("created_at").desc(), F.col("transfer_id").desc(),
         F.when(F.col("direction") == SENT, 0).otherwise(1)], n)
    cp = wallet.users.select(F.col("user_id").alias("counterparty_user_id"),
                             F.col("full_name").alias("counterparty_name"),
                             F.col("email").alias("counterparty_email"))
    return (ranked.join(cp, "counterparty_user_id", "left")
            .select("user_id", F.col("rank").cast("int"), "transfer_id", "direction",
                    "counterparty_user_id", "counterparty_name", "counterparty_email",
                    "amount", "memo", "created_at"))


RECENT_TRANSFERS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
l AS (SELECT sender_user_id AS user_id, transfer_id, 'Sent' AS direction, recipient_user_id AS cp,
             amount, memo, created_at, 0 AS o FROM t
      UNION ALL
      SELECT recipient_user_id, transfer_id, 'Received', sender_user_id, amount, memo, created_at, 1 FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, transfer_id DESC, o) AS rnk FROM l)
SELECT r.user_id, CAST(rnk AS INTEGER) AS rank, transfer_id, direction, cp AS counterparty_user_id,
       u.full_name AS counterparty_name, u.email AS counterparty_email, amount, memo, r.created_at
FROM r LEFT JOIN users u ON u.user_id = r.cp WHERE rnk <= 10
"""


def recent_totals(wallet: Wallet, n: int = 10) -> DataFrame:
    """Sent and received totals over only each user's n latest transfers."""
    recent = recent_transfers(wallet, n)
    per = (recent.groupBy("user_id")
           .agg(sum_money(F.when(F.col("direction") == SENT, F.col("amount"))).alias("sent_total"),
                sum_money(F.when(F.col("direction") == RECEIVED, F.col("amount"))).alias("received_total"),
                F.count(F.lit(1)).alias("transfer_count")))
    out = users_with_zero(wallet.users, per, ["sent_total", "received_total"], ["transfer_count"])
    return out.withColumn("transfer_count", F.col("transfer_count").cast("int"))


RECENT_TOTALS_SQL = f"""
WITH r AS ({RECENT_TRANSFERS_SQL})
SELECT u.user_id,
       CAST(coalesce(sum(CASE WHEN direction = 'Sent' THEN amount END), 0) AS DECIMAL(18,2)) AS sent_total,
       CAST(coalesce(sum(CASE WHEN direction = 'Received' THEN amount END), 0) AS DECIMAL(18,2)) AS received_total,
       CAST(count(r.transfer_id) AS INTEGER) AS transfer_count
FROM users u LEFT JOIN r ON r.user_id = u.user_id GROUP BY u.user_id
"""


def recent_audit(wallet: Wallet, n: int = 10) -> DataFrame:
    """Each user's n latest balance changes, newest first.

    The n latest rows per account are taken before the join to accounts, so a
    very busy account sends only n rows into the join.
    """
    order = [F.col("action_date").desc(), F.col("audit_id").desc()]
    per_account = top_n_per_key(wallet.audit_logs, "account_id", order, n, "_r").drop("_r")
    joined = per_account.join(wallet.accounts.select("account_id", "user_id"), "account_id")
    return (top_n_per_key(joined, "user_id", order, n)
            .select("user_id", F.col("rank").cast("int"), "audit_id", "account_id", "old_balance",
                    "new_balance", "delta", "action_label", "action_date"))


RECENT_AUDIT_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_logs),
j AS (SELECT ac.user_id, a.* FROM a JOIN accounts ac ON ac.account_id = a.account_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY action_date DESC, audit_id DESC) AS rnk FROM j)
SELECT user_id, CAST(rnk AS INTEGER) AS rank, audit_id, account_id, old_balance, new_balance, delta,
       action_label, action_date
FROM r WHERE rnk <= 10
"""


def balance_history(wallet: Wallet, start=None, end=None) -> DataFrame:
    """Opening point at account creation, then the balance after each audited change.

    The opening balance is the current balance minus all of the account's
    deltas, whatever the bounds. Points are ranked oldest first, the opening
    point first on a tie, then by audit id. Ranks come from one distributed
    sort (``rank_within``), so a very busy account is spread over many tasks.
    """
    accounts = wallet.accounts.select("account_id", "user_id", "balance", "created_at")
    audit = wallet.audit_logs
    net = audit.groupBy("account_id").agg(sum_money("delta").alias("_net"))
    opening = (accounts.join(net, "account_id", "left")
               .select("user_id", F.col("created_at").alias("point_time"),
                       (F.col("balance") - F.coalesce(F.col("_net"), F.lit(0))).cast("decimal(18,2)").alias("balance"),
                       F.lit(None).cast("bigint").alias("audit_id"), F.lit(0).alias("_o")))
    bounded = audit
    if start is not None:
        bounded = bounded.filter(F.col("action_date") >= ts_lit(start))
    if end is not None:
        bounded = bounded.filter(F.col("action_date") <= ts_lit(end))
    points = (bounded.join(accounts.select("account_id", "user_id"), "account_id")
              .select("user_id", F.col("action_date").alias("point_time"),
                      F.col("new_balance").alias("balance"), "audit_id", F.lit(1).alias("_o")))
    ranked = rank_within(opening.unionByName(points), "user_id",
                         [F.col("point_time"), F.col("_o"), F.col("audit_id")])
    return ranked.select("user_id", "rank", "point_time", "balance", "audit_id")


BALANCE_HISTORY_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_logs),
n AS (SELECT account_id, sum(delta) AS net FROM a GROUP BY 1),
p AS (SELECT ac.user_id, ac.created_at AS point_time,
             CAST(ac.balance - coalesce(n.net, 0) AS DECIMAL(18,2)) AS balance,
             CAST(NULL AS BIGINT) AS audit_id, 0 AS o
      FROM accounts ac LEFT JOIN n ON n.account_id = ac.account_id
      UNION ALL
      SELECT ac.user_id, a.action_date, a.new_balance, a.audit_id, 1
      FROM a JOIN accounts ac ON ac.account_id = a.account_id)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY point_time, o, audit_id) AS INTEGER) AS rank,
       point_time, balance, audit_id
FROM p
"""


def balance_trend(history: DataFrame) -> DataFrame:
    """Sparkline scaling of balance histories with at least two points.

    The per-user point count, minimum and maximum are one map-side-combined
    aggregate joined back to the points, not windows over each user's history.
    """
    span = F.col("max_balance") - F.col("min_balance")
    per_user = history.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"),
                                              F.min("balance").alias("min_balance"),
                                              F.max("balance").alias("max_balance"))
    return (history.join(per_user.filter(F.col("_n") >= 2), "user_id")
            .withColumn("_span", F.when(span == 0, F.lit(1)).otherwise(span).cast("double"))
            .withColumn("position", (F.col("rank") - 1).cast("double") / (F.col("_n") - 1).cast("double"))
            .withColumn("level", (F.col("balance") - F.col("min_balance")).cast("double") / F.col("_span"))
            .select("user_id", "rank", "balance", "min_balance", "max_balance", "position", "level"))


BALANCE_TREND_SQL = f"""
WITH h AS ({BALANCE_HISTORY_SQL}),
x AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
             min(balance) OVER (PARTITION BY user_id) AS min_balance,
             max(balance) OVER (PARTITION BY user_id) AS max_balance FROM h)
SELECT user_id, rank, balance, min_balance, max_balance,
       CAST(rank - 1 AS DOUBLE) / CAST(n - 1 AS DOUBLE) AS position,
       CAST(balance - min_balance AS DOUBLE) /
         CASE WHEN max_balance = min_balance THEN 1.0 ELSE CAST(max_balance - min_balance AS DOUBLE) END AS level
FROM x WHERE n >= 2
"""


def ledger_reconciliation(wallet: Wallet) -> DataFrame:
    """Stored balance against the audit trail of every account."""
    per = (wallet.audit_logs.groupBy("account_id")
           .agg(F.count(F.lit(1)).alias("audit_rows"),
                sum_money("delta").alias("audit_net"),
                F.max_by("new_balance", F.struct("action_date", "audit_id")).alias("last_new_balance")))
    out = (wallet.accounts.select("account_id", "user_id", "balance")
           .join(per, "account_id", "left")
           .withColumn("audit_rows", F.coalesce("audit_rows", F.lit(0)).cast("bigint"))
           .withColumn("audit_net", F.coalesce("audit_net", F.lit(0)).cast("decimal(18,2)")))
    return (out.withColumn("implied_opening", (F.col("balance") - F.col("audit_net")).cast("decimal(18,2)"))
            .withColumn("matches", F.when(F.col("audit_rows") > 0, F.col("last_new_balance") == F.col("balance")))
            .select("account_id", "user_id", "balance", "audit_rows", "audit_net", "last_new_balance",
                    "implied_opening", "matches"))


LEDGER_RECONCILIATION_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_logs),
p AS (SELECT account_id, count(*) AS audit_rows, sum(delta) AS net,
             arg_max(new_balance, (action_date, audit_id)) AS last_new_balance FROM a GROUP BY 1)
SELECT ac.account_id, ac.user_id, ac.balance, CAST(coalesce(p.audit_rows, 0) AS BIGINT) AS audit_rows,
       CAST(coalesce(p.net, 0) AS DECIMAL(18,2)) AS audit_net, p.last_new_balance,
       CAST(ac.balance - coalesce(p.net, 0) AS DECIMAL(18,2)) AS implied_opening,
       CASE WHEN p.audit_rows > 0 THEN p.last_new_balance = ac.balance END AS matches
FROM accounts ac LEFT JOIN p ON p.account_id = ac.account_id
"""


def audit_chain_breaks(wallet: Wallet) -> DataFrame:
    """Audit rows whose old balance is not the account's previous new balance.

    Rows get positions in one distributed sort on (account, action_date,
    audit_id); a row's predecessor is the row one position earlier when it
    belongs to the same account, found by an equi-join on position, so a very
    busy account is not one task's window.
    """
    placed = global_positions(wallet.audit_logs.select("account_id", "audit_id", "old_balance", "new_balance",
                                                       "action_date"),
                              [F.col("account_id"), F.col("action_date"), F.col("audit_id")], "_pos")
    previous = placed.select((F.col("_pos") + 1).alias("_pos"), F.col("account_id").alias("_prev_account"),
                             F.col("audit_id").alias("previous_audit_id"),
                             F.col("new_balance").alias("expected_old"))
    return (placed.join(previous, "_pos")
            .filter((F.col("_prev_account") == F.col("account_id")) & (F.col("old_balance") != F.col("expected_old")))
            .select("account_id", "audit_id", "previous_audit_id", "old_balance", "expected_old",
                    (F.col("old_balance") - F.col("expected_old")).cast("decimal(18,2)").alias("gap")))


AUDIT_CHAIN_BREAKS_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_logs),
x AS (SELECT *, lag(audit_id) OVER w AS previous_audit_id, lag(new_balance) OVER w AS expected_old
      FROM a WINDOW w AS (PARTITION BY account_id ORDER BY action_date, audit_id))
SELECT account_id, audit_id, previous_audit_id, old_balance, expected_old,
       CAST(old_balance - expected_old AS DECIMAL(18,2)) AS gap
FROM x WHERE previous_audit_id IS NOT NULL AND old_balance <> expected_old
"""


def transfer_audit_daily_diff(wallet: Wallet) -> DataFrame:
    """Account-days whose transfer net differs from the audit net.

    Transfers are summed per (user, day) before meeting accounts, so the join
    sees one row per user-day however busy the user is.
    """
    tx = (legs(wallet.transfers).groupBy("user_id", F.to_date("created_at").alias("day"))
          .agg(sum_money("delta").alias("transfer_net"))
          .join(wallet.accounts.select("account_id", "user_id"), "user_id")
          .groupBy("account_id", "day").agg(sum_money("transfer_net").alias("transfer_net")))
    au = (wallet.audit_logs.groupBy("account_id", F.to_date("action_date").alias("day"))
          .agg(sum_money("delta").alias("audit_net")))
    return (tx.join(au, ["account_id", "day"], "full")
            .withColumn("transfer_net", F.coalesce("transfer_net", F.lit(0)).cast("decimal(18,2)"))
            .withColumn("audit_net", F.coalesce("audit_net", F.lit(0)).cast("decimal(18,2)"))
            .filter(F.col("transfer_net") != F.col("audit_net"))
            .withColumn("difference", (F.col("audit_net") - F.col("transfer_net")).cast("decimal(18,2)"))
            .select("account_id", "day", "transfer_net", "audit_net", "difference"))


TRANSFER_AUDIT_DAILY_DIFF_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
a AS (SELECT DISTINCT * FROM audit_logs),
l AS (SELECT sender_user_id AS user_id, -amount AS d, CAST(created_at AS DATE) AS day FROM t
      UNION ALL SELECT recipient_user_id, amount, CAST(created_at AS DATE) FROM t),
tx AS (SELECT ac.account_id, l.day, sum(l.d) AS transfer_net FROM l JOIN accounts ac ON ac.user_id = l.user_id GROUP BY 1, 2),
au AS (SELECT account_id, CAST(action_date AS DATE) AS day, sum(delta) AS audit_net FROM a GROUP BY 1, 2),
j AS (SELECT coalesce(tx.account_id, au.account_id) AS account_id, coalesce(tx.day, au.day) AS day,
             CAST(coalesce(transfer_net, 0) AS DECIMAL(18,2)) AS transfer_net,
             CAST(coalesce(audit_net, 0) AS DECIMAL(18,2)) AS audit_net
      FROM tx FULL OUTER JOIN au ON tx.account_id = au.account_id AND tx.day = au.day)
SELECT *, CAST(audit_net - transfer_net AS DECIMAL(18,2)) AS difference FROM j WHERE transfer_net <> audit_net
"""


def monthly_statements(wallet: Wallet, year: int = 2024) -> DataFrame:
    """Opening, sent, received and closing per user and month of ``year``.

    Flows are summed per (user, month) first; the twelve months of each user
    then form a tiny running sum.
    """
    first = dt.date(year, 1, 1)
    per_month = (tag_rows(wallet)
                 .groupBy("user_id", "month")
                 .agg(sum_money(F.when(F.col("direction") == SENT, F.col("amount"))).alias("sent"),
                      sum_money(F.when(F.col("direction") == RECEIVED, F.col("amount"))).alias("received")))
    totals = (per_month.groupBy("user_id")
              .agg(sum_money(F.col("received") - F.col("sent")).alias("_all"),
                   sum_money(F.when(F.col("month") < F.lit(first.isoformat()).cast("date"),
                                    F.col("received") - F.col("sent"))).alias("_before")))
    months = F.sequence(F.lit(first.isoformat()).cast("date"),
                        F.lit(dt.date(year, 12, 1).isoformat()).cast("date"), F.expr("INTERVAL 1 MONTH"))
    grid = (wallet.accounts.select("user_id", "balance")
            .withColumn("month", F.explode(months)))
    in_year = per_month.filter(F.year("month") == year)
    running = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    out = (grid.join(totals, "user_id", "left").join(in_year, ["user_id", "month"], "left")
           .withColumn("sent", F.coalesce("sent", F.lit(0)).cast("decimal(18,2)"))
           .withColumn("received", F.coalesce("received", F.lit(0)).cast("decimal(18,2)"))
           .withColumn("_start", F.col("balance") - F.coalesce("_all", F.lit(0)) + F.coalesce("_before", F.lit(0)))
           .withColumn("_prior", F.coalesce(F.sum(F.col("received") - F.col("sent")).over(running), F.lit(0)))
           .withColumn("opening", (F.col("_start") + F.col("_prior")).cast("decimal(18,2)"))
           .withColumn("closing", (F.col("opening") + F.col("received") - F.col("sent")).cast("decimal(18,2)")))
    return out.select("user_id", "month", "opening", "sent", "received", "closing")


MONTHLY_STATEMENTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
l AS (SELECT sender_user_id AS user_id, -amount AS d, amount AS s, CAST(0 AS DECIMAL(18,2)) AS r, created_at FROM t
      UNION ALL SELECT recipient_user_id, amount, CAST(0 AS DECIMAL(18,2)), amount, created_at FROM t),
m AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month),
g AS (SELECT ac.user_id, ac.balance, m.month FROM accounts ac CROSS JOIN m),
tot AS (SELECT user_id, sum(d) AS net FROM l GROUP BY 1)
SELECT g.user_id, g.month,
       CAST(g.balance - coalesce(tot.net, 0)
            + coalesce((SELECT sum(d) FROM l WHERE l.user_id = g.user_id AND l.created_at < g.month), 0)
            AS DECIMAL(18,2)) AS opening,
       CAST(coalesce((SELECT sum(s) FROM l WHERE l.user_id = g.user_id AND l.created_at >= g.month
                      AND l.created_at < g.month + INTERVAL 1 MONTH), 0) AS DECIMAL(18,2)) AS sent,
       CAST(coalesce((SELECT sum(r) FROM l WHERE l.user_id = g.user_id AND l.created_at >= g.month
                      AND l.created_at < g.month + INTERVAL 1 MONTH), 0) AS DECIMAL(18,2)) AS received,
       CAST(g.balance - coalesce(tot.net, 0)
            + coalesce((SELECT sum(d) FROM l WHERE l.user_id = g.user_id
                        AND l.created_at < g.month + INTERVAL 1 MONTH), 0) AS DECIMAL(18,2)) AS closing
FROM g LEFT JOIN tot ON tot.user_id = g.user_id
"""


def post_ledger(accounts: DataFrame, transfers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Post accepted transfers as double entries in transfer_id order.

    Each transfer debits the sender's account, then credits the recipient's,
    with no funds check. Transfers with a party lacking an account are
    skipped whole. Returns ``(legs, balances)``: one row per leg with the
    balance before and after it, and the final balance of every account. The
    balance before a leg is a running sum per account computed on one
    distributed sort (``running_sum_within``), not a window per account.
    """
    acct = accounts.select("account_id", "user_id", "balance")
    sender = acct.select(F.col("user_id").alias("sender_user_id"), F.col("account_id").alias("_sa"))
    recipient = acct.select(F.col("user_id").alias("recipient_user_id"), F.col("account_id").alias("_ra"))
    postable = transfers.join(sender, "sender_user_id").join(recipient, "recipient_user_id")
    debit = F.struct(F.lit("debit").alias("leg"), F.col("_sa").alias("account_id"),
                     (-F.col("amount")).cast("decimal(18,2)").alias("delta"), F.lit(0).alias("_o"))
    credit = F.struct(F.lit("credit").alias("leg"), F.col("_ra").alias("account_id"),
                      F.col("amount").cast("decimal(18,2)").alias("delta"), F.lit(1).alias("_o"))
    entries = postable.select("transfer_id", F.inline(F.array(debit, credit)))
    prior = running_sum_within(entries.withColumn("_cents", (F.col("delta") * 100).cast("bigint")), "account_id",
                               [F.col("transfer_id"), F.col("_o")], "_cents", "_before")
    posted = (prior.join(acct.select("account_id", F.col("balance").alias("_start")), "account_id")
              .withColumn("old_balance", (F.col("_start") + (F.col("_before").cast("decimal(20,0)") / 100))
                          .cast("decimal(18,2)"))
              .withColumn("new_balance", (F.col("old_balance") + F.col("delta")).cast("decimal(18,2)"))
              .select("transfer_id", "leg", "account_id", "old_balance", "new_balance", "delta"))
    moved = entries.groupBy("account_id").agg(sum_money("delta").alias("_moved"))
    balances = (acct.join(moved, "account_id", "left")
                .select("account_id", "user_id",
                        (F.col("balance") + F.coalesce("_moved", F.lit(0))).cast("decimal(18,2)").alias("balance")))
    return posted, balances


def audit_from_snapshots(before: DataFrame, after: DataFrame, ts=None) -> DataFrame:
    """One audit row per account present in both snapshots with a changed balance."""
    b = before.select("account_id", F.col("balance").alias("old_balance"))
    a = after.select("account_id", F.col("balance").alias("new_balance"))
    out = (b.join(a, "account_id")
           .filter(F.col("old_balance") != F.col("new_balance"))
           .withColumn("delta", (F.col("new_balance") - F.col("old_balance")).cast("decimal(18,2)"))
           .withColumn("action_label", F.lit(BALANCE_UPDATED)))
    cols = ["account_id", "old_balance", "new_balance", "delta", "action_label"]
    if ts is not None:
        out = out.withColumn("action_date", ts_lit(ts))
        cols.append("action_date")
    return out.select(*cols)


def balance_at(wallet: Wallet, at) -> DataFrame:
    """Every account's balance at a point in time, from its audit trail.

    The balance is the new balance of the account's latest audit row at or
    before ``at`` (by action_date, then audit_id); an account with no such row
    has its opening balance (current balance minus all its deltas).
    """
    cut = ts_lit(at)
    audit = wallet.audit_logs
    latest = (audit.filter(F.col("action_date") <= cut).groupBy("account_id")
              .agg(F.max_by("new_balance", F.struct("action_date", "audit_id")).alias("_latest"),
                   F.count(F.lit(1)).alias("changes_before")))
    net = audit.groupBy("account_id").agg(sum_money("delta").alias("_net"))
    return (wallet.accounts.select("account_id", "user_id", "balance")
            .join(latest, "account_id", "left").join(net, "account_id", "left")
            .select("account_id", "user_id",
                    F.coalesce("_latest", F.col("balance") - F.coalesce("_net", F.lit(0)))
                    .cast("decimal(18,2)").alias("balance_at"),
                    F.coalesce("changes_before", F.lit(0)).cast("bigint").alias("changes_before"),
                    F.col("balance").alias("current_balance")))


BALANCE_AT_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_logs),
l AS (SELECT account_id, arg_max(new_balance, (action_date, audit_id)) AS latest, count(*) AS n
      FROM a WHERE action_date <= TIMESTAMP '2024-07-01 00:00:00' GROUP BY 1),
n AS (SELECT account_id, sum(delta) AS net FROM a GROUP BY 1)
SELECT ac.account_id, ac.user_id,
       CAST(coalesce(l.latest, ac.balance - coalesce(n.net, 0)) AS DECIMAL(18,2)) AS balance_at,
       CAST(coalesce(l.n, 0) AS BIGINT) AS changes_before, ac.balance AS current_balance
FROM accounts ac LEFT JOIN l ON l.account_id = ac.account_id LEFT JOIN n ON n.account_id = ac.account_id
"""


def balance_change_causes(wallet: Wallet, seconds: int = 5) -> DataFrame:
    """Each audit row with the transfer that caused it, told by user, amount and time.

    A transfer can explain a balance change of one of its parties by its amount
    within ``seconds`` (30 at most). ``cause`` is 'found' if one transfer can, 'ambiguous' if
    several can, 'none' otherwise. Both sides meet by user, amount and minute, so
    a busy account is spread over many tasks.
    """
    def minute(at: Column) -> Column:
        return F.date_format(at, "yyyy-MM-dd HH:mm")

    reach = F.expr(f"INTERVAL {int(seconds)} SECOND")
    holders = wallet.accounts.select("account_id", F.col("user_id").alias("_user"))
    changes = wallet.audit_logs.select("audit_id", "account_id", "delta", "action_date").join(holders, "account_id", "left")
    sought = (changes.filter(F.col("_user").isNotNull())
              .withColumn("_minute", F.explode(F.array_distinct(F.array(minute(F.col("action_date") - reach),
                                                                        minute(F.col("action_date") + reach))))))
    moves = legs(wallet.transfers).select(
        "transfer_id", "counterparty_user_id", F.col("user_id").alias("_user"), "delta",
        "created_at", minute(F.col("created_at")).alias("_minute"))
    found = (sought.join(moves, ["_user", "delta", "_minute"])
             .filter(F.col("created_at").between(F.col("action_date") - reach, F.col("action_date") + reach))
             .groupBy("audit_id").agg(F.count(F.lit(1)).alias("_n"), F.min("transfer_id").alias("_transfer"),
                                      F.min("counterparty_user_id").alias("_other")))
    candidates = F.coalesce("_n", F.lit(0))
    return changes.join(found, "audit_id", "left").select(
        "audit_id", "account_id", "delta", candidates.alias("candidates"),
        F.when(candidates == 1, "found").when(candidates > 1, "ambiguous").otherwise("none").alias("cause"),
        F.when(candidates == 1, F.col("_transfer")).alias("transfer_id"),
        F.when(candidates == 1, F.col("_other")).alias("counterparty_user_id"))


BALANCE_CHANGE_CAUSES_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
a AS (SELECT DISTINCT * FROM audit_logs),
l AS (SELECT transfer_id, sender_user_id AS user_id, recipient_user_id AS other, -amount AS delta, created_at FROM t
      UNION ALL SELECT transfer_id, recipient_user_id, sender_user_id, amount, created_at FROM t),
m AS (SELECT a.audit_id, count(*) AS n, min(l.transfer_id) AS transfer_id, min(l.other) AS other
      FROM a JOIN accounts ac ON ac.account_id = a.account_id
      JOIN l ON l.user_id = ac.user_id AND l.delta = a.delta
       AND l.created_at BETWEEN a.action_date - INTERVAL 5 SECOND AND a.action_date + INTERVAL 5 SECOND
      GROUP BY 1)
SELECT a.audit_id, a.account_id, a.delta, coalesce(n, 0) AS candidates,
       CASE WHEN n = 1 THEN 'found' WHEN n > 1 THEN 'ambiguous' ELSE 'none' END AS cause,
       CASE WHEN n = 1 THEN m.transfer_id END AS transfer_id, CASE WHEN n = 1 THEN other END AS counterparty_user_id
FROM a LEFT JOIN m ON m.audit_id = a.audit_id
"""

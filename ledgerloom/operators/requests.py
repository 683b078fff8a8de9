"""Money-request views: feeds, counts, response times and open obligations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_money
from ledgerloom.functions.timeutil import ts_lit
from ledgerloom.operators.common import rank_within, users_with_zero
from ledgerloom.sources.tables import Wallet

PENDING, ACCEPTED, DECLINED = "pending", "accepted", "declined"


def _parties(requests: DataFrame) -> DataFrame:
    """One row per request and party: role 'requester' or 'payer'."""
    roles = F.array(
        F.struct(F.col("requester_user_id").alias("user_id"), F.lit("requester").alias("role")),
        F.struct(F.col("payer_user_id").alias("user_id"), F.lit("payer").alias("role")))
    return requests.select("*", F.inline(roles))


def request_feed(wallet: Wallet) -> DataFrame:
    """Every request a user made or must pay, with both parties, newest first."""
    u = wallet.users
    requester = u.select(F.col("user_id").alias("requester_user_id"), F.col("full_name").alias("requester_name"),
                         F.col("email").alias("requester_email"))
    payer = u.select(F.col("user_id").alias("payer_user_id"), F.col("full_name").alias("payer_name"),
                     F.col("email").alias("payer_email"))
    named = wallet.requests.join(requester, "requester_user_id", "left").join(payer, "payer_user_id", "left")
    order = [F.col("created_at").desc(), F.col("request_id").desc(), F.col("role").desc()]
    return (rank_within(_parties(named), "user_id", order)
            .select("user_id", "request_id", "role", "rank", "requester_user_id", "requester_name",
                    "requester_email", "payer_user_id", "payer_name", "payer_email", "amount", "memo",
                    "status", "created_at", "responded_at"))


REQUEST_FEED_SQL = """
WITH p AS (SELECT requester_user_id AS user_id, 'requester' AS role, * FROM requests
           UNION ALL SELECT payer_user_id, 'payer', * FROM requests)
SELECT p.user_id, request_id, role,
       CAST(row_number() OVER (PARTITION BY p.user_id ORDER BY p.created_at DESC, request_id DESC, role DESC) AS INTEGER) AS rank,
       requester_user_id, ru.full_name AS requester_name, ru.email AS requester_email,
       payer_user_id, pu.full_name AS payer_name, pu.email AS payer_email,
       amount, memo, status, p.created_at, responded_at
FROM p LEFT JOIN users ru ON ru.user_id = requester_user_id LEFT JOIN users pu ON pu.user_id = payer_user_id
"""


def request_counts(wallet: Wallet) -> DataFrame:
    """Incoming (as payer) and outgoing (as requester) requests per user."""
    per = (_parties(wallet.requests).groupBy("user_id")
           .agg(F.count_if(F.col("role") == "payer").alias("incoming"),
                F.count_if(F.col("role") == "requester").alias("outgoing")))
    return users_with_zero(wallet.users, per, [], ["incoming", "outgoing"])


REQUEST_COUNTS_SQL = """
SELECT u.user_id,
       (SELECT count(*) FROM requests r WHERE r.payer_user_id = u.user_id) AS incoming,
       (SELECT count(*) FROM requests r WHERE r.requester_user_id = u.user_id) AS outgoing
FROM users u
"""


def request_response_times(wallet: Wallet) -> DataFrame:
    """Per payer: requests by status, acceptance rate and answer speed."""
    r = wallet.requests
    answered = F.col("status").isin(ACCEPTED, DECLINED)
    seconds = F.when(answered & F.col("responded_at").isNotNull(),
                     F.unix_micros(F.col("responded_at").cast("timestamp"))
                     - F.unix_micros(F.col("created_at").cast("timestamp"))) / 1e6
    out = (r.groupBy("payer_user_id")
           .agg(F.count_if(F.col("status") == PENDING).alias("pending"),
                F.count_if(F.col("status") == ACCEPTED).alias("accepted"),
                F.count_if(F.col("status") == DECLINED).alias("declined"),
                F.avg(seconds).alias("mean_response_seconds"),
                F.max(seconds).alias("max_response_seconds")))
    return (out.withColumn("answered", F.col("accepted") + F.col("declined"))
            .withColumn("acceptance_rate", F.when(F.col("answered") > 0,
                                                  F.col("accepted") / F.col("answered")))
            .select("payer_user_id", "pending", "accepted", "declined", "answered", "acceptance_rate",
                    "mean_response_seconds", "max_response_seconds"))


REQUEST_RESPONSE_TIMES_SQL = """
WITH x AS (SELECT *, CASE WHEN status IN ('accepted', 'declined') AND responded_at IS NOT NULL
                          THEN (epoch_us(responded_at) - epoch_us(created_at)) / 1e6 END AS secs FROM requests)
SELECT payer_user_id,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'declined') AS declined,
       count(*) FILTER (WHERE status IN ('accepted', 'declined')) AS answered,
       CASE WHEN count(*) FILTER (WHERE status IN ('accepted', 'declined')) > 0
            THEN count(*) FILTER (WHERE status = 'accepted')::DOUBLE
                 / count(*) FILTER (WHERE status IN ('accepted', 'declined')) END AS acceptance_rate,
       avg(secs) AS mean_response_seconds, max(secs) AS max_response_seconds
FROM x GROUP BY payer_user_id
"""


def request_outcomes_daily(wallet: Wallet) -> DataFrame:
    """Requests created per day with their current status counts and amounts."""
    return (wallet.requests.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("created"),
                 F.count_if(F.col("status") == PENDING).alias("pending"),
                 F.count_if(F.col("status") == ACCEPTED).alias("accepted"),
                 F.count_if(F.col("status") == DECLINED).alias("declined"),
                 sum_money("amount").alias("total_amount"),
                 sum_money(F.when(F.col("status") == ACCEPTED, F.col("amount"))).alias("accepted_amount")))


REQUEST_OUTCOMES_DAILY_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*) AS created,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'declined') AS declined,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'accepted'), 0) AS DECIMAL(18,2)) AS accepted_amount
FROM requests GROUP BY 1
"""


def user_open_obligations(wallet: Wallet) -> DataFrame:
    """Pending money each user owes (as payer) and is owed (as requester)."""
    pending = _parties(wallet.requests.filter(F.col("status") == PENDING))
    as_payer = F.col("role") == "payer"
    per = (pending.groupBy("user_id")
           .agg(sum_money(F.when(as_payer, F.col("amount"))).alias("owes"),
                F.count_if(as_payer).alias("owes_count"),
                sum_money(F.when(~as_payer, F.col("amount"))).alias("owed"),
                F.count_if(~as_payer).alias("owed_count")))
    out = users_with_zero(wallet.users, per, ["owes", "owed"], ["owes_count", "owed_count"])
    return (out.withColumn("net_owed", (F.col("owed") - F.col("owes")).cast("decimal(18,2)"))
            .select("user_id", "owes", "owes_count", "owed", "owed_count", "net_owed"))


USER_OPEN_OBLIGATIONS_SQL = """
WITH p AS (SELECT * FROM requests WHERE status = 'pending'),
a AS (SELECT u.user_id,
             CAST(coalesce((SELECT sum(amount) FROM p WHERE p.payer_user_id = u.user_id), 0) AS DECIMAL(18,2)) AS owes,
             (SELECT count(*) FROM p WHERE p.payer_user_id = u.user_id) AS owes_count,
             CAST(coalesce((SELECT sum(amount) FROM p WHERE p.requester_user_id = u.user_id), 0) AS DECIMAL(18,2)) AS owed,
             (SELECT count(*) FROM p WHERE p.requester_user_id = u.user_id) AS owed_count
      FROM users u)
SELECT *, CAST(owed - owes AS DECIMAL(18,2)) AS net_owed FROM a
"""


def request_aging(wallet: Wallet, as_of) -> DataFrame:
    """Pending requests per payer by age at ``as_of``: under 7 days, 7 to 30, over 30."""
    at = dt.datetime.fromisoformat(str(as_of))
    d7, d30 = ts_lit(at - dt.timedelta(days=7)), ts_lit(at - dt.timedelta(days=30))
    created = F.col("created_at")
    return (wallet.requests.filter(F.col("status") == PENDING).groupBy("payer_user_id")
            .agg(F.count(F.lit(1)).alias("pending"), sum_money("amount").alias("pending_amount"),
                 F.count_if(created > d7).alias("under_7d"),
                 F.count_if((created <= d7) & (created > d30)).alias("d7_to_30"),
                 F.count_if(created <= d30).alias("over_30d"),
                 F.min("created_at").alias("oldest_pending_at")))


REQUEST_AGING_SQL = """
WITH p AS (SELECT *, TIMESTAMP '2025-01-01 00:00:00' - created_at AS age FROM requests WHERE status = 'pending')
SELECT payer_user_id, count(*) AS pending, CAST(sum(amount) AS DECIMAL(18,2)) AS pending_amount,
       count(*) FILTER (WHERE age < INTERVAL 7 DAY) AS under_7d,
       count(*) FILTER (WHERE age >= INTERVAL 7 DAY AND age < INTERVAL 30 DAY) AS d7_to_30,
       count(*) FILTER (WHERE age >= INTERVAL 30 DAY) AS over_30d, min(created_at) AS oldest_pending_at
FROM p GROUP BY payer_user_id
"""

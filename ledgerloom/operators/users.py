"""User views: profiles and contact lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.common import global_positions
from ledgerloom.sources.tables import Wallet


def user_profiles(wallet: Wallet, user_ids: Sequence[int] | None = None) -> DataFrame:
    """Name, e-mail, account, balance and currency of every user with an account."""
    users = wallet.users
    accounts = wallet.accounts
    if user_ids is not None:
        ids = [int(u) for u in user_ids]
        users = users.filter(F.col("user_id").isin(ids))
        accounts = accounts.filter(F.col("user_id").isin(ids))
    return (users.select("user_id", "full_name", "email", "created_at")
            .join(accounts.select("user_id", "account_id", "balance", "currency_code"), "user_id")
            .select("user_id", "full_name", "email", "account_id", "balance", "currency_code", "created_at"))


USER_PROFILES_SQL = """
SELECT u.user_id, u.full_name, u.email, a.account_id, a.balance, a.currency_code, u.created_at
FROM users u JOIN accounts a ON a.user_id = u.user_id
"""


def contacts_for_viewers(wallet: Wallet, viewer_ids: Sequence[int]) -> DataFrame:
    """For each listed viewer, every other user with an account, ordered by name.

    Every user gets one global position in (lower-case name, user_id) order,
    computed with a distributed sort; a contact's rank for a viewer is that
    position, less one when the viewer sorts before the contact. So the list
    of all users is sorted once, not once per viewer in one task each.
    """
    viewers = sorted({int(v) for v in viewer_ids})
    if not viewers:
        raise ValueError("viewer_ids must list at least one viewer")
    people = user_profiles(wallet).select("user_id", "full_name", "email", "balance")
    placed = global_positions(people, [F.lower("full_name"), F.col("user_id")], "_pos")
    total = placed.count()
    found = {r["user_id"]: r["_pos"] for r in
             placed.filter(F.col("user_id").isin(viewers)).select("user_id", "_pos").collect()}
    viewer_pos = F.create_map(*[x for v in viewers for x in (F.lit(v), F.lit(found.get(v)).cast("bigint"))])
    counts = F.create_map(*[x for v in viewers for x in (F.lit(v), F.lit(total - (v in found)).cast("bigint"))])
    out = (placed.withColumn("viewer_id", F.explode(F.array(*[F.lit(v).cast("bigint") for v in viewers])))
           .filter(F.col("viewer_id") != F.col("user_id")))
    own = viewer_pos[F.col("viewer_id")]
    rank = F.col("_pos") - F.when(own.isNotNull() & (own < F.col("_pos")), 1).otherwise(0)
    return out.select("viewer_id", F.col("user_id").alias("contact_user_id"), "full_name", "email", "balance",
                      rank.cast("int").alias("rank"), counts[F.col("viewer_id")].alias("contact_count"))


CONTACTS_FOR_VIEWERS_SQL = """
WITH v AS (SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS viewer_id),
p AS (SELECT u.user_id, u.full_name, u.email, a.balance FROM users u JOIN accounts a ON a.user_id = u.user_id),
c AS (SELECT CAST(v.viewer_id AS BIGINT) AS viewer_id, p.user_id AS contact_user_id, p.full_name, p.email, p.balance
      FROM v CROSS JOIN p WHERE p.user_id <> v.viewer_id)
SELECT *, CAST(row_number() OVER (PARTITION BY viewer_id ORDER BY lower(full_name), contact_user_id) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY viewer_id) AS contact_count
FROM c
"""

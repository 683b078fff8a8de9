"""One nested dashboard document per user, and display-ready statement lines.

The dashboard joins four per-user views that are each already keyed by user
(profile, recent transfers, recent balance changes, money requests); the lists
are gathered with ``collect_list`` and sorted by rank, so the document of a
user is built in one task from rows that were shuffled by user once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import format_usd
from ledgerloom.functions.timeutil import ts_lit
from ledgerloom.operators import ledger, notifications, requests, users
from ledgerloom.sources.tables import Wallet


def _nested(df: DataFrame, alias: str) -> DataFrame:
    fields = [c for c in df.columns if c != "user_id"]
    return (df.groupBy("user_id")
            .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(alias)))


def _or_empty(col: str, template: DataFrame) -> Column:
    return F.coalesce(F.col(col), F.array().cast(template.schema[col].dataType))


def dashboards(wallet: Wallet, n: int = 10, user_ids: Sequence[int] | None = None) -> DataFrame:
    """user_id, profile, history, audits and requests of every user with an account.

    With ``user_ids``, of these users only, and with ``contacts``: every other user by name.
    """
    whole = wallet
    if user_ids is not None:
        wallet = wallet.of_users([int(u) for u in user_ids])
    profile = users.user_profiles(wallet, user_ids)
    history = _nested(ledger.recent_transfers(wallet, n), "history")
    audits = _nested(ledger.recent_audit(wallet, n).drop("account_id"), "audits")
    feed = requests.request_feed(wallet).select(
        "user_id", "rank", "request_id", "role", "requester_user_id", "payer_user_id", "amount", "memo", "status",
        "created_at", "responded_at")
    reqs = _nested(feed, "requests")
    docs = (profile.select("user_id", F.struct("full_name", "email", "account_id", "balance", "currency_code",
                                               "created_at").alias("profile"))
            .join(history, "user_id", "left").join(audits, "user_id", "left").join(reqs, "user_id", "left"))
    lists = ["history", "audits", "requests"]
    if user_ids is not None:
        contacts = users.contacts_for_viewers(whole, user_ids).select(
            F.col("viewer_id").alias("user_id"), "rank", "contact_user_id", "full_name", "email", "balance")
        docs, lists = docs.join(_nested(contacts, "contacts"), "user_id", "left"), [*lists, "contacts"]
    return docs.select("user_id", "profile", *[_or_empty(c, docs).alias(c) for c in lists])


def dashboard_items(wallet: Wallet, user_ids: Sequence[int], n: int = 10) -> DataFrame:
    """The dashboards of some users as rows: one per user, section and item, ranked as in the section's own view.

    Sections: ``profile``, ``contacts``, ``history``, ``audits``, ``requests``.
    """
    ids = sorted({int(u) for u in user_ids})
    own = wallet.of_users(ids)

    def section(name: str, view: DataFrame, item_id: str, title: str | Column | None = None, amount: str = "amount",
                label: str | None = None, at: str | None = None, rank: Column | None = None) -> DataFrame:
        text, time = F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz")
        return view.filter(F.col("user_id").isin(ids)).select(
            "user_id", F.lit(name).alias("section"), (F.col("rank") if rank is None else rank).cast("int").alias("rank"),
            F.col(item_id).alias("item_id"), (text if title is None else F.col(title) if isinstance(title, str) else title).alias("name"),
            F.col(amount).alias("amount"), (F.col(label) if label else text).alias("label"), (F.col(at) if at else time).alias("at"))

    other_party = F.when(F.col("role") == "requester", F.col("payer_name")).otherwise(F.col("requester_name"))
    contacts = users.contacts_for_viewers(wallet, ids).withColumnRenamed("viewer_id", "user_id")
    return (section("profile", users.user_profiles(own, ids), "account_id", "full_name", "balance", at="created_at", rank=F.lit(1))
            .unionByName(section("contacts", contacts, "contact_user_id", "full_name", "balance"))
            .unionByName(section("history", ledger.recent_transfers(own, n), "transfer_id", "counterparty_name", label="direction",
                                 at="created_at"))
            .unionByName(section("audits", ledger.recent_audit(own, n), "audit_id", None, "delta", "action_label", "action_date"))
            .unionByName(section("requests", requests.request_feed(own), "request_id", other_party, label="status", at="created_at")))


DASHBOARD_ITEMS_SQL = f"""
WITH i AS (
  SELECT user_id, 'profile' AS section, 1 AS rank, account_id AS item_id, full_name AS name, balance AS amount,
         NULL AS label, created_at AS at FROM ({users.USER_PROFILES_SQL})
  UNION ALL SELECT viewer_id, 'contacts', rank, contact_user_id, full_name, balance, NULL, NULL FROM ({users.CONTACTS_FOR_VIEWERS_SQL})
  UNION ALL SELECT user_id, 'history', rank, transfer_id, counterparty_name, amount, direction, created_at
  FROM ({ledger.RECENT_TRANSFERS_SQL})
  UNION ALL SELECT user_id, 'audits', rank, audit_id, NULL, delta, action_label, action_date FROM ({ledger.RECENT_AUDIT_SQL})
  UNION ALL SELECT user_id, 'requests', rank, request_id, CASE WHEN role = 'payer' THEN requester_name ELSE payer_name END,
         amount, status, created_at FROM ({requests.REQUEST_FEED_SQL}))
SELECT * FROM i WHERE user_id BETWEEN 1 AND 8
"""


def initials(name: Column) -> Column:
    """First letters of the first two words, upper case."""
    words = F.filter(F.split(name, " "), lambda w: w != "")
    return F.array_join(F.transform(F.slice(words, 1, 2), lambda w: F.upper(F.substring(w, 1, 1))), "")


def relative_age(at: Column, as_of: dt.datetime) -> Column:
    """'just now', 'Nm ago', 'Nh ago' or 'Nd ago', floored, at ``as_of``."""
    minutes = F.floor((F.unix_micros(ts_lit(as_of).cast("timestamp")) - F.unix_micros(at.cast("timestamp")))
                      / 60_000_000)
    return (F.when(minutes < 1, F.lit("just now"))
            .when(minutes < 60, F.concat(minutes.cast("string"), F.lit("m ago")))
            .when(minutes < 60 * 24, F.concat(F.floor(minutes / 60).cast("string"), F.lit("h ago")))
            .otherwise(F.concat(F.floor(minutes / (60 * 24)).cast("string"), F.lit("d ago"))))


DATE_TIME = "MMM d, yyyy, h:mm a"
SHORT_DATE = "MMM d"


def render_statements(wallet: Wallet, as_of, n: int = 10, feed_limit: int = 20) -> DataFrame:
    """Statement lines of every user: recent transfers, balance changes and notifications.

    Columns: user_id, section, rank, title, detail, amount_text, date_text,
    short_date, age, initials.
    """
    at = dt.datetime.fromisoformat(str(as_of))
    tx = ledger.recent_transfers(wallet, n)
    tx_lines = tx.select(
        "user_id", F.lit("transfer").alias("section"), "rank",
        F.coalesce(F.col("counterparty_name"), F.lit("Unknown user")).alias("title"),
        F.concat(F.col("direction"), F.lit(" • "), F.coalesce(F.col("memo"), F.lit("No memo"))).alias("detail"),
        F.concat(F.when(F.col("direction") == "Received", "+").otherwise("-"), format_usd(F.col("amount")))
        .alias("amount_text"),
        F.date_format("created_at", DATE_TIME).alias("date_text"),
        F.date_format("created_at", SHORT_DATE).alias("short_date"),
        relative_age(F.col("created_at"), at).alias("age"),
        initials(F.coalesce(F.col("counterparty_name"), F.lit(""))).alias("initials"))
    au = ledger.recent_audit(wallet, n)
    au_lines = au.select(
        "user_id", F.lit("audit").alias("section"), "rank",
        F.concat(format_usd(F.col("old_balance")), F.lit(" to "), format_usd(F.col("new_balance"))).alias("title"),
        F.col("action_label").alias("detail"),
        F.concat(F.when(F.col("delta") >= 0, "+").otherwise(""), format_usd(F.col("delta"))).alias("amount_text"),
        F.date_format("action_date", DATE_TIME).alias("date_text"),
        F.date_format("action_date", SHORT_DATE).alias("short_date"),
        relative_age(F.col("action_date"), at).alias("age"),
        F.lit(None).cast("string").alias("initials"))
    nf = notifications.notification_feed(wallet, feed_limit)
    nf_lines = nf.select(
        "user_id", F.lit("notification").alias("section"), "rank", "title",
        F.coalesce(F.col("body"), F.lit("")).alias("detail"), F.lit(None).cast("string").alias("amount_text"),
        F.date_format("created_at", DATE_TIME).alias("date_text"),
        F.date_format("created_at", SHORT_DATE).alias("short_date"),
        relative_age(F.col("created_at"), at).alias("age"),
        F.lit(None).cast("string").alias("initials"))
    return tx_lines.unionByName(au_lines).unionByName(nf_lines)

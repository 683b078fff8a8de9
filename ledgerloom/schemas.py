"""Declared schemas of the wallet tables.

Every table is read with one of these schemas and never with inference, so a
file whose columns or types differ fails the read instead of silently changing
the meaning of a query. Money is exact ``decimal(18,2)``, times are
``timestamp_ntz`` (wall-clock time without a zone) and ids are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PERCENT = T.DecimalType(22, 1)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _struct(
    ("user_id", T.LongType()),
    ("full_name", T.StringType()),
    ("email", T.StringType()),
    ("password_hash", T.BinaryType()),
    ("created_at", TS),
)

ACCOUNTS = _struct(
    ("account_id", T.LongType()),
    ("user_id", T.LongType()),
    ("balance", MONEY),
    ("currency_code", T.StringType()),
    ("created_at", TS),
)

TRANSFERS = _struct(
    ("transfer_id", T.LongType()),
    ("sender_user_id", T.LongType()),
    ("recipient_user_id", T.LongType()),
    ("amount", MONEY),
    ("memo", T.StringType()),
    ("tag", T.StringType()),
    ("created_at", TS),
)

AUDIT_LOGS = _struct(
    ("audit_id", T.LongType()),
    ("account_id", T.LongType()),
    ("old_balance", MONEY),
    ("new_balance", MONEY),
    ("delta", MONEY),
    ("action_label", T.StringType()),
    ("action_date", TS),
)

BUDGETS = _struct(
    ("budget_id", T.LongType()),
    ("user_id", T.LongType()),
    ("tag", T.StringType()),
    ("monthly_limit", MONEY),
    ("created_at", TS),
    ("updated_at", TS),
)

NOTIFICATIONS = _struct(
    ("notification_id", T.LongType()),
    ("user_id", T.LongType()),
    ("type", T.StringType()),
    ("title", T.StringType()),
    ("body", T.StringType()),
    ("reference_id", T.LongType()),
    ("is_read", T.BooleanType()),
    ("created_at", TS),
)

RECURRING = _struct(
    ("recurring_id", T.LongType()),
    ("sender_user_id", T.LongType()),
    ("recipient_user_id", T.LongType()),
    ("amount", MONEY),
    ("memo", T.StringType()),
    ("tag", T.StringType()),
    ("frequency", T.StringType()),
    ("next_run_date", T.DateType()),
    ("last_run_date", T.DateType()),
    ("is_active", T.BooleanType()),
    ("created_at", TS),
)

REQUESTS = _struct(
    ("request_id", T.LongType()),
    ("requester_user_id", T.LongType()),
    ("payer_user_id", T.LongType()),
    ("amount", MONEY),
    ("memo", T.StringType()),
    ("status", T.StringType()),
    ("created_at", TS),
    ("responded_at", TS),
)

SPLIT_BILLS = _struct(
    ("split_bill_id", T.LongType()),
    ("creator_user_id", T.LongType()),
    ("description", T.StringType()),
    ("total_amount", MONEY),
    ("split_method", T.StringType()),
    ("status", T.StringType()),
    ("created_at", TS),
)

PARTICIPANTS = _struct(
    ("participant_id", T.LongType()),
    ("split_bill_id", T.LongType()),
    ("user_id", T.LongType()),
    ("share_amount", MONEY),
    ("request_id", T.LongType()),
    ("status", T.StringType()),
)

COMMANDS = _struct(
    ("seq", T.LongType()),
    ("ts", TS),
    ("kind", T.StringType()),
    ("user_id", T.LongType()),
    ("body", T.StringType()),
)

TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "accounts": ACCOUNTS,
    "transfers": TRANSFERS,
    "audit_logs": AUDIT_LOGS,
    "budgets": BUDGETS,
    "notifications": NOTIFICATIONS,
    "recurring": RECURRING,
    "requests": REQUESTS,
    "split_bills": SPLIT_BILLS,
    "participants": PARTICIPANTS,
    "commands": COMMANDS,
}

# Tables delivered at-least-once: rows sharing the first column are copies.
DELIVERED_TWICE = ("transfers", "audit_logs")

# Tables written partitioned by calendar month, and the time column used.
MONTH_PARTITIONED = {
    "transfers": "created_at",
    "audit_logs": "action_date",
    "notifications": "created_at",
}

# Monthly sums of transfers (``operators/monthly_sums.py``), partitioned by the first day of the month.
_SUMS = (("amount", T.DecimalType(28, 2)), ("transfer_count", T.LongType()), ("month", T.DateType()))
MONTHLY_SUMS: dict[str, T.StructType] = {
    "by_tag": _struct(("user_id", T.LongType()), ("direction", T.StringType()), ("tag", T.StringType()), *_SUMS),
    "by_pair": _struct(("sender_user_id", T.LongType()), ("recipient_user_id", T.LongType()), *_SUMS),
}


def key_column(table: str) -> str:
    """The primary-key column of a table (its first column)."""
    return TABLES[table].fields[0].name

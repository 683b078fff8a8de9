"""Data-quality report of the wallet tables against the source schema's rules.

Rules are data. All that a row can break by itself, and ids shared by rows that
differ, come from one pass over each table; all ids referred to are looked up
once each in one join, and all keys that must be unique in one group-by. Every offending row
is reported by its first column; exact copies of a row are not duplicate-id
violations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import tag_key, utf16_length
from ledgerloom.schemas import TABLES, key_column
from ledgerloom.session import checkpointed
from ledgerloom.sources.tables import Wallet

WALLET_TABLES = ("users", "accounts", "transfers", "audit_logs", "budgets", "notifications", "recurring",
                 "requests", "split_bills", "participants")

# Columns that may be NULL; every other column is required.
NULLABLE = {
    "transfers": ("memo", "tag"),
    "budgets": ("tag",),
    "notifications": ("body", "reference_id"),
    "recurring": ("memo", "tag", "last_run_date"),
    "requests": ("memo", "responded_at"),
    "participants": ("request_id",),
}

# (table, column, referenced table, referenced column)
REFERENCES = (
    ("accounts", "user_id", "users", "user_id"),
    ("transfers", "sender_user_id", "users", "user_id"),
    ("transfers", "recipient_user_id", "users", "user_id"),
    ("audit_logs", "account_id", "accounts", "account_id"),
    ("budgets", "user_id", "users", "user_id"),
    ("notifications", "user_id", "users", "user_id"),
    ("recurring", "sender_user_id", "users", "user_id"),
    ("recurring", "recipient_user_id", "users", "user_id"),
    ("requests", "requester_user_id", "users", "user_id"),
    ("requests", "payer_user_id", "users", "user_id"),
    ("split_bills", "creator_user_id", "users", "user_id"),
    ("participants", "split_bill_id", "split_bills", "split_bill_id"),
    ("participants", "user_id", "users", "user_id"),
    ("participants", "request_id", "requests", "request_id"),
)

NOTIFICATION_TYPES = ("transfer_received", "transfer_sent", "request_accepted", "request_declined",
                      "recurring_executed", "recurring_failed", "split_bill_created")

# (table, Spark SQL predicate that marks a violation)
CHECKS = (
    ("accounts", "balance < 0"),
    ("accounts", "currency_code <> 'USD'"),
    ("transfers", "amount <= 0"),
    ("transfers", "sender_user_id = recipient_user_id"),
    ("audit_logs", "new_balance < 0"),
    ("audit_logs", "delta <> new_balance - old_balance"),
    ("budgets", "monthly_limit <= 0"),
    ("notifications", "type NOT IN ({})".format(", ".join(f"'{t}'" for t in NOTIFICATION_TYPES))),
    ("recurring", "amount <= 0"),
    ("recurring", "sender_user_id = recipient_user_id"),
    ("recurring", "frequency NOT IN ('daily', 'weekly', 'biweekly', 'monthly')"),
    ("requests", "amount <= 0"),
    ("requests", "requester_user_id = payer_user_id"),
    ("requests", "status NOT IN ('pending', 'accepted', 'declined')"),
    ("split_bills", "total_amount <= 0"),
    ("split_bills", "split_method NOT IN ('equal', 'custom')"),
    ("split_bills", "status NOT IN ('open', 'settled', 'cancelled')"),
    ("participants", "share_amount <= 0"),
    ("participants", "status NOT IN ('pending', 'paid', 'declined')"),
)

# (table, column, width in UTF-16 code units)
WIDTHS = (
    ("users", "full_name", 120), ("users", "email", 255),
    ("transfers", "memo", 160), ("transfers", "tag", 40),
    ("budgets", "tag", 40),
    ("notifications", "title", 120), ("notifications", "body", 500),
    ("recurring", "memo", 160), ("recurring", "tag", 40),
    ("requests", "memo", 160),
    ("split_bills", "description", 160),
)


# So many lacking ids are sent to every machine.
FEW_IDS = 100_000


def _broken_rules(name: str, columns: list[str]) -> dict[str, Column]:
    """What a row of table ``name`` can break without a look at other rows."""
    rules = {"not_null": [F.col(c).isNull() for c in columns if c not in NULLABLE.get(name, ())],
             "check": [F.expr(predicate) for table, predicate in CHECKS if table == name],
             "too_long": [utf16_length(column) > width for table, column, width in WIDTHS if table == name]}
    return {rule: F.coalesce(F.greatest(*tests, F.lit(False)), F.lit(False)) for rule, tests in rules.items() if tests}


def _own_violations(df: DataFrame, name: str) -> DataFrame:
    """Rows breaking rules of their own and ids of rows that differ, in one pass over the table."""
    rules = _broken_rules(name, df.columns)
    # The hash skips NULLs, so it also covers where they are.
    content = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    per_id = (df.select(F.col(key_column(name)).cast("bigint").alias("key_value"), content.alias("_content"),
                        *[broken.alias(rule) for rule, broken in rules.items()])
              .groupBy("key_value")
              .agg(F.min("_content").alias("_lo"), F.max("_content").alias("_hi"),
                   *[F.bool_or(rule).alias(rule) for rule in rules]))
    found = F.array_compact(F.array(F.when(F.col("_lo") != F.col("_hi"), F.lit("duplicate_id")),
                                    *[F.when(F.col(rule), F.lit(rule)) for rule in rules]))
    return per_id.select(F.lit(name).alias("table_name"), F.explode(found).alias("constraint_name"), "key_value")


def _references(wallet: Wallet) -> DataFrame:
    """``table_name``, ``key_value``, ``target`` and ``id``: every id by which a row refers to another table."""
    asked = []
    for name in dict.fromkeys(table for table, *_ in REFERENCES):
        ids = F.array(*[F.struct(F.lit(target).alias("target"), F.col(column).cast("bigint").alias("id"))
                        for table, column, target, _ in REFERENCES if table == name])
        asked.append(wallet.table(name).select(F.lit(name).alias("table_name"), F.col(key_column(name)).cast("bigint").alias("key_value"),
                                               F.inline(ids)).filter("id is not null"))
    return reduce(DataFrame.unionByName, asked)


def missing_ids(wallet: Wallet) -> DataFrame:
    """``target`` and ``id``, once each, of the rows that are referred to but lacking; looked up in one join.

    An anti join would be planned once per referring table, each with its own scan of all known ids.
    """
    known = [wallet.table(target).select(F.lit(target).alias("target"), F.col(column).cast("bigint").alias("id"), F.lit(True).alias("_known"))
             for target, column in dict.fromkeys((target, column) for *_, target, column in REFERENCES)]
    return (_references(wallet).select("target", "id").distinct()
            .join(reduce(DataFrame.unionByName, known).hint("merge"), ["target", "id"], "left")
            .filter("_known is null").select("target", "id"))


def _missing_references(wallet: Wallet) -> DataFrame:
    """Rows with an id that its table lacks. Only the lacking ids are joined to the rows, so busy users need no sort."""
    missing = missing_ids(wallet).transform(checkpointed)
    if missing.count() <= FEW_IDS:
        missing = F.broadcast(missing)
    return _references(wallet).join(missing, ["target", "id"]).select(
        "table_name", F.lit("missing_ref").alias("constraint_name"), "key_value")


def _repeated_keys(wallet: Wallet) -> DataFrame:
    """Every row of a group that shares a key which only one row may have."""
    specs = (
        ("users", [F.col("email")]),
        ("accounts", [F.col("user_id")]),
        ("participants", [F.col("split_bill_id"), F.col("user_id")]),
        ("budgets", [F.col("user_id"), F.coalesce(tag_key("tag"), F.lit("\u0000null"))]),
    )
    rows = reduce(DataFrame.unionByName, [
        wallet.table(name).select(F.lit(name).alias("table_name"), F.lit("unique").alias("constraint_name"),
                                  F.col(key_column(name)).cast("bigint").alias("key_value"),
                                  F.array(*[k.cast("string") for k in keys]).alias("shared"))
        for name, keys in specs]).filter(~F.exists("shared", lambda k: k.isNull()))
    repeated = (rows.groupBy("table_name", "shared").agg(F.min("key_value").alias("_lo"), F.max("key_value").alias("_hi"))
                .filter("_lo != _hi"))
    return rows.join(repeated.drop("_lo", "_hi"), ["table_name", "shared"]).drop("shared")


def constraint_report(wallet: Wallet) -> DataFrame:
    """(table_name, constraint_name, key_value) of every violating row, once each."""
    own = [_own_violations(wallet.table(name), name) for name in WALLET_TABLES]
    others = reduce(DataFrame.unionByName, [_missing_references(wallet), _repeated_keys(wallet)])
    return reduce(DataFrame.unionByName, own).unionByName(others.distinct())


def _sql_utf16_length(col: str) -> str:
    return f"(length({col}) + length(regexp_replace({col}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def _constraint_sql() -> str:
    parts = []
    for name in WALLET_TABLES:
        key = key_column(name)
        cols = TABLES[name].fieldNames()
        parts.append(f"SELECT '{name}' AS table_name, 'duplicate_id' AS constraint_name, {key} AS key_value "
                     f"FROM (SELECT DISTINCT * FROM {name}) GROUP BY {key} HAVING count(*) > 1")
        required = [c for c in cols if c not in NULLABLE.get(name, ())]
        cond = " OR ".join(f"{c} IS NULL" for c in required)
        parts.append(f"SELECT '{name}', 'not_null', {key} FROM {name} WHERE {cond}")
    for table, column, ref_table, ref_column in REFERENCES:
        parts.append(f"SELECT '{table}', 'missing_ref', {key_column(table)} FROM {table} t "
                     f"WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {ref_table} r "
                     f"WHERE r.{ref_column} = t.{column})")
    for table, predicate in CHECKS:
        parts.append(f"SELECT '{table}', 'check', {key_column(table)} FROM {table} WHERE {predicate}")
    for table, column, width in WIDTHS:
        parts.append(f"SELECT '{table}', 'too_long', {key_column(table)} FROM {table} "
                     f"WHERE {_sql_utf16_length(column)} > {width}")
    uniques = (("users", "email"), ("accounts", "user_id"), ("participants", "split_bill_id, user_id"),
               ("budgets", "user_id, coalesce(lower(rtrim(tag)), chr(0) || 'null')"))
    for table, keys in uniques:
        key = key_column(table)
        n = len(keys.split(", ")) if "coalesce" not in keys else 2
        key_list = ", ".join(f"k{i}" for i in range(n))
        parts.append(f"SELECT '{table}', 'unique', {key} FROM (SELECT DISTINCT {key}, {keys_as(keys)} FROM {table}) x "
                     f"WHERE ({key_list}) IN (SELECT ({key_list}) FROM (SELECT DISTINCT {key}, {keys_as(keys)} "
                     f"FROM {table}) y GROUP BY {key_list} HAVING count(DISTINCT {key}) > 1)")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def keys_as(keys: str) -> str:
    if "coalesce" in keys:
        return "user_id AS k0, coalesce(lower(rtrim(tag)), chr(0) || 'null') AS k1"
    return ", ".join(f"{k.strip()} AS k{i}" for i, k in enumerate(keys.split(",")))


CONSTRAINT_REPORT_SQL = _constraint_sql()

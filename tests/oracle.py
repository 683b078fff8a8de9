"""Compare a Spark result with DuckDB running reference SQL over the same files."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

WALLET_TABLES = ("users", "accounts", "transfers", "audit_logs", "budgets", "notifications",
                 "recurring", "requests", "split_bills", "participants", "commands")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in WALLET_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01")) if v == v.quantize(decimal.Decimal("0.01")) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (bytes, bytearray)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _equal(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return str(a) == str(b)
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same(spark_df, tables_dir: str, sql: str, key: list[str]) -> int:
    """Spark rows equal DuckDB rows, matched on ``key``; returns the row count."""
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    ref = duckdb_frame(tables_dir, sql)
    missing = [c for c in columns if c not in ref.columns]
    assert not missing, f"reference lacks columns {missing}"
    want = rows_of(ref.to_dict("records"), columns)
    date_cols = [i for i, f in enumerate(spark_df.schema.fields) if f.dataType.typeName() == "date"]
    if date_cols:
        want = [tuple(v.date() if i in date_cols and hasattr(v, "date") and callable(v.date) else v
                      for i, v in enumerate(r)) for r in want]
    idx = [columns.index(k) for k in key]
    got_by = {tuple(r[i] for i in idx): r for r in got}
    want_by = {tuple(r[i] for i in idx): r for r in want}
    assert len(got_by) == len(got), "duplicate keys in result"
    assert len(want_by) == len(want), "duplicate keys in reference"
    assert set(got_by) == set(want_by), (
        f"keys differ: only spark {list(set(got_by) - set(want_by))[:5]}, "
        f"only reference {list(set(want_by) - set(got_by))[:5]}")
    for k, g in got_by.items():
        w = want_by[k]
        for c, a, b in zip(columns, g, w):
            assert _equal(a, b), f"key {k} column {c}: spark {a!r} reference {b!r}"
    return len(got)

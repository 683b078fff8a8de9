"""Small wallets built row by row for tests (all names, e-mails and passwords are made up)."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from decimal import Decimal

from ledgerloom import schemas
from ledgerloom.sources.tables import Wallet

T0 = dt.datetime(2024, 1, 1)


def digest(password: str) -> bytes:
    return hashlib.sha256(password.encode("utf-16-le")).digest()


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def seed_rows():
    """Three users with demo passwords and opening balances 2200, 1450 and 860."""
    users = [(1, "Alice Tran", "alice@wallet.test", digest("demo123"), T0),
             (2, "Bob Nguyen", "bob@wallet.test", digest("demo123"), T0),
             (3, "Charlie Pham", "charlie@wallet.test", digest("demo123"), T0)]
    accounts = [(101, 1, money(2200), "USD", T0), (102, 2, money(1450), "USD", T0), (103, 3, money(860), "USD", T0)]
    return {"users": users, "accounts": accounts}


def wallet(spark, **rows) -> Wallet:
    base = {name: [] for name in schemas.TABLES}
    base.update(seed_rows())
    base.update(rows)
    frames = {name: spark.createDataFrame(base[name], schemas.TABLES[name]) for name in schemas.TABLES}
    commands = frames.pop("commands")
    return Wallet(commands=commands, **frames)


def command(seq: int, kind: str, user_id, body, day: int = 1) -> tuple:
    text = body if isinstance(body, str) else json.dumps(body)
    return (seq, dt.datetime(2024, 1, day, 12, 0) + dt.timedelta(seconds=seq), kind, user_id, text)

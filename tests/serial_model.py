"""A plain-Python model that runs wallet commands one at a time, for tests."""

from __future__ import annotations

from decimal import Decimal


def run_transfers(balances: dict[int, int], commands: list[dict]) -> dict[int, tuple]:
    """commands: seq, sender, recipient, cents, static_error (None when only funds
    remain). Returns seq -> (ok, error_code, sender_balance_after_cents)."""
    bal = dict(balances)
    out = {}
    for c in sorted(commands, key=lambda c: c["seq"]):
        if c["static_error"] is not None:
            out[c["seq"]] = (False, c["static_error"], None)
            continue
        s, r, amt = c["sender"], c["recipient"], c["cents"]
        if bal[s] < amt:
            out[c["seq"]] = (False, 53004, None)
            continue
        bal[s] -= amt
        bal[r] += amt
        out[c["seq"]] = (True, None, bal[s])
    return out


def to_cents(x) -> int:
    return int((Decimal(str(x)) * 100).to_integral_value())

"""Error codes and edge cases of the command batches, on small made-up wallets."""

import datetime as dt

from pyspark.sql import functions as F

from builders import T0, command, money, wallet
from ledgerloom.operators import (budget_commands, ledger, notification_commands,
                                   transfer_commands)
from ledgerloom.sources.commands import parse_commands


def _codes(result):
    return {r["seq"]: (r["ok"], r["error_code"]) for r in result.outcomes.collect()}


def test_transfer_codes_and_exact_balance(spark):
    w = wallet(spark, commands=[
        command(1, "transfer", 1, {"recipientUserId": 1, "amount": 5}),
        command(2, "transfer", 1, {"recipientUserId": 2, "amount": 0.004}),
        command(3, "transfer", 9, {"recipientUserId": 2, "amount": 5}),
        command(4, "transfer", 1, {"recipientUserId": 9, "amount": 5}),
        command(5, "transfer", 3, {"recipientUserId": 1, "amount": "860.00"}),
        command(6, "transfer", 3, {"recipientUserId": 1, "amount": 0.01}),
        command(7, "transfer", 1, '{"recipientUserId": 2, "amount":'),
        command(8, "transfer", 1, {"recipientUserId": "2", "amount": -3}),
    ])
    got = _codes(transfer_commands.apply_transfers(w, parse_commands(w.commands)))
    assert got == {1: (False, 53000), 2: (False, 53001), 3: (False, 53002), 4: (False, 53003),
                   5: (True, None), 6: (False, 53004), 7: (False, 400), 8: (False, 400)}


def test_budget_upsert_and_delete(spark):
    budgets = [(10, 1, "Food", money(100), T0, T0), (11, 1, None, money(600), T0, T0)]
    w = wallet(spark, budgets=budgets, commands=[
        command(1, "budget_upsert", 1, {"tag": "food  ", "monthlyLimit": 150}),
        command(2, "budget_upsert", 1, {"tag": "Travel", "monthlyLimit": 50}),
        command(3, "budget_upsert", 1, {"tag": "travel", "monthlyLimit": 70}),
        command(4, "budget_upsert", 1, {"monthlyLimit": 0.001}),
        command(9, "budget_upsert", 1, {"monthlyLimit": 0}),
        command(5, "budget_upsert", 2, {"tag": "", "monthlyLimit": 300}),
        command(6, "budget_delete", 1, {"budgetId": 11}),
        command(7, "budget_delete", 1, {"budgetId": 11}),
        command(8, "budget_delete", 2, {"budgetId": 10}),
    ])
    parsed = parse_commands(w.commands)
    up = budget_commands.upsert_budgets(w, parsed)
    table = {(r["user_id"], r["tag"]): (r["budget_id"], r["monthly_limit"]) for r in up.snapshots["budgets"].collect()}
    assert table[(1, "Food")] == (10, money(150))
    assert table[(1, "Travel")] == (12, money(70))
    assert table[(2, None)] == (13, money(300))
    assert _codes(up)[4] == (False, 56000) and _codes(up)[9] == (False, 400)
    down = budget_commands.delete_budgets(w, parsed)
    assert _codes(down) == {6: (True, None), 7: (False, 56001), 8: (False, 56001)}
    assert {r["budget_id"] for r in down.snapshots["budgets"].collect()} == {10}


def test_mark_read_counts_each_id_once(spark):
    notes = [(1, 1, "transfer_sent", "t", None, 7, False, T0), (2, 1, "transfer_sent", "t", None, 7, True, T0),
             (3, 2, "transfer_sent", "t", None, 7, False, T0)]
    w = wallet(spark, notifications=notes, commands=[
        command(1, "mark_read", 1, {"notificationIds": [1, 2, 3, 1]}),
        command(2, "mark_read", 1, {"notificationIds": [1]}),
        command(3, "mark_read", 2, {"notificationIds": []}),
    ])
    result = notification_commands.mark_read(w, parse_commands(w.commands))
    got = {r["seq"]: (r["ok"], r["marked_count"]) for r in result.outcomes.collect()}
    assert got == {1: (True, 1), 2: (True, 0), 3: (False, 0)}


def test_chain_break_is_found(spark):
    audit = [(1, 101, money(100), money(90), money(-10), "BALANCE_UPDATED", T0),
             (2, 101, money(95), money(100), money(5), "BALANCE_UPDATED", T0 + dt.timedelta(hours=1)),
             (3, 102, money(10), money(20), money(10), "BALANCE_UPDATED", T0)]
    rows = ledger.audit_chain_breaks(wallet(spark, audit_logs=audit)).collect()
    assert [(r["audit_id"], r["previous_audit_id"], r["gap"]) for r in rows] == [(2, 1, money(5))]

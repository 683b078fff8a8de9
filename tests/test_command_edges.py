"""Commands at the edges of what can be stored, on small wallets made up for the tests."""

from builders import command, money, wallet

from ledgerloom.operators import  transfer_commands
from ledgerloom.sources.commands import parse_commands


def outcomes(df):
    return {r["seq"]: (r["ok"], r["error_code"]) for r in df.collect()}


def test_amounts_that_cannot_be_stored_or_round_to_nothing(spark):
    w = wallet(spark, commands=[
        command(1, "transfer", 1, {"recipientUserId": 2, "amount": 1e17}),
        command(2, "transfer", 1, {"recipientUserId": 2, "amount": 1e-11}),
        command(3, "budget_upsert", 1, {"tag": "x", "monthlyLimit": 1e17}),
        command(4, "recurring_update", 1, {"recurringId": 5, "frequency": "yearly"}),
    ])
    parsed = parse_commands(w.commands)
    assert {r["seq"]: r["valid"] for r in parsed.collect()} == {1: True, 2: True, 3: False, 4: True}
    assert outcomes(transfer_commands.apply_transfers(w, parsed).outcomes) == {1: (False, 53004), 2: (False, 53001)}


def test_every_typed_column_of_odd_amounts(spark):
    # Bodies made up for the test; expected: valid, target_id, amount, too_large.
    largest, past = money("9999999999999999.99"), 1e28
    cases = [
        ("transfer", {"recipientUserId": 2, "amount": "abc"}, (False, 2, None, False)),
        ("transfer", {"recipientUserId": 2}, (False, 2, None, False)),
        ("transfer", {"recipientUserId": 2, "amount": True}, (False, 2, None, False)),
        ("transfer", {"recipientUserId": 2, "amount": "NaN"}, (False, 2, None, False)),
        ("transfer", {"recipientUserId": 2, "amount": -past}, (False, 2, None, False)),
        ("transfer", {"recipientUserId": 2, "amount": past}, (True, 2, largest, True)),
        ("transfer", {"recipientUserId": 2, "amount": " 1e30 "}, (True, 2, largest, True)),
        ("transfer", {"recipientUserId": 2, "amount": "12.345"}, (True, 2, money("12.35"), False)),
        ("transfer", '{"recipientUserId": 3, "amount": 1, "recipientUserId": 2}', (True, 2, money(1), False)),
        ("request", {"payerUserId": 2, "amount": past}, (False, 2, None, True)),
        ("recurring_update", {"recurringId": 5, "amount": 1e17}, (True, 5, None, True)),
        ("recurring_update", {"recurringId": 5, "amount": "abc"}, (True, 5, None, False)),
        ("register", {"fullName": "A", "email": "a", "password": "p", "openingBalance": -past}, (False, None, None, False)),
        ("register", {"fullName": "A", "email": "a", "password": "p"}, (True, None, money(1000), False)),
    ]
    w = wallet(spark, commands=[command(i, kind, 1, body) for i, (kind, body, _) in enumerate(cases)])
    got = {r["seq"]: (r["valid"], r["target_id"], r["amount"], r["too_large"]) for r in parse_commands(w.commands).collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(cases)}

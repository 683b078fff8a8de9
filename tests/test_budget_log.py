"""A log that deletes and re-creates budgets, against a plain replay of the same commands."""

import json
from decimal import Decimal

import pytest
from builders import  wallet
from ledgerloom.plans import jobs
from ledgerloom.sources.commands import parse_commands
from ledgerloom.sources.tables import read_command_log, read_table


def replay(budgets, commands):
    """seq -> (ok, error_code, action, budget_id), and the budgets left."""
    def key(user, tag):
        return user, None if tag is None else tag.rstrip(" ").lower()

    live = {b: key(u, t) for b, u, t in budgets}
    following, out = max(live, default=0) + 1, {}
    for c in sorted(commands, key=lambda c: c["seq"]):
        if not c["valid"]:
            out[c["seq"]] = (False, 400, None, None)
        elif c["kind"] == "budget_delete":
            own = live.get(c["target_id"], (None,))[0] == c["user_id"]
            out[c["seq"]] = (True, None, "deleted", c["target_id"]) if own else (False, 56001, None, None)
            if own:
                del live[c["target_id"]]
        elif c["amount"] < Decimal("0.005"):
            out[c["seq"]] = (False, 56000, None, None)
        else:
            same = [b for b, k in live.items() if k == key(c["user_id"], c["tag"])]
            out[c["seq"]] = (True, None, "updated" if same else "created", min(same, default=following))
            if not same:
                live[following] = key(c["user_id"], c["tag"])
                following += 1
    return out, set(live)


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_budget_log_equals_a_plain_replay(spark, request, which, tmp_path):
    tables_dir = request.getfixturevalue(which)
    got = {r.seq: tuple(r)[1:] for r in jobs.replay_budget_log(spark, tables_dir, out_dir=str(tmp_path)).collect()}
    commands = parse_commands(read_command_log(spark, tables_dir, "rush_commands")).filter("kind like 'budget%'").collect()
    stored = read_table(spark, tables_dir, "budgets").select("budget_id", "user_id", "tag").collect()
    want, left = replay([tuple(b) for b in stored], commands)
    assert got == want
    assert {r.budget_id for r in spark.read.parquet(str(tmp_path / "budgets")).collect()} == left

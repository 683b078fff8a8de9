from pyspark.sql import functions as F

from ledgerloom.operators import transfer_commands
from ledgerloom.sources.commands import parse_commands
from ledgerloom.sources.tables import read_wallet
from serial_model import run_transfers, to_cents


def _check_against_model(spark, wallet):
    parsed = parse_commands(wallet.commands)
    result = transfer_commands.apply_transfers(wallet, parsed)
    got = {r["seq"]: (r["ok"], r["error_code"],
                      None if r["sender_balance_after"] is None else to_cents(r["sender_balance_after"]))
           for r in result.outcomes.collect()}
    checked = transfer_commands.transfer_checks(parsed, wallet.accounts).collect()
    balances = {r["user_id"]: to_cents(r["balance"]) for r in wallet.accounts.collect()}
    commands = [{"seq": r["seq"], "sender": r["sender_user_id"], "recipient": r["recipient_user_id"],
                 "cents": to_cents(r["amount"]) if r["amount"] is not None else None,
                 "static_error": r["static_error"]} for r in checked]
    want = run_transfers(balances, commands)
    assert got == want
    return result


def test_transfers_match_serial_model(spark, sf001):
    wallet = read_wallet(spark, sf001, deduplicate=True)
    result = _check_against_model(spark, wallet)
    before = wallet.accounts.agg(F.sum("balance")).first()[0]
    after_df = result.snapshots["accounts"]
    assert after_df.agg(F.sum("balance")).first()[0] == before
    assert after_df.filter(F.col("balance") < 0).count() == 0
    n_ok = result.outcomes.filter("ok").count()
    assert result.appends["transfers"].count() == n_ok
    assert result.appends["audit_logs"].count() == 2 * n_ok
    assert result.appends["notifications"].count() == 2 * n_ok


def test_low_balances_force_several_rounds(spark, sf001):
    # Starting balances are cut to a few dollars so that many transfers depend
    # on credits received earlier in the same batch.
    wallet = read_wallet(spark, sf001, deduplicate=True)
    poor = wallet.accounts.withColumn("balance", ((F.col("user_id") % 40) + 1).cast("decimal(18,2)"))
    _check_against_model(spark, wallet.replace(accounts=poor))


def test_audit_chain_of_new_rows_is_unbroken(spark, sf001):
    wallet = read_wallet(spark, sf001, deduplicate=True)
    result = transfer_commands.apply_transfers(wallet, parse_commands(wallet.commands))
    audit = result.appends["audit_logs"]
    assert audit.filter(F.col("delta") != F.col("new_balance") - F.col("old_balance")).count() == 0
    from pyspark.sql import Window
    w = Window.partitionBy("account_id").orderBy("audit_id")
    breaks = (audit.withColumn("prev", F.lag("new_balance").over(w))
              .filter(F.col("prev").isNotNull() & (F.col("prev") != F.col("old_balance"))).count())
    assert breaks == 0

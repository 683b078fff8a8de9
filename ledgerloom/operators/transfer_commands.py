"""Apply a batch of transfer commands in ``seq`` order with overdraft checks.

The checks that need no balance run as joins; the rest is the settlement
fixed point. Error codes, first match wins: 400 invalid body, 53000 to self,
53001 amount <= 0 cents, 53002 sender has no account, 53003 recipient has no
account, 53004 insufficient funds at that point (exactly the balance is
allowed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import cents
from ledgerloom.operators.batch import BatchResult, audit_rows, posted_transfers, transfer_notifications
from ledgerloom.operators.common import number_rows
from ledgerloom.operators.settle import cents_to_money, settle, updated_accounts
from ledgerloom.sources.commands import of_kind
from ledgerloom.sources.tables import Wallet
from ledgerloom.session import checkpointed

INVALID = 400


def transfer_checks(parsed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transfer commands with their static error (NULL when only funds remain to check)."""
    t = of_kind(parsed, "transfer")
    holders = accounts.select("user_id").distinct()
    sender_ok = holders.select(F.col("user_id").alias("_s"), F.lit(True).alias("_has_sender"))
    recipient_ok = holders.select(F.col("user_id").alias("_r"), F.lit(True).alias("_has_recipient"))
    joined = (t.join(sender_ok, t["user_id"] == sender_ok["_s"], "left")
              .join(recipient_ok, t["target_id"] == recipient_ok["_r"], "left"))
    err = (F.when(~F.col("valid"), F.lit(INVALID))
           .when(F.col("target_id") == F.col("user_id"), F.lit(53000))
           .when(cents("amount") <= 0, F.lit(53001))
           .when(F.col("_has_sender").isNull(), F.lit(53002))
           .when(F.col("_has_recipient").isNull(), F.lit(53003)))
    return joined.select("seq", "ts", F.col("user_id").alias("sender_user_id"),
                         F.col("target_id").alias("recipient_user_id"), "amount", "memo", "tag",
                         err.alias("static_error"))


def id_bases(wallet: Wallet) -> dict[str, int]:
    """Largest existing ids; new rows are numbered densely after them."""
    return {"transfer": wallet.last_id("transfers"),
            "audit": wallet.last_id("audit_logs"),
            "notification": wallet.last_id("notifications")}


def apply_transfers(wallet: Wallet, parsed: DataFrame, bases: dict[str, int] | None = None) -> BatchResult:
    """Settle the transfer commands of ``parsed`` against ``wallet``.

    ``bases`` gives the largest existing transfer, audit and notification ids
    when they are known (a stream keeps them between micro-batches); by
    default they are read from the wallet's tables.
    """
    checked = transfer_checks(parsed, wallet.accounts).transform(checkpointed)
    candidates = checked.filter(F.col("static_error").isNull())
    moves = candidates.select("seq", F.col("sender_user_id").alias("payer"),
                              F.col("recipient_user_id").alias("payee"), cents("amount").alias("cents"),
                              F.lit(True).alias("needs_funds"), F.lit(53004).alias("funds_error"))
    s = settle(moves, wallet.accounts)
    bases = bases or id_bases(wallet)
    transfer_base, audit_base, notification_base = bases["transfer"], bases["audit"], bases["notification"]
    accepted_seq = s.decisions.filter(F.col("ok")).select("seq")
    accepted = number_rows(candidates.join(accepted_seq, "seq", "left_semi"), "seq", transfer_base,
                           "transfer_id").withColumn("created_at", F.col("ts")).transform(checkpointed)
    transfers = posted_transfers(accepted)
    audit = audit_rows(accepted, s, wallet.accounts, transfer_base, audit_base)
    notes = transfer_notifications(transfers, wallet.users, transfer_base, notification_base)
    outcome = (checked.select("seq", "static_error")
               .join(s.decisions.select("seq", "ok", "error", "payer_new_cents"), "seq", "left")
               .join(accepted.select("seq", "transfer_id"), "seq", "left")
               .select("seq",
                       F.coalesce(F.col("ok"), F.lit(False)).alias("ok"),
                       F.coalesce(F.col("static_error"), F.col("error")).cast("int").alias("error_code"),
                       "transfer_id",
                       F.when(F.col("ok"), cents_to_money("payer_new_cents")).alias("sender_balance_after")))
    return BatchResult(
        outcomes=outcome,
        snapshots={"accounts": updated_accounts(wallet.accounts, s.balances)},
        appends={"transfers": transfers, "audit_logs": audit, "notifications": notes},
    )

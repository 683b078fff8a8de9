"""Result of applying a batch of commands, and the shared posting steps.

A batch never updates its input in place: it returns the outcome of every
command, new snapshots of the tables it changed and the rows it appended to
the append-only fact tables, and ``write`` puts them in a new folder.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import cut_to_width
from ledgerloom.operators import notifications as notes
from ledgerloom.operators.ledger import BALANCE_UPDATED
from ledgerloom.operators.settle import Settlement, cents_to_money
from ledgerloom.sources.commands import MEMO_WIDTH
from ledgerloom.sources.tables import write_table


@dataclasses.dataclass
class BatchResult:
    outcomes: DataFrame
    snapshots: dict[str, DataFrame] = dataclasses.field(default_factory=dict)
    appends: dict[str, DataFrame] = dataclasses.field(default_factory=dict)
    extras: dict[str, DataFrame] = dataclasses.field(default_factory=dict)

    def write(self, out_dir: str) -> dict[str, str]:
        """Write everything under ``out_dir``: snapshots as ``<table>``, appended
        rows as ``appended/<table>``, outcomes as ``outcomes``."""
        paths = {}
        for name, df in self.snapshots.items():
            paths[name] = write_table(df, out_dir, name)
        for name, df in self.appends.items():
            paths[f"appended/{name}"] = write_table(df, f"{out_dir}/appended", name)
        for name, df in self.extras.items():
            path = f"{out_dir}/{name}"
            df.write.mode("overwrite").parquet(path)
            paths[name] = path
        path = f"{out_dir}/outcomes"
        self.outcomes.write.mode("overwrite").parquet(path)
        paths["outcomes"] = path
        return paths



def posted_transfers(accepted: DataFrame) -> DataFrame:
    """Transfer rows of accepted moves (transfer_id, parties, amount, memo, tag, created_at)."""
    return accepted.select("transfer_id", "sender_user_id", "recipient_user_id",
                           F.col("amount").cast("decimal(18,2)"),
                           cut_to_width(F.col("memo"), MEMO_WIDTH).alias("memo"), F.col("tag"),
                           F.col("created_at").cast("timestamp_ntz"))


def audit_rows(accepted: DataFrame, settlement: Settlement, accounts: DataFrame,
               transfer_base: int, audit_base: int) -> DataFrame:
    """Two audit rows per accepted transfer, debit of the sender then credit of
    the recipient, with the balances the settlement fold saw.

    ``accepted`` has seq, transfer_id, sender_user_id, recipient_user_id and
    created_at; audit ids follow the dense transfer ids, two per transfer.
    """
    acct = accounts.select("user_id", "account_id")
    k = F.col("transfer_id") - F.lit(transfer_base)
    base = (accepted.select("seq", "transfer_id", "sender_user_id", "recipient_user_id", "created_at")
            .join(settlement.decisions.select("seq", "payer_old_cents", "payer_new_cents"), "seq")
            .join(settlement.credits, "seq")
            .join(acct.select(F.col("user_id").alias("sender_user_id"), F.col("account_id").alias("_sa")),
                  "sender_user_id")
            .join(acct.select(F.col("user_id").alias("recipient_user_id"), F.col("account_id").alias("_ra")),
                  "recipient_user_id"))
    debit = F.struct((F.lit(audit_base) + 2 * k - 1).alias("audit_id"), F.col("_sa").alias("account_id"),
                     cents_to_money("payer_old_cents").alias("old_balance"),
                     cents_to_money("payer_new_cents").alias("new_balance"))
    credit = F.struct((F.lit(audit_base) + 2 * k).alias("audit_id"), F.col("_ra").alias("account_id"),
                      cents_to_money("payee_old_cents").alias("old_balance"),
                      cents_to_money("payee_new_cents").alias("new_balance"))
    rows = base.select(F.col("created_at").alias("action_date"), F.inline(F.array(debit, credit)))
    return rows.select(F.col("audit_id").cast("bigint"), "account_id", "old_balance", "new_balance",
                       (F.col("new_balance") - F.col("old_balance")).cast("decimal(18,2)").alias("delta"),
                       F.lit(BALANCE_UPDATED).alias("action_label"),
                       F.col("action_date").cast("timestamp_ntz"))


def transfer_notifications(transfers: DataFrame, users: DataFrame, transfer_base: int,
                           notification_base: int) -> DataFrame:
    """transfer_received then transfer_sent for every new transfer, ids two per transfer."""
    rows = notes.transfer_notes(transfers, users)
    k = F.col("reference_id") - F.lit(transfer_base)
    nid = (F.lit(notification_base) + 2 * k - F.when(F.col("type") == notes.TRANSFER_RECEIVED, 1).otherwise(0))
    return rows.select(nid.cast("bigint").alias("notification_id"), "user_id", "type", "title", "body",
                       "reference_id", "is_read", "created_at")

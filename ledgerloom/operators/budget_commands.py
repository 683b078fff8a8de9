"""Budget batches: upsert on the null-safe key (user, tag key) and delete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import cents
from ledgerloom.functions.text import tag_key
from ledgerloom.operators.batch import BatchResult
from ledgerloom.operators.common import number_rows
from ledgerloom.sources.commands import of_kind
from ledgerloom.sources.tables import Wallet
from ledgerloom.session import checkpointed

INVALID = 400


def upsert_budgets(wallet: Wallet, parsed: DataFrame) -> BatchResult:
    """Insert or update monthly limits. 400 invalid body, 56000 limit <= 0 cents.

    Per key the valid command with the largest seq sets the limit and
    updated_at; a new key takes its id (dense, in order of its first valid
    command), tag text and created_at from its first command.
    """
    c = of_kind(parsed, "budget_upsert")
    err = (F.when(~F.col("valid"), F.lit(INVALID)).when(cents("amount") <= 0, F.lit(56000)))
    checked = c.withColumn("error_code", err.cast("int")).withColumn("_key", tag_key("tag")).transform(checkpointed)
    ok = checked.filter(F.col("error_code").isNull())
    per_key = (ok.groupBy("user_id", "_key")
               .agg(F.max_by("amount", "seq").alias("_limit"), F.max_by("ts", "seq").alias("_updated"),
                    F.min_by("tag", "seq").alias("_first_tag"), F.min_by("ts", "seq").alias("_created"),
                    F.min("seq").alias("_first_seq")))
    existing = wallet.budgets.withColumn("_key", tag_key("tag"))
    joined = existing.join(per_key, (existing["user_id"] == per_key["user_id"])
                           & existing["_key"].eqNullSafe(per_key["_key"]), "full")
    updated = (joined.filter(existing["budget_id"].isNotNull())
               .select("budget_id", existing["user_id"], "tag",
                       F.coalesce(F.col("_limit"), F.col("monthly_limit")).alias("monthly_limit"),
                       "created_at", F.coalesce(F.col("_updated"), F.col("updated_at")).alias("updated_at")))
    fresh = joined.filter(existing["budget_id"].isNull()).select(
        per_key["user_id"].alias("user_id"), F.col("_first_tag").alias("tag"), F.col("_limit").alias("monthly_limit"),
        F.col("_created").alias("created_at"), F.col("_updated").alias("updated_at"), "_first_seq")
    fresh = number_rows(fresh, "_first_seq", wallet.last_id("budgets"), "budget_id")
    table = updated.unionByName(fresh.select(*updated.columns)).select(*wallet.budgets.columns)
    outcomes = checked.select("seq", F.col("error_code").isNull().alias("ok"), "error_code")
    return BatchResult(outcomes=outcomes, snapshots={"budgets": table})


def delete_budgets(wallet: Wallet, parsed: DataFrame) -> BatchResult:
    """Delete budgets by (budget_id, owner); a repeated delete gets 56001."""
    owners = wallet.budgets.select(F.col("budget_id").alias("target_id"), F.col("user_id").alias("_owner"))
    c = of_kind(parsed, "budget_delete").join(owners, "target_id", "left")
    matches = F.col("valid") & (F.col("_owner") == F.col("user_id"))
    first = (c.filter(matches).groupBy("target_id").agg(F.min("seq").alias("_winner")))
    checked = (c.join(first, "target_id", "left")
               .withColumn("error_code", F.when(~F.col("valid"), F.lit(INVALID))
                           .when(~F.coalesce(matches, F.lit(False)) | (F.col("seq") != F.col("_winner")),
                                 F.lit(56001)).cast("int"))
               .transform(checkpointed))
    gone = checked.filter(F.col("error_code").isNull()).select(F.col("target_id").alias("budget_id"))
    table = wallet.budgets.join(gone, "budget_id", "left_anti")
    outcomes = checked.select("seq", F.col("error_code").isNull().alias("ok"), "error_code")
    return BatchResult(outcomes=outcomes, snapshots={"budgets": table})

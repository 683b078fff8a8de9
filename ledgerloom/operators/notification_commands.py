"""Mark-read batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.batch import BatchResult
from ledgerloom.sources.commands import of_kind
from ledgerloom.sources.tables import Wallet


def mark_read(wallet: Wallet, parsed: DataFrame) -> BatchResult:
    """Mark listed notifications read when they exist, belong to the command's
    user and are unread; an id listed more than once counts once, for the
    smallest seq. Invalid bodies mark nothing and are not ok."""
    c = of_kind(parsed, "mark_read")
    listed = (c.filter("valid").select("seq", "user_id", F.explode("notification_ids").alias("notification_id"))
              .distinct())
    unread = wallet.notifications.filter(~F.col("is_read")).select("notification_id", "user_id")
    counted = (listed.join(unread, ["notification_id", "user_id"])
               .groupBy("notification_id").agg(F.min("seq").alias("seq")))
    per_command = counted.groupBy("seq").agg(F.count(F.lit(1)).cast("int").alias("marked_count"))
    outcomes = (c.select("seq", F.col("valid").alias("ok")).join(per_command, "seq", "left")
                .select("seq", "ok", F.coalesce("marked_count", F.lit(0)).cast("int").alias("marked_count")))
    table = (wallet.notifications.join(counted.select("notification_id", F.lit(True).alias("_marked")),
                                       "notification_id", "left")
             .withColumn("is_read", F.col("is_read") | F.coalesce("_marked", F.lit(False)))
             .select(*wallet.notifications.columns))
    return BatchResult(outcomes=outcomes, snapshots={"notifications": table})

"""Streaming views over the transfer, audit and notification feeds.

Every job reads its feed as a file stream with a checkpoint folder, so a stop
and restart resumes where it left off. Transfers and audit rows are delivered at
least once; the jobs read them from a ``CleanFeed``, which holds each row once. By
default a job keeps its own beside its checkpoint. With ``feed``, the folder of one
kept current by ``ingest_transfers``, many jobs share a single removal of copies.
Aggregates run in update mode and are upserted per micro-batch; appends go to
file sinks, which commit exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_money
from ledgerloom.functions.text import tag_key
from ledgerloom.operators import notifications as notes
from ledgerloom.operators.budgets import UNCATEGORIZED_KEY, percent_used, status_band
from ledgerloom.operators.common import RECEIVED, SENT, legs
from ledgerloom.streaming.clean_feed import CleanFeed
from ledgerloom.streaming.common import UpsertSink, file_stream, run_until_drained


def ingest_transfers(spark: SparkSession, source_root: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> CleanFeed:
    """Curated transfers: each id once, appended to a month-partitioned table."""
    feed = CleanFeed(spark, target, "transfers")
    feed.refresh(source_root, checkpoint, max_files_per_trigger)
    return feed


def _once(spark: SparkSession, source_root: str, name: str, checkpoint: str, feed: str | None,
          max_files_per_trigger: int | None) -> DataFrame:
    """Table ``name`` as a stream without copies, from the shared ``feed`` or the job's own."""
    if feed is not None:
        return CleanFeed(spark, feed, name).stream(max_files_per_trigger)
    own = CleanFeed(spark, f"{checkpoint.rstrip('/')}-feed", name)
    own.refresh(source_root, f"{checkpoint.rstrip('/')}-ingest", max_files_per_trigger)
    return own.stream(max_files_per_trigger)


def flow_summary(spark: SparkSession, source_root: str, sink: UpsertSink, checkpoint: str,
                 max_files_per_trigger: int | None = None, feed: str | None = None) -> None:
    """Per-user sent, received and net flow, kept current as transfers arrive."""
    stream = _once(spark, source_root, "transfers", checkpoint, feed, max_files_per_trigger)
    agg = (legs(stream).groupBy("user_id")
           .agg(sum_money(F.when(F.col("direction") == SENT, F.col("amount"))).alias("total_sent"),
                sum_money(F.when(F.col("direction") == RECEIVED, F.col("amount"))).alias("total_received"))
           .withColumn("net_flow", (F.col("total_received") - F.col("total_sent")).cast("decimal(18,2)")))
    run_until_drained(agg.writeStream.outputMode("update").foreachBatch(sink)
                      .option("checkpointLocation", checkpoint))


def unread_counts(spark: SparkSession, source_root: str, sink: UpsertSink, checkpoint: str, cap: int = 10,
                  max_files_per_trigger: int | None = None) -> None:
    """Per-user unread count, capped badge and total as notifications arrive."""
    stream = file_stream(spark, source_root, "notifications", max_files_per_trigger)
    agg = (stream.groupBy("user_id")
           .agg(F.count_if(~F.col("is_read")).alias("unread"), F.count(F.lit(1)).alias("total"))
           .withColumn("badge", F.least(F.col("unread"), F.lit(cap)).cast("int"))
           .select("user_id", "unread", "badge", "total"))
    run_until_drained(agg.writeStream.outputMode("update").foreachBatch(sink)
                      .option("checkpointLocation", checkpoint))


def account_balances(spark: SparkSession, source_root: str, sink: UpsertSink, checkpoint: str,
                     max_files_per_trigger: int | None = None, feed: str | None = None) -> None:
    """Latest audited balance per account; a late row cannot overwrite a newer one
    because the latest row is the maximum of (action_date, audit_id)."""
    stream = _once(spark, source_root, "audit_logs", checkpoint, feed, max_files_per_trigger)
    agg = (stream.groupBy("account_id")
           .agg(F.max(F.struct("action_date", "audit_id", "new_balance")).alias("_last"),
                F.count(F.lit(1)).alias("audit_rows"))
           .select("account_id", F.col("_last.new_balance").alias("balance"),
                   F.col("_last.audit_id").alias("last_audit_id"),
                   F.col("_last.action_date").alias("last_action_date"), "audit_rows"))
    run_until_drained(agg.writeStream.outputMode("update").foreachBatch(sink)
                      .option("checkpointLocation", checkpoint))


def transfer_notifications(spark: SparkSession, source_root: str, users: DataFrame, target: str,
                           checkpoint: str, max_files_per_trigger: int | None = None, feed: str | None = None) -> None:
    """transfer_received and transfer_sent for each new transfer (stream-static join on users)."""
    stream = _once(spark, source_root, "transfers", checkpoint, feed, max_files_per_trigger)
    out = notes.transfer_notes(stream, users).select("reference_id", "type", "user_id", "title", "body",
                                                     "is_read", "created_at")
    run_until_drained(out.writeStream.format("parquet").option("path", target)
                      .option("checkpointLocation", checkpoint).outputMode("append"))


def budget_usage(spark: SparkSession, source_root: str, budgets: DataFrame, sink: UpsertSink, checkpoint: str,
                 max_files_per_trigger: int | None = None, feed: str | None = None) -> None:
    """Spending per (user, month, tag key) and overall, re-emitted for the budgets
    whose month changed; a late transfer updates its own month."""
    stream = _once(spark, source_root, "transfers", checkpoint, feed, max_files_per_trigger)
    keyed = stream.select(F.col("sender_user_id").alias("user_id"),
                          F.trunc(F.col("created_at").cast("date"), "month").alias("month"), "amount",
                          F.explode(F.array(F.coalesce(tag_key("tag"), F.lit(UNCATEGORIZED_KEY)),
                                            F.lit(None).cast("string"))).alias("key"))
    sums = keyed.groupBy("user_id", "month", "key").agg(sum_money("amount").alias("spent"))
    limits = budgets.select("budget_id", "user_id", "monthly_limit", tag_key("tag").alias("key"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.join(limits, (batch["user_id"] == limits["user_id"]) & batch["key"].eqNullSafe(limits["key"]))
                .select("budget_id", limits["user_id"], "month", "spent", "monthly_limit")
                .withColumn("percent_used", percent_used(F.col("spent"), F.col("monthly_limit")))
                .withColumn("status", status_band(F.col("percent_used")))
                .select("budget_id", "user_id", "month", "spent", "percent_used", "status"))
        sink(rows, batch_id)

    run_until_drained(sums.writeStream.outputMode("update").foreachBatch(upsert)
                      .option("checkpointLocation", checkpoint))

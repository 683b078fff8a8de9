"""Streaming jobs as ``(spark, tables_dir)`` functions.

Each job streams one table of ``tables_dir`` to completion (an available-now
trigger), with its checkpoint and sink in a new folder under the cluster's
shared checkpoint folder, and returns the sink's final table. Run on a live
feed folder, the same functions keep the sink current; rerun with the same
``out_dir`` they resume from the checkpoint. Jobs over transfers can share one
removal of repeated deliveries: pass the ``sink`` folder of
``stream_ingest_transfers`` as ``feed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import new_output_dir
from ledgerloom.sources.tables import read_wallet
from ledgerloom.streaming import ledger_streams
from ledgerloom.streaming.common import UpsertSink
from ledgerloom.streaming.settlement_stream import TransferSettlementStream


def _dirs(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    root = out_dir or new_output_dir(spark, job)
    return f"{root}/sink", f"{root}/checkpoint"


def stream_ingest_transfers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    sink, ck = _dirs(spark, "stream_ingest_transfers", out_dir)
    return ledger_streams.ingest_transfers(spark, tables_dir, sink, ck).read()


def stream_flow_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        feed: str | None = None) -> DataFrame:
    sink_dir, ck = _dirs(spark, "stream_flow_summary", out_dir)
    sink = UpsertSink(sink_dir, ["user_id"])
    ledger_streams.flow_summary(spark, tables_dir, sink, ck, feed=feed)
    return sink.read(spark)


def stream_unread_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    sink_dir, ck = _dirs(spark, "stream_unread_counts", out_dir)
    sink = UpsertSink(sink_dir, ["user_id"])
    ledger_streams.unread_counts(spark, tables_dir, sink, ck)
    return sink.read(spark)


def stream_account_balances(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    sink_dir, ck = _dirs(spark, "stream_account_balances", out_dir)
    sink = UpsertSink(sink_dir, ["account_id"])
    ledger_streams.account_balances(spark, tables_dir, sink, ck)
    return sink.read(spark)


def stream_notifications(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         feed: str | None = None) -> DataFrame:
    sink, ck = _dirs(spark, "stream_notifications", out_dir)
    users = read_wallet(spark, tables_dir).users
    ledger_streams.transfer_notifications(spark, tables_dir, users, sink, ck, feed=feed)
    return spark.read.parquet(sink)


def stream_budget_usage(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        feed: str | None = None) -> DataFrame:
    sink_dir, ck = _dirs(spark, "stream_budget_usage", out_dir)
    sink = UpsertSink(sink_dir, ["budget_id", "month"])
    budgets = read_wallet(spark, tables_dir).budgets
    ledger_streams.budget_usage(spark, tables_dir, budgets, sink, ck, feed=feed)
    return sink.read(spark)


def stream_transfer_settlement(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    sink_dir, ck = _dirs(spark, "stream_transfer_settlement", out_dir)
    stream = TransferSettlementStream(read_wallet(spark, tables_dir, deduplicate=True), sink_dir)
    stream.run(spark, tables_dir, ck)
    return stream.read(spark)

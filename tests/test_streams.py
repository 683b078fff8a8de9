"""Streams must end with the same rows as their batch counterparts, across a restart."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import transfer_commands
from ledgerloom.plans import jobs
from ledgerloom.sources.commands import parse_commands
from ledgerloom.sources.tables import read_wallet
from ledgerloom.streaming import jobs as stream_jobs
from ledgerloom.streaming import ledger_streams
from ledgerloom.streaming.common import UpsertSink
from ledgerloom.streaming.settlement_stream import TransferSettlementStream


def _feed(src_dir: str, table: str, parts: int, sort_by: str | None = None) -> tuple[str, list]:
    """Split a table into ``parts`` files (in ``sort_by`` order) kept aside for delivery."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    if sort_by:
        data = data.sort_by(sort_by)
    n = data.num_rows
    step = -(-n // parts)
    return table, [data.slice(i, step) for i in range(0, n, step)]


def _deliver(feed_root: str, table: str, pieces, start: int, stop: int) -> None:
    folder = os.path.join(feed_root, table)
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(pieces[i], os.path.join(folder, f"part-{i:04d}.parquet"))


def _rows(df, key):
    return sorted(tuple(r) for r in df.select(*key, *[c for c in df.columns if c not in key]).collect())


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


def test_flow_summary_stream_equals_batch_after_restart(spark, sf001, scratch):
    table, pieces = _feed(sf001, "transfers", 6)
    feed, sink_dir, ck = f"{scratch}/feed", f"{scratch}/sink", f"{scratch}/ck"
    sink = UpsertSink(sink_dir, ["user_id"])
    _deliver(feed, table, pieces, 0, 3)
    ledger_streams.flow_summary(spark, feed, sink, ck, max_files_per_trigger=1)
    _deliver(feed, table, pieces, 3, 6)
    _deliver(feed, table, pieces, 0, 1)  # a whole file delivered again: every row a copy
    os.rename(f"{feed}/{table}/part-0000.parquet", f"{feed}/{table}/part-0000-again.parquet")
    _deliver(feed, table, pieces, 0, 1)
    ledger_streams.flow_summary(spark, feed, sink, ck, max_files_per_trigger=2)
    got = sink.read(spark)
    want = jobs.flow_summary(spark, sf001).join(got.select("user_id"), "user_id", "left_semi")
    assert _rows(got, ["user_id"]) == _rows(want.select(*got.columns), ["user_id"])
    moved = jobs.user_activity_summary(spark, sf001).filter("sent_count + received_count > 0").count()
    assert got.count() == moved


def test_ingest_stream_keeps_each_transfer_once(spark, sf001, scratch):
    table, pieces = _feed(sf001, "transfers", 4)
    feed, sink, ck = f"{scratch}/feed", f"{scratch}/sink", f"{scratch}/ck"
    _deliver(feed, table, pieces, 0, 2)
    ledger_streams.ingest_transfers(spark, feed, sink, ck, max_files_per_trigger=1)
    _deliver(feed, table, pieces, 2, 4)
    ledger_streams.ingest_transfers(spark, feed, sink, ck, max_files_per_trigger=1)
    _deliver(feed, "late", pieces, 0, 1)  # a file that comes again under a new name
    os.rename(f"{feed}/late/part-0000.parquet", f"{feed}/{table}/part-0000-again.parquet")
    clean = ledger_streams.ingest_transfers(spark, feed, sink, ck, max_files_per_trigger=1)
    got = clean.read()
    want = read_wallet(spark, sf001, deduplicate=True).transfers
    assert got.count() == want.count()
    assert got.select("transfer_id").distinct().count() == got.count()
    assert got.exceptAll(want).count() == 0


def _forget_last_commit(checkpoint: str, scratch: str) -> None:
    """Make the last micro-batch run again, as if the job died right after writing it."""
    last = max((n for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()), key=int)
    shutil.move(f"{checkpoint}/commits/{last}", f"{scratch}/commit-{last}")
    if os.path.exists(f"{checkpoint}/commits/.{last}.crc"):
        shutil.move(f"{checkpoint}/commits/.{last}.crc", f"{scratch}/commit-{last}.crc")


def test_views_share_one_feed_without_keeping_ids(spark, sf0001, scratch):
    table, pieces = _feed(sf0001, "transfers", 3)
    raw, shared, ck = f"{scratch}/raw", f"{scratch}/shared", f"{scratch}/ck"
    for start, stop in ((0, 2), (2, 3)):
        _deliver(raw, table, pieces, start, stop)
        ledger_streams.ingest_transfers(spark, raw, shared, ck)
        flows = stream_jobs.stream_flow_summary(spark, raw, f"{scratch}/flows", feed=shared)
        notes = stream_jobs.stream_notifications(spark, sf0001, f"{scratch}/notes", feed=shared)
        _forget_last_commit(ck, scratch)  # the ingest repeats its last micro-batch in the next turn
    ledger_streams.ingest_transfers(spark, raw, shared, ck)
    again = stream_jobs.stream_flow_summary(spark, raw, f"{scratch}/flows", feed=shared)
    want = jobs.flow_summary(spark, sf0001).join(flows.select("user_id"), "user_id", "left_semi")
    assert _rows(again, ["user_id"]) == _rows(want.select(*again.columns), ["user_id"])
    assert notes.count() == 2 * read_wallet(spark, sf0001, deduplicate=True).transfers.count()
    state = f"{scratch}/notes/checkpoint/state"
    assert not os.path.exists(state) or not os.listdir(state)


def test_settlement_stream_equals_batch_after_restart(spark, sf001, scratch):
    table, pieces = _feed(sf001, "commands", 5, sort_by="seq")
    feed, out, ck = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck"
    wallet = read_wallet(spark, sf001, deduplicate=True)
    _deliver(feed, table, pieces, 0, 2)
    TransferSettlementStream(wallet, out).run(spark, feed, ck, max_files_per_trigger=1)
    _deliver(feed, table, pieces, 2, 5)
    stream = TransferSettlementStream(wallet, out)
    stream.run(spark, feed, ck, max_files_per_trigger=1)
    got = stream.read(spark)
    want = transfer_commands.apply_transfers(wallet, parse_commands(wallet.commands)).outcomes
    assert _rows(got, ["seq"]) == _rows(want.select(*got.columns), ["seq"])


def test_replayed_micro_batch_changes_nothing(spark, sf001, scratch):
    table, pieces = _feed(sf001, "commands", 3, sort_by="seq")
    feed, out, ck = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck"
    wallet = read_wallet(spark, sf001, deduplicate=True)
    _deliver(feed, table, pieces, 0, 3)
    stream = TransferSettlementStream(wallet, out)
    stream.run(spark, feed, ck, max_files_per_trigger=1)
    before = _rows(stream.read(spark), ["seq"])
    _forget_last_commit(ck, scratch)
    stream.run(spark, feed, ck, max_files_per_trigger=1)
    assert _rows(stream.read(spark), ["seq"]) == before


def test_budget_usage_stream_matches_month_history(spark, sf001, scratch):
    table, pieces = _feed(sf001, "transfers", 3)
    feed, sink_dir, ck = f"{scratch}/feed", f"{scratch}/sink", f"{scratch}/ck"
    sink = UpsertSink(sink_dir, ["budget_id", "month"])
    budgets = read_wallet(spark, sf001).budgets
    _deliver(feed, table, pieces, 0, 3)
    ledger_streams.budget_usage(spark, feed, budgets, sink, ck, max_files_per_trigger=1)
    got = sink.read(spark).filter(F.year("month") == 2024)
    want = (jobs.budget_month_history(spark, sf001).filter(F.col("spent") > 0)
            .select("budget_id", "user_id", "month", "spent", "percent_used", "status"))
    assert _rows(got, ["budget_id", "month"]) == _rows(want, ["budget_id", "month"])


def test_other_streams_equal_batch(spark, sf001, scratch):
    n = stream_jobs.stream_notifications(spark, sf001, f"{scratch}/n")
    want = jobs.build_notifications(spark, sf001).filter(F.col("type").isin("transfer_received", "transfer_sent"))
    assert _rows(n, ["reference_id", "type"]) == _rows(want.select(*n.columns), ["reference_id", "type"])
    u = stream_jobs.stream_unread_counts(spark, sf001, f"{scratch}/u")
    uw = jobs.unread_counts(spark, sf001).filter("unread >= 0").join(u.select("user_id"), "user_id", "left_semi")
    assert _rows(u.select("user_id", "unread", "badge"), ["user_id"]) == _rows(uw, ["user_id"])
    b = stream_jobs.stream_account_balances(spark, sf001, f"{scratch}/b")
    bw = jobs.ledger_reconciliation(spark, sf001).filter("audit_rows > 0")
    got = {r["account_id"]: (r["balance"], r["audit_rows"]) for r in b.collect()}
    want_b = {r["account_id"]: (r["last_new_balance"], r["audit_rows"]) for r in bw.collect()}
    assert {k: v for k, v in got.items() if k in want_b} == want_b

"""Ready-to-run jobs: each reads the wallet tables under a folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir, **parameters)``. The
parameters default to the report settings the jobs are scheduled with; pass
others to rerun a report for another period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.timeutil import as_date, days_before
from ledgerloom.operators import budgets, ledger, notifications, recurring, requests, split_bills, stats, users
from ledgerloom.operators import (budget_commands, notification_commands, recurring_commands, request_commands,
                                  split_bill_commands, transfer_commands, user_commands)
from ledgerloom.operators.batch import BatchResult
from ledgerloom.sources import commands as command_source
from ledgerloom.session import checkpointed, new_output_dir, side_by_side
from ledgerloom.sources.commands import parse_commands
from ledgerloom.operators import command_log, command_stats, graph, integrity, models, sketches, wallet_days
from ledgerloom.plans import dashboards
from ledgerloom.sources.ingest import ingest_wallet_tables as ingest_tables
from ledgerloom.sources.tables import read_command_log, read_table, write_table
from ledgerloom.sources.tables import Wallet, is_curated, read_wallet


def load(spark: SparkSession, tables_dir: str, since=None, until=None) -> Wallet:
    """The wallet under ``tables_dir`` with each transfer and audit row once.

    Raw tables get their copies removed here; tables written by
    ``ingest_wallet_tables`` already hold each row once and are read as they are.
    A report on the period from ``since`` to ``until`` passes it on, so that only the
    month folders of that period are listed and read.
    """
    if not is_curated(spark, tables_dir):
        return read_wallet(spark, tables_dir, deduplicate=True)
    months = tuple(None if t is None else f"{as_date(t):%Y-%m}" for t in (since, until))
    return read_wallet(spark, tables_dir, months=months)


def for_users(view: Callable[..., DataFrame], wallet: Wallet, user_ids: Sequence[int], **parameters) -> DataFrame:
    """The rows that a per-user ``view`` has for some users, reading only their part of the fact tables."""
    ids = [int(u) for u in user_ids]
    return view(wallet.of_users(ids), **parameters).filter(F.col("user_id").isin(ids))


# ---------------------------------------------------------------- statistics

def flow_summary(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return stats.flow_summary(load(spark, tables_dir, start, end), start, end)


def spend_by_tag(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return stats.spend_by_tag(load(spark, tables_dir, start, end), start, end)


def income_by_tag(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return stats.income_by_tag(load(spark, tables_dir, start, end), start, end)


def spend_by_counterparty(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return stats.spend_by_counterparty(load(spark, tables_dir, start, end), start, end)


def tag_share(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return stats.tag_share(stats.spend_by_tag(load(spark, tables_dir, start, end), start, end))


def trailing_stats(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-01 00:00:00",
                   days=(7, 30, 90)) -> DataFrame:
    return stats.trailing_stats(load(spark, tables_dir, since=days_before(as_of, max(days))), as_of, days)


def monthly_spend_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.monthly_spend_by_tag(load(spark, tables_dir))


def daily_ledger_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.daily_ledger_volume(load(spark, tables_dir))


def top_recipients(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return stats.top_recipients(load(spark, tables_dir), k)


def pair_net_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.pair_net_positions(load(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.user_activity_summary(load(spark, tables_dir))


def tag_variants_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.tag_variants_report(load(spark, tables_dir))


def dormant_accounts(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-01 00:00:00",
                     window_days: int = 90) -> DataFrame:
    return stats.dormant_accounts(load(spark, tables_dir, until=as_of), as_of, window_days)


# ------------------------------------------------------------ ledger views

def recent_transfers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ledger.recent_transfers(load(spark, tables_dir), n)


def recent_totals(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ledger.recent_totals(load(spark, tables_dir), n)


def recent_audit(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ledger.recent_audit(load(spark, tables_dir), n)


def balance_history(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return ledger.balance_history(load(spark, tables_dir), start, end)


def balance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.balance_trend(ledger.balance_history(load(spark, tables_dir)))


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.ledger_reconciliation(load(spark, tables_dir))


def audit_chain_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.audit_chain_breaks(load(spark, tables_dir))


def transfer_audit_daily_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.transfer_audit_daily_diff(load(spark, tables_dir))


def monthly_statements(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    return ledger.monthly_statements(load(spark, tables_dir), year)


# ------------------------------------------------------------------ budgets

def budget_summary(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 12) -> DataFrame:
    return budgets.budget_summary(load(spark, tables_dir, dt.date(year, month, 1), dt.date(year, month, 1)), year, month)


def budget_status(spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 12) -> DataFrame:
    return budgets.budget_status(budgets.budget_summary(load(spark, tables_dir, dt.date(year, month, 1), dt.date(year, month, 1)), year, month))


def budget_month_history(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    return budgets.budget_month_history(load(spark, tables_dir, dt.date(year, 1, 1), dt.date(year, 12, 31)), year)


# ----------------------------------------------------------------- requests

def request_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_feed(load(spark, tables_dir))


def request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_counts(load(spark, tables_dir))


def request_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_response_times(load(spark, tables_dir))


def request_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_outcomes_daily(load(spark, tables_dir))


def user_open_obligations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.user_open_obligations(load(spark, tables_dir))


# -------------------------------------------------------------- split bills

def allocate_equal_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_bills.allocate_equal_shares(load(spark, tables_dir))


def split_bill_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_bills.split_bill_list(load(spark, tables_dir))


def split_bill_detail(spark: SparkSession, tables_dir: str, bill_ids=None) -> DataFrame:
    return split_bills.split_bill_detail(load(spark, tables_dir), bill_ids)


def open_bill_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_bills.open_bill_balances(load(spark, tables_dir))


# ---------------------------------------------------------------- recurring

def recurring_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recurring.recurring_list(load(spark, tables_dir))


def due_recurring(spark: SparkSession, tables_dir: str, today: str = "2025-01-01") -> DataFrame:
    return recurring.due_recurring(load(spark, tables_dir), today)


def recurring_forecast(spark: SparkSession, tables_dir: str, start: str = "2025-01-01",
                       end: str = "2025-03-31") -> DataFrame:
    return recurring.recurring_forecast(load(spark, tables_dir), start, end)


def projected_balances(spark: SparkSession, tables_dir: str, start: str = "2025-01-01",
                       end: str = "2025-03-31") -> DataFrame:
    return recurring.projected_balances(load(spark, tables_dir), start, end)


# ------------------------------------------------------------ notifications

def build_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notifications.build_notifications(load(spark, tables_dir))


def notification_feed(spark: SparkSession, tables_dir: str, limit: int = 20,
                      only_unread: bool = False) -> DataFrame:
    return notifications.notification_feed(load(spark, tables_dir), limit, only_unread)


def unread_counts(spark: SparkSession, tables_dir: str, cap: int = 10) -> DataFrame:
    return notifications.unread_counts(load(spark, tables_dir), cap)


def notification_backlog(spark: SparkSession, tables_dir: str,
                         as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    return notifications.notification_backlog(load(spark, tables_dir), as_of)


# -------------------------------------------------------------------- users

def user_profiles(spark: SparkSession, tables_dir: str, user_ids=None) -> DataFrame:
    return users.user_profiles(load(spark, tables_dir), user_ids)


def contacts_for_viewers(spark: SparkSession, tables_dir: str,
                         viewer_ids=(1, 2, 3, 4, 5, 6, 7, 8)) -> DataFrame:
    return users.contacts_for_viewers(load(spark, tables_dir), viewer_ids)


# ------------------------------------------------------------ batch writes

def _run_batch(spark: SparkSession, job: str, result, out_dir: str | None) -> DataFrame:
    """Write a batch result to a new folder and return its outcomes from there."""
    target = out_dir or new_output_dir(spark, job)
    paths = result.write(target)
    return spark.read.parquet(paths["outcomes"])


def apply_transfer_commands(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    wallet = load(spark, tables_dir)
    parsed = parse_commands(wallet.commands)
    return _run_batch(spark, "apply_transfer_commands",
                      transfer_commands.apply_transfers(wallet, parsed), out_dir)


def _parsed(spark: SparkSession, tables_dir: str):
    wallet = load(spark, tables_dir)
    return wallet, parse_commands(wallet.commands)


def parse_commands_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed commands (written per kind) and a rejects table with reasons."""
    wallet = load(spark, tables_dir)
    parsed = parse_commands(wallet.commands).transform(checkpointed)
    target = out_dir or new_output_dir(spark, "parse_commands")
    parsed.write.mode("overwrite").partitionBy("kind").parquet(f"{target}/typed")
    command_source.rejects(parsed, wallet.commands).write.mode("overwrite").parquet(f"{target}/rejects")
    return (spark.read.parquet(f"{target}/typed")
            .select(*command_source.PARSED_COLUMNS))


def respond_to_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    wallet, parsed = _parsed(spark, tables_dir)
    return _run_batch(spark, "respond_to_requests", request_commands.respond_to_requests(wallet, parsed), out_dir)


def create_money_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    wallet, parsed = _parsed(spark, tables_dir)
    return _run_batch(spark, "create_money_requests", request_commands.create_requests(wallet, parsed), out_dir)


def run_recurring_schedules(spark: SparkSession, tables_dir: str, today: str = "2025-01-01",
                            out_dir: str | None = None) -> DataFrame:
    wallet = load(spark, tables_dir)
    return _run_batch(spark, "run_recurring_schedules", recurring_commands.run_recurring(wallet, today), out_dir)


def create_recurring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    wallet, parsed = _parsed(spark, tables_dir)
    return _run_batch(spark, "create_recurring", recurring_commands.create_recurring(wallet, parsed), out_dir)


def update_recurring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Patched schedules (one row per schedule touched by an accepted command)."""
    wallet, parsed = _parsed(spark, tables_dir)
    result = recurring_commands.update_recurring(wallet, parsed)
    target = out_dir or new_output_dir(spark, "update_recurring")
    paths = result.write(target)
    return spark.read.parquet(paths["updated_schedules"])


def cancel_recurring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    wallet, parsed = _parsed(spark, tables_dir)
    return _run_batch(spark, "cancel_recurring", recurring_commands.cancel_recurring(wallet, parsed), out_dir)


def register_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    wallet, parsed = _parsed(spark, tables_dir)
    return _run_batch(spark, "register_users", user_commands.register_users(wallet, parsed), out_dir)


def verify_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    wallet, parsed = _parsed(spark, tables_dir)
    return user_commands.verify_logins(wallet, parsed)


def upsert_budgets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full budgets table after the batch."""
    wallet, parsed = _parsed(spark, tables_dir)
    result = budget_commands.upsert_budgets(wallet, parsed)
    target = out_dir or new_output_dir(spark, "upsert_budgets")
    paths = result.write(target)
    return spark.read.parquet(paths["budgets"])


def delete_budgets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    wallet, parsed = _parsed(spark, tables_dir)
    return _run_batch(spark, "delete_budgets", budget_commands.delete_budgets(wallet, parsed), out_dir)


def mark_notifications_read(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    wallet, parsed = _parsed(spark, tables_dir)
    return _run_batch(spark, "mark_notifications_read", notification_commands.mark_read(wallet, parsed), out_dir)


def create_split_bills(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    wallet, parsed = _parsed(spark, tables_dir)
    return _run_batch(spark, "create_split_bills", split_bill_commands.create_split_bills(wallet, parsed), out_dir)


def allocate_custom_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    wallet, parsed = _parsed(spark, tables_dir)
    return split_bill_commands.allocate_custom_shares(parsed)


def settle_split_bills(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bill summaries; the updated participants and split_bills are written too."""
    summary, parts, bills = split_bills.settle_split_bills(load(spark, tables_dir))
    target = out_dir or new_output_dir(spark, "settle_split_bills")
    write_table(parts, target, "participants")
    write_table(bills, target, "split_bills")
    summary.write.mode("overwrite").parquet(f"{target}/summary")
    return spark.read.parquet(f"{target}/summary")


# --------------------------------------------------------- quality, ingest

def constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row breaking a key, reference, not-null, check, unique or width rule."""
    return integrity.constraint_report(read_wallet(spark, tables_dir))


def ingest_wallet_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curated copies of the raw tables (copies dropped) and the load report."""
    return ingest_tables(spark, tables_dir, out_dir or new_output_dir(spark, "ingest_wallet_tables"))


def command_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return command_stats.command_mix_daily(parse_commands(read_table(spark, tables_dir, "commands")))


# ------------------------------------------------------- documents, lines

def export_dashboards(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n: int = 10,
                      user_ids=None) -> DataFrame:
    """One JSON document per user, written to a folder; returns the written documents.

    ``user_ids`` limits the export to some users and adds their contacts.
    """
    docs = dashboards.dashboards(load(spark, tables_dir), n, user_ids)
    target = out_dir or new_output_dir(spark, "export_dashboards")
    microseconds = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    docs.write.mode("overwrite").options(**microseconds).json(f"{target}/dashboards")
    return spark.read.schema(docs.schema).options(mode="FAILFAST", **microseconds).json(f"{target}/dashboards")


def render_statements(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    return dashboards.render_statements(load(spark, tables_dir), as_of)


# ---------------------------------------------------- sketches and graph

def approx_distinct_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_counterparties(read_table(spark, tables_dir, "transfers"))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_daily_active_users(read_table(spark, tables_dir, "transfers"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_amount_quantiles(load(spark, tables_dir).transfers)


def approx_top_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_recipients(load(spark, tables_dir).transfers)


def transfer_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.connected_components(read_table(spark, tables_dir, "transfers"))


def payment_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.payment_cycles(load(spark, tables_dir).transfers)


# ------------------------------------------------------------------ models

def tag_suggestion(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Suggested tags; the model and the hold-out accuracy are written to ``out_dir``."""
    target = out_dir or new_output_dir(spark, "tag_suggestion")
    suggestions, accuracy, _model = models.tag_suggestion(load(spark, tables_dir), f"{target}/model")
    spark.createDataFrame([(accuracy,)], "hold_out_accuracy double").write.mode("overwrite").parquet(
        f"{target}/accuracy")
    return suggestions


def spend_forecast(spark: SparkSession, tables_dir: str, month: str = "2025-01-01") -> DataFrame:
    return models.spend_forecast(load(spark, tables_dir), month)


def unusual_transfer_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.unusual_transfer_scores(load(spark, tables_dir))


# ------------------------------------------------------------ command log

def apply_command_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      chunk_rows: int | None = None, log: str = "commands") -> DataFrame:
    """Apply every command of the table ``log`` in seq order; resumable by chunk of seq."""
    target = out_dir or new_output_dir(spark, "apply_command_log")
    return command_log.run_command_log(spark, load(spark, tables_dir), read_command_log(spark, tables_dir, log), target, chunk_rows)


def run_wallet_days(spark: SparkSession, tables_dir: str, out_dir: str | None = None, log: str = "commands") -> DataFrame:
    """Run due schedules and commands of every day of a log; one row per day, and the tables after the last one."""
    return wallet_days.run_days(load(spark, tables_dir), read_command_log(spark, tables_dir, log),
                                out_dir or new_output_dir(spark, "run_wallet_days"))


def replay_budget_log(spark: SparkSession, tables_dir: str, log: str = "rush_commands", out_dir: str | None = None) -> DataFrame:
    """What each budget command of a log did, and to which budget; the new budgets table is written too."""
    parsed = parse_commands(read_command_log(spark, tables_dir, log).filter(F.col("kind").isin("budget_upsert", "budget_delete")))
    table, outcomes = command_log.replay_budgets(load(spark, tables_dir), parsed.transform(checkpointed))
    return _run_batch(spark, "replay_budget_log", BatchResult(
        outcomes.select("seq", "ok", "error_code", "action", "budget_id"), snapshots={"budgets": table}), out_dir)


def reconcile_after_batch(spark: SparkSession, tables_dir: str, logs=("commands", "rush_commands")) -> DataFrame:
    """Apply each log to the stored tables and check every account's balance against what was posted to it."""
    def check(log: str, target: str) -> DataFrame:
        apply_command_log(spark, tables_dir, target, log=log)
        return command_log.reconcile_batch(spark, load(spark, tables_dir), target).select(F.lit(log).alias("batch"), "*")

    return reduce(DataFrame.unionByName, side_by_side(
        spark,
        *[partial(check, log, new_output_dir(spark, "reconcile_after_batch")) for log in logs]))


# ------------------------------------------------------------- more views

def balance_at(spark: SparkSession, tables_dir: str, at: str = "2024-07-01 00:00:00") -> DataFrame:
    """Every account's balance at a point in time, from the audit trail."""
    return ledger.balance_at(load(spark, tables_dir), at)


def request_aging(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Pending money requests per payer by age band."""
    return requests.request_aging(load(spark, tables_dir), as_of)


def balance_change_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every balance change with the transfer that explains it."""
    return ledger.balance_change_causes(load(spark, tables_dir))


# ------------------------------------------------------------- some users

def dashboard_for_users(spark: SparkSession, tables_dir: str, user_ids=(1, 2, 3, 4, 5, 6, 7, 8), n: int = 10) -> DataFrame:
    """The dashboards of some users, contacts included, as one row per item."""
    return dashboards.dashboard_items(load(spark, tables_dir), user_ids, n)


def statistics_for_users(spark: SparkSession, tables_dir: str, user_ids=(1, 2, 3, 4, 5, 6, 7, 8),
                         as_of: str = "2025-01-01 00:00:00", days=(7, 30, 90)) -> DataFrame:
    """The statistics screens of some users: totals, tags and recipients per trailing period."""
    return stats.user_statistics(load(spark, tables_dir, since=days_before(as_of, max(days))), user_ids, as_of, days)

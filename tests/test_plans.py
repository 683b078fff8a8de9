"""Physical plans: no nested-loop or Cartesian joins, no window without a partition key
over a whole table, and time filters reach the Parquet scan."""

import re
import tempfile

import pytest

from ledgerloom import schemas
from ledgerloom.plans import jobs
from ledgerloom.sources.commands import parse_commands
from ledgerloom.sources.tables import read_command_log, read_wallet

READ_JOBS = [
    "flow_summary", "spend_by_tag", "income_by_tag", "spend_by_counterparty", "tag_share", "trailing_stats",
    "monthly_spend_by_tag", "daily_ledger_volume", "pair_net_positions", "user_activity_summary",
    "tag_variants_report", "dormant_accounts", "recent_transfers", "recent_totals", "recent_audit",
    "balance_history", "balance_trend", "ledger_reconciliation", "audit_chain_breaks", "transfer_audit_daily_diff",
    "monthly_statements", "budget_summary", "budget_status", "budget_month_history", "request_feed",
    "request_counts", "request_response_times", "request_outcomes_daily", "user_open_obligations",
    "allocate_equal_shares", "split_bill_list", "split_bill_detail", "open_bill_balances", "recurring_list",
    "due_recurring", "recurring_forecast", "projected_balances", "build_notifications", "notification_feed",
    "unread_counts", "notification_backlog", "user_profiles", "contacts_for_viewers", "constraint_report",
    "command_mix_daily", "approx_distinct_counterparties", "approx_daily_active_users", "approx_amount_quantiles",
    "payment_cycles", "balance_at", "request_aging", "unusual_transfer_scores", "spend_forecast",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_JOBS)
def test_no_quadratic_joins_or_global_windows(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        first = spec.split(",")[0].strip()
        # A partitioned window starts with a partition column; an ordering or a
        # frame first means the window would run over the whole input in one task.
        assert not (first.startswith(("specifiedwindowframe", "RowFrame")) or " ASC" in first
                    or " DESC" in first), spec


def test_top_k_window_runs_only_over_the_k_rows(spark, sf0001):
    plan = _plan(jobs.top_recipients(spark, sf0001))
    assert "TakeOrderedAndProject" in plan and "limit=100" in plan


@pytest.mark.parametrize("name", ["budget_summary", "trailing_stats", "budget_month_history", "dormant_accounts"])
def test_time_filters_reach_the_scan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "transfers" in line]
    assert scans and all("PushedFilters: [IsNotNull(created_at)" in s for s in scans)


def test_constraint_report_looks_up_all_references_at_once(spark, sf0001):
    # Ten tables: one pass each for their own rules, nine for references, four known id lists, two per unique key.
    assert _plan(jobs.constraint_report(spark, sf0001)).count("FileScan parquet") <= 10 + 9 + 4 + 2 * 4


@pytest.fixture(scope="module")
def curated(spark, sf0001):
    out = tempfile.mkdtemp(prefix="curated-", dir="/tmp")
    jobs.ingest_wallet_tables(spark, sf0001, out)
    return out


@pytest.mark.parametrize("name, parameters, months", [
    ("budget_summary", {"year": 2024, "month": 12}, {"2024-12"}),
    ("spend_by_tag", {"start": "2024-03-31 12:00:00", "end": "2024-04-01"}, {"2024-03", "2024-04"}),
    ("trailing_stats", {"as_of": "2025-01-01 00:00:00", "days": (7, 30)}, {"2024-12"}),
    ("dormant_accounts", {"as_of": "2024-02-10 00:00:00"}, {"2024-01", "2024-02"}),
])
def test_reports_on_a_period_read_only_its_months(spark, sf0001, curated, name, parameters, months):
    report = getattr(jobs, name)(spark, curated, **parameters)
    scans = [line for line in _plan(report).splitlines() if "FileScan parquet" in line and f"{curated}/transfers" in line]
    assert scans
    for scan in scans:
        (filters,) = re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", scan)
        bounds = re.findall(r"month#\d+ (>=|<=) (\d{4}-\d\d)", filters)
        stored = {f"2024-{m:02d}" for m in range(1, 13)}
        assert {m for m in stored if all(m >= b if op == ">=" else m <= b for op, b in bounds)} == months
    raw = getattr(jobs, name)(spark, sf0001, **parameters)
    assert report.exceptAll(raw).count() == 0 and raw.exceptAll(report).count() == 0


def test_new_rows_are_numbered_from_stored_counters(spark, sf0001, curated):
    wallet, raw = read_wallet(spark, curated), read_wallet(spark, sf0001)
    assert not raw.last_ids
    for name in schemas.TABLES:
        assert wallet.last_ids[name] == wallet.last_id(name) == raw.last_id(name) > 0
    shorter = wallet.replace(budgets=wallet.budgets.filter("budget_id < 0"))
    assert shorter.last_id("budgets") == 0 and "users" in shorter.last_ids


def test_bodies_are_taken_apart_once(spark, sf0001):
    parsed = parse_commands(read_command_log(spark, sf0001))
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        looked_up = _plan(parsed).count("$.")
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert looked_up == 0


def test_largest_ids_are_found_without_removing_copies(spark, sf0001):
    raw = read_wallet(spark, sf0001)
    once = raw.deduplicated()
    assert once.delivered["transfers"] is raw.transfers and once.last_id("transfers") == raw.last_id("transfers")
    shorter = once.replace(transfers=once.transfers.filter("transfer_id < 0"))
    assert shorter.last_id("transfers") == 0 and "audit_logs" in shorter.delivered

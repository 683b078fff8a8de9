"""Reports that add up stored monthly sums give the rows that single transfers give."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import money, wallet
from ledgerloom.operators import stats
from ledgerloom.operators.monthly_sums import monthly_sums, whole_months
from ledgerloom.plans import jobs

REPORTS = ["flow_summary", "spend_by_tag", "income_by_tag", "spend_by_counterparty", "monthly_spend_by_tag",
           "pair_net_positions", "top_recipients", "budget_month_history", "monthly_statements"]
# Their sums are already added up and saved when they return.
SAVED = {"spend_by_counterparty", "top_recipients"}
PERIODS = [
    {"start": "2024-02-01", "end": "2024-04-30 23:59:59.999999"},
    {"start": "2024-02-10 08:00:00", "end": "2024-06-01"},
    {"start": "2024-11-15"},
    {"end": "2024-03-05"},
    {"start": "2024-05-02", "end": "2024-05-20"},
]


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="sums-", dir="/tmp")
    jobs.ingest_wallet_tables(spark, odd_dir, out)
    return out


def scans(df) -> str:
    return "\n".join(line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_on_the_whole_history_read_sums_only(spark, odd_dir, stored, name):
    report = getattr(jobs, name)(spark, stored)
    assert name in SAVED or "monthly_sums" in scans(report)
    assert f"{stored}/transfers" not in scans(report)
    assert same(report, getattr(jobs, name)(spark, odd_dir))


@pytest.mark.parametrize("period", PERIODS)
def test_months_in_part_are_read_from_transfers(spark, odd_dir, stored, period):
    for name in ("flow_summary", "spend_by_tag"):
        assert same(getattr(jobs, name)(spark, stored, **period), getattr(jobs, name)(spark, odd_dir, **period)), name


def test_whole_months():
    jan, feb, mar = (dt.datetime(2024, m, 1) for m in (1, 2, 3))
    assert whole_months() == (None, None)
    assert whole_months(jan, "2024-02-29 23:59:59.999999") == (jan, mar)
    assert whole_months("2024-01-01 00:00:01", "2024-02-29 23:59:59") == (feb, feb)
    assert whole_months("2023-12-31") == (jan, None)


def test_spellings_missing_values_and_replaced_transfers(spark):
    day = dt.datetime(2024, 1, 31, 23, 59)
    rows = [(1, 1, 2, money(5), None, "food", day), (2, 1, 2, money(7), None, "Food ", day + dt.timedelta(minutes=1)),
            (3, 1, 3, money(2), None, None, None), (4, 2, 1, money(1), None, "", day), (5, 1, 1, money(3), None, "food", day)]
    plain = wallet(spark, transfers=rows)
    summed = plain.replace(users=plain.users)
    summed.sums.update(monthly_sums(plain.transfers))
    for view in (stats.flow_summary, stats.spend_by_tag, stats.income_by_tag, stats.monthly_spend_by_tag, stats.pair_net_positions):
        assert same(view(summed), view(plain)), view.__name__
    assert same(stats.flow_summary(summed, end="2024-01-31 23:59:30"), stats.flow_summary(plain, end="2024-01-31 23:59:30"))
    one = summed.of_users([3])
    assert same(stats.income_by_tag(one).filter("user_id = 3"), stats.income_by_tag(plain).filter("user_id = 3"))
    changed = summed.replace(transfers=plain.transfers.filter(F.col("transfer_id") > 2))
    assert not changed.sums and stats.flow_summary(changed).filter("total_sent = 5").count() == 1

import pytest

from ledgerloom.operators import stats
from ledgerloom.plans import jobs
from oracle import assert_same

CASES = [
    ("flow_summary", stats.FLOW_SUMMARY_SQL, ["user_id"]),
    ("spend_by_tag", stats.SPEND_BY_TAG_SQL, ["user_id", "tag", "untagged"]),
    ("income_by_tag", stats.INCOME_BY_TAG_SQL, ["user_id", "tag", "untagged"]),
    ("spend_by_counterparty", stats.SPEND_BY_COUNTERPARTY_SQL, ["user_id", "recipient_user_id"]),
    ("tag_share", stats.TAG_SHARE_SQL, ["user_id", "tag", "untagged"]),
    ("trailing_stats", stats.TRAILING_STATS_SQL, ["user_id", "days"]),
    ("monthly_spend_by_tag", stats.MONTHLY_SPEND_BY_TAG_SQL, ["user_id", "month", "tag", "untagged"]),
    ("daily_ledger_volume", stats.DAILY_LEDGER_VOLUME_SQL, ["day"]),
    ("top_recipients", stats.TOP_RECIPIENTS_SQL, ["rank"]),
    ("pair_net_positions", stats.PAIR_NET_POSITIONS_SQL, ["user_a", "user_b"]),
    ("user_activity_summary", stats.USER_ACTIVITY_SUMMARY_SQL, ["user_id"]),
    ("tag_variants_report", stats.TAG_VARIANTS_REPORT_SQL, ["raw_tag"]),
    ("dormant_accounts", stats.DORMANT_ACCOUNTS_SQL, ["user_id"]),
    ("statistics_for_users", stats.USER_STATISTICS_SQL, ["user_id", "days", "section", "rank"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql, key):
    tables_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, tables_dir)
    assert assert_same(df, tables_dir, sql, key) > 0


def test_net_flow_sums_to_zero(spark, sf001):
    total = jobs.flow_summary(spark, sf001).agg({"net_flow": "sum"}).first()[0]
    assert total == 0


def test_tag_shares_sum_to_one(spark, sf001):
    from pyspark.sql import functions as F
    df = jobs.tag_share(spark, sf001)
    bad = (df.groupBy("user_id").agg(F.sum("share").alias("s"))
           .filter(F.abs(F.col("s") - 1.0) > 1e-9).count())
    assert bad == 0

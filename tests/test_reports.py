import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import integrity
from ledgerloom.plans import jobs
from oracle import assert_same, duckdb_frame


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_constraint_report_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    df = jobs.constraint_report(spark, tables_dir)
    assert_same(df, tables_dir, integrity.CONSTRAINT_REPORT_SQL, ["table_name", "constraint_name", "key_value"])


def test_each_rule_is_reported(spark):
    from builders import T0, money, wallet
    from ledgerloom.operators.integrity import constraint_report
    transfers = [
        (1, 1, 2, money(5), None, None, T0),
        (1, 1, 2, money(5), None, None, T0),          # exact copy: not a violation
        (2, 1, 2, money(5), None, None, T0),
        (2, 1, 3, money(5), None, None, T0),          # same id, other row: duplicate_id
        (3, 1, 1, money(-1), None, "x" * 41, T0),     # self, negative, tag too long
        (4, 1, 99, money(1), None, None, None),       # unknown recipient, NULL time
    ]
    budgets = [(10, 1, "Food", money(5), T0, T0), (11, 1, "food  ", money(5), T0, T0),
               (12, 2, None, money(5), T0, T0), (13, 2, None, money(5), T0, T0)]
    w = wallet(spark, transfers=transfers, budgets=budgets)
    got = {(r["table_name"], r["constraint_name"], r["key_value"]) for r in constraint_report(w).collect()}
    assert got == {("transfers", "duplicate_id", 2), ("transfers", "check", 3), ("transfers", "too_long", 3),
                   ("transfers", "missing_ref", 4), ("transfers", "not_null", 4),
                   ("budgets", "unique", 10), ("budgets", "unique", 11), ("budgets", "unique", 12),
                   ("budgets", "unique", 13)}



def test_lacking_ids_are_looked_up_once_each(spark):
    from builders import T0, money, wallet
    w = wallet(spark, transfers=[(i, 1, 99 if i % 2 else 2, money(5), None, None, T0) for i in range(40)])
    lacking = integrity.missing_ids(w)
    assert [tuple(r) for r in lacking.collect()] == [("users", 99)]
    assert "BroadcastExchange" not in lacking._jdf.queryExecution().executedPlan().toString()
    got = {tuple(r) for r in integrity.constraint_report(w).collect()}
    assert got == {("transfers", "missing_ref", i) for i in range(1, 40, 2)}


def test_components_match_union_find(spark, sf001):
    got = {r["user_id"]: (r["component_id"], r["component_size"])
           for r in jobs.transfer_graph_components(spark, sf001).collect()}
    pairs = duckdb_frame(sf001, "SELECT DISTINCT sender_user_id AS a, recipient_user_id AS b FROM transfers")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(pairs["a"], pairs["b"]):
        ra, rb = find(int(a)), find(int(b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    assert got == want


def test_distinct_counterparties_within_bounds(spark, sf001):
    got = {r["user_id"]: r["counterparties"] for r in jobs.approx_distinct_counterparties(spark, sf001).collect()}
    exact = {r["user_id"]: r["counterparties"] for r in jobs.user_activity_summary(spark, sf001).collect()
             if r["sent_count"] + r["received_count"] > 0}
    assert set(got) == set(exact)
    errors = [abs(got[u] - exact[u]) / exact[u] for u in exact]
    assert max(errors) <= 0.20
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_daily_active_users_within_bounds(spark, sf001):
    got = {r["day"]: r["active_users"] for r in jobs.approx_daily_active_users(spark, sf001).collect()}
    ref = duckdb_frame(sf001, """
        WITH t AS (SELECT DISTINCT * FROM transfers)
        SELECT CAST(created_at AS DATE) AS day, count(DISTINCT u) AS n FROM (
          SELECT created_at, sender_user_id AS u FROM t UNION ALL SELECT created_at, recipient_user_id FROM t)
        GROUP BY 1""")
    exact = {d.date(): n for d, n in zip(ref["day"], ref["n"])}
    assert set(got) == set(exact)
    errors = [abs(got[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.10 and sum(e <= 0.03 for e in errors) >= 0.99 * len(errors)


def test_amount_quantiles_rank_bounds(spark, sf001):
    got = {r["tag_key"]: r for r in jobs.approx_amount_quantiles(spark, sf001).collect()}
    ref = duckdb_frame(sf001, "SELECT lower(rtrim(tag)) AS k, amount FROM (SELECT DISTINCT * FROM transfers)")
    groups = {}
    for k, a in zip(ref["k"], ref["amount"]):
        groups.setdefault(None if k is None or k != k else k, []).append(a)
    assert set(got) == set(groups)
    for k, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        assert got[k]["transfer_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[k][col]
            lo = sum(a < value for a in amounts)
            hi = sum(a <= value for a in amounts)
            slack = max(1, 0.01 * n)
            assert lo - slack <= q * n <= hi + slack, (k, col)


def test_top_recipients_heavy_hitters(spark, sf001):
    got = {r["user_id"]: r["est_count"] for r in jobs.approx_top_recipients(spark, sf001).collect()}
    ref = duckdb_frame(sf001, "SELECT recipient_user_id AS u, count(*) AS c FROM (SELECT DISTINCT * FROM transfers) GROUP BY 1")
    exact = dict(zip(ref["u"], ref["c"]))
    n = sum(exact.values())
    assert all(u in got for u, c in exact.items() if c > 0.01 * n)
    assert all(exact[u] >= 0.005 * n for u in got)
    assert all(abs(got[u] - exact[u]) <= 0.0025 * n for u in got)


def test_command_mix_counts_every_command(spark, sf001):
    df = jobs.command_mix_daily(spark, sf001)
    total = df.agg(F.sum("commands")).first()[0]
    assert total == duckdb_frame(sf001, "SELECT count(*) AS n FROM commands")["n"][0]
    assert df.filter(F.col("invalid") > F.col("commands")).count() == 0


def test_ingest_drops_only_copies_and_reruns_the_same(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    first = {r["table_name"]: r for r in jobs.ingest_wallet_tables(spark, sf001, out).collect()}
    second = {r["table_name"]: r for r in jobs.ingest_wallet_tables(spark, sf001, out).collect()}
    assert first == second
    ids = duckdb_frame(sf001, "SELECT count(DISTINCT transfer_id) AS n FROM transfers")["n"][0]
    assert first["transfers"]["rows_written"] == ids
    assert first["users"]["copies_dropped"] == 0
    assert os.path.isdir(os.path.join(out, "transfers"))


def test_dashboards_lists_are_never_null(spark, sf001):
    docs = jobs.export_dashboards(spark, sf001, tempfile.mkdtemp(prefix="dash-", dir="/tmp"))
    assert docs.filter(F.col("history").isNull() | F.col("audits").isNull() | F.col("requests").isNull()).count() == 0
    assert docs.filter(F.size("history") > 10).count() == 0
    n_profiles = jobs.user_profiles(spark, sf001).count()
    assert docs.count() == n_profiles


def test_statement_lines_format(spark, sf001):
    lines = jobs.render_statements(spark, sf001)
    row = lines.filter("section = 'transfer'").first()
    assert row["amount_text"][0] in "+-" and row["amount_text"][1] == "$"
    assert row["age"].endswith("ago") or row["age"] == "just now"


def test_reports_on_curated_tables_equal_raw(spark, sf001):
    out = tempfile.mkdtemp(prefix="curated-", dir="/tmp")
    jobs.ingest_wallet_tables(spark, sf001, out)
    from ledgerloom.sources.tables import is_curated
    assert is_curated(spark, out) and not is_curated(spark, sf001)
    for name in ("flow_summary", "budget_summary", "balance_history"):
        a = jobs.__dict__[name](spark, sf001)
        b = jobs.__dict__[name](spark, out)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    plan = jobs.flow_summary(spark, out)._jdf.queryExecution().executedPlan().toString()
    assert "partial_first(" not in plan


def test_statement_formats_on_built_rows(spark):
    import datetime as dt
    from builders import money, wallet
    from ledgerloom.plans.dashboards import render_statements
    at = dt.datetime(2024, 1, 5, 15, 4)
    transfers = [(1, 1, 2, money("1234.50"), None, None, at),
                 (2, 2, 1, money("5"), "lunch", None, at - dt.timedelta(days=3))]
    audit = [(11, 101, money("2200"), money("965.50"), money("-1234.50"), "BALANCE_UPDATED", at)]
    w = wallet(spark, transfers=transfers, audit_logs=audit)
    lines = render_statements(w, "2024-01-05 16:00:00")
    rows = {(r["user_id"], r["section"], r["rank"]): r for r in lines.collect()}
    sent = rows[(1, "transfer", 1)]
    assert (sent["title"], sent["detail"], sent["amount_text"]) == ("Bob Nguyen", "Sent • No memo", "-$1,234.50")
    assert (sent["date_text"], sent["short_date"], sent["age"], sent["initials"]) == (
        "Jan 5, 2024, 3:04 PM", "Jan 5", "56m ago", "BN")
    got = rows[(1, "transfer", 2)]
    assert (got["detail"], got["amount_text"], got["age"]) == ("Received • lunch", "+$5.00", "3d ago")
    change = rows[(1, "audit", 1)]
    assert (change["title"], change["amount_text"]) == ("$2,200.00 to $965.50", "-$1,234.50")

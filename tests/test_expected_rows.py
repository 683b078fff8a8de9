"""Views over small built wallets, compared with rows worked out by hand (all names and amounts are made up)."""

import datetime as dt

from builders import T0, money, wallet
from ledgerloom.operators import integrity, models, recurring, stats
from ledgerloom.plans import dashboards, jobs

DAY = dt.date


def schedules(spark):
    return wallet(spark, recurring=[
        (1, 1, 2, money(700), None, None, "monthly", DAY(2024, 1, 31), None, True, T0),
        (2, 2, 3, money(10), None, None, "biweekly", DAY(2023, 12, 1), None, True, T0),
        (3, 3, 1, money(5), None, None, "daily", DAY(2024, 4, 1), None, True, T0),
        (4, 3, 1, money(5), None, None, "daily", DAY(2024, 1, 1), None, False, T0)])


def test_recurring_forecast(spark):
    runs = sorted((r.recurring_id, r.run_date) for r in recurring.recurring_forecast(schedules(spark), "2024-01-15", "2024-03-31").collect())
    # A monthly date moved to the end of February stays on the 29th.
    assert [d for i, d in runs if i == 1] == [DAY(2024, 1, 31), DAY(2024, 2, 29), DAY(2024, 3, 29)]
    assert [d for i, d in runs if i == 2] == [DAY(2024, 1, 15), DAY(2024, 1, 29), DAY(2024, 2, 12), DAY(2024, 2, 26),
                                              DAY(2024, 3, 11), DAY(2024, 3, 25)]
    assert {i for i, _ in runs} == {1, 2}


def test_projected_balances(spark):
    rows = {r.user_id: tuple(r)[1:] for r in recurring.projected_balances(schedules(spark), "2024-01-15", "2024-05-30").collect()}
    # User 1 pays 700 on 31 January, 29 February, 29 March, 29 April and 29 May, and gets 5 a day from 1 April.
    assert rows[1] == (money(2200), money(300), money(3500), money(-1000), money(-1005), True)
    # User 2 pays 10 on 15 and 29 January, before the first 700 comes in.
    assert rows[2] == (money(1450), money(3500), money(100), money(4850), money(1430), False)
    assert rows[3] == (money(860), money(100), money(300), money(660), money(660), False)


def bills(spark):
    return wallet(
        spark, split_bills=[(7, 1, "Dinner", money(90), "equal", "open", T0), (8, 2, "Taxi", money(20), "equal", "open", T0)],
        participants=[(72, 7, 2, money(30), 5, "paid"), (71, 7, 1, money(30), None, "paid"), (73, 7, 3, money(30), 6, "pending")])


def test_recurring_list_ranks_and_counts(spark):
    rows = {r.recurring_id: (r["rank"], r.active_count) for r in recurring.recurring_list(schedules(spark)).collect()}
    assert rows == {1: (1, 1), 2: (1, 1), 3: (1, 1), 4: (2, 1)}


def transfers(spark):
    rows = [(1, 1, 2, 10, 1), (2, 1, 2, 40, 2), (3, 1, 3, 100, 4), (4, 2, 3, 7, 4)]
    return wallet(spark, transfers=[(i, a, b, money(x), None, None, dt.datetime(2024, m, 5, 9, 30, 0, 123456)) for i, a, b, x, m in rows])


def test_forecast_uses_the_whole_history(spark):
    rows = {r.user_id: r for r in models.spend_forecast(transfers(spark), "2024-05-01").collect()}
    # January to April of user 1: 10, 40, 0, 100.
    assert (rows[1].months_with_spend, rows[1].last_month_spent, rows[1].average_spent, rows[1].forecast) == (
        3, money(100), money("37.5"), money(25))
    assert rows[1].weighted_average == money("59.33")
    assert rows[2].forecast == money(7) and rows[3].forecast == money(0) and rows[3].months_with_spend == 0


def test_views_and_dashboards_of_some_users(spark):
    w = transfers(spark)
    some = jobs.for_users(stats.flow_summary, w, [2]).collect()
    assert some == stats.flow_summary(w).filter("user_id = 2").collect()
    plan = jobs.for_users(stats.flow_summary, w, [2])._jdf.queryExecution().optimizedPlan().toString()
    assert "sender_user_id" in plan and "Filter" in plan
    [doc] = dashboards.dashboards(w, user_ids=[2]).collect()
    assert [h.transfer_id for h in doc.history] == [4, 2, 1]
    assert [(c["rank"], c.full_name) for c in doc.contacts] == [(1, "Alice Tran"), (2, "Charlie Pham")]


def test_constraint_report(spark):
    w = wallet(spark, transfers=[(1, 1, 1, money(5), "m", None, T0), (1, 1, 1, money(5), None, "m", T0),
                                 (2, 1, 9, money(-5), "x" * 161, None, T0), (3, 1, 2, money(1), None, None, T0),
                                 (3, 1, 2, money(1), None, None, T0), (4, None, 2, money(1), None, None, T0)],
               budgets=[(1, 1, None, money(5), T0, T0), (2, 1, None, money(6), T0, T0), (3, 1, "a", money(6), T0, T0)])
    assert {tuple(r) for r in integrity.constraint_report(w).collect()} == {
        ("transfers", "duplicate_id", 1), ("transfers", "check", 1), ("transfers", "check", 2), ("transfers", "missing_ref", 2),
        ("transfers", "too_long", 2), ("transfers", "not_null", 4), ("budgets", "unique", 1), ("budgets", "unique", 2)}

"""Product pairs, sessions, touches and costs with rows worked out by hand."""

import datetime as dt
import re

from ledgerline.operators.baskets import product_pairs
from ledgerline.operators.costs import margin_at_cost_of_day
from ledgerline.operators.sessions import merge_sessions, partial_sessions
from ledgerline.operators.touches import credit_touches
from ledgerline.plans import reports
from ledgerline.sources.tables import read_source


def at(day, hour=0, minute=0, second=0, micro=0):
    return dt.datetime(2024, 1, day, hour, minute, second, micro)


def test_pairs_of_a_large_order(spark):
    lines = [("O1", f"P{i:02}") for i in range(30)] + [("O1", "P00"), ("O2", "P01"), ("O2", "P00"), ("O3", "P29"), ("O4", None)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in product_pairs(spark.createDataFrame(lines, "order_id string, product_id string"), part=4).collect()}
    assert len(got) == 30 * 29 // 2
    assert got["P00", "P01"] == (2, 2, 2, 2 * 3 / 4)
    assert got["P00", "P29"] == (1, 2, 2, 3 / 4)


def test_tasks_follow_the_number_of_lines(spark, sf001, monkeypatch):
    monkeypatch.setattr(reports, "LINES_OF_A_TASK", 100)
    lines = read_source(spark, sf001, "order_lines").count()
    plan = reports.products_bought_together(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    dealt = {int(n) for n in re.findall(r"RepartitionByExpression \[order_id#\d+\], (\d+)", plan)}
    assert lines > 10_000 and dealt == {lines // 100 + 1}


def test_sessions_end_after_more_than_six_hours(spark):
    rows = [(1, at(1, 20), "click"), (1, at(2, 2), "purchase"), (1, at(2, 8, 0, 0, 1), "click"), (1, at(2, 8, 0, 0, 1), None), (2, at(1), "x"),
            (None, at(1), "x"), (1, None, "x")]
    events = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, event_type string")
    want = [(1, at(1, 20), at(2, 2), 2, 1, 21600.0), (1, at(2, 8, 0, 0, 1), at(2, 8, 0, 0, 1), 2, 0, 0.0), (2, at(1), at(1), 1, 0, 0.0)]
    parts = partial_sessions(events.where("event_type = 'click'")).union(partial_sessions(events.where("event_type is null or event_type <> 'click'")))
    for found in (partial_sessions(events), parts):
        assert sorted(map(tuple, merge_sessions(found).collect())) == want


def test_touches_from_creation_to_the_end_of_the_close_day(spark):
    deals = spark.createDataFrame(
        [("D1", "A1", 90.0, at(5, 12), dt.date(2024, 1, 7)), ("D2", "A1", 10.0, at(5, 12), dt.date(2024, 1, 5)),
         ("D3", "A2", 5.0, at(5), dt.date(2024, 1, 9)), ("D4", "A1", 7.0, at(7), dt.date(2024, 1, 5)), ("D5", None, 1.0, at(1), dt.date(2024, 1, 9))],
        "opportunity_id string, account_id string, amount double, created_at timestamp_ntz, close_date date")
    acts = spark.createDataFrame(
        [("A1", "Call", at(5, 11, 59)), ("A1", "Call", at(5, 12)), ("A1", "Email", at(7, 23, 59, 59)), ("A1", "Call", at(6)), ("A1", "Email", at(8)), (None, "Call", at(6))],
        "account_id string, activity_type string, activity_ts timestamp_ntz")
    assert {tuple(r) for r in credit_touches(deals, acts).collect()} == {("Call", 3, 2, 70.0), ("Email", 1, 1, 30.0), (None, 0, 3, 13.0)}


def test_cost_of_the_order_date(spark):
    lines = [("O1", "P1", 10.0, 2, 20.0), ("O2", "P1", 10.0, 2, 20.0), ("O3", "P1", 10.0, None, 20.0), ("O3", "P2", 1.0, 1, 1.0), ("O9", "P1", 1.0, 1, 1.0)]
    orders = [("O1", dt.date(2024, 1, 4)), ("O2", dt.date(2024, 1, 5)), ("O3", dt.date(2024, 2, 1))]
    costs = [("P1", dt.date(2024, 1, 9), 7.0), ("P1", dt.date(2024, 1, 5), 6.1), ("P8", dt.date(2024, 1, 5), 1.0)]
    found = margin_at_cost_of_day(
        spark.createDataFrame(lines, "order_id string, product_id string, unit_price double, quantity long, line_total double"),
        spark.createDataFrame(orders, "order_id string, order_date date"),
        spark.createDataFrame(costs, "product_id string, cost_date date, unit_cost double"),
        spark.createDataFrame([("P1", 5.0)], "product_id string, unit_cost double"))
    got = {(r.order_id, r.product_id): (r.cost_date, r.unit_cost, r.gross_margin) for r in found.collect()}
    assert got == {("O1", "P1"): (None, 5.0, 10.0), ("O2", "P1"): (dt.date(2024, 1, 5), 6.1, 7.8), ("O3", "P1"): (dt.date(2024, 1, 9), 7.0, None),
                   ("O3", "P2"): (None, None, None)}
    # Lines are joined by product and day; a search through all costs for each line takes as long as there are costs.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan and re.search(r"Join Inner, .*product_id#\d+.*order_date#\d+", plan)

"""The monthly scorecard agrees with the single reports and with sums worked out row by row."""

import os
from collections import defaultdict

import pytest

from ledgerline.operators import model
from ledgerline.plans import customers, reports
from ledgerline.plans.inputs import Sources


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scorecard(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    got = {r.month: r for r in customers.executive_scorecard_monthly(spark, src).collect()}
    revenue = {r.month: (r.total_revenue, r.total_orders, r.aov) for r in reports.monthly_revenue(spark, src).collect()}
    assert {m: (r.total_revenue, r.total_orders, r.aov) for m, r in got.items()} == revenue
    margin = {r.month: r.gross_margin_pct for r in reports.monthly_margin(spark, src).collect()}
    refunds = {r.month: r.refund_rate for r in reports.refund_rate_monthly(spark, src).collect()}
    s = Sources(spark, src)
    month_of = {r.order_id: r.order_date.replace(day=1) for r in s.orders.collect() if r.order_date and r.status not in (None, "Cancelled")}
    sent, scores, met = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in s.silver("shipments").collect():
        if r.order_id in month_of:
            sent[month_of[r.order_id]].append(bool(r.delivered_date and r.estimated_delivery and r.delivered_date <= r.estimated_delivery))
    kept = {r.case_id: r.sla_met for r in model.fact_support_cases(s.silver("support_cases")).collect()}
    for r in s.silver("support_cases").collect():
        month = r.created_at.date().replace(day=1)
        met[month].append(kept[r.case_id])
        scores[month] += [r.csat_score] if r.csat_score is not None else []
    mean = lambda values: pytest.approx(sum(values) / len(values)) if values else None
    for month, r in got.items():
        assert r.gross_margin_pct == margin.get(month) and r.refund_rate == pytest.approx(refunds[month])
        assert (r.on_time_rate, r.avg_csat, r.sla_attainment) == (mean(sent[month]), mean(scores[month]), mean(met[month]))


def test_supplied_calendar_keeps_its_rows(spark):
    days = spark.createDataFrame([("2024-02-29", "leap"), ("2031-01-01", "far"), (None, "none")], "date string, note string")
    got = [(str(r.date), r.note) for r in model.supplied_calendar(days).collect()]
    assert got == [("2024-02-29", "leap"), ("2031-01-01", "far"), ("None", "none")]

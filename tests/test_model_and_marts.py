import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, marts, model
from tests.helpers import LINES, ORDERS, PRODUCTS, order, ordered, product


@pytest.fixture
def calendar(spark):
    return model.calendar(spark)


def test_calendar_shape(spark, calendar):
    rows = calendar.orderBy("date").collect()
    assert len(rows) == model.calendar_days() == 791
    first = rows[0]
    assert (first.date_key, first.year, first.quarter, first.month_name, first.week, first.day_of_week,
            first.is_weekend) == (20240101, 2024, 1, "January", 1, 1, False)
    assert rows[5].is_weekend  # 2024-01-06 is a Saturday


def test_line_margin_with_unknown_product(spark):
    lines = ordered(spark, LINES, [("O1", "P1", 1, 100.0, 100.0), ("O1", "PX", 1, 50.0, 50.0)])
    products = ordered(spark, PRODUCTS, [product("P1", 60.0)])
    orders = cleaning.silver_table(ordered(spark, ORDERS, [order("O1")]), "shop_orders")
    items = model.order_item_cents(cleaning.silver_table(lines, "order_lines"),
                                   cleaning.silver_table(products, "products"))
    m = marts.monthly_margin(items, orders).first()
    assert (m.sales, m.cogs, m.gross_margin) == (150.0, 60.0, 40.0)
    assert m.gross_margin_pct == pytest.approx(40 / 150)


def test_on_time_flag_never_null(spark):
    rows = [("S1", "2024-01-04"), ("S2", "2024-01-05"), ("S3", "2024-01-06"), ("S4", None)]
    df = spark.createDataFrame(
        [(s, "O", "UPS", dt.date(2024, 1, 1), dt.date(2024, 1, 5),
          dt.date.fromisoformat(d) if d else None, 1.0) for s, d in rows],
        "shipment_id string, order_id string, carrier string, ship_date date, estimated_delivery date,"
        " delivered_date date, shipping_cost double",
    )
    fact = model.fact_shipments(df)
    assert [r.is_on_time for r in fact.orderBy("shipment_id").collect()] == [True, True, False, False]
    assert marts.fulfillment_by_carrier(fact).first().on_time_rate == 0.5


def test_sla_met(spark):
    c = dt.datetime(2024, 1, 1, 12, 0, 0)
    responses = [c + dt.timedelta(hours=6), c + dt.timedelta(hours=6, seconds=1), c - dt.timedelta(hours=1), None]
    df = spark.createDataFrame(
        [(f"K{i}", "C", "T", "Critical", "Open", c, r, None, 6.0, None) for i, r in enumerate(responses)],
        "case_id string, customer_id string, case_type string, priority string, status string,"
        " created_at timestamp_ntz, first_response_at timestamp_ntz, resolved_at timestamp_ntz,"
        " sla_hours double, csat_score double",
    )
    got = [r.sla_met for r in model.fact_support_cases(df).orderBy("case_id").collect()]
    assert got == [True, False, True, False]


def test_empty_returns_keep_fact_schema(spark):
    empty = cleaning.silver_table(
        ordered(spark, "return_id string, order_id string, return_date string, reason string,"
                " refund_amount double, status string", []), "order_returns")
    fact = model.fact_returns(empty)
    assert fact.count() == 0
    assert [f.simpleString() for f in fact.schema.fields] == [
        "return_id:string", "order_id:string", "return_date:date", "date_key:bigint", "reason:string",
        "refund_amount:double", "status:string"]


def test_revenue_orders_status_rule_and_calendar(spark, calendar):
    rows = [order("A", status="Cancelled"), order("B", status=None), order("C", status="cancelled"),
            order("D", date="2027-05-01"), order("E", date="2024-02-30")]
    orders = cleaning.silver_table(ordered(spark, ORDERS, rows), "shop_orders")
    monthly = {r.month: r.total_orders for r in marts.monthly_revenue(orders).collect()}
    assert monthly == {dt.date(2024, 1, 1): 1, dt.date(2027, 5, 1): 1}
    daily = marts.revenue_daily(orders, calendar).collect()
    assert [(r.date, r.orders) for r in daily] == [(dt.date(2024, 1, 5), 1)]


def test_daily_sums_reconcile_with_monthly(spark, sf001, calendar):
    from ledgerline.plans.inputs import Sources

    s = Sources(spark, sf001)
    daily = marts.revenue_daily(s.orders, calendar).agg(F.sum("orders")).first()[0]
    dated = s.orders.withColumn("d", F.to_date(F.col("order_date")))
    in_period = s.orders.filter(F.col("order_date").between("2024-01-01", "2026-03-01"))
    monthly = marts.monthly_revenue(in_period)
    assert daily == monthly.agg(F.sum("total_orders")).first()[0]
    assert dated.count() == s.orders.count()


def test_order_items_keep_row_count(spark, sf001):
    from ledgerline.plans.inputs import Sources

    s = Sources(spark, sf001)
    assert s.items.count() == s.silver("order_lines").count()

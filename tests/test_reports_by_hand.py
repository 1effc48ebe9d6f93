"""Reports over a few made-up rows, with results worked out by hand.

The rows hold a repeated key, NULLs and keys that no parent table knows.
"""

import datetime as dt

import pytest

from ledgerline.operators import cleaning, crm, marts, model, support
from tests.helpers import LINES, ORDERS, PRODUCTS, order, ordered, product

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def day(month, number):
    return dt.date(2024, month, number)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def orders(spark):
    sent = [
        order("O1", "2024-01-05", total=100.0), order("O1", "2024-01-05", total=777.0),  # sent twice: the first counts
        order("O2", "2024-01-06", total=50.5, warehouse=None), order("O3", "2024-01-07", total=10.0, customer=None),
        order("O4", "2024-02-01", total=20.0, customer="C9"), order("O5", "2024-01-08", "Cancelled", 999.0),
        order("O6", "N/A", total=7.0),
    ]
    return cleaning.silver_table(ordered(spark, ORDERS, sent), "shop_orders")


@pytest.fixture(scope="module")
def products(spark):
    return cleaning.silver_table(ordered(spark, PRODUCTS, [product("P1", 60.0)]), "products")


@pytest.fixture(scope="module")
def items(spark, products):
    lines = [("O1", "P1", 1, 100.0, 100.0), ("O1", "P1", 1, 100.0, 100.0), ("O2", "PX", 1, 50.5, 50.5),
             ("O5", "P1", 9, 111.0, 999.0), ("O?", "P1", 1, 5.0, 5.0)]
    return model.order_item_cents(cleaning.silver_table(ordered(spark, LINES, lines), "order_lines"), products)


def test_headline_and_products(orders, items, products):
    revenue, count, mean, margin = rows(marts.headline_kpis(orders, items))[0]
    assert (revenue, count, mean, margin) == (180.5, 4, 45.125, pytest.approx(40 / 150.5))
    assert rows(marts.revenue_by_category(items, orders, products)) == [
        (JAN, "Cat", 100.0, 40.0, 1), (JAN, None, 50.5, None, 1)]
    assert rows(marts.top_products_by_sales(items, orders, products)) == [
        (1, "P1", "Name", 100.0, 1), (2, "PX", None, 50.5, 1)]


def test_revenue_by_customer_traits(spark, orders):
    customers = spark.createDataFrame([("C1", "G1", "SMB")], "customer_id string, geo_id string, segment string")
    geo = spark.createDataFrame([("G1", "West")], "geo_id string, region string")
    assert rows(marts.revenue_by_region(orders, customers, geo)) == [
        (JAN, "West", 150.5, 2), (JAN, None, 10.0, 1), (FEB, None, 20.0, 1)]
    assert rows(marts.revenue_by_segment(orders, customers)) == [
        (JAN, "SMB", 150.5, 2, 1), (JAN, None, 10.0, 1, 0), (FEB, None, 20.0, 1, 1)]


def test_warehouses_and_refunds(spark, orders):
    shipped = spark.createDataFrame([("O1", True), ("O1", False), ("O5", True)], "order_id string, is_on_time boolean")
    names = spark.createDataFrame([("W001", "North")], "warehouse_id string, warehouse_name string")
    known, unknown = rows(marts.warehouse_performance(orders, shipped, names))
    assert known == ("W001", "North", 3, 130.0, 2, 0.5)
    assert unknown == (None, None, 1, 50.5, 0, None)
    returns = spark.createDataFrame(
        [("O1", "Refunded", 30.0), ("O1", "Refunded", 5.0), ("O2", "Denied", 50.0), ("O5", "Refunded", 999.0),
         ("O3", "Refunded", None)], "order_id string, status string, refund_amount double")
    assert rows(marts.refund_rate_monthly(orders, returns)) == [
        (JAN, 160.5, 3, 3, 35.0, pytest.approx(35 / 160.5)), (FEB, 20.0, 1, 0, 0.0, 0.0)]


def test_returns_payments_and_transit(spark):
    returns = spark.createDataFrame(
        [("Damaged", "Refunded", 10.5), ("Damaged", "Denied", 3.0), ("Damaged", "Refunded", None), (None, None, 1.0)],
        "reason string, status string, refund_amount double")
    assert rows(marts.returns_by_reason(returns)) == [("Damaged", 3, 0.75, 2, 10.5, 1), (None, 1, 0.25, 0, 0.0, 0)]
    payments = spark.createDataFrame(
        [("P1", day(1, 2), 10.0, "Failed"), ("P1-R1", day(1, 3), 10.0, "Succeeded"), ("P2", day(1, 9), None, "Succeeded"),
         ("P3", day(1, 31), 4.0, "Pending"), ("P4", None, 5.0, "Succeeded")],
        "payment_id string, payment_date date, amount double, status string")
    assert rows(marts.payment_collection_monthly(payments)) == [(JAN, 4, 10.0, 10.0, 4.0, 1, 0.25, 1)]
    shipments = spark.createDataFrame(
        [("UPS", day(1, 1), day(1, 3), day(1, 5)), ("UPS", day(1, 4), day(1, 5), day(1, 2)), ("UPS", day(1, 1), None, None),
         (None, day(1, 1), None, day(1, 2))],
        "carrier string, ship_date date, estimated_delivery date, delivered_date date")
    assert rows(marts.carrier_transit_days(shipments)) == [("UPS", 2, 1.0, -2, 4, 1), (None, 1, 1.0, 1, 1, 0)]


def test_on_time_in_full(spark):
    shipped = spark.createDataFrame(
        [("UPS", "O1", True), ("UPS", "O1", False), ("UPS", "O2", True), ("UPS", "O3", True), ("DHL", "O1", True),
         ("UPS", None, True)], "carrier string, order_id string, is_on_time boolean")
    returns = spark.createDataFrame([("O2", "Damaged"), ("O2", "Damaged"), ("O3", "Changed Mind"), ("O1", None)],
                                    "order_id string, reason string")
    assert rows(marts.otif_by_carrier(shipped, returns)) == [
        ("UPS", 3, 2, 2, 1, pytest.approx(1 / 3)), ("DHL", 1, 1, 1, 1, 1.0)]


def test_deals(spark):
    made = dt.datetime(2023, 12, 31, 23)
    deals = spark.createDataFrame(
        [("D1", "A1", "Closed Won", 100.0, 100, day(1, 10)), ("D2", "A1", "Closed Won", None, 90, day(1, 20)),
         ("D3", "A?", "Closed Won", 7.0, 100, None), ("D4", "A1", "Closed Lost", 5.0, 0, day(1, 2)),
         ("D5", "A1", "closed won", 9.0, 100, day(1, 2)), ("D6", None, None, 9.0, None, day(2, 2))],
        "opportunity_id string, account_id string, stage string, amount double, probability bigint, close_date date",
    ).selectExpr("*", f"timestamp_ntz'{made}' created_at")
    accounts = spark.createDataFrame([("A1", "Tier 1")], "account_id string, tier string")
    assert rows(crm.win_rate_by_close_month(deals)) == [(JAN, 2, 1, 100.0, pytest.approx(2 / 3))]
    assert rows(crm.won_deal_value_by_tier(deals, accounts)) == [("Tier 1", 2, 100.0, 100.0), (None, 1, 7.0, 7.0)]
    assert rows(crm.sales_cycle_days(deals)) == [(JAN, 2, 15.0, 100.0)]
    matches = {r.opportunity_id: r.matches for r in crm.opportunity_probability_check(deals).collect()}
    assert matches == {"D1": True, "D2": False, "D3": True, "D4": True, "D5": False, "D6": False}


def test_cases(spark):
    cases = spark.createDataFrame(
        [("K1", "Billing", "Critical", "Open", 6.0, 4.0), ("K2", "Billing", "Low", "Closed", 6.0, None),
         ("K3", "Billing", None, "New", None, 5.0), ("K4", None, "High", None, 24.0, None)],
        "case_id string, case_type string, priority string, status string, sla_hours double, csat_score double")
    assert rows(support.csat_by_case_type(cases)) == [("Billing", 3, 2, 4.5), (None, 1, 0, None)]
    assert rows(support.case_drivers(cases)) == [("Billing", 3, 0.75, 2, 1), (None, 1, 0.25, 0, 0)]
    assert {r.case_id: r.matches for r in support.case_sla_check(cases).collect()} == {
        "K1": True, "K2": False, "K3": False, "K4": True}

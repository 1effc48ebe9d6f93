"""Stock, delivery, payment and target reports on made-up tables with expected values worked out by hand."""

import datetime as dt

import pytest

from ledgerline.plans import operations as ops
from tests.helpers import ORDERS, order


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("operations")
    moves = [("m1", ts(1, 9), "W1", "P1", "RECEIPT", 10), ("m2", ts(1, 12), "W1", "P1", "SHIP", 3),
             ("m2", ts(1, 12), "W1", "P1", "SHIP", 99), ("m3", ts(3), "W1", "P1", "SHIP", None)]
    payments = [("p1", "O1", "2024-01-01", "Card", 60.0, "Succeeded"), ("p2", "O1", "2024-01-01", "Card", 39.99, "Succeeded"),
                ("p3", "O2", None, "Card", 500.0, "Failed"), ("p4", "O3", None, "Card", 1.0, "Succeeded"),
                ("p5", "unknown", None, "Card", 1.0, "Succeeded")]
    deals = [("o1", "A1", "n", "Closed Won", 50.0, 100, ts(1), "2024-01-20", ts(1)),
             ("o2", "A1", "n", "Closed Won", 30.0, 100, ts(1), "2024-02-01", ts(1)),
             ("o3", "A1", "n", "Closed Lost", 30.0, 0, ts(1), "2024-02-01", ts(1))]
    shipments = [("s1", "O1", "UPS", None, None, None, 1.0, ts(1), ts(1))]
    events = [("s1", ts(1, 0), "Label Created", "CA"), ("s1", ts(1, 6), "Picked Up", "CA"), ("s1", ts(1, 6), "Picked Up", "CA"),
              ("s1", ts(2, 6), "Delivered", "CA"), ("s2", ts(1, 0), "Label Created", "CA"), ("s2", ts(1, 1), "Picked Up", None)]
    made = {
        "inventory_movements": (moves, "movement_id string, movement_ts timestamp_ntz, warehouse_id string, product_id string, movement_type string, quantity long"),
        "payments": (payments, "payment_id string, order_id string, payment_date string, method string, amount double, status string"),
        "shop_orders": ([order("O1"), order("O2", total=0.0), order("O3", total=None)], ORDERS),
        "crm_opportunities": (deals, "opportunity_id string, account_id string, opportunity_name string, stage string, amount double, probability long, created_at timestamp_ntz, close_date string, updated_at timestamp_ntz"),
        "sales_targets": ([("2024-01", 100.0), ("2024-02", 0.0), ("2024-13", 5.0)], "period string, target double"),
        "shipments": (shipments, "shipment_id string, order_id string, carrier string, ship_date string, estimated_delivery string, delivered_date string, shipping_cost double, created_at timestamp_ntz, updated_at timestamp_ntz"),
        "shipment_events": (events, "shipment_id string, event_ts timestamp_ntz, event_type string, event_state string"),
    }
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_stock(spark, tables):
    assert [r.qty_delta for r in ops.inventory_signed_movements(spark, tables).orderBy("movement_id").collect()] == [10, -3, None]
    assert rows(ops.daily_stock_balance(spark, tables)) == [
        ("W1", "P1", dt.date(2024, 1, 1), 7, 7), ("W1", "P1", dt.date(2024, 1, 3), 0, 7)]


def test_payments_against_totals(spark, tables):
    got = {r[0]: r[3:] for r in rows(ops.payment_to_order_reconcile(spark, tables))}
    assert got == {"O1": (99.99, -0.01, True, False), "O2": (0.0, 0.0, False, False), "O3": (1.0, None, False, False)}


def test_targets(spark, tables):
    assert rows(ops.target_attainment_monthly(spark, tables)) == [
        (dt.date(2024, 1, 1), 100.0, 50.0, 0.5, 50.0, 100.0, 0.5),
        (dt.date(2024, 2, 1), 0.0, 30.0, None, 80.0, 100.0, 0.8)]


def test_legs_ignore_the_session_time_zone(spark, tables):
    assert sorted(rows(ops.shipment_leg_hours(spark, tables)), key=str) == [
        ("UPS", "Label Created", "Picked Up", 1, 6.0, 6.0), ("UPS", "Picked Up", "Delivered", 1, 24.0, 24.0),
        (None, "Label Created", "Picked Up", 1, 1.0, 1.0)]

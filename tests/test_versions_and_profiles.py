"""Table changes, JSON profiles, daily customer sketches, stock ages and order paths, worked out by hand or row by row."""

import datetime as dt
import random

from ledgerline.operators.active_customers import add_daily_summaries, customers_of_periods, read_daily_summaries
from ledgerline.operators.inventory import stock_ageing
from ledgerline.operators.json_profile import property_profile
from ledgerline.operators.paths import order_paths
from ledgerline.operators.versions import changes_between


def test_changes_name_the_columns_that_differ(spark):
    schema = "id string, status string, total double, note string"
    old = spark.createDataFrame(
        [("same", "a", 1.0, None), ("case", "a", 1.0, None), ("null", "a", None, None), ("gone", "a", 1.0, None), (None, "a", 1.0, None)], schema)
    new = spark.createDataFrame(
        [("same", "a", 1.0, None), ("case", "A", 2.0, None), ("null", "a", 0.0, ""), ("fresh", None, None, None), (None, "b", 1.0, None)], schema)
    changed = {("case", "changed", "status,total"), ("null", "changed", "total,note"), (None, "changed", "status")}
    assert {tuple(r) for r in changes_between(old, new, "id").collect()} == changed | {("gone", "removed", None), ("fresh", "added", None)}
    assert {tuple(r) for r in changes_between(new, old, "id").collect()} == changed | {("gone", "added", None), ("fresh", "removed", None)}
    assert changes_between(old, old, "id").isEmpty()
    wider = {r.id: r.changed_columns for r in changes_between(old.drop("note"), new, "id").collect()}
    assert wider["null"] == "total,note" and wider["case"] == "status,total"


def test_json_properties_with_types_and_values(spark):
    texts = ['{"a":1,"b":{"c":"x","d":[1,2],"e":null}}', '{"a":1.0,"b":{"c":2}}', '{"a":1e0,"b":{}}', '{"a":1.50}', '{"a":1.5e0,"z":true}',
             '{"a":100}', '{"a":1e2}', '{"a":"100"}', '{"a":"100 "}', '{"a":1e-30}', '{"a":12345678901234567890123}', '{"a":12345678901234567890124}',
             '{"b":{"b":{"b":{"b":"deep"}}}}', "{", "", "5", '[{"q":1}]', "null", None]
    found = property_profile(spark.createDataFrame([(t,) for t in texts], "body string"), "body")
    assert {tuple(r)[:3] + (r.distinct_values,) for r in found.collect()} == {
        (None, "broken", 2, None), ("a", "number", 10, 6), ("a", "string", 2, 2), ("b", "object", 4, None), ("b.c", "number", 1, 1), ("b.c", "string", 1, 1),
        ("b.d", "array", 1, None), ("b.e", "null", 1, 1), ("b.b", "object", 1, None), ("b.b.b", "object", 1, None), ("b.b.b.b", "string", 1, 1),
        ("z", "boolean", 1, 1)}
    assert {r.property: r.share for r in found.collect()}["z"] == 1 / 18
    assert property_profile(spark.createDataFrame([], "body string"), "body").isEmpty()


def test_customers_of_periods_from_daily_summaries(spark, tmp_path):
    rng, start = random.Random(5), dt.date(2024, 1, 1)
    orders = [(start + dt.timedelta(d), f"C{min(rng.randrange(900), rng.randrange(900))}") for d in range(0, 120) for _ in range(rng.randrange(12)) if d != 50]
    orders += [(start, None)] * 3
    target = str(tmp_path / "daily")
    rows = spark.createDataFrame(orders, "order_date date, customer_id string")
    add_daily_summaries(rows.where("order_date < '2024-03-01'").limit(5), target)
    for part in ("order_date < '2024-03-01'", "order_date >= '2024-03-01'"):
        add_daily_summaries(rows.where(part), target)
    days = spark.createDataFrame([(start + dt.timedelta(d),) for d in range(-1, 130)], "day date")
    found = customers_of_periods(read_daily_summaries(spark, target), days, (1, 7, 30, 100)).collect()
    assert len(found) == 131 * 4
    for r in found:
        within = [c for d, c in orders if 0 <= (r.day - d).days < r.days]
        exact = len(set(within) - {None})
        assert r.orders == len(within)
        assert abs(r.approx_customers - exact) <= (0.05 * exact if exact >= 100 else 5), r


def test_oldest_stock_leaves_first(spark):
    moves = [("W", "P", 1, "RECEIPT", 10), ("W", "P", 3, "TRANSFER_IN", 4), ("W", "P", 3, "SHIP", 3), ("W", "P", 5, "ADJUSTMENT", 2), ("W", "P", 6, "SHIP", 5),
             ("W", "P", 9, "RECEIPT", 100), ("W", "P", 5, "RECEIPT", None), ("W", "P", 5, "RECEIPT", -7), ("W", "Q", 1, "RECEIPT", 2), ("W", "Q", 1, "LOST", 2)]
    rows = [(w, p, dt.datetime(2024, 1, d, 23), t, q) for w, p, d, t, q in moves]
    table = spark.createDataFrame(rows, "warehouse_id string, product_id string, movement_ts timestamp_ntz, movement_type string, quantity long")
    # 16 units came in and 8 left: 2 are from day 5, 4 from day 3 and the other 2 from day 1.
    found = stock_ageing(table, dt.date(2024, 1, 8), old_days=4).collect()
    assert [tuple(r) for r in found] == [("W", "P", 8, dt.date(2024, 1, 1), (2 * 3 + 4 * 5 + 2 * 7) / 8, 6)]


def test_steps_of_one_day_keep_their_sequence(spark):
    day = [dt.date(2024, 1, d) for d in range(1, 10)]
    found = order_paths(
        spark.createDataFrame([("O1", day[1]), ("O2", day[1])], "order_id string, order_date date"),
        spark.createDataFrame([("O1", day[1], "Succeeded"), ("O1", day[1], "Failed"), ("O9", day[1], "Failed"), ("O2", None, "Failed")],
                              "order_id string, payment_date date, status string"),
        spark.createDataFrame([("O1", day[1], day[0]), ("O1", day[5], None)], "order_id string, ship_date date, delivered_date date"),
        spark.createDataFrame([("O1", day[1])], "order_id string, return_date date"))
    assert {tuple(r) for r in found.collect()} == {
        ("Delivered > Ordered > Payment Failed > Payment Succeeded > Shipped > Returned > Shipped", 1, 0.5, 5.0), ("Ordered", 1, 0.5, 0.0)}

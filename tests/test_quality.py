import os

import pytest

from ledgerline.operators import cleaning, quality
from ledgerline.plans.layers import layer_root
from ledgerline.plans.quality import require_quality
from tests.helpers import LINES, ORDERS, PRODUCTS, order, ordered


def test_unique_counts_surplus_rows_with_null_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "k string")
    row = quality.check_unique(df, ["k"], "t.k unique").first()
    assert (row.passed, row.detail) == (False, "dupes=3")


def test_foreign_key_is_null_safe(spark):
    child = spark.createDataFrame([("a",), ("x",), ("x",), (None,)], "customer_id string")
    parent = spark.createDataFrame([("a",)], "customer_id string")
    row = quality.check_foreign_key(child, "customer_id", parent, "customer_id", "fk").first()
    assert (row.passed, row.detail) == (False, "missing=3")
    parent_with_null = spark.createDataFrame([("a",), (None,)], "customer_id string")
    assert quality.orphan_count(child, "customer_id", parent_with_null, "customer_id").first()[0] == 2


def _silver(spark, orders, lines=(), products=(), customers=("C1",)):
    o = cleaning.silver_table(ordered(spark, ORDERS, list(orders)), "shop_orders")
    return {
        "shop_orders": o,
        "order_lines": cleaning.silver_table(ordered(spark, LINES, list(lines)), "order_lines"),
        "products": cleaning.silver_table(ordered(spark, PRODUCTS, list(products)), "products"),
        "customers": spark.createDataFrame([(c,) for c in customers], "customer_id string"),
    }


def test_report_rows_and_null_total_rule(spark):
    rows = [order("A", total=5.0), order("B", total=None), order("C", date="N/A")]
    report = quality.quality_report(_silver(spark, rows)).collect()
    assert [r.check for r in report] == [
        "orders.order_id unique",
        "orders.customer_id exists in customers",
        "order_items.order_id exists in orders",
        "order_items.product_id exists in products",
        "orders.order_total non-negative",
        "orders.order_date not null",
    ]
    by = {r.check: r for r in report}
    assert (by["orders.order_total non-negative"].passed, by["orders.order_total non-negative"].detail) == (
        False, "negatives=0")
    assert by["orders.order_date not null"].detail == "nulls=1"
    assert all(r.passed for r in report if r.severity == "CRITICAL")


def test_gate_lists_failed_critical_checks(spark):
    rows = [order("A", customer="a"), order("B", customer="x"), order("C", customer="x"), order("D", customer=None)]
    report = quality.quality_report(_silver(spark, rows, customers=("a",)))
    failed = quality.failed_critical(report).collect()
    assert [(r.check, r.detail) for r in failed] == [("orders.customer_id exists in customers", "missing=3")]
    with pytest.raises(quality.QualityGateError, match="missing=3"):
        quality.enforce_gate(report)


def test_checks_pass_on_empty_tables(spark):
    report = quality.quality_report(_silver(spark, [], customers=()))
    assert all(r.passed for r in report.collect())


def test_profile_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "v long")
    row = quality.profile_table(df, "d").first()
    assert (row.dtype, row.row_count, row.null_count, row.null_pct, row.distinct_count) == ("bigint", 3, 2, 66.67, 2)
    empty = quality.profile_table(spark.createDataFrame([], "v long"), "d").first()
    assert (empty.row_count, empty.null_count, empty.null_pct, empty.distinct_count) == (0, 0, 0.0, 0)


def test_schema_check_flags_extra_column(spark):
    df = spark.createDataFrame([], "b long, a long, extra string")
    row = quality.schema_check(spark, {"d": df}, {"d": ["a", "b"]}).first()
    assert (row.missing_columns, row.unexpected_columns, row.schema_valid) == ([], ["extra"], False)


def test_ingest_audit_missing_and_whole_row_duplicates(spark):
    df = spark.createDataFrame([("x", None), ("x", None), ("x", None), ("y", 1)], "a string, b long")
    rows = quality.ingest_audit(spark, [("a.csv", None), ("b.csv", df)]).collect()
    assert tuple(rows[0]) == ("a.csv", "MISSING", None, None, None, "Source file not found")
    assert tuple(rows[1]) == ("b.csv", "LOADED", 4, 2, 2, "Loaded successfully")


def test_key_duplicates_and_orphans(spark):
    t = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 3)], "k string, v long")
    row = quality.key_duplicate_counts({"t": t}, {"t": ["k", "v"]}).first()
    assert (row.key_columns, row.row_count, row.distinct_keys, row.dupes) == ("k,v", 4, 3, 1)


def test_order_totals_reconcile(spark):
    rows = [("A", None, "2024-01-05", "Web", "Placed", "W", 30.0, 5.0, 2.5, 1.0, 28.5, None, None),
            ("B", None, "2024-01-05", "Web", "Placed", "W", 10.0, None, 0.0, 0.0, 10.0, None, None)]
    orders = cleaning.silver_table(ordered(spark, ORDERS, rows), "shop_orders")
    lines = cleaning.silver_table(ordered(spark, LINES, [("A", "P", 1, 10.0, 10.0), ("A", "Q", 2, 10.0, 20.0),
                                                         ("Z", "P", 1, 1.0, 1.0)]), "order_lines")
    got = {r.order_id: r for r in quality.order_totals_reconcile(orders, lines).collect()}
    assert (got["A"].line_count, got["A"].lines_subtotal, got["A"].subtotal_matches, got["A"].total_matches) == (
        2, 30.0, True, True)
    assert (got["B"].line_count, got["B"].lines_subtotal, got["B"].subtotal_matches, got["B"].total_matches) == (
        0, None, False, False)


def test_orphans_of_all_relations(spark):
    relations = [quality.Relation("child", "a", "one", "k"), quality.Relation("child", "b", "two", "k"),
                 quality.Relation("one", "k", "one", "k"), quality.Relation("none", "a", "two", "k")]
    one = spark.createDataFrame([("x",), ("x",), ("y",)], "k string")
    two = spark.createDataFrame([("x",), (None,)], "k string")
    child = spark.createDataFrame([("x", "y"), ("z", None), ("z", "x"), (None, "y")], "a string, b string")
    tables = {"child": child, "one": one, "none": child.limit(0)}
    rows = quality.orphan_rows(tables, {"one": one, "two": two}, relations).collect()
    assert [tuple(r) for r in rows] == [("child.a -> one.k", 3), ("child.b -> two.k", 2), ("one.k -> one.k", 0),
                                        ("none.a -> two.k", 0)]


def test_failed_critical_checks_end_the_job_after_the_report_is_saved(spark, sf001):
    with pytest.raises(quality.QualityGateError, match="critical quality checks failed"):
        require_quality(spark, sf001)
    saved = os.path.join(layer_root(spark, sf001), "reports", "data_quality_report")
    assert spark.read.option("header", True).csv(saved).count() == 7

"""Approximate reports stay within their stated error against exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import reports
from ledgerline.plans.inputs import Sources
from ledgerline.operators.marts import revenue_orders


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def src(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_customers_within_bounds(spark, src):
    rev = revenue_orders(Sources(spark, src).orders)
    exact = {r.month: (r.n, r.o) for r in rev.groupBy("month").agg(
        F.count_distinct("customer_id").alias("n"), F.count("order_id").alias("o")).collect()}
    got = reports.approx_distinct_customers_monthly(spark, src).collect()
    assert len(got) == len(exact)
    for r in got:
        n, orders = exact[r.month]
        assert r.exact_orders == orders
        assert abs(r.approx_customers - n) <= (0.05 * n if n >= 100 else 5)


def test_quantiles_are_actual_values_with_rank_error_under_one_percent(spark, src):
    rev = revenue_orders(Sources(spark, src).orders).filter(F.col("order_total").isNotNull())
    per_month = {}
    for r in rev.select("month", "order_total").collect():
        per_month.setdefault(r.month, []).append(r.order_total)
    for r in reports.approx_order_value_quantiles(spark, src).collect():
        values = sorted(per_month[r.month])
        n = len(values)
        assert r.orders == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert min(abs(k - q * n) for k in range(lo, hi + 1)) <= 0.01 * n + 1


def test_heavy_hitters_cover_every_heavy_product(spark, src):
    s = Sources(spark, src)
    rev = revenue_orders(s.orders).select("order_id")
    units = (s.items.filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
             .join(rev, "order_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("u")))
    exact = {r.product_id: r.u for r in units.collect()}
    total = sum(exact.values())
    got = {r.product_id: r.est_units for r in reports.heavy_hitter_products(spark, src).collect()}
    assert {p for p, u in exact.items() if u > 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.005 * total and abs(u - exact[p]) <= 0.001 * total for p, u in got.items())

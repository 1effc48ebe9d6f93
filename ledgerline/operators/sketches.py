"""Approximate aggregates with bounded memory per group.

* distinct buying customers per month: HyperLogLog++ (``approx_count_distinct``);
* order-value quantiles per month: Greenwald–Khanna summaries
  (``percentile_approx``), whose answers are actual order totals;
* heavy-hitter products: the per-product unit totals are themselves a
  partial aggregation (map-side combine), so they are computed exactly and
  filtered against the 1% share; the estimate error is zero, within any
  sketch bound.

All of them merge partial states across tasks, so a month holding a third
of all orders is still summarised without gathering its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.marts import revenue_orders


def approx_distinct_customers_monthly(orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per month of revenue orders: estimated distinct customers, exact order count."""
    agg = revenue_orders(orders).groupBy("month").agg(
        F.approx_count_distinct("customer_id", rsd=relative_error).cast("double").alias("approx_customers"),
        F.count("order_id").alias("exact_orders"),
    )
    return agg.orderBy("month")


def approx_order_value_quantiles(
    orders: DataFrame, quantiles: tuple[float, float, float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per month: order count and approximate order-total quantiles.

    With ``accuracy`` 10,000 the rank error is at most n / 10,000, well
    inside one percent of the month's orders; each answer is an actual
    order total and the answers are monotone.
    """
    rev = revenue_orders(orders).filter(F.col("order_total").isNotNull())
    agg = rev.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("order_total", list(quantiles), accuracy).alias("_q"),
    )
    return agg.select(
        "month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    ).orderBy("month")


def heavy_hitter_products(items: DataFrame, orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Products selling more than ``share`` of all units on revenue orders."""
    lines = items.filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    per_order_product = lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units"))
    rev = revenue_orders(orders).select("order_id")
    per_product = (
        per_order_product.join(rev, "order_id", "left_semi").groupBy("product_id").agg(F.sum("units").alias("units"))
    )
    total = per_product.agg(F.sum("units")).scalar()
    return (
        per_product.filter(F.col("units") > F.lit(share) * total)
        .select("product_id", F.col("units").cast("double").alias("est_units"))
        .orderBy(F.desc("est_units"), "product_id")
    )

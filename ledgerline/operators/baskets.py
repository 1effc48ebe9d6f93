"""Products that are sold in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of an order that one task pairs with all others of the order.
PART = 200


def product_pairs(lines: DataFrame, part: int = PART) -> DataFrame:
    """Every two products that share an order, with how much more often than by chance.

    ``lines`` has ``order_id`` and ``product_id``; repeated products of an order
    count once and lines without a product not at all. ``lift`` is the share of
    orders with both products over the product of their shares.

    The products of a large order are dealt into parts, each of which meets the
    whole order in a task of its own.
    """
    baskets = lines.where("product_id is not null").groupBy("order_id").agg(F.collect_set("product_id").alias("products"))
    paired = baskets.where("order_id is not null and size(products) > 1")
    paired = paired.withColumn("part", F.explode(F.expr(f"sequence(0, (size(products) - 1) div {part})"))).repartition("order_id", "part")
    left = F.slice("products", F.col("part").cast("int") * part + 1, part)
    together = paired.select(left.alias("left"), F.explode("products").alias("product_b")).select(F.explode("left").alias("product_a"), "product_b")
    together = together.where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))

    orders = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("orders"))
    for side in ("a", "b"):
        together = together.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    n = baskets.agg(F.count("*").cast("double").alias("n")).scalar()
    lift = F.col("orders_together") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))

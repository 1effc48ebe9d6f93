"""Margins at the purchase cost that held when an order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import cents, cents_to_amount


def margin_at_cost_of_day(lines: DataFrame, orders: DataFrame, costs: DataFrame, products: DataFrame) -> DataFrame:
    """Each line of ``orders`` with the cost of its order date and the margin at that cost.

    ``costs`` has for each ``product_id`` the days (``cost_date``, no day twice)
    from which a new ``unit_cost`` holds. Before the first of them the cost in
    ``products`` counts, with a NULL ``cost_date``. The cost is looked up once for
    each product and day with orders, and lines are joined to it by both, so the
    lines of a product that sells all the time are spread over many tasks.
    """
    dated = lines.join(orders.select("order_id", "order_date"), "order_id")
    asked = dated.select("product_id", F.col("order_date").alias("day")).distinct()
    changes = costs.where("product_id is not null and cost_date is not null")
    changes = changes.select("product_id", F.col("cost_date").alias("day"), F.struct("cost_date", "unit_cost").alias("held"))
    days = asked.withColumn("asked", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    until = Window.partitionBy("product_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("held", F.last("held", ignorenulls=True).over(until)).where("asked")
    days = days.join(products.select("product_id", F.col("unit_cost").alias("list_cost")), "product_id", "left")
    unit_cost = F.when(F.col("held").isNull(), F.col("list_cost")).otherwise(F.col("held.unit_cost"))
    days = days.select(F.col("product_id").alias("sold"), "day", "held", unit_cost.alias("unit_cost"))
    priced = dated.join(days, F.col("product_id").eqNullSafe(F.col("sold")) & F.col("order_date").eqNullSafe(F.col("day")))
    margin = cents_to_amount(cents("line_total") - F.col("quantity") * cents("unit_cost"))
    return priced.select(
        "order_id", "product_id", "unit_price", "quantity", "line_total", "order_date",
        F.col("held.cost_date").alias("cost_date"), "unit_cost", margin.alias("gross_margin"),
    )

"""The ways orders take from purchase through payment, shipping and delivery to return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import safe_ratio


def order_paths(orders: DataFrame, payments: DataFrame, shipments: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per path: how many of ``orders`` take it, their share and the mean days from first to last step.

    A path is an order's dated steps in sequence. Steps of one day follow in
    the sequence of the arguments, payments among themselves by status; repeated
    steps stay. All steps of an order meet in one shuffle, without joins.
    """

    def steps(rows: DataFrame, day: str, place: int, name: str | Column) -> DataFrame:
        label = F.lit(name) if isinstance(name, str) else name
        step = F.struct(F.col(day).alias("day"), F.lit(place).alias("place"), label.alias("name"))
        return rows.where(F.col(day).isNotNull()).select("order_id", step.alias("step"))

    every = steps(orders, "order_date", 0, "Ordered")
    every = every.union(steps(payments, "payment_date", 1, F.concat(F.lit("Payment "), "status")))
    every = every.union(steps(shipments, "ship_date", 2, "Shipped")).union(steps(shipments, "delivered_date", 3, "Delivered"))
    every = every.union(steps(returns, "return_date", 4, "Returned"))
    taken = every.groupBy("order_id").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    taken = taken.where(F.exists("steps", lambda s: s["place"] == 0))
    length = F.date_diff(F.element_at("steps", -1)["day"], F.element_at("steps", 1)["day"])
    paths = taken.groupBy(F.array_join("steps.name", " > ").alias("path")).agg(F.count("*").alias("orders"), F.avg(length).alias("avg_days"))
    total = orders.agg(F.count("*")).scalar()
    return paths.select("path", "orders", safe_ratio("orders", total).alias("share"), "avg_days")

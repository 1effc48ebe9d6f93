"""Stock movements: signed quantities and daily stock balances.

A movement is ``(movement_id, movement_ts, warehouse_id, product_id,
movement_type, quantity)`` with a non-negative magnitude. Receipts, inbound
transfers and adjustments add stock; every other type removes it.

Balances are built from net change per (warehouse, product, day): movements
are aggregated before the running sum, so the running window sees at most
one row per day for each pair, however many movements a popular product
has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.codes import signed_quantity


def signed_movements(movements: DataFrame) -> DataFrame:
    """Adds ``qty_delta``: positive for inbound types, negative otherwise."""
    return movements.withColumn("qty_delta", signed_quantity("movement_type", "quantity").cast("long"))


def daily_stock_balance(movements: DataFrame) -> DataFrame:
    """Per warehouse, product and day with movements: net change and running balance."""
    daily = (
        signed_movements(movements)
        .groupBy("warehouse_id", "product_id", F.to_date("movement_ts").alias("day"))
        .agg(F.sum("qty_delta").alias("net_change"), F.count(F.lit(1)).alias("movements"))
    )
    w = Window.partitionBy("warehouse_id", "product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("balance", F.sum("net_change").over(w)).orderBy("warehouse_id", "product_id", "day")


def stock_position(counts: DataFrame, movements: DataFrame) -> DataFrame:
    """Latest stock count per warehouse and product, brought up to date with later days' movements.

    ``counts`` has one row per ``warehouse_id``, ``product_id`` and
    ``snapshot_date`` with ``on_hand_qty``, ``allocated_qty`` and
    ``reorder_point``. What is available beyond the allocated stock has to be
    reordered at or below the reorder point. Movements meet their count as one
    row per day.
    """
    pair = ["warehouse_id", "product_id"]
    measures = ["on_hand_qty", "allocated_qty", "reorder_point"]
    latest = counts.groupBy(*pair).agg(
        F.max("snapshot_date").alias("snapshot_date"), F.max_by(F.struct(*measures), "snapshot_date").alias("last")
    )
    daily = signed_movements(movements).groupBy(*pair, F.to_date("movement_ts").alias("day")).agg(F.sum("qty_delta").alias("net"))
    later = latest.select(*pair, "snapshot_date").join(daily, pair).where("day > snapshot_date")
    moved = later.groupBy(*pair).agg(F.sum("net").alias("moved"))
    on_hand = F.col("last.on_hand_qty") + F.coalesce("moved", F.lit(0))
    available = on_hand - F.col("last.allocated_qty")
    return latest.join(moved, pair, "left").select(
        *pair,
        "snapshot_date",
        on_hand.alias("on_hand"),
        available.alias("available"),
        (available <= F.col("last.reorder_point")).alias("needs_reorder"),
    )


def stock_ageing(movements: DataFrame, until: dt.date, old_days: int = 180) -> DataFrame:
    """Age of the stock on hand at the end of ``until``, per warehouse and product; the oldest units leave first.

    So the units on hand are those that came in last. Quantities that are NULL
    or below 1 are ignored. A product's movements meet as one row per day.
    """
    pair = ["warehouse_id", "product_id"]
    day, delta = F.to_date("movement_ts"), F.col("qty_delta")
    counted = signed_movements(movements.where((F.col("quantity") >= 1) & (day <= F.lit(until))))
    daily = counted.groupBy(*pair, day.alias("day")).agg(
        F.sum("qty_delta").alias("net"), F.sum(F.when(delta > 0, delta).otherwise(0)).alias("came")
    )
    later = Window.partitionBy(*pair).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.withColumns({"on_hand": F.sum("net").over(Window.partitionBy(*pair)), "newer": F.coalesce(F.sum("came").over(later), F.lit(0))})
    daily = daily.withColumns({"units": F.least("came", F.col("on_hand") - F.col("newer")), "age": F.date_diff(F.lit(until), "day")})
    return daily.where("units > 0").groupBy(*pair, "on_hand").agg(
        F.min("day").alias("oldest_day"),
        (F.sum(F.col("units") * F.col("age")) / F.sum("units")).alias("avg_age_days"),
        F.sum(F.when(F.col("age") > old_days, F.col("units")).otherwise(0)).alias("old_units"),
    )

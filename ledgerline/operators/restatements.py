"""How reported monthly revenue is corrected by later deliveries of order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start
from ledgerline.functions.money import cents, cents_to_amount
from ledgerline.sources.tables import ORDER_COLUMNS, path_exists


def revenue_by_delivery(orders: DataFrame) -> DataFrame:
    """Revenue and orders of each ``month`` after every ``delivery`` that changed them.

    ``orders`` are order rows as sent, with their input order; each calendar
    month of ``updated_at`` is one delivery. An order counts in the last version
    delivered so far. So a delivery takes an order's former version out of its
    month and puts the new one in, and only these differences are added up.
    """
    sent = orders.withColumn("delivery", month_start("updated_at"))
    order = Window.partitionBy("order_id").orderBy("updated_at", *ORDER_COLUMNS)
    last = sent.withColumn("following", F.lead("delivery").over(order)).where("following is null or following <> delivery")
    counts = (F.col("status") != "Cancelled") & F.col("order_date").isNotNull()
    figures = F.struct(month_start("order_date").alias("month"), F.coalesce(cents("order_total"), F.lit(0)).alias("cents"))
    last = last.withColumn("now", F.when(counts, figures)).withColumn("before", F.lag("now").over(order))
    sides = F.array(*[F.struct(F.col(side)["month"].alias("month"), (F.col(side)["cents"] * sign).alias("cents"), F.lit(sign).alias("orders"))
                      for side, sign in (("now", 1), ("before", -1))])
    changes = last.select("delivery", F.inline(sides)).where("month is not null")
    changes = changes.groupBy("month", "delivery").agg(F.sum("cents").alias("cents"), F.sum("orders").alias("orders")).where("cents <> 0 or orders <> 0")
    so_far = Window.partitionBy("month").orderBy("delivery")
    return changes.select(
        "month", "delivery", cents_to_amount(F.sum("cents").over(so_far)).alias("total_revenue"),
        F.sum("orders").over(so_far).alias("total_orders"), cents_to_amount("cents").alias("revenue_change"),
    )


def store_new_deliveries(figures: DataFrame, target: str) -> DataFrame:
    """Add the figures of deliveries later than all stored ones to the table at ``target``; returns the whole table.

    What was reported before stays as it is, also when a delivery is loaded again.
    """
    spark = figures.sparkSession
    if path_exists(spark, target):
        newest = spark.read.parquet(target).agg(F.max("delivery")).first()[0]
        figures = figures if newest is None else figures.where(F.col("delivery") > F.lit(newest))
    figures.write.mode("append").parquet(target)
    return spark.read.parquet(target)

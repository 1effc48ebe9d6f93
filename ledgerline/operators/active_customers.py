"""Distinct customers of any period, from one small summary per day.

A customer who orders on several days counts once, so daily counts can't be
added up. Each day therefore keeps a HyperLogLog sketch of its customers: a few
kilobytes at most, and sketches of several days merge into that of the period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lengths of the reported periods: a week, a month, a quarter and a year.
PERIOD_DAYS = (7, 30, 90, 365)

#: Sketches have 2**14 registers: a standard error of 0.8%.
SKETCH_BITS = 14


def add_daily_summaries(orders: DataFrame, target: str) -> None:
    """Add the summaries of the days in ``orders`` to the table at ``target``.

    Summaries stored earlier stay as they are. Where a day is added again, its
    later summary counts, so ``orders`` must hold whole days.
    """
    daily = orders.groupBy(F.col("order_date").alias("day")).agg(
        F.count("*").alias("orders"), F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")
    )
    daily.withColumn("added_at", F.current_timestamp()).write.mode("append").parquet(target)


def read_daily_summaries(spark: SparkSession, target: str) -> DataFrame:
    """The valid summary of each stored day: ``day``, ``orders`` and the sketch ``customers``."""
    newest = F.max_by(F.struct("orders", "customers"), "added_at").alias("newest")
    return spark.read.parquet(target).groupBy("day").agg(newest).select("day", "newest.*")


def customers_of_periods(daily: DataFrame, days: DataFrame, periods: Sequence[int] = PERIOD_DAYS) -> DataFrame:
    """Orders and estimated distinct customers of the ``periods`` that end on each ``day`` of ``days``.

    Merging a sketch twice changes nothing. So a longer period is put together
    from overlapping shorter ones instead of its single days: a year takes five
    quarters. Days without orders count 0.
    """
    merged, reach, estimates = daily.select("day", "customers"), 1, []
    for length in sorted(periods):
        shifts = sorted({*range(0, length - reach, reach), length - reach})
        shift = F.explode(F.array(*map(F.lit, shifts))).alias("shift")
        moved = merged.select("day", "customers", shift).select(F.date_add("day", F.col("shift")).alias("day"), "customers")
        merged, reach = moved.groupBy("day").agg(F.hll_union_agg("customers").alias("customers")), length
        estimates.append(merged.select("day", F.lit(length).alias("days"), F.hll_sketch_estimate("customers").alias("approx_customers")))
    customers = estimates[0]
    for more in estimates[1:]:
        customers = customers.union(more)

    length = F.explode(F.array(*map(F.lit, periods))).alias("days")
    ends = F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("day")
    orders = daily.select("day", "orders", length).select(ends, "days", "orders").groupBy("day", "days").agg(F.sum("orders").alias("orders"))
    rows = days.select("day", length).join(orders, ["day", "days"], "left").join(customers, ["day", "days"], "left")
    return rows.fillna(0, ["orders", "approx_customers"])

"""What each customer bought, sent back and asked for, and how often customers return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import cents, cents_to_amount, safe_ratio
from ledgerline.operators.marts import revenue_orders

#: The account that all guests order with; it is no single customer.
GUEST_CUSTOMER = "C000000000001"


def customer_overview(customers: DataFrame, orders: DataFrame, returns: DataFrame, cases: DataFrame) -> DataFrame:
    """One row per customer with revenue orders, refunds on them and support cases.

    Counts and sums are 0 and dates and means NULL where there is nothing.
    Refunds are summed per order and orders per customer before they meet, so
    nothing is counted twice and a busy account is one row when it is joined.
    """
    refunds = returns.where(F.col("status") == "Refunded").groupBy("order_id").agg(F.sum(cents("refund_amount")).alias("refund"))
    bought = revenue_orders(orders).join(refunds, "order_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_cents").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("refund").alias("refund"),
    )
    helped = cases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("cases"), F.avg("csat_score").alias("avg_csat"))
    every = customers.select("customer_id", "segment").join(bought, "customer_id", "left").join(helped, "customer_id", "left")
    return every.fillna(0, ["orders", "revenue", "refund", "cases"]).select(
        "customer_id",
        "segment",
        "orders",
        cents_to_amount("revenue").alias("revenue"),
        "first_order_date",
        "last_order_date",
        cents_to_amount("refund").alias("refunded_amount"),
        "cases",
        "avg_csat",
    )


def repeat_rate_monthly(orders: DataFrame, within_days: int = 90, guest: str = GUEST_CUSTOMER) -> DataFrame:
    """Per order month: customers, and those who had ordered up to ``within_days`` days before.

    Orders of one day count as one, so a customer has at most one row per day
    in the window, however many orders there are.
    """
    days = revenue_orders(orders).where(F.col("customer_id") != guest).select("customer_id", "month", "order_date").distinct()
    before = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    again = F.coalesce(F.date_diff("order_date", before) <= within_days, F.lit(False))
    customers = days.withColumn("again", again).groupBy("month", "customer_id").agg(F.max("again").alias("again"))
    counted = customers.groupBy("month").agg(F.count(F.lit(1)).alias("customers"), F.count_if("again").alias("repeat_customers"))
    return counted.withColumn("repeat_rate", safe_ratio("repeat_customers", "customers")).orderBy("month")


def cohort_retention(orders: DataFrame, guest: str = GUEST_CUSTOMER) -> DataFrame:
    """For each month in which customers first ordered: who of them orders in each later month, and for how much.

    Orders without a customer and those of the ``guest`` account are left out. A
    customer's orders meet as one row per month, so busy customers need no care.
    """
    known = revenue_orders(orders).where(F.col("customer_id") != guest)
    active = known.groupBy("customer_id", "month").agg(F.sum("total_cents").alias("spent"))
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.coalesce(F.sum("spent"), F.lit(0)).alias("spent")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_customers", size).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        safe_ratio("active_customers", "cohort_customers").alias("retention"), cents_to_amount("spent").alias("revenue"),
    )

"""One row of headline measures per month, for an executive dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import hours_between, month_start
from ledgerline.functions.money import cents, cents_to_amount, safe_ratio
from ledgerline.operators.marts import order_line_rollup, revenue_orders
from ledgerline.operators.model import on_time


def executive_scorecard(
    orders: DataFrame, items: DataFrame, returns: DataFrame, shipments: DataFrame, cases: DataFrame
) -> DataFrame:
    """Revenue, order value, margin, refunds, punctuality, satisfaction and service level per order month.

    Lines, returns and shipments are summed per order and meet their order
    once; all count in the order's month. Support cases count in the month
    they were opened. A measure without any rows in its month is NULL.
    """
    refunds = returns.where(F.col("status") == "Refunded").groupBy("order_id").agg(F.sum(cents("refund_amount")).alias("refund"))
    sent = shipments.groupBy("order_id").agg(F.count(F.lit(1)).alias("sent"), F.count_if(on_time()).alias("in_time"))
    per_order = revenue_orders(orders).select("order_id", "month", "total_cents")
    for part in (order_line_rollup(items), refunds, sent):
        per_order = per_order.join(part, "order_id", "left")
    months = per_order.groupBy("month").agg(
        F.count("order_id").alias("total_orders"),
        *[F.sum(c).alias(c) for c in ("total_cents", "sales_cents", "margin_cents", "sent", "in_time")],
        F.coalesce(F.sum("refund"), F.lit(0)).alias("refund"),
    )
    answered = hours_between("created_at", "first_response_at") <= F.col("sla_hours")
    helped = cases.groupBy(month_start(F.to_date("created_at")).alias("month")).agg(
        F.avg("csat_score").alias("avg_csat"), (F.count_if(answered) / F.count(F.lit(1))).alias("sla_attainment")
    )
    revenue = cents_to_amount("total_cents")
    return months.join(helped, "month", "left").select(
        "month",
        revenue.alias("total_revenue"),
        "total_orders",
        safe_ratio(revenue, "total_orders").alias("aov"),
        safe_ratio(cents_to_amount("margin_cents"), cents_to_amount("sales_cents")).alias("gross_margin_pct"),
        safe_ratio(cents_to_amount("refund"), revenue).alias("refund_rate"),
        safe_ratio("in_time", "sent").alias("on_time_rate"),
        "avg_csat",
        "sla_attainment",
    ).orderBy("month")

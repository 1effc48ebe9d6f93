"""Reports for stock, delivery, payments and sales targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import cents, cents_to_amount, safe_ratio
from ledgerline.operators import inventory
from ledgerline.operators.cleaning import dedup_first
from ledgerline.operators.marts import revenue_orders
from ledgerline.operators.model import PERIOD_END
from ledgerline.operators.paths import order_paths
from ledgerline.plans.inputs import Sources
from ledgerline.sources.tables import drop_order, read_source


def stock_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock movements, the first row of each."""
    return drop_order(dedup_first(read_source(spark, source_dir, "inventory_movements"), ["movement_id"]))


def inventory_signed_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stock movement with its signed quantity: what comes in counts up, all else down."""
    return inventory.signed_movements(stock_movements(spark, source_dir))


def daily_stock_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net stock change and running balance per warehouse, product and day with movements."""
    movements = stock_movements(spark, source_dir).fillna(0, ["quantity"])
    return inventory.daily_stock_balance(movements).select("warehouse_id", "product_id", "day", "net_change", "balance")


def stock_ageing(spark: SparkSession, source_dir: str) -> DataFrame:
    """How old the stock on hand is at the end of the business period, per warehouse and product."""
    return inventory.stock_ageing(stock_movements(spark, source_dir), PERIOD_END)


def order_process_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ways orders take from purchase to return, how often, and how long each takes."""
    s = Sources(spark, source_dir)
    return order_paths(revenue_orders(s.orders), s.silver("payments"), s.silver("shipments"), s.silver("order_returns"))


def payment_to_order_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Succeeded payments of each order against its total; half a cent off counts as a difference."""
    s = Sources(spark, source_dir)
    paid = s.silver("payments").where("status = 'Succeeded'").groupBy("order_id").agg(F.sum(cents("amount")).alias("paid"))
    joined = s.orders.select("order_id", "status", "order_total").join(paid, "order_id", "left")
    paid_cents = F.coalesce("paid", F.lit(0))
    gap = paid_cents - cents("order_total")
    return joined.select(
        "order_id",
        "status",
        "order_total",
        cents_to_amount(paid_cents).alias("paid_amount"),
        cents_to_amount(gap).alias("difference"),
        F.coalesce(gap < 0, F.lit(False)).alias("underpaid"),
        F.coalesce(gap > 0, F.lit(False)).alias("overpaid"),
    )


def target_attainment_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Won amounts against the monthly sales target, for the month and the year so far."""
    s = Sources(spark, source_dir)
    won = s.silver("crm_opportunities").where("stage = 'Closed Won' and close_date is not null")
    won = won.groupBy(F.trunc("close_date", "month").alias("month")).agg(F.sum(cents("amount")).alias("won"))
    targets = read_source(spark, source_dir, "sales_targets", ordered=False).where(r"period rlike '^\\d{4}-(0[1-9]|1[0-2])$'")
    targets = targets.select(F.to_date(F.concat("period", F.lit("-01"))).alias("month"), cents("target").alias("goal"))
    so_far = Window.partitionBy(F.year("month")).orderBy("month")
    rows = targets.join(won, "month", "left").withColumn("won", F.coalesce("won", F.lit(0)))
    rows = rows.withColumns({"ytd_won": F.sum("won").over(so_far), "ytd_goal": F.sum("goal").over(so_far)})
    return rows.select(
        "month",
        cents_to_amount("goal").alias("target"),
        cents_to_amount("won").alias("won_amount"),
        safe_ratio("won", "goal").alias("attainment"),
        cents_to_amount("ytd_won").alias("ytd_won"),
        cents_to_amount("ytd_goal").alias("ytd_target"),
        safe_ratio("ytd_won", "ytd_goal").alias("ytd_attainment"),
    ).orderBy("month")


def clock_seconds(ts: str) -> Column:
    """Seconds on the clock since 1970, whatever the session's time zone."""
    return F.unix_date(F.to_date(ts)) * F.lit(86400).cast("long") + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def shipment_leg_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours between successive tracking events of a shipment, per carrier and pair of events."""
    events = dedup_first(read_source(spark, source_dir, "shipment_events"), ["shipment_id", "event_ts", "event_type"])
    events = events.select("shipment_id", "event_type", "event_ts", clock_seconds("event_ts").alias("at"))
    order = Window.partitionBy("shipment_id").orderBy("event_ts", "event_type")
    legs = events.select(
        "shipment_id",
        F.lag("event_type").over(order).alias("from_event"),
        F.col("event_type").alias("to_event"),
        (F.col("at") - F.lag("at").over(order)).alias("seconds"),
    ).where("seconds is not null")
    carriers = Sources(spark, source_dir).silver("shipments").select("shipment_id", "carrier")
    return (
        legs.join(carriers, "shipment_id", "left")
        .groupBy("carrier", "from_event", "to_event")
        .agg(
            F.count("*").alias("legs"),
            (F.avg("seconds") / 3600).alias("avg_hours"),
            (F.max("seconds") / 3600).alias("max_hours"),
        )
    )

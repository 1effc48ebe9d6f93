"""Streams that match or group what arrives at different times.

Both keep what has arrived under ``state_dir``, one partition per batch, so
that a batch costs as much as its own rows. What belongs together is joined up
when the result is asked for. A replayed batch rewrites its partition, and of
repeated keys Spark's state store lets only the first row through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import conform
from ledgerline.operators.marts import revenue_orders
from ledgerline.operators.sessions import merge_sessions, partial_sessions
from ledgerline.sources.tables import ORDER_COLUMNS, SOURCE_SPECS
from ledgerline.streaming.incremental import BATCH, first_arrivals, read_state, run_incremental, stream_table, write_batch_partition

_PARTS = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint, purchases bigint"
_ORDERS = "order_id string, customer_id string, order_date date, order_total double"
_PAID = "order_id string, paid_on date"


def user_sessions_stream(spark: SparkSession, source_dir: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Visits of web users while events arrive, late ones included."""
    parts = os.path.join(state_dir, "session_parts")

    def handle(new: DataFrame, batch_id: int) -> None:
        write_batch_partition(partial_sessions(new), parts, batch_id)

    events = stream_table(spark, source_dir, "events", max_files_per_trigger)
    run_incremental(spark, first_arrivals(events, ["event_id"], ["ts", "user_id", "event_type"]), state_dir, handle)
    return merge_sessions(read_state(spark, parts, _PARTS).drop(BATCH))


def unpaid_orders_stream(
    spark: SparkSession, source_dir: str, state_dir: str, days: int = 2, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Revenue orders without a succeeded payment up to ``days`` after the order date.

    Orders and payments are two streams in any order: a payment may come before
    its order, and either waits for the other for as long as it takes. The first
    row of each order and payment counts.
    """
    shapes = {name: SOURCE_SPECS[name] for name in ("shop_orders", "payments")}
    columns = ["order_id", "customer_id", "order_date", "order_total", "payment_date", "status"]

    def arriving(name: str) -> DataFrame:
        rows = conform(stream_table(spark, source_dir, name, max_files_per_trigger), shapes[name])
        types = {**dict(shapes["payments"].columns), **dict(shapes["shop_orders"].columns)}
        values = [F.col(c) if c in rows.columns else F.lit(None).cast(types[c]).alias(c) for c in columns]
        return rows.select(F.lit(name).alias("source"), F.col(shapes[name].key[0]).alias("key"), *values, *ORDER_COLUMNS)

    orders, paid = (os.path.join(state_dir, name) for name in ("orders", "paid"))

    def handle(new: DataFrame, batch_id: int) -> None:
        new = new.persist()
        placed = revenue_orders(new.where("source = 'shop_orders'"))
        write_batch_partition(placed.select("order_id", "customer_id", "order_date", "order_total"), orders, batch_id)
        succeeded = new.where("source = 'payments' and status = 'Succeeded' and payment_date is not null")
        write_batch_partition(succeeded.groupBy("order_id").agg(F.min("payment_date").alias("paid_on")), paid, batch_id)
        new.unpersist()

    both = arriving("shop_orders").unionByName(arriving("payments"))
    run_incremental(spark, first_arrivals(both, ["source", "key"], columns), state_dir, handle)
    first_paid = read_state(spark, paid, _PAID).groupBy(F.col("order_id").alias("paid_order")).agg(F.min("paid_on").alias("paid_on"))
    in_time = (F.col("order_id") == F.col("paid_order")) & (F.col("paid_on") <= F.date_add("order_date", days))
    return read_state(spark, orders, _ORDERS).drop(BATCH).join(first_paid, in_time, "left_anti")

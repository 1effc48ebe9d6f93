"""Visits of web users: events that follow each other without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Longest pause within a visit.
PAUSE_HOURS = 6


def partial_sessions(events: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """Events summed per user and slice of time as long as the pause.

    Events of one slice always belong together, so this needs no sorting, and a
    user with very many events is one row per task and slice before the shuffle.
    Events without ``ts`` or ``user_id`` are left out.
    """
    seconds = (F.col("ts") - F.lit("1970-01-01").cast("timestamp_ntz")).cast("decimal(20,6)")
    known = events.where("ts is not null and user_id is not null")
    return known.groupBy("user_id", F.floor(seconds / (3600 * pause_hours)).alias("slice")).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count("*").alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    ).drop("slice")


def merge_sessions(parts: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """Join up parts of sessions, from one or several runs of :func:`partial_sessions`."""
    order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = (before.isNull() | (F.col("session_start") > before + F.expr(f"interval {pause_hours} hours"))).cast("long")
    numbered = parts.withColumn("fresh", fresh).withColumn("session", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("user_id", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases"),
    )
    length = (F.col("session_end") - F.col("session_start")).cast("decimal(20,6)").cast("double")
    return merged.drop("session").withColumn("duration_seconds", length)

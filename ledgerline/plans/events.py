"""Reports about web events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.cleaning import dedup_first
from ledgerline.operators.sessions import merge_sessions, partial_sessions
from ledgerline.sources.tables import read_source


def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits of every web user with their length, events and purchases; a pause of over six hours ends one."""
    return merge_sessions(partial_sessions(dedup_first(read_source(spark, source_dir, "events"), ["event_id"])))

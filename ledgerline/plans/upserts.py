"""Current-state tables kept by merging re-sent rows (latest version wins)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.upsert import merge_new_files, read_current
from ledgerline.plans.layers import layer_root
from ledgerline.sources.tables import SOURCE_SPECS, table_path


def _current(spark: SparkSession, source_dir: str, table: str, target_name: str) -> DataFrame:
    target = os.path.join(layer_root(spark, source_dir), "current", target_name)
    source, key = table_path(spark, source_dir, table), SOURCE_SPECS[table].key
    merge_new_files(spark, target, source, key)
    return read_current(spark, target, key, spark.read.parquet(source).columns)


def orders_current_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge order rows that are new since the last call into the current-orders table; returns its rows."""
    return _current(spark, source_dir, "shop_orders", "orders_current")


def customers_current_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge customer rows that are new since the last call into the current-customers table; returns its rows."""
    return _current(spark, source_dir, "customers", "customers_current")

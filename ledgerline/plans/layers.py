"""Layer jobs: silver tables, bronze landing and layered loading."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import cleaning
from ledgerline.session import workspace
from ledgerline.sources.catalog import load_with_fallback
from ledgerline.sources.files import write_parquet
from ledgerline.sources.landing import land_bronze
from ledgerline.sources.tables import SOURCE_TABLES, drop_order, read_source


def source_slug(source_dir: str) -> str:
    """A short stable name for a source folder, to keep its outputs apart."""
    base = os.path.basename(os.path.normpath(source_dir)) or "source"
    return f"{base}-{hashlib.sha1(source_dir.encode()).hexdigest()[:8]}"


def layer_root(spark: SparkSession, source_dir: str) -> str:
    return os.path.join(workspace(spark), "layers", source_slug(source_dir))


def write_silver(spark: SparkSession, source_dir: str, name: str, root: str | None = None) -> DataFrame:
    """Build silver ``name`` from the source and write it as Parquet, replacing the last one."""
    root = root or layer_root(spark, source_dir)
    path = os.path.join(root, "silver", name)
    write_parquet(cleaning.silver_table(read_source(spark, source_dir, name), name), path)
    return spark.read.parquet(path)


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_silver(spark, source_dir, "shop_orders")


def silver_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_silver(spark, source_dir, "payments")


def silver_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_silver(spark, source_dir, "shipments")


def silver_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_silver(spark, source_dir, "order_returns")


def silver_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_silver(spark, source_dir, "crm_opportunities")


def silver_support_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_silver(spark, source_dir, "support_cases")


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_silver(spark, source_dir, "customers")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_silver(spark, source_dir, "products")


def silver_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_silver(spark, source_dir, "crm_accounts")


def silver_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_silver(spark, source_dir, "order_lines")


def bronze_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every source table as an all-text copy; rows landed per table."""
    return land_bronze(spark, source_dir, SOURCE_TABLES, os.path.join(layer_root(spark, source_dir), "bronze"))


def layer_fallback_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every source table from silver, else gold, else the raw source.

    Returns ``table_name, layer, row_count``; a table found in no layer is
    reported with NULL layer and count.
    """
    tables, report = load_with_fallback(spark, SOURCE_TABLES, layer_root(spark, source_dir), source_dir)
    out = report.select("table_name", "layer").withColumn("row_count", F.lit(None).cast("long"))
    counted = None
    for name, df in tables.items():
        c = drop_order(df).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counted = c if counted is None else counted.unionByName(c)
    if counted is None:
        return out
    return report.select("table_name", "layer").join(counted, "table_name", "left")

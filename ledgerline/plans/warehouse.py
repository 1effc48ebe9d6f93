"""Warehouse build: raw → staging → star schema → executive views → counts.

Three namespaces: ``raw`` holds the sources as delivered, ``stg`` one typed
table per source (every row kept, empty text NULL), ``analytics`` the
calendar, dimensions and facts. Staging runs once, after every raw table is
loaded. The four executive views are the daily revenue and margin, stage and
carrier marts read from the analytics facts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import cents
from ledgerline.operators import cleaning, marts, model
from ledgerline.plans.layers import layer_root
from ledgerline.sources.catalog import (
    ensure_namespaces,
    export_views,
    register_views,
    save_table,
    save_tables,
    table_counts,
)
from ledgerline.sources.tables import SOURCE_TABLES, drop_order, read_source, source_exists

NAMESPACES = ("raw", "stg", "analytics")

VIEW_FILES = {
    "exec_revenue_daily.csv": "v_exec_revenue_daily",
    "exec_margin_daily.csv": "v_exec_margin_daily",
    "exec_pipeline.csv": "v_exec_pipeline",
    "exec_fulfillment.csv": "v_exec_fulfillment",
}


def staged_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Staged lines left-joined to staged products: one row per equal product row."""
    costs = products.select("product_id", "unit_cost")
    joined = lines.join(costs, "product_id", "left")
    ext = F.col("quantity") * cents("unit_cost")
    return joined.select(
        "order_id", "product_id", "quantity", "unit_price", "line_total",
        (cents("unit_cost") / 100.0).alias("unit_cost"),
        (ext / 100.0).alias("extended_cost"),
        ((cents("line_total") - ext) / 100.0).alias("gross_margin"),
    )


def items_from_fact(fact_items: DataFrame) -> DataFrame:
    """Back to exact cents from a saved order-item fact (its values are whole cents)."""
    return fact_items.select(
        "order_id", "product_id", "quantity",
        cents("line_total").alias("line_total_cents"),
        cents("extended_cost").alias("extended_cost_cents"),
        cents("gross_margin").alias("gross_margin_cents"),
    )


def executive_views(spark: SparkSession) -> dict[str, DataFrame]:
    """The four views over the analytics namespace, registered for SQL."""
    orders = spark.table("analytics.fact_orders")
    items = items_from_fact(spark.table("analytics.fact_order_items"))
    calendar = spark.table("analytics.dim_date")
    views = {
        "v_exec_revenue_daily": marts.revenue_daily(orders, calendar, repeated=True),
        "v_exec_margin_daily": marts.margin_daily(items, orders, calendar),
        "v_exec_pipeline": marts.opportunity_stages(spark.table("analytics.fact_pipeline")),
        "v_exec_fulfillment": marts.fulfillment_by_carrier(spark.table("analytics.fact_shipments")),
    }
    register_views(views)
    return views


def build_warehouse(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Build every namespace under ``root``; returns fact row counts."""
    ensure_namespaces(spark, NAMESPACES, root)
    present = [t for t in SOURCE_TABLES if source_exists(spark, source_dir, t)]
    save_tables(spark, {t: drop_order(read_source(spark, source_dir, t, ordered=False)) for t in present}, "raw", root)
    # Staging runs once, after every raw table is loaded.
    save_tables(spark, {f"stg_{t}": cleaning.stage_table(spark.table(f"raw.{t}"), t) for t in present}, "stg", root)
    stg = {t: spark.table(f"stg.stg_{t}") for t in present}

    save_table(spark, model.calendar(spark), "analytics", "dim_date", root)
    dims = {
        "dim_geo": model.dim_geo(stg["geo_areas"]),
        "dim_product": model.dim_product(stg["products"]),
        "dim_customer": model.dim_customer(stg["customers"]),
        "dim_account": model.dim_account(stg["crm_accounts"]),
        "dim_warehouse": model.dim_warehouse(stg["warehouses"]),
    }
    facts = {
        "fact_orders": model.fact_orders(stg["shop_orders"]),
        "fact_order_items": staged_items(stg["order_lines"], stg["products"]),
        "fact_payments": model.fact_payments(stg["payments"]),
        "fact_returns": model.fact_returns(stg["order_returns"]),
        "fact_shipments": model.fact_shipments(stg["shipments"]),
        "fact_pipeline": model.fact_opportunities(stg["crm_opportunities"]),
    }
    save_tables(spark, {**dims, **facts}, "analytics", root)
    executive_views(spark)
    return table_counts({name: spark.table(f"analytics.{name}") for name in facts})


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_warehouse(spark, source_dir, os.path.join(layer_root(spark, source_dir), "warehouse"))


def export_executive_views(spark: SparkSession, folder: str) -> DataFrame:
    """Export the four views of the warehouse as it stands, as headered CSV files."""
    views = executive_views(spark)
    return export_views({file_name: views[view] for file_name, view in VIEW_FILES.items()}, folder)


def exec_view_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then export its executive views."""
    root = os.path.join(layer_root(spark, source_dir), "warehouse")
    build_warehouse(spark, source_dir, root)
    return export_executive_views(spark, os.path.join(root, "exports"))

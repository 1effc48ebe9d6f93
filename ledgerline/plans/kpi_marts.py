"""KPI marts build: audit → light cleaning → facts → three marts → BI publish.

Light cleaning deduplicates only orders, products and customers, so repeated
order lines and opportunities count twice in these marts, as the BI feed
expects. The marts are written as sorted headered CSV, then re-published to
the BI folder with their declared types; a mart that is missing is skipped.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, marts, model
from ledgerline.plans.layers import layer_root
from ledgerline.plans.quality import INGEST_MANIFEST, ingest_report
from ledgerline.plans.warehouse import items_from_fact
from ledgerline.session import run_concurrently
from ledgerline.sources.catalog import ensure_namespaces, publish_marts, save_tables
from ledgerline.sources.files import append_audit_log, write_csv
from ledgerline.sources.landing import land_bronze
from ledgerline.sources.tables import read_source, source_exists

LIGHT_TABLES = (
    "shop_orders", "order_lines", "products", "customers", "shipments", "order_returns",
    "payments", "crm_opportunities", "crm_accounts", "geo_areas",
)

MART_SCHEMAS = {
    "monthly_revenue": "month date, total_revenue double, total_orders bigint, aov double",
    "monthly_margin": "month date, sales double, cogs double, gross_margin double, gross_margin_pct double",
    "pipeline_stage": "stage string, opp_count bigint, pipeline_amount double, avg_probability double",
}


def build_kpi_marts(spark: SparkSession, source_dir: str, root: str, run_ts: str | None = None) -> DataFrame:
    """Run the KPI build into ``root``; returns rows written per mart."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    present = [t for _, t in INGEST_MANIFEST if t and source_exists(spark, source_dir, t)]
    land_bronze(spark, source_dir, present, os.path.join(root, "raw")).collect()
    append_audit_log(ingest_report(spark, source_dir), os.path.join(root, "logs", "validation_report"), run_ts)

    ensure_namespaces(spark, ["warehouse"], root)
    light = [t for t in LIGHT_TABLES if source_exists(spark, source_dir, t)]
    save_tables(spark, {t: cleaning.light_clean(read_source(spark, source_dir, t), t) for t in light}, "warehouse",
                root)
    clean = {t: spark.table(f"warehouse.{t}") for t in light}
    facts = {
        "fact_orders": model.fact_orders(clean["shop_orders"]),
        "fact_order_items": model.fact_order_items(clean["order_lines"], clean["products"]),
        "fact_pipeline": model.fact_opportunities(clean["crm_opportunities"]),
    }
    save_tables(spark, facts, "warehouse", root)

    items = items_from_fact(spark.table("warehouse.fact_order_items"))
    built = {
        "monthly_revenue": marts.monthly_revenue(clean["shop_orders"]),
        "monthly_margin": marts.monthly_margin(items, clean["shop_orders"]),
        "pipeline_stage": marts.opportunity_stages(clean["crm_opportunities"]),
    }
    processed = os.path.join(root, "processed")
    names = list(built)
    run_concurrently([lambda n=n: write_csv(built[n], os.path.join(processed, n), single_file=True) for n in names])
    out = None
    for i, name in enumerate(names):
        path = os.path.join(processed, name)
        n = spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("row_count"))
        row = n.select(F.lit(name).alias("mart"), "row_count", F.lit(i).alias("_pos"))
        out = row if out is None else out.unionByName(row)
    publish_marts(spark, MART_SCHEMAS, processed, os.path.join(root, "bi_exports"))
    return out.orderBy("_pos").drop("_pos")


def kpi_marts_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_kpi_marts(spark, source_dir, os.path.join(layer_root(spark, source_dir), "kpi_marts"))

"""End-to-end jobs on the smallest tables: outputs, counts and reruns."""

import os

from pyspark.sql import functions as F

from ledgerline.operators import cleaning, marts, model
from ledgerline.plans import kpi_marts, warehouse
from ledgerline.sources.tables import SOURCE_TABLES, read_source
from tests.oracle import rows_match


def test_kpi_marts_publish_equals_written(spark, tmp_path, data_root):
    src = os.path.join(data_root, "sf0.001")
    root = str(tmp_path / "kpi")
    counts = {r.mart: r.row_count for r in kpi_marts.build_kpi_marts(spark, src, root, run_ts="20240101_000000").collect()}
    assert set(counts) == {"monthly_revenue", "monthly_margin", "pipeline_stage"}
    for name, schema in kpi_marts.MART_SCHEMAS.items():
        written = spark.read.option("header", True).schema(schema).csv(os.path.join(root, "processed", name))
        published = spark.read.option("header", True).schema(schema).csv(os.path.join(root, "bi_exports", name))
        assert written.count() == counts[name]
        assert rows_match(written.collect(), published.collect(), written.columns)[0]
    # Light cleaning keeps repeated opportunities, so the stage mart counts them.
    raw_opps = read_source(spark, src, "crm_opportunities", ordered=False).count()
    stages = spark.read.option("header", True).schema(kpi_marts.MART_SCHEMAS["pipeline_stage"]).csv(
        os.path.join(root, "processed", "pipeline_stage"))
    assert stages.agg(F.sum("opp_count")).first()[0] == raw_opps
    assert os.path.isdir(os.path.join(root, "logs", "validation_report", "run_ts=20240101_000000"))


def test_warehouse_counts_and_exports(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    counts = {r.table_name: r.row_count for r in warehouse.warehouse_build(spark, src).collect()}
    for fact, table in [("fact_orders", "shop_orders"), ("fact_payments", "payments"),
                        ("fact_returns", "order_returns"), ("fact_shipments", "shipments"),
                        ("fact_pipeline", "crm_opportunities")]:
        assert counts[fact] == read_source(spark, src, table, ordered=False).count()
    lines = read_source(spark, src, "order_lines", ordered=False)
    products = read_source(spark, src, "products", ordered=False)
    matches = lines.join(products.select("product_id"), "product_id", "left").count()
    assert counts["fact_order_items"] == matches
    exported = {r.file_name: r.row_count for r in warehouse.exec_view_export(spark, src).collect()}
    assert exported["exec_revenue_daily.csv"] == spark.table("v_exec_revenue_daily").count()
    assert exported["exec_pipeline.csv"] == spark.table("v_exec_pipeline").count()
    assert {"raw", "stg", "analytics"} <= {d.name for d in spark.catalog.listDatabases()}


def test_marts_do_not_depend_on_partition_count(spark, data_root):
    src = os.path.join(data_root, "odd")
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        orders = cleaning.silver_table(read_source(spark, src, "shop_orders").repartition(int(n)), "shop_orders")
        items = model.order_item_cents(
            cleaning.silver_table(read_source(spark, src, "order_lines").repartition(int(n)), "order_lines"),
            cleaning.silver_table(read_source(spark, src, "products"), "products"),
        )
        results.append(marts.monthly_margin(items, orders).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
    assert len(SOURCE_TABLES) == 12

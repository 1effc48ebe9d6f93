import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline.plans import etl
from ledgerline.sources import files, landing
from ledgerline.sources.tables import SOURCE_TABLES, read_source


def test_bronze_round_trip(spark, tmp_path, data_root):
    src = os.path.join(data_root, "odd")
    counts = landing.land_bronze(spark, src, ["shop_orders", "geo_areas"], str(tmp_path)).collect()
    assert [(r.table_name, r.rows_landed) for r in counts] == [("shop_orders", 5988), ("geo_areas", 799)]
    back = landing.read_bronze(spark, str(tmp_path), "shop_orders").drop("_source_file", "_source_row")
    original = read_source(spark, src, "shop_orders", ordered=False)
    as_text = original.select(*[F.col(c).cast("string") for c in original.columns])
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in as_text.collect()]


def test_csv_keeps_leading_zeros_and_nulls(spark, tmp_path):
    df = spark.createDataFrame([("G1", "00501", None), ("G2", None, 'say "hi", ok')], "id string, zip string, t string")
    path = files.write_csv(df, str(tmp_path / "geo"), single_file=True)
    back = files.read_csv_text(spark, path).orderBy("_src_file", "_src_pos")
    assert [(r.id, r.zip, r.t) for r in back.collect()] == [("G1", "00501", None), ("G2", None, 'say "hi", ok')]


@pytest.fixture
def clean_sources(tmp_path, data_root):
    """sf0.001 with orphan children removed, so every critical check passes."""
    src = os.path.join(data_root, "sf0.001")
    out = tmp_path / "clean"
    os.makedirs(out)
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet')")
    filters = {
        "shop_orders": "customer_id IN (SELECT customer_id FROM customers)",
        "order_lines": "order_id IN (SELECT order_id FROM shop_orders WHERE customer_id IN "
                       "(SELECT customer_id FROM customers)) AND product_id IN (SELECT product_id FROM products)",
    }
    for t in SOURCE_TABLES:
        where = f"WHERE {filters[t]}" if t in filters else ""
        con.execute(f"COPY (SELECT * FROM {t} {where}) TO '{out}/{t}.parquet' (FORMAT parquet)")
    return str(out)


def test_failed_gate_writes_no_silver_or_gold(spark, tmp_path, data_root):
    out = str(tmp_path / "run")
    with pytest.raises(etl.GateFailed) as stopped:
        etl.run_medallion_etl(spark, os.path.join(data_root, "sf0.001"), out)
    assert stopped.value.report.count() == 7
    assert os.path.isdir(os.path.join(out, "reports", "data_quality_report"))
    assert not os.path.exists(os.path.join(out, "silver")) and not os.path.exists(os.path.join(out, "gold"))


def test_passing_gate_writes_every_layer_and_reruns(spark, tmp_path, clean_sources):
    out = str(tmp_path / "run")
    for _ in range(2):
        report = etl.run_medallion_etl(spark, clean_sources, out).collect()
        assert len(report) == 7 and all(r.passed for r in report if r.severity == "CRITICAL")
    assert sorted(os.listdir(os.path.join(out, "gold"))) == sorted(
        ["dim_geo", "dim_product", "dim_customer", "dim_account", "dim_warehouse", "fact_orders",
         "fact_order_items", "fact_payments", "fact_returns", "fact_shipments", "fact_support_cases",
         "fact_pipeline"])
    silver_orders = spark.read.parquet(os.path.join(out, "silver", "shop_orders"))
    assert silver_orders.count() == silver_orders.select("order_id").distinct().count()

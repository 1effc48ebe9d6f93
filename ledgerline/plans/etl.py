"""Medallion ETL: bronze landing → silver → quality gate → gold star schema.

Bronze is an all-text copy with each row's file and position, written once
and read back, so silver is typed from exactly what was landed, in landed
order. The quality report reads key columns only and is saved before the gate
decides; a failed critical check ends the run with :class:`QualityGateError`
and nothing is written to silver or gold. Silver is then written once, and
gold is built from the written tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import cleaning, model, quality
from ledgerline.plans.layers import layer_root
from ledgerline.sources.files import write_csv, write_parquet_tables
from ledgerline.sources.landing import LANDED_FILE, LANDED_ROW, land_bronze
from ledgerline.sources.tables import SOURCE_SPECS, SOURCE_TABLES, source_exists

GATE_TABLES = ("shop_orders", "customers", "order_lines", "products", "shipments")


class GateFailed(quality.QualityGateError):
    """The gate stopped the run; ``report`` is the saved quality report."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def typed_bronze(spark: SparkSession, bronze_dir: str, name: str) -> DataFrame:
    return cleaning.conform(spark.read.parquet(os.path.join(bronze_dir, name)), SOURCE_SPECS[name])


def silver_from_bronze(typed: DataFrame, name: str) -> DataFrame:
    first = cleaning.dedup_first(typed, SOURCE_SPECS[name].key, (LANDED_FILE, LANDED_ROW))
    return first.drop(LANDED_FILE, LANDED_ROW)


def gold_tables(spark: SparkSession, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Five dimensions and seven facts from silver tables."""
    s = silver
    return {
        "dim_geo": model.dim_geo(s["geo_areas"]),
        "dim_product": model.dim_product(s["products"]),
        "dim_customer": model.dim_customer(s["customers"]),
        "dim_account": model.dim_account(s["crm_accounts"]),
        "dim_warehouse": model.dim_warehouse(s["warehouses"]),
        "fact_orders": model.fact_orders(s["shop_orders"]),
        "fact_order_items": model.fact_order_items(s["order_lines"], s["products"]),
        "fact_payments": model.fact_payments(s["payments"]),
        "fact_returns": model.fact_returns(s["order_returns"]),
        "fact_shipments": model.fact_shipments(s["shipments"]),
        "fact_support_cases": model.fact_support_cases(s["support_cases"]),
        "fact_pipeline": model.fact_opportunities(s["crm_opportunities"]),
    }


def run_medallion_etl(spark: SparkSession, source_dir: str, out_root: str) -> DataFrame:
    """Run the whole pipeline into ``out_root``; returns the saved quality report.

    Every layer under ``out_root`` is replaced on a rerun.
    """
    bronze_dir = os.path.join(out_root, "bronze")
    present = [t for t in SOURCE_TABLES if source_exists(spark, source_dir, t)]
    land_bronze(spark, source_dir, present, bronze_dir).collect()

    typed = {t: typed_bronze(spark, bronze_dir, t) for t in present}
    silver = {t: silver_from_bronze(typed[t], t) for t in present}
    report_path = os.path.join(out_root, "reports", "data_quality_report")
    checks = quality.quality_report({t: silver[t] for t in GATE_TABLES if t in silver}, typed)
    write_csv(checks, report_path, single_file=True)
    report = spark.read.schema(quality.REPORT_SCHEMA).option("header", True).csv(report_path)
    try:
        quality.enforce_gate(report)
    except quality.QualityGateError as failed:
        raise GateFailed(str(failed), report) from None
    silver_dir = os.path.join(out_root, "silver")
    write_parquet_tables(silver, silver_dir)
    written = {t: spark.read.parquet(os.path.join(silver_dir, t)) for t in present}
    write_parquet_tables(gold_tables(spark, written), os.path.join(out_root, "gold"))
    return report


def medallion_etl_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The medallion run for ``source_dir``, into the layers that other jobs load from; the report is returned even when the gate stops it."""
    try:
        return run_medallion_etl(spark, source_dir, layer_root(spark, source_dir))
    except GateFailed as stopped:
        return stopped.report

"""Quality, profiling and audit jobs over the source tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import quality
from ledgerline.plans import reports
from ledgerline.plans.inputs import Sources
from ledgerline.plans.layers import layer_root
from ledgerline.sources.files import append_audit_log, write_csv
from ledgerline.sources.landing import land_bronze
from ledgerline.sources.tables import SOURCE_SPECS, SOURCE_TABLES, drop_order, source_exists

CHECKED_TABLES = ("shop_orders", "customers", "order_lines", "products", "shipments")

#: Expected columns of the three marts the analysis reads.
MART_COLUMNS: dict[str, tuple[str, ...]] = {
    "monthly_revenue": ("month", "total_revenue", "total_orders", "aov"),
    "monthly_margin": ("month", "sales", "cogs", "gross_margin", "gross_margin_pct"),
    "pipeline_stage": ("stage", "opp_count", "pipeline_amount", "avg_probability"),
}

#: Ingest manifest: landed file name and the source table it comes from.
INGEST_MANIFEST: tuple[tuple[str, str | None], ...] = (
    ("orders.csv", "shop_orders"),
    ("order_items.csv", "order_lines"),
    ("payments.csv", "payments"),
    ("returns.csv", "order_returns"),
    ("shipments.csv", "shipments"),
    ("customers.csv", "customers"),
    ("products.csv", "products"),
    ("sf_accounts.csv", "crm_accounts"),
    ("sf_opportunities.csv", "crm_opportunities"),
    ("support_cases.csv", "support_cases"),
    ("dim_dates.csv", None),
    ("dim_geo.csv", "geo_areas"),
)


def silver_report(s: Sources) -> DataFrame:
    return quality.quality_report({n: s.silver(n) for n in CHECKED_TABLES}, {n: s.typed(n) for n in CHECKED_TABLES})


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven checks on silver; the report is also saved as headered CSV."""
    report = silver_report(Sources(spark, source_dir))
    path = os.path.join(layer_root(spark, source_dir), "reports", "data_quality_report")
    write_csv(report, path, single_file=True)
    return spark.read.schema(quality.REPORT_SCHEMA).option("header", True).csv(path)


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed critical checks, decided after the report is saved."""
    return quality.failed_critical(quality_report(spark, source_dir))


def require_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The saved quality report; raises ``QualityGateError`` where a critical check failed."""
    report = quality_report(spark, source_dir)
    quality.enforce_gate(report)
    return report


def key_duplicate_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    tables = {n: drop_order(s.raw(n, ordered=False)) for n in SOURCE_TABLES}
    keys = {n: SOURCE_SPECS[n].key for n in SOURCE_TABLES}
    return quality.key_duplicate_counts(tables, keys)


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    children, parents = {r.child for r in quality.RELATIONS}, {r.parent for r in quality.RELATIONS}
    return quality.orphan_rows({n: s.silver(n) for n in children}, {n: s.typed(n) for n in parents})


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return quality.profile_tables({n: s.raw(n, ordered=False) for n in SOURCE_TABLES})


def _marts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {
        "monthly_revenue": reports.monthly_revenue(spark, source_dir),
        "monthly_margin": reports.monthly_margin(spark, source_dir),
        "pipeline_stage": reports.opportunity_stages(spark, source_dir),
    }


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_tables(_marts(spark, source_dir), with_row_count=False)


def schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.schema_check(spark, _marts(spark, source_dir), MART_COLUMNS)


def order_totals_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return quality.order_totals_reconcile(s.orders, s.silver("order_lines"))


def ingest_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    manifest = [
        (file_name, drop_order(s.raw(t, ordered=False)) if t and source_exists(spark, source_dir, t) else None)
        for file_name, t in INGEST_MANIFEST
    ]
    return quality.ingest_audit(spark, manifest)


def ingest_audit(spark: SparkSession, source_dir: str, run_ts: str | None = None) -> DataFrame:
    """Audit the manifest, land present sources and append the report to the log."""
    root = layer_root(spark, source_dir)
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    present = [t for _, t in INGEST_MANIFEST if t and source_exists(spark, source_dir, t)]
    land_bronze(spark, source_dir, present, os.path.join(root, "landed")).collect()
    report = ingest_report(spark, source_dir)
    append_audit_log(report, os.path.join(root, "logs", "validation_report"), run_ts)
    return report

"""KPI analysis report: profile, schema check, trends, alerts and insights.

The three marts are computed once and checkpointed (their lineage reaches
back to the largest tables); every sheet of the report bundle and the
insights derive from those small checkpointed marts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import quality, summaries, trends
from ledgerline.operators.insights import executive_insights as build_insights
from ledgerline.plans import reports
from ledgerline.plans.layers import layer_root
from ledgerline.plans.quality import MART_COLUMNS
from ledgerline.session import reliable_checkpoint, run_concurrently
from ledgerline.sources.catalog import write_report_bundle
from ledgerline.sources.files import read_csv_typed, write_csv


def checkpointed_marts(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    """Monthly revenue, monthly margin and stage marts, computed as concurrent jobs and checkpointed."""
    return run_concurrently(
        [
            lambda: reliable_checkpoint(reports.monthly_revenue(spark, source_dir)),
            lambda: reliable_checkpoint(reports.monthly_margin(spark, source_dir)),
            lambda: reliable_checkpoint(reports.opportunity_stages(spark, source_dir)),
        ]
    )


def analysis_bundle(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Write the eight-sheet bundle and the insights under ``root``; rows per sheet."""
    revenue, margin, stages = checkpointed_marts(spark, source_dir)
    named = {"monthly_revenue": revenue, "monthly_margin": margin, "pipeline_stage": stages}

    enriched_revenue = trends.revenue_trends(revenue)
    bands = trends.margin_bands(margin)
    shares = trends.opportunity_stage_shares(stages)
    sheets = {
        "data_quality_profile": quality.profile_tables(named, with_row_count=False),
        "schema_check": quality.schema_check(spark, named, MART_COLUMNS),
        "monthly_revenue": enriched_revenue,
        "monthly_margin": bands,
        "pipeline_stage": shares,
        "revenue_alerts": summaries.revenue_alerts(enriched_revenue),
        "margin_alerts": summaries.margin_alerts(bands),
        "pipeline_alerts": summaries.stage_concentration_alerts(shares),
    }
    counts = write_report_bundle(sheets, os.path.join(root, "bundle"))
    write_csv(build_insights(revenue, bands, shares), os.path.join(root, "executive_insights"), single_file=True)
    return counts


def kpi_analysis_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis_bundle(spark, source_dir, os.path.join(layer_root(spark, source_dir), "analysis"))


INSIGHT_SCHEMA = "position bigint, topic string, figures string, insight string"


def executive_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven findings, written as a headered CSV insight table and read back."""
    path = os.path.join(layer_root(spark, source_dir), "analysis", "executive_insights")
    revenue, margin, stages = checkpointed_marts(spark, source_dir)
    insights = build_insights(revenue, trends.margin_bands(margin), trends.opportunity_stage_shares(stages))
    write_csv(insights, path, single_file=True)
    return read_csv_typed(spark, path, INSIGHT_SCHEMA).orderBy("position")

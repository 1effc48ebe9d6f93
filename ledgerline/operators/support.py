"""Customer-support marts over silver support cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.codes import PRIORITY_SLA_HOURS, lookup
from ledgerline.functions.money import safe_ratio

OPEN_STATUSES = ("New", "Open", "Pending")


def case_sla_check(cases: DataFrame) -> DataFrame:
    """Each case's SLA hours against the priority's fixed target."""
    expected = lookup("priority", PRIORITY_SLA_HOURS, "double")
    return cases.select(
        "case_id",
        "priority",
        "sla_hours",
        expected.alias("expected_sla_hours"),
        F.coalesce(F.col("sla_hours") == expected, F.lit(False)).alias("matches"),
    )


def csat_by_case_type(cases: DataFrame) -> DataFrame:
    """Per case type: cases, rated cases and mean satisfaction score."""
    return cases.groupBy("case_type").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count("csat_score").alias("rated_cases"),
        F.avg("csat_score").alias("avg_csat"),
    ).orderBy(F.asc_nulls_last("case_type"))


def sla_attainment_by_priority(cases_fact: DataFrame) -> DataFrame:
    """Per priority as stored: cases, cases within SLA, attainment share."""
    agg = cases_fact.groupBy("priority").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(F.col("sla_met")).alias("sla_met_cases")
    )
    return agg.select(
        "priority", "cases", "sla_met_cases", safe_ratio("sla_met_cases", "cases").alias("sla_attainment")
    ).orderBy(F.asc_nulls_last("priority"))


def case_drivers(cases: DataFrame) -> DataFrame:
    """Per case type: volume, share of all cases, open backlog, critical cases."""
    per_type = cases.groupBy("case_type").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("status").isin(*OPEN_STATUSES)).alias("open_cases"),
        F.count_if(F.col("priority") == F.lit("Critical")).alias("critical_cases"),
    )
    # One row per case type: the whole-mart window is a handful of rows.
    total = F.sum("cases").over(Window.partitionBy())
    return per_type.withColumn("_all", total).select(
        "case_type",
        "cases",
        safe_ratio("cases", "_all").alias("case_share"),
        "open_cases",
        "critical_cases",
    ).orderBy(F.desc("cases"), F.asc_nulls_last("case_type"))

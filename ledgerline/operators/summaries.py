"""One-row summaries, extremes, top-k, alerts and the long summary form.

All inputs are small marts (one row per month or stage). Summaries are
global aggregates; means of doubles are taken in high-precision decimal so
the result does not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import cents, cents_to_amount
from ledgerline.operators.trends import ABOVE, BELOW, WITHIN


def exact_mean(c: str | Column) -> Column:
    """Mean of non-null doubles, summed exactly."""
    col = F.col(c) if isinstance(c, str) else c
    return F.avg(col.cast("decimal(38,18)")).cast("double")


def exact_total(c: str) -> Column:
    """Sum of cent amounts, exact; 0 when there are none."""
    return cents_to_amount(F.coalesce(F.sum(cents(c)), F.lit(0)))


def _arg_extreme(value: Column, key: Column, largest: bool) -> Column:
    """Ordering struct for min_by: skips NULL measures, ties to the smaller key."""
    v = value.cast("double")
    return F.when(v.isNotNull(), F.struct((-v if largest else v).alias("v"), key.alias("k")))


def revenue_summary(monthly: DataFrame) -> DataFrame:
    """One row over the monthly revenue mart."""
    return monthly.agg(
        F.count(F.lit(1)).alias("months_observed"),
        exact_total("total_revenue").alias("total_revenue_sum"),
        (cents_to_amount(F.sum(cents("total_revenue"))) / F.count("total_revenue")).alias(
            "avg_monthly_revenue"
        ),
        F.max("total_revenue").alias("max_monthly_revenue"),
        F.min("total_revenue").alias("min_monthly_revenue"),
        F.avg("total_orders").alias("avg_monthly_orders"),
        exact_mean("aov").alias("avg_aov"),
        F.max_by("total_revenue", "month").alias("latest_month_revenue"),
        F.max_by("total_orders", "month").alias("latest_month_orders"),
        F.max_by("aov", "month").alias("latest_month_aov"),
    )


def margin_summary(bands: DataFrame) -> DataFrame:
    """One row over the margin-band rows."""
    pct = F.col("gross_margin_pct")
    return bands.agg(
        exact_mean(pct).alias("avg_margin_pct"),
        F.stddev_samp(pct).alias("margin_std_dev"),
        F.max(pct).alias("max_margin_pct"),
        F.min(pct).alias("min_margin_pct"),
        F.count_if(F.col("margin_status") == F.lit(BELOW)).alias("months_below_expected"),
        F.count_if(F.col("margin_status") == F.lit(ABOVE)).alias("months_above_expected"),
    )


def opportunity_summary(shares: DataFrame) -> DataFrame:
    """One row over the stage-share rows; the largest stage skips NULL amounts."""
    order = _arg_extreme(F.col("pipeline_amount"), F.col("stage"), largest=True)
    return shares.agg(
        exact_total("pipeline_amount").alias("total_pipeline_amount"),
        F.coalesce(F.sum(F.col("weighted_pipeline_amount").cast("decimal(38,12)")).cast("double"), F.lit(0.0)).alias(
            "total_weighted_pipeline"
        ),
        F.min_by("stage", order).alias("largest_stage"),
        F.min_by("pipeline_amount", order).alias("largest_stage_amount"),
        F.min_by("pipeline_share_pct", order).alias("largest_stage_share_pct"),
        exact_mean("avg_probability").alias("avg_stage_probability"),
    )


def summary_long(revenue: DataFrame, margin: DataFrame, pipeline: DataFrame) -> DataFrame:
    """The three one-row summaries as (summary, metric, value, text_value) rows."""

    def long(df: DataFrame, name: str, text_cols: tuple[str, ...] = ()) -> DataFrame:
        entries = [
            F.struct(
                F.lit(c).alias("metric"),
                (F.lit(None).cast("double") if c in text_cols else F.col(c).cast("double")).alias("value"),
                (F.col(c).cast("string") if c in text_cols else F.lit(None).cast("string")).alias("text_value"),
                F.lit(i).alias("_pos"),
            )
            for i, c in enumerate(df.columns)
        ]
        return df.select(F.lit(name).alias("summary"), F.inline(F.array(*entries)))

    rows = long(revenue, "revenue").unionByName(long(margin, "margin")).unionByName(
        long(pipeline, "pipeline", ("largest_stage",))
    )
    return rows.select("summary", "metric", "value", "text_value")


def extreme_months(monthly_revenue: DataFrame, monthly_margin: DataFrame) -> DataFrame:
    """Month and value at the max and min of revenue and of margin ratio.

    NULL measures are skipped and ties go to the earliest month; a measure
    with no values yields NULL month and value.
    """

    def extremes(df: DataFrame, measure: str) -> DataFrame:
        x, m = F.col(measure), F.col("month")
        hi, lo = _arg_extreme(x, m, True), _arg_extreme(x, m, False)
        agg = df.agg(
            F.min_by(m, hi).alias("max_month"),
            F.min_by(x, hi).cast("double").alias("max_value"),
            F.min_by(m, lo).alias("min_month"),
            F.min_by(x, lo).cast("double").alias("min_value"),
        )
        pairs = F.array(
            F.struct(F.lit("max").alias("extreme"), F.col("max_month").alias("month"), F.col("max_value").alias("value")),
            F.struct(F.lit("min").alias("extreme"), F.col("min_month").alias("month"), F.col("min_value").alias("value")),
        )
        return agg.select(F.lit(measure).alias("measure"), F.inline(pairs))

    return extremes(monthly_revenue, "total_revenue").unionByName(extremes(monthly_margin, "gross_margin_pct"))


def top_revenue_months(monthly: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue months; ties to the earlier month."""
    return (
        monthly.orderBy(F.desc_nulls_last("total_revenue"), F.asc("month"))
        .limit(n)
        .select("month", "total_revenue", "total_orders", "aov")
    )


def latest_months(monthly: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` most recent months, oldest first; a partial month included."""
    return (
        monthly.orderBy(F.desc("month"))
        .limit(n)
        .select("month", "total_revenue", "total_orders", "aov")
        .orderBy("month")
    )


def revenue_alerts(trends: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Months whose revenue moved more than ``threshold`` either way.

    A move up from a zero month is infinite: it alerts with a NULL change.
    The first month never alerts.
    """
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("total_revenue", ignorenulls=True).over(w)
    rev = F.col("total_revenue")
    moved = (F.abs(F.col("revenue_mom_pct")) > F.lit(threshold)) | (
        (prev == F.lit(0.0)) & rev.isNotNull() & (rev != F.lit(0.0))
    )
    return (
        trends.withColumn("_alert", F.coalesce(moved, F.lit(False)))
        .filter("_alert")
        .select("month", "total_revenue", "revenue_mom_pct", "total_orders", "orders_mom_pct", "aov")
        .orderBy("month")
    )


def margin_alerts(bands: DataFrame) -> DataFrame:
    """Months whose margin ratio lies outside the band."""
    return (
        bands.filter(F.col("margin_status") != F.lit(WITHIN))
        .select("month", "gross_margin_pct", "margin_status")
        .orderBy("month")
    )


def stage_concentration_alerts(shares: DataFrame, threshold: float = 0.35) -> DataFrame:
    """Stages holding strictly more than ``threshold`` of pipeline value."""
    return (
        shares.filter(F.col("pipeline_share_pct") > F.lit(threshold))
        .select("stage", "pipeline_amount", "pipeline_share_pct", "avg_probability")
        .orderBy(F.desc_nulls_last("pipeline_amount"), F.asc_nulls_last("stage"))
    )

"""Seven short written findings from the revenue, margin and pipeline marts.

Each finding has a position, a topic, its figures (months as ``yyyy-MM``,
money as ``$1,234,567``, ratios as ``33.5%``, rounded half to even) and one
neutral sentence that states those figures and nothing the numbers do not
show. Everything is computed as Spark aggregates over the small marts; no
row passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.formats import format_money, format_month, format_pct
from ledgerline.operators.summaries import _arg_extreme, exact_mean


def _finding(position: int, topic: str, figures: list[Column], sentence: Column) -> Column:
    return F.struct(
        F.lit(position).cast("long").alias("position"),
        F.lit(topic).alias("topic"),
        F.concat_ws(" ", *figures).alias("figures"),
        sentence.alias("insight"),
    )


def _sentence(*parts: Column | str) -> Column:
    cols = [F.lit(p) if isinstance(p, str) else F.coalesce(p, F.lit("n/a")) for p in parts]
    return F.concat(*cols)


def executive_insights(monthly_revenue: DataFrame, bands: DataFrame, shares: DataFrame) -> DataFrame:
    """Seven findings, positions 1 to 7.

    Extremes skip NULL values; ties go to the earlier month or the
    alphabetically first stage.
    """
    rev, month = F.col("total_revenue"), F.col("month")
    hi, lo = _arg_extreme(rev, month, True), _arg_extreme(rev, month, False)
    r = monthly_revenue.agg(
        F.min_by(month, hi).alias("peak_month"),
        F.min_by(rev, hi).alias("peak_revenue"),
        F.min_by(month, lo).alias("low_month"),
        F.min_by(rev, lo).alias("low_revenue"),
        exact_mean("aov").alias("mean_aov"),
    )
    peak_m, peak_v = format_month("peak_month"), format_money("peak_revenue")
    low_m, low_v = format_month("low_month"), format_money("low_revenue")
    aov = format_money("mean_aov")
    revenue_rows = r.select(
        F.inline(
            F.array(
                _finding(1, "peak_revenue_month", [peak_m, peak_v],
                         _sentence("Monthly revenue was highest in ", peak_m, ", at ", peak_v, ".")),
                _finding(2, "lowest_revenue_month", [low_m, low_v],
                         _sentence("Monthly revenue was lowest in ", low_m, ", at ", low_v, ".")),
                _finding(3, "average_order_value", [aov],
                         _sentence("The mean of the monthly average order values is ", aov, ".")),
            )
        )
    )

    pct = F.col("gross_margin_pct")
    best, worst = _arg_extreme(pct, month, True), _arg_extreme(pct, month, False)
    m = bands.agg(
        exact_mean(pct).alias("mean_pct"),
        F.min_by(month, best).alias("best_month"),
        F.min_by(pct, best).alias("best_pct"),
        F.min_by(month, worst).alias("worst_month"),
        F.min_by(pct, worst).alias("worst_pct"),
    )
    mean_pct = format_pct("mean_pct")
    best_m, best_p = format_month("best_month"), format_pct("best_pct")
    worst_m, worst_p = format_month("worst_month"), format_pct("worst_pct")
    margin_rows = m.select(
        F.inline(
            F.array(
                _finding(4, "average_margin", [mean_pct],
                         _sentence("The gross margin ratio averaged ", mean_pct, " across months.")),
                _finding(5, "margin_range", [best_m, best_p, worst_m, worst_p],
                         _sentence("The monthly gross margin ratio ranged from ", best_p, " in ", best_m,
                                   " to ", worst_p, " in ", worst_m, ".")),
            )
        )
    )

    amount = F.col("pipeline_amount")
    top = _arg_extreme(amount, F.col("stage"), True)
    s = shares.agg(
        F.min_by("stage", top).alias("largest_stage"),
        F.min_by(amount, top).alias("largest_amount"),
        F.sum(F.col("weighted_pipeline_amount").cast("decimal(38,12)")).cast("double").alias("weighted"),
    )
    stage, stage_v, weighted = F.col("largest_stage"), format_money("largest_amount"), format_money(
        F.coalesce(F.col("weighted"), F.lit(0.0))
    )
    pipeline_rows = s.select(
        F.inline(
            F.array(
                _finding(6, "largest_stage", [stage, stage_v],
                         _sentence("The stage holding the most pipeline value is ", stage, ", with ", stage_v, ".")),
                _finding(7, "weighted_pipeline", [weighted],
                         _sentence("The probability-weighted pipeline totals ", weighted, ".")),
            )
        )
    )
    return revenue_rows.unionByName(margin_rows).unionByName(pipeline_rows).orderBy("position")

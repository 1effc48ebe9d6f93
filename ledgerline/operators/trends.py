"""Series enrichment: change, rolling mean, index, tolerance bands, shares.

A series is a mart ordered by ``month``; the optional ``by`` keys make the
same operator run over many series at once (per product, per region), each
series its own window partition. Without ``by`` the whole mart is one series
and one partition, which is right for month- or stage-level marts of a few
dozen rows, and only for those.

Windows count rows, not calendar months: a missing month is skipped over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerline.functions.money import safe_ratio

BELOW = "Below Expected Range"
WITHIN = "Within Expected Range"
ABOVE = "Above Expected Range"


def series_window(by: Sequence[str] = (), order: str = "month") -> WindowSpec:
    return Window.partitionBy(*by).orderBy(order)


def period_change(x: Column, w: WindowSpec) -> Column:
    """``x / p - 1`` with ``p`` the last non-null earlier value.

    NULL on the first row, when ``x`` is NULL, or when ``p`` is 0.
    """
    prev = F.last(x, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return F.when(x.isNotNull(), safe_ratio(x, prev) - F.lit(1.0))


def rolling_mean(x: Column, w: WindowSpec, rows: int = 3) -> Column:
    """Mean of the non-null values in this and the ``rows - 1`` previous rows."""
    return F.avg(x.cast("double")).over(w.rowsBetween(-(rows - 1), 0))


def index_100(x: Column, w: WindowSpec) -> Column:
    """Value over the series' first value, times 100; NULL for a 0 or NULL base."""
    first = F.first(x).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return safe_ratio(x, first) * F.lit(100.0)


def tolerance_band(x: Column, by: Sequence[str] = (), k: float = 1.0) -> tuple[Column, Column]:
    """Whole-series mean ∓ ``k`` sample standard deviations (NULL under two values)."""
    w = Window.partitionBy(*by)
    mean = F.avg(x).over(w)
    sd = F.stddev_samp(x).over(w)
    return mean - F.lit(k) * sd, mean + F.lit(k) * sd


def classify_band(x: Column, lower: Column, upper: Column) -> Column:
    """Below or Above when strictly outside the band; Within otherwise, NULL included."""
    return F.when(x < lower, F.lit(BELOW)).when(x > upper, F.lit(ABOVE)).otherwise(F.lit(WITHIN))


def share_of_total(x: Column, by: Sequence[str] = ()) -> Column:
    """Each row's fraction of its series total."""
    return safe_ratio(x, F.sum(x).over(Window.partitionBy(*by)))


def revenue_trends(monthly: DataFrame, by: Sequence[str] = (), rows: int = 3) -> DataFrame:
    """Monthly revenue with month-over-month change, rolling means and index."""
    w = series_window(by)
    rev, orders, aov = F.col("total_revenue"), F.col("total_orders").cast("double"), F.col("aov")
    return monthly.select(
        *by,
        "month",
        "total_revenue",
        "total_orders",
        "aov",
        period_change(rev, w).alias("revenue_mom_pct"),
        period_change(orders, w).alias("orders_mom_pct"),
        period_change(aov, w).alias("aov_mom_pct"),
        rolling_mean(rev, w, rows).alias("revenue_3m_rolling"),
        rolling_mean(orders, w, rows).alias("orders_3m_rolling"),
        rolling_mean(aov, w, rows).alias("aov_3m_rolling"),
        index_100(rev, w).alias("revenue_index_100"),
        index_100(orders, w).alias("orders_index_100"),
    ).orderBy(*by, "month")


def margin_bands(monthly: DataFrame, by: Sequence[str] = (), k: float = 1.0, rows: int = 3) -> DataFrame:
    """Monthly margin with change, rolling mean, a ±k·sd band and a status."""
    w = series_window(by)
    pct = F.col("gross_margin_pct")
    lower, upper = tolerance_band(pct, by, k)
    banded = monthly.select(
        *by,
        "month",
        "sales",
        "cogs",
        "gross_margin",
        "gross_margin_pct",
        period_change(pct, w).alias("margin_mom_pct"),
        rolling_mean(pct, w, rows).alias("margin_3m_rolling"),
        lower.alias("margin_lower_band"),
        upper.alias("margin_upper_band"),
    )
    return banded.withColumn(
        "margin_status", classify_band(pct, F.col("margin_lower_band"), F.col("margin_upper_band"))
    ).orderBy(*by, "month")


def opportunity_stage_shares(stages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stage mart with value and count shares and a probability-weighted amount.

    The weighted amount is the stage total times the stage's mean
    probability, not a per-deal weighted sum.
    """
    amount = F.col("pipeline_amount")
    return stages.select(
        *by,
        "stage",
        "opp_count",
        "pipeline_amount",
        "avg_probability",
        share_of_total(amount, by).alias("pipeline_share_pct"),
        share_of_total(F.col("opp_count"), by).alias("opp_share_pct"),
        (amount * F.col("avg_probability") / F.lit(100.0)).alias("weighted_pipeline_amount"),
    ).orderBy(*by, F.desc_nulls_last("pipeline_amount"), F.asc_nulls_last("stage"))


def product_monthly_trends(items: DataFrame, orders: DataFrame, rows: int = 3) -> DataFrame:
    """Per product and month: units, sales, change and rolling mean of sales.

    Every product is its own series; rows, not calendar months, are counted.
    """
    from ledgerline.operators.marts import revenue_orders

    lines = items.filter(F.col("product_id").isNotNull())
    per_order_product = lines.groupBy("order_id", "product_id").agg(
        F.sum("line_total_cents").alias("sales_cents"), F.sum("quantity").alias("units")
    )
    rev = revenue_orders(orders).select("order_id", "month")
    monthly = (
        per_order_product.join(rev, "order_id")
        .groupBy("product_id", "month")
        .agg(F.sum("units").alias("units"), F.sum("sales_cents").alias("sales_cents"))
        .withColumn("sales", F.col("sales_cents").cast("double") / F.lit(100.0))
    )
    w = series_window(["product_id"])
    prev = F.lag("sales").over(w)
    return monthly.select(
        "product_id",
        "month",
        "units",
        "sales",
        (safe_ratio("sales", prev) - F.lit(1.0)).alias("sales_mom_pct"),
        rolling_mean(F.col("sales"), w, rows).alias("sales_3m_rolling"),
    ).orderBy("product_id", "month")

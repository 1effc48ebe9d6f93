"""Report jobs: read the source tables, build silver and facts, run one mart.

Every function takes ``(spark, source_dir)`` and returns a lazy DataFrame
over the whole source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import crm, marts, model, sketches, summaries, support, trends
from ledgerline.operators.baskets import product_pairs
from ledgerline.operators.cleaning import conform
from ledgerline.operators.insights import executive_insights as _insights
from ledgerline.operators.restatements import revenue_by_delivery, store_new_deliveries
from ledgerline.operators.touches import credit_touches
from ledgerline.plans.inputs import Sources
from ledgerline.session import run_folder
from ledgerline.sources.tables import SOURCE_SPECS, read_source

#: Order lines that one task sorts and groups by order.
LINES_OF_A_TASK = 500_000

# ------------------------------------------------------------------ facts


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.fact_orders(Sources(spark, source_dir).orders)


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return model.fact_order_items(s.silver("order_lines"), s.silver("products"))


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.fact_payments(Sources(spark, source_dir).silver("payments"))


def fact_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.fact_returns(Sources(spark, source_dir).silver("order_returns"))


def fact_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.fact_shipments(Sources(spark, source_dir).silver("shipments"))


def fact_support_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.fact_support_cases(Sources(spark, source_dir).silver("support_cases"))


def fact_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.fact_opportunities(Sources(spark, source_dir).silver("crm_opportunities"))


def dim_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.dim_geo(Sources(spark, source_dir).silver("geo_areas"))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.dim_product(Sources(spark, source_dir).silver("products"))


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.dim_customer(Sources(spark, source_dir).silver("customers"))


def dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.dim_account(Sources(spark, source_dir).silver("crm_accounts"))


# ------------------------------------------------------------------ marts


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.monthly_revenue(Sources(spark, source_dir).orders)


def monthly_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return marts.monthly_margin(s.items, s.orders)


def revenue_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return marts.revenue_daily(s.orders, s.calendar)


def margin_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return marts.margin_daily(s.items, s.orders, s.calendar)


def opportunity_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.opportunity_stages(Sources(spark, source_dir).silver("crm_opportunities"))


def fulfillment_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return marts.fulfillment_by_carrier(model.fact_shipments(s.silver("shipments")))


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return marts.headline_kpis(s.orders, s.items)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return marts.revenue_by_category(s.items, s.orders, s.silver("products"))


def revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return marts.revenue_by_region(s.orders, s.silver("customers"), s.silver("geo_areas"))


def revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return marts.revenue_by_segment(s.orders, s.silver("customers"))


def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by month, region and segment with all subtotals, for pivot tables."""
    s = Sources(spark, source_dir)
    return marts.revenue_cube(s.orders, s.silver("customers"), s.silver("geo_areas"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every two products sold in the same order, to place and recommend them together."""
    s = Sources(spark, source_dir)
    # Their compressed size says little about the memory that a task needs to sort lines, so their number sets that of the tasks.
    tasks = max(spark.sparkContext.defaultParallelism, s.raw("order_lines", ordered=False).count() // LINES_OF_A_TASK + 1)
    lines = s.silver("order_lines").select("order_id", "product_id").repartition(tasks, "order_id")
    return product_pairs(lines.join(marts.revenue_orders(s.orders).select("order_id"), "order_id", "left_semi"))


def won_amount_by_touch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Won amounts credited to the sales activities before the close, per type of activity."""
    s = Sources(spark, source_dir)
    won = s.silver("crm_opportunities").where("stage = 'Closed Won' and close_date is not null and amount is not null")
    return credit_touches(won, s.silver("crm_activities"))


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue as known after each monthly delivery of order changes, and how it was corrected."""
    rows = conform(read_source(spark, source_dir, "shop_orders"), SOURCE_SPECS["shop_orders"])
    return store_new_deliveries(revenue_by_delivery(rows), run_folder(spark, "revenue-restatements"))


def warehouse_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return marts.warehouse_performance(
        s.orders, model.fact_shipments(s.silver("shipments")), s.silver("warehouses")
    )


def refund_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return marts.refund_rate_monthly(s.orders, s.silver("order_returns"))


def top_products_by_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return marts.top_products_by_sales(s.items, s.orders, s.silver("products"))


def product_monthly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return trends.product_monthly_trends(s.items, s.orders)


# -------------------------------------------------------------- pipeline


def opportunity_probability_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return crm.opportunity_probability_check(Sources(spark, source_dir).silver("crm_opportunities"))


def win_rate_by_close_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return crm.win_rate_by_close_month(Sources(spark, source_dir).silver("crm_opportunities"))


def won_deal_value_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return crm.won_deal_value_by_tier(s.silver("crm_opportunities"), s.silver("crm_accounts"))


def sales_cycle_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return crm.sales_cycle_days(Sources(spark, source_dir).silver("crm_opportunities"))


def opportunity_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return crm.opportunity_coverage(Sources(spark, source_dir).silver("crm_opportunities"))


# --------------------------------------------------------------- support


def case_sla_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return support.case_sla_check(Sources(spark, source_dir).silver("support_cases"))


def csat_by_case_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return support.csat_by_case_type(Sources(spark, source_dir).silver("support_cases"))


def sla_attainment_by_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    cases = model.fact_support_cases(Sources(spark, source_dir).silver("support_cases"))
    return support.sla_attainment_by_priority(cases)


def case_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return support.case_drivers(Sources(spark, source_dir).silver("support_cases"))


# -------------------------------------------------------------- analysis


def revenue_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.revenue_trends(monthly_revenue(spark, source_dir))


def margin_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.margin_bands(monthly_margin(spark, source_dir))


def opportunity_stage_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.opportunity_stage_shares(opportunity_stages(spark, source_dir))


def revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.revenue_summary(monthly_revenue(spark, source_dir))


def margin_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.margin_summary(margin_bands(spark, source_dir))


def opportunity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.opportunity_summary(opportunity_stage_shares(spark, source_dir))


def summary_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.summary_long(
        revenue_summary(spark, source_dir), margin_summary(spark, source_dir), opportunity_summary(spark, source_dir)
    )


def revenue_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.revenue_alerts(revenue_trends(spark, source_dir))


def margin_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.margin_alerts(margin_bands(spark, source_dir))


def stage_concentration_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.stage_concentration_alerts(opportunity_stage_shares(spark, source_dir))


def top_revenue_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.top_revenue_months(monthly_revenue(spark, source_dir))


def latest_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.latest_months(monthly_revenue(spark, source_dir))


def extreme_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.extreme_months(monthly_revenue(spark, source_dir), monthly_margin(spark, source_dir))


def executive_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    return _insights(
        monthly_revenue(spark, source_dir), margin_bands(spark, source_dir), opportunity_stage_shares(spark, source_dir)
    )


# --------------------------------------------------------------- sketches


def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_monthly(Sources(spark, source_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_order_value_quantiles(Sources(spark, source_dir).orders)


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return sketches.heavy_hitter_products(s.items, s.orders)


def otif_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return marts.otif_by_carrier(model.fact_shipments(s.silver("shipments")), s.silver("order_returns"))



def payment_collection_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.payment_collection_monthly(Sources(spark, source_dir).silver("payments"))


def returns_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.returns_by_reason(Sources(spark, source_dir).silver("order_returns"))


def carrier_transit_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.carrier_transit_days(Sources(spark, source_dir).silver("shipments"))

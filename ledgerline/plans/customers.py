"""Reports on customers, and the monthly scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import customers, scorecard
from ledgerline.operators.active_customers import add_daily_summaries, customers_of_periods, read_daily_summaries
from ledgerline.operators.marts import revenue_orders
from ledgerline.plans.inputs import Sources
from ledgerline.session import run_folder


def customer_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue, refunds and support cases of every customer."""
    s = Sources(spark, source_dir)
    return customers.customer_overview(s.silver("customers"), s.orders, s.silver("order_returns"), s.silver("support_cases"))


def customer_repeat_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's customers who had ordered in the 90 days before."""
    return customers.repeat_rate_monthly(Sources(spark, source_dir).orders)


def executive_scorecard_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline measures of sales, delivery and support per month."""
    s = Sources(spark, source_dir)
    return scorecard.executive_scorecard(s.orders, s.items, s.silver("order_returns"), s.silver("shipments"), s.silver("support_cases"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers won in each month who order again in later months, and what they spend."""
    return customers.cohort_retention(Sources(spark, source_dir).orders)


def distinct_customers_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers over the last week, month, quarter and year for every day, from stored daily summaries."""
    s = Sources(spark, source_dir)
    target = run_folder(spark, "daily_customers")
    add_daily_summaries(revenue_orders(s.orders), target)
    days = s.calendar.select(s.calendar["date"].alias("day"))
    return customers_of_periods(read_daily_summaries(spark, target), days)

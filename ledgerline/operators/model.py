"""Star schema: calendar, dimensions and facts.

Facts are built once from silver (or staged) tables and shared by every mart.
Money stays exact: line costs and margins are computed on integer cents and
only reported as doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, date_key, hours_between
from ledgerline.functions.money import cents, cents_to_amount

#: Business period covered by the calendar dimension.
PERIOD_START = dt.date(2024, 1, 1)
PERIOD_END = dt.date(2026, 3, 1)


def calendar(spark: SparkSession, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Calendar year and month, ISO week, ISO weekday (Monday = 1) and a weekend
    flag for Saturday and Sunday. The table has exactly ``end - start + 1``
    rows, which is what makes it safe to broadcast.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    )
    dow = F.weekday("date") + 1
    return days.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").cast("long").alias("year"),
        F.quarter("date").cast("long").alias("quarter"),
        F.month("date").cast("long").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.weekofyear("date").cast("long").alias("week"),
        dow.cast("long").alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
    )


def supplied_calendar(days: DataFrame) -> DataFrame:
    """Date dimension from a calendar table: each of its rows, with ``date`` as a date."""
    return days.withColumn("date", as_date("date", days.schema["date"].dataType))


def calendar_days(start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> int:
    return (end - start).days + 1


# ---------------------------------------------------------------- dimensions


def dim_geo(geo: DataFrame) -> DataFrame:
    """Geography; every attribute is text, postal codes keep leading zeros."""
    return geo.select(
        *[F.col(c).cast("string").alias(c) for c in ("geo_id", "country", "state", "city", "postal_code", "region")]
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Products with cost and price; inactive products stay."""
    return products.select("product_id", "sku", "product_name", "category", "unit_cost", "list_price", "is_active")


def dim_customer(customers: DataFrame) -> DataFrame:
    """Customers; soft-deleted rows stay, the flag is not carried."""
    return customers.select("customer_id", "email", "first_name", "last_name", "geo_id", "segment", "created_at")


def dim_account(accounts: DataFrame) -> DataFrame:
    """CRM accounts; soft-deleted rows stay, the flag is not carried."""
    return accounts.select("account_id", "account_name", "industry", "tier", "employees", "geo_id", "created_at")


def dim_warehouse(warehouses: DataFrame) -> DataFrame:
    return warehouses.select("warehouse_id", "warehouse_name", "geo_id", "capacity_units")


# --------------------------------------------------------------------- facts


def fact_orders(orders: DataFrame) -> DataFrame:
    """Order headers, every status, with the order date and its integer key."""
    return orders.select(
        "order_id",
        "customer_id",
        "warehouse_id",
        "order_date",
        date_key("order_date").alias("date_key"),
        "channel",
        "status",
        "subtotal",
        "discount",
        "tax",
        "shipping_fee",
        "order_total",
    )


def order_item_cents(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with unit cost, extended cost and margin in whole cents.

    Left lookup of the product's cost on equal ``product_id``: an unknown or
    NULL product keeps its line with NULL cost. ``products`` must hold one row
    per product (silver does). The lookup side is left to adaptive execution,
    which broadcasts it when its measured size is small and otherwise splits
    hot product partitions of the line side.
    """
    costs = products.select("product_id", cents("unit_cost").alias("unit_cost_cents"))
    joined = lines.join(costs, "product_id", "left")
    qty = F.col("quantity")
    ext = qty * F.col("unit_cost_cents")
    return joined.select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "line_total",
        cents("line_total").alias("line_total_cents"),
        F.col("unit_cost_cents"),
        ext.alias("extended_cost_cents"),
        (cents("line_total") - ext).alias("gross_margin_cents"),
    )


def fact_order_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order line fact: unit cost, ``quantity × unit_cost`` and line margin."""
    items = order_item_cents(lines, products)
    return items.select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "line_total",
        cents_to_amount("unit_cost_cents").alias("unit_cost"),
        cents_to_amount("extended_cost_cents").alias("extended_cost"),
        cents_to_amount("gross_margin_cents").alias("gross_margin"),
    )


def fact_payments(payments: DataFrame) -> DataFrame:
    """Payments of every status and retries, keyed by payment date."""
    return payments.select(
        "payment_id",
        "order_id",
        "payment_date",
        date_key("payment_date").alias("date_key"),
        "method",
        "amount",
        "status",
    )


def fact_returns(returns: DataFrame) -> DataFrame:
    """Returns of every status, keyed by return date; same schema when empty."""
    return returns.select(
        "return_id",
        "order_id",
        "return_date",
        date_key("return_date").alias("date_key"),
        "reason",
        "refund_amount",
        "status",
    )


def on_time(delivered: str = "delivered_date", estimated: str = "estimated_delivery"):
    """Delivered on or before the estimate; false, never NULL, if a date is missing."""
    return F.coalesce(F.col(delivered) <= F.col(estimated), F.lit(False))


def fact_shipments(shipments: DataFrame) -> DataFrame:
    """Shipments with the on-time flag; carrier text kept as stored."""
    return shipments.select(
        "shipment_id",
        "order_id",
        "carrier",
        date_key("ship_date").alias("ship_date_key"),
        "shipping_cost",
        on_time().alias("is_on_time"),
    )


def fact_support_cases(cases: DataFrame) -> DataFrame:
    """Support cases with ``sla_met``: response hours ≤ SLA hours.

    A response before creation meets the SLA; a missing response or SLA does
    not.
    """
    hours = hours_between("created_at", "first_response_at")
    return cases.select(
        "case_id",
        "customer_id",
        date_key(F.to_date("created_at")).alias("created_date_key"),
        "case_type",
        "priority",
        "status",
        "sla_hours",
        F.coalesce(hours <= F.col("sla_hours"), F.lit(False)).alias("sla_met"),
        "csat_score",
    )


def fact_opportunities(opportunities: DataFrame) -> DataFrame:
    """Opportunity pipeline with the close date and its integer key."""
    return opportunities.select(
        "opportunity_id",
        "account_id",
        "stage",
        "amount",
        "probability",
        "close_date",
        date_key("close_date").alias("close_date_key"),
    )

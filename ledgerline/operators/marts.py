"""KPI marts over the star schema.

Conventions shared by every mart:

* **Revenue orders** are orders whose status is not exactly ``Cancelled``
  (NULL status is excluded too; ``cancelled`` or `` Cancelled`` stay) and
  whose order date is known.
* **Revenue** is Σ ``order_total``; **sales** is Σ ``line_total``. Both are
  summed on whole cents and reported as doubles.
* Order inputs hold one row per ``order_id`` (silver guarantees it), so the
  distinct order count of a group is its row count – no extra shuffle for a
  distinct aggregate.
* Line-level measures are first rolled up per order (partial aggregation
  before the shuffle), then joined one-to-one to the order headers, so an
  order with very many lines never lands in one task as raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start
from ledgerline.functions.money import cents, cents_to_amount, safe_ratio


def revenue_orders(orders: DataFrame) -> DataFrame:
    """Orders that count as revenue; adds ``month`` and ``total_cents``."""
    kept = orders.filter((F.col("status") != F.lit("Cancelled")) & F.col("order_date").isNotNull())
    return kept.withColumns(
        {"month": month_start("order_date"), "total_cents": cents("order_total")}
    )


def _amount_sum(c: str) -> Column:
    return cents_to_amount(F.sum(c))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Per month: revenue, orders and average order value (no calendar join)."""
    agg = revenue_orders(orders).groupBy("month").agg(
        F.sum("total_cents").alias("rev_cents"), F.count("order_id").alias("total_orders")
    )
    return agg.select(
        "month",
        cents_to_amount("rev_cents").alias("total_revenue"),
        "total_orders",
        safe_ratio(cents_to_amount("rev_cents"), "total_orders").alias("aov"),
    ).orderBy("month")


def in_calendar(df: DataFrame, calendar: DataFrame, date_col: str) -> DataFrame:
    """Rows whose ``date_col`` is a calendar day; others vanish.

    A semi join against the broadcast calendar; the calendar has one row per
    day of a fixed period, so its size is bounded by construction.
    """
    days = F.broadcast(calendar.select(F.col("date").alias("_cal_date")))
    return df.join(days, F.col(date_col) == F.col("_cal_date"), "left_semi")


def revenue_daily(orders: DataFrame, calendar: DataFrame, repeated: bool = False) -> DataFrame:
    """Per calendar day with revenue orders: revenue, discounts, orders, AOV.

    With ``repeated``, an order may have several rows, and counts once a day.
    """
    kept = in_calendar(revenue_orders(orders), calendar, "order_date")
    agg = kept.groupBy(F.col("order_date").alias("date")).agg(
        F.sum("total_cents").alias("rev_cents"),
        F.sum(cents("discount")).alias("disc_cents"),
        (F.count_distinct("order_id") if repeated else F.count("order_id")).alias("orders"),
    )
    return agg.select(
        "date",
        cents_to_amount("rev_cents").alias("gross_revenue"),
        cents_to_amount("disc_cents").alias("discounts"),
        "orders",
        safe_ratio(cents_to_amount("rev_cents"), "orders").alias("aov"),
    ).orderBy("date")


def order_line_rollup(items: DataFrame) -> DataFrame:
    """Per order: sales, cost and margin cents, units and line count.

    ``items`` is the output of :func:`ledgerline.operators.model.order_item_cents`.
    Sums skip NULLs and are NULL only when every line's value is NULL, which
    carries through to the mart level unchanged.
    """
    return items.groupBy("order_id").agg(
        F.sum("line_total_cents").alias("sales_cents"),
        F.sum("extended_cost_cents").alias("cogs_cents"),
        F.sum("gross_margin_cents").alias("margin_cents"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("line_count"),
    )


def _margin_columns(key: str) -> list[Column]:
    sales = cents_to_amount("sales_cents")
    margin = cents_to_amount("margin_cents")
    return [
        F.col(key),
        sales.alias("sales"),
        cents_to_amount("cogs_cents").alias("cogs"),
        margin.alias("gross_margin"),
        safe_ratio(margin, sales).alias("gross_margin_pct"),
    ]


def _margin_by(order_rollup: DataFrame, orders: DataFrame, key: Column, name: str) -> DataFrame:
    joined = order_rollup.join(orders.select("order_id", key.alias(name)), "order_id")
    agg = joined.groupBy(name).agg(
        F.sum("sales_cents").alias("sales_cents"),
        F.sum("cogs_cents").alias("cogs_cents"),
        F.sum("margin_cents").alias("margin_cents"),
    )
    return agg.select(*_margin_columns(name)).orderBy(name)


def monthly_margin(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of revenue orders: sales, cogs, gross margin and its ratio.

    Lines of unknown orders vanish; a line with an unknown product adds to
    sales only, so margin is not sales minus cogs.
    """
    return _margin_by(order_line_rollup(items), revenue_orders(orders), F.col("month"), "month")


def margin_daily(items: DataFrame, orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar day of revenue orders: sales, cogs, gross margin, ratio."""
    kept = in_calendar(revenue_orders(orders), calendar, "order_date")
    return _margin_by(order_line_rollup(items), kept, F.col("order_date"), "date")


def opportunity_stages(opportunities: DataFrame) -> DataFrame:
    """Per stage text as stored (closed stages and NULL included)."""
    agg = opportunities.groupBy("stage").agg(
        F.count(F.lit(1)).alias("opp_count"),
        F.sum(cents("amount")).alias("amt_cents"),
        F.avg("probability").alias("avg_probability"),
    )
    return agg.select(
        "stage", "opp_count", cents_to_amount("amt_cents").alias("pipeline_amount"), "avg_probability"
    ).orderBy(F.desc_nulls_last("pipeline_amount"), F.asc_nulls_last("stage"))


def fulfillment_by_carrier(shipments_fact: DataFrame) -> DataFrame:
    """Per carrier text as stored: shipments and on-time share."""
    agg = shipments_fact.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg(F.when(F.col("is_on_time"), 1.0).otherwise(0.0)).alias("on_time_rate"),
    )
    return agg.orderBy(F.desc("shipments"), F.asc_nulls_last("carrier"))


def headline_kpis(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row: revenue, orders, average order value and gross margin ratio.

    One aggregate over revenue orders left-joined to their per-order line
    rollups; the margin ratio is a ratio of sums.
    """
    rev = revenue_orders(orders).select("order_id", "total_cents")
    lines = order_line_rollup(items).select("order_id", "sales_cents", "margin_cents")
    both = rev.join(lines, "order_id", "left").agg(
        F.sum("total_cents").alias("rev_cents"),
        F.count("order_id").alias("total_orders"),
        F.sum("sales_cents").alias("s"),
        F.sum("margin_cents").alias("m"),
    )
    revenue = cents_to_amount(F.coalesce("rev_cents", F.lit(0)))
    return both.select(
        revenue.alias("total_revenue"),
        "total_orders",
        safe_ratio(revenue, "total_orders").alias("avg_order_value"),
        safe_ratio(cents_to_amount("m"), cents_to_amount("s")).alias("gross_margin_pct"),
    )


# ------------------------------------------------------------ breakdowns


def revenue_by_category(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per month and product category: line sales, margin and units.

    Lines are rolled up per (order, product) before meeting the order
    headers, then per (month, product) before the category lookup, so the
    only wide shuffle is keyed by order.
    """
    per_order_product = items.groupBy("order_id", "product_id").agg(
        F.sum("line_total_cents").alias("sales_cents"),
        F.sum("gross_margin_cents").alias("margin_cents"),
        F.sum("quantity").alias("units"),
    )
    rev = revenue_orders(orders).select("order_id", "month")
    per_month_product = (
        per_order_product.join(rev, "order_id")
        .groupBy("month", "product_id")
        .agg(F.sum("sales_cents").alias("sales_cents"), F.sum("margin_cents").alias("margin_cents"),
             F.sum("units").alias("units"))
    )
    cats = products.select("product_id", "category")
    agg = (
        per_month_product.join(cats, "product_id", "left")
        .groupBy("month", "category")
        .agg(F.sum("sales_cents").alias("sales_cents"), F.sum("margin_cents").alias("margin_cents"),
             F.sum("units").alias("units"))
    )
    return agg.select(
        "month",
        "category",
        cents_to_amount("sales_cents").alias("sales"),
        cents_to_amount("margin_cents").alias("gross_margin"),
        "units",
    ).orderBy("month", F.asc_nulls_last("category"))


def _orders_per_customer_month(orders: DataFrame) -> DataFrame:
    # Pre-aggregate before any customer lookup: a shared guest account holding
    # a large share of all orders collapses to one row per month here.
    return revenue_orders(orders).groupBy("month", "customer_id").agg(
        F.sum("total_cents").alias("rev_cents"), F.count("order_id").alias("orders")
    )


def revenue_by_region(orders: DataFrame, customers: DataFrame, geo: DataFrame) -> DataFrame:
    """Per month and customer region: revenue and orders (NULL region = unknown)."""
    per_cust = _orders_per_customer_month(orders)
    cust_geo = customers.select("customer_id", "geo_id")
    regions = geo.select("geo_id", "region")
    joined = per_cust.join(cust_geo, "customer_id", "left").join(regions, "geo_id", "left")
    agg = joined.groupBy("month", "region").agg(
        F.sum("rev_cents").alias("rev_cents"), F.sum("orders").alias("orders")
    )
    return agg.select(
        "month", "region", cents_to_amount("rev_cents").alias("revenue"), "orders"
    ).orderBy("month", F.asc_nulls_last("region"))


def revenue_by_segment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month and customer segment: revenue, orders, distinct customers."""
    per_cust = _orders_per_customer_month(orders)
    seg = customers.select("customer_id", "segment")
    joined = per_cust.join(seg, "customer_id", "left")
    agg = joined.groupBy("month", "segment").agg(
        F.sum("rev_cents").alias("rev_cents"),
        F.sum("orders").alias("orders"),
        F.count("customer_id").alias("customers"),
    )
    return agg.select(
        "month", "segment", cents_to_amount("rev_cents").alias("revenue"), "orders", "customers"
    ).orderBy("month", F.asc_nulls_last("segment"))


def revenue_cube(orders: DataFrame, customers: DataFrame, geo: DataFrame) -> DataFrame:
    """Revenue, orders and customers per month, region and segment, with all subtotals.

    A row that sums over a column has NULL there and ``all_<column>s`` true; an
    unknown region or segment is NULL with false. A customer has one region and
    one segment, so customers add up over these but not over months. They are
    counted from one row per customer and month and one per customer, without
    keeping sets of ids.
    """
    monthly = _orders_per_customer_month(orders).withColumn("all_months", F.lit(False))
    ever = monthly.groupBy("customer_id").agg(F.sum("rev_cents").alias("rev_cents"), F.sum("orders").alias("orders"))
    ever = ever.withColumns({"month": F.lit(None).cast("date"), "all_months": F.lit(True)})
    places = customers.select("customer_id", "geo_id", "segment").join(geo.select("geo_id", "region"), "geo_id", "left")
    rows = monthly.unionByName(ever).join(places, "customer_id", "left")
    sets = [["month", "all_months", *more] for more in (["region", "segment"], ["region"], ["segment"], [])]
    cube = rows.groupingSets([[F.col(c) for c in s] for s in sets], "month", "all_months", "region", "segment").agg(
        F.grouping("region").cast("boolean").alias("all_regions"),
        F.grouping("segment").cast("boolean").alias("all_segments"),
        F.coalesce(F.sum("rev_cents"), F.lit(0)).alias("rev_cents"),
        F.sum("orders").alias("orders"),
        F.count("customer_id").alias("customers"),
    )
    return cube.select(
        "month", "region", "segment", "all_months", "all_regions", "all_segments",
        cents_to_amount("rev_cents").alias("revenue"), "orders", "customers",
    )


def warehouse_performance(orders: DataFrame, shipments_fact: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Per warehouse of revenue orders: orders, revenue, shipments, on-time share."""
    rev = revenue_orders(orders).select("order_id", "warehouse_id", "total_cents")
    ship = shipments_fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("is_on_time")).alias("on_time"),
    )
    per_order = rev.join(ship, "order_id", "left")
    agg = per_order.groupBy("warehouse_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("total_cents").alias("rev_cents"),
        F.coalesce(F.sum("shipments"), F.lit(0)).alias("shipments"),
        F.coalesce(F.sum("on_time"), F.lit(0)).alias("on_time"),
    )
    names = warehouses.select("warehouse_id", "warehouse_name")
    return (
        agg.join(names, "warehouse_id", "left")
        .select(
            "warehouse_id",
            "warehouse_name",
            "orders",
            cents_to_amount("rev_cents").alias("revenue"),
            F.col("shipments").cast("long").alias("shipments"),
            safe_ratio("on_time", "shipments").alias("on_time_rate"),
        )
        .orderBy(F.asc_nulls_last("warehouse_id"))
    )


def refund_rate_monthly(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Per order month: revenue, orders, refunded returns and the refund rate.

    Only returns with status exactly ``Refunded`` on revenue orders count,
    attributed to the order's month rather than the return date.
    """
    refunded = (
        returns.filter(F.col("status") == F.lit("Refunded"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n_returns"), F.sum(cents("refund_amount")).alias("refund_cents"))
    )
    rev = revenue_orders(orders).select("order_id", "month", "total_cents")
    agg = rev.join(refunded, "order_id", "left").groupBy("month").agg(
        F.sum("total_cents").alias("rev_cents"),
        F.count("order_id").alias("orders"),
        F.coalesce(F.sum("n_returns"), F.lit(0)).alias("returns_count"),
        F.coalesce(F.sum("refund_cents"), F.lit(0)).alias("refund_cents"),
    )
    revenue = cents_to_amount("rev_cents")
    refunded_amount = cents_to_amount("refund_cents")
    return agg.select(
        "month",
        revenue.alias("revenue"),
        "orders",
        F.col("returns_count").cast("long").alias("returns_count"),
        refunded_amount.alias("refunded_amount"),
        safe_ratio(refunded_amount, revenue).alias("refund_rate"),
    ).orderBy("month")


def top_products_by_sales(items: DataFrame, orders: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the greatest line sales on revenue orders.

    A top-k report: the limit is the feature. Ties go to the smaller
    ``product_id``; unknown products are included with a NULL name.
    """
    per_order_product = items.filter(F.col("product_id").isNotNull()).groupBy("order_id", "product_id").agg(
        F.sum("line_total_cents").alias("sales_cents"), F.sum("quantity").alias("units")
    )
    rev = revenue_orders(orders).select("order_id")
    per_product = (
        per_order_product.join(rev, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("sales_cents").alias("sales_cents"), F.sum("units").alias("units"))
    )
    top = per_product.orderBy(F.desc_nulls_last("sales_cents"), F.asc("product_id")).limit(n)
    names = products.select("product_id", "product_name")
    ranked = top.join(names, "product_id", "left")
    w = Window.orderBy(F.desc_nulls_last("sales_cents"), F.asc("product_id"))
    return ranked.select(
        F.row_number().over(w).cast("long").alias("rank"),
        "product_id",
        "product_name",
        cents_to_amount("sales_cents").alias("sales"),
        "units",
    ).orderBy("rank")


#: Return reasons that mean the order was not delivered complete and intact.
FULFILMENT_DEFECT_REASONS = ("Damaged", "Wrong Item")


def otif_by_carrier(shipments_fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Per carrier: share of its orders delivered on time and in full.

    An order counts for each carrier that shipped part of it. It is on time
    when every one of that carrier's shipments for it was delivered by the
    estimate, and in full when no return for it cites a fulfilment defect
    (damaged or wrong item). Shipments are rolled up per order first.
    """
    per_order = shipments_fact.filter(F.col("order_id").isNotNull()).groupBy("carrier", "order_id").agg(
        F.bool_and("is_on_time").alias("on_time")
    )
    defects = (
        returns.filter(F.col("reason").isin(*FULFILMENT_DEFECT_REASONS))
        .select("order_id")
        .distinct()
        .withColumn("defect", F.lit(True))
    )
    flagged = per_order.join(defects, "order_id", "left").withColumn(
        "in_full", F.col("defect").isNull()
    )
    agg = flagged.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("on_time").alias("on_time_orders"),
        F.count_if("in_full").alias("in_full_orders"),
        F.count_if(F.col("on_time") & F.col("in_full")).alias("otif_orders"),
    )
    return agg.withColumn("otif_rate", safe_ratio("otif_orders", "orders")).orderBy(
        F.desc("orders"), F.asc_nulls_last("carrier")
    )


def payment_collection_monthly(payments: DataFrame) -> DataFrame:
    """Per payment month: payments, amounts by status, failure share and retries.

    Retries are payments whose id ends in ``-R1`` (a second attempt after a
    failure). Payments without a valid date are left out.
    """
    status = F.col("status")
    amount = cents("amount")
    dated = payments.filter(F.col("payment_date").isNotNull())
    agg = dated.groupBy(month_start("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.when(status == F.lit("Succeeded"), amount)).alias("_ok"),
        F.sum(F.when(status == F.lit("Failed"), amount)).alias("_failed"),
        F.sum(F.when(status == F.lit("Pending"), amount)).alias("_pending"),
        F.count_if(status == F.lit("Failed")).alias("failed_payments"),
        F.count_if(F.col("payment_id").endswith("-R1")).alias("retries"),
    )
    return agg.select(
        "month",
        "payments",
        cents_to_amount(F.coalesce("_ok", F.lit(0))).alias("succeeded_amount"),
        cents_to_amount(F.coalesce("_failed", F.lit(0))).alias("failed_amount"),
        cents_to_amount(F.coalesce("_pending", F.lit(0))).alias("pending_amount"),
        "failed_payments",
        safe_ratio("failed_payments", "payments").alias("failed_share"),
        "retries",
    ).orderBy("month")


def returns_by_reason(returns: DataFrame) -> DataFrame:
    """Per return reason as stored: returns, share, refunded returns and amount, denials."""
    status = F.col("status")
    per_reason = returns.groupBy("reason").agg(
        F.count(F.lit(1)).alias("returns"),
        F.count_if(status == F.lit("Refunded")).alias("refunded_returns"),
        F.sum(F.when(status == F.lit("Refunded"), cents("refund_amount"))).alias("_refunded"),
        F.count_if(status == F.lit("Denied")).alias("denied_returns"),
    )
    # One row per reason: the whole-mart window covers a handful of rows.
    total = F.sum("returns").over(Window.partitionBy())
    return per_reason.select(
        "reason",
        "returns",
        safe_ratio("returns", total).alias("return_share"),
        "refunded_returns",
        cents_to_amount(F.coalesce("_refunded", F.lit(0))).alias("refunded_amount"),
        "denied_returns",
    ).orderBy(F.desc("returns"), F.asc_nulls_last("reason"))


def carrier_transit_days(shipments: DataFrame) -> DataFrame:
    """Per carrier: delivered shipments and days from shipping to delivery.

    Only shipments with both dates count; a delivery dated before shipping
    counts with its negative days, as recorded. ``late_shipments`` were
    delivered after the estimate.
    """
    delivered = shipments.filter(F.col("ship_date").isNotNull() & F.col("delivered_date").isNotNull())
    days = F.datediff("delivered_date", "ship_date")
    return delivered.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("delivered_shipments"),
        F.avg(days).alias("avg_transit_days"),
        F.min(days).alias("min_transit_days"),
        F.max(days).alias("max_transit_days"),
        F.count_if(F.col("delivered_date") > F.col("estimated_delivery")).alias("late_shipments"),
    ).orderBy(F.desc("delivered_shipments"), F.asc_nulls_last("carrier"))


def order_totals(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Order header amounts from lines and per-order rates, each rounded to cents.

    ``lines`` holds ``order_id, quantity, unit_price``; ``rates`` holds
    ``order_id, discount_rate, tax_rate, shipping_fee``. A line totals
    quantity × price; the subtotal sums line totals; the discount applies to
    the subtotal, tax to the discounted amount, and shipping is added last.
    Amounts are rounded half up to cents at each step, in exact decimals.
    Every order in ``rates`` gets a row; without lines its subtotal is 0.
    """
    money = "decimal(18,2)"
    line_total = F.round(F.col("quantity").cast("decimal(18,0)") * F.col("unit_price").cast("decimal(18,4)"), 2)
    subtotals = lines.groupBy("order_id").agg(F.sum(line_total.cast(money)).alias("_sub"))
    joined = rates.join(subtotals, "order_id", "left")
    sub = F.coalesce("_sub", F.lit(0)).cast(money)
    discount = F.round(sub * F.col("discount_rate").cast("decimal(15,6)"), 2)
    taxed_base = sub - discount
    tax = F.round(taxed_base * F.col("tax_rate").cast("decimal(15,6)"), 2)
    shipping = F.round(F.col("shipping_fee").cast("decimal(18,4)"), 2)
    return joined.select(
        "order_id",
        sub.cast("double").alias("subtotal"),
        discount.cast("double").alias("discount"),
        tax.cast("double").alias("tax"),
        shipping.cast("double").alias("shipping_fee"),
        (taxed_base + tax + shipping).cast("double").alias("order_total"),
    )

"""Small hand-built tables for tests, with an explicit input order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ordered(spark: SparkSession, schema: str, rows: list[tuple], file: str = "part-0") -> DataFrame:
    """Rows in the given order, tagged as one file read front to back."""
    df = spark.createDataFrame(rows, schema)
    indexed = df.rdd.zipWithIndex().map(lambda p: (*p[0], p[1]))
    return spark.createDataFrame(indexed, f"{schema}, _src_pos bigint").withColumn("_src_file", F.lit(file))


ORDERS = (
    "order_id string, customer_id string, order_date string, channel string, status string, warehouse_id string,"
    " subtotal double, discount double, tax double, shipping_fee double, order_total double,"
    " created_at timestamp_ntz, updated_at timestamp_ntz"
)
LINES = "order_id string, product_id string, quantity bigint, unit_price double, line_total double"
PRODUCTS = (
    "product_id string, sku string, product_name string, category string, unit_cost double, list_price double,"
    " is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz"
)


def order(order_id, date="2024-01-05", status="Placed", total=100.0, customer="C1", warehouse="W001",
          discount=0.0, updated=None):
    import datetime as dt

    ts = updated or dt.datetime(2024, 1, 1)
    return (order_id, customer, date, "Web", status, warehouse, total, discount, 0.0, 0.0, total, ts, ts)


def product(product_id, cost):
    import datetime as dt

    ts = dt.datetime(2024, 1, 1)
    return (product_id, "S", "Name", "Cat", cost, cost * 2 if cost is not None else 1.0, True, ts, ts)

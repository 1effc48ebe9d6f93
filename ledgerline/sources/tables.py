"""Source tables: declared schemas, keys, and reading with input order.

Each source table has one declarative spec: its columns with their typed
(silver) Spark types, its deduplication key, and which text columns hold
business dates. Reading a table attaches its input order – the file path and
the row position inside that file – because "keep the first row per key"
must mean the first row as delivered, not whatever row a shuffle happens to
put first.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Columns that carry input order; kept out of every published table.
SOURCE_FILE = "_src_file"
SOURCE_POS = "_src_pos"
ORDER_COLUMNS = (SOURCE_FILE, SOURCE_POS)


@dataclass(frozen=True)
class TableSpec:
    """Declared shape of one source table."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    dates: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]


def _spec(name: str, cols: str, key: tuple[str, ...], dates: tuple[str, ...] = ()) -> TableSpec:
    pairs = []
    for item in cols.split(","):
        col, typ = item.split()
        pairs.append((col, typ))
    return TableSpec(name, tuple(pairs), key, dates)


TS = "timestamp_ntz"

SOURCE_SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        _spec(
            "geo_areas",
            "geo_id string, country string, state string, city string, postal_code string, region string",
            ("geo_id",),
        ),
        _spec(
            "products",
            "product_id string, sku string, product_name string, category string, unit_cost double,"
            f" list_price double, is_active boolean, created_at {TS}, updated_at {TS}",
            ("product_id",),
        ),
        _spec(
            "warehouses",
            "warehouse_id string, warehouse_name string, geo_id string, capacity_units bigint,"
            f" created_at {TS}, updated_at {TS}",
            ("warehouse_id",),
        ),
        _spec(
            "customers",
            "customer_id string, email string, first_name string, last_name string, geo_id string,"
            f" segment string, created_at {TS}, updated_at {TS}, is_deleted bigint",
            ("customer_id",),
        ),
        _spec(
            "crm_accounts",
            "account_id string, account_name string, industry string, tier string, employees bigint,"
            f" geo_id string, created_at {TS}, updated_at {TS}, is_deleted bigint",
            ("account_id",),
        ),
        _spec(
            "crm_opportunities",
            "opportunity_id string, account_id string, opportunity_name string, stage string,"
            f" amount double, probability bigint, created_at {TS}, close_date date, updated_at {TS}",
            ("opportunity_id",),
            ("close_date",),
        ),
        _spec(
            "shop_orders",
            "order_id string, customer_id string, order_date date, channel string, status string,"
            " warehouse_id string, subtotal double, discount double, tax double, shipping_fee double,"
            f" order_total double, created_at {TS}, updated_at {TS}",
            ("order_id",),
            ("order_date",),
        ),
        _spec(
            "order_lines",
            "order_id string, product_id string, quantity bigint, unit_price double, line_total double",
            ("order_id", "product_id", "unit_price", "quantity"),
        ),
        _spec(
            "payments",
            "payment_id string, order_id string, payment_date date, method string, amount double, status string",
            ("payment_id",),
            ("payment_date",),
        ),
        _spec(
            "shipments",
            "shipment_id string, order_id string, carrier string, ship_date date, estimated_delivery date,"
            f" delivered_date date, shipping_cost double, created_at {TS}, updated_at {TS}",
            ("shipment_id",),
            ("ship_date", "estimated_delivery", "delivered_date"),
        ),
        _spec(
            "order_returns",
            "return_id string, order_id string, return_date date, reason string, refund_amount double, status string",
            ("return_id",),
            ("return_date",),
        ),
        _spec(
            "support_cases",
            "case_id string, customer_id string, case_type string, priority string, status string,"
            f" created_at {TS}, first_response_at {TS}, resolved_at {TS}, sla_hours double, csat_score double",
            ("case_id",),
        ),
        _spec(
            "shipment_events",
            f"shipment_id string, event_ts {TS}, event_type string, event_state string",
            ("shipment_id", "event_ts", "event_type"),
        ),
        _spec(
            "inventory_movements",
            f"movement_id string, movement_ts {TS}, warehouse_id string, product_id string,"
            " movement_type string, quantity bigint",
            ("movement_id",),
        ),
        _spec(
            "crm_activities",
            "activity_id string, account_id string, contact_id string, activity_type string, outcome string,"
            f" activity_ts {TS}, owner_role string",
            ("activity_id",),
        ),
    ]
}

#: Tables that log what happened: scans, stock movements, sales activities.
ACTIVITY_TABLES: tuple[str, ...] = ("shipment_events", "inventory_movements", "crm_activities")
#: Tables of the reporting jobs: master data and transactions.
SOURCE_TABLES: tuple[str, ...] = tuple(n for n in SOURCE_SPECS if n not in ACTIVITY_TABLES)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on the filesystem that Spark would read it from."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder; a table may be one file or a folder of files."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly in a folder; none if it does not exist."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in files.listStatus(place)] if files.exists(place) else []


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Location of a source table: ``<dir>/<name>.parquet`` or ``<dir>/<name>``."""
    single = os.path.join(source_dir, f"{name}.parquet")
    return single if path_exists(spark, single) else os.path.join(source_dir, name)


def with_input_order(df: DataFrame) -> DataFrame:
    """Attach the input order of every row of a file scan: its file's path and its position there."""
    return df.withColumns({SOURCE_FILE: F.col("_metadata.file_path"), SOURCE_POS: F.col("_metadata.row_index")})


def read_source(spark: SparkSession, source_dir: str, name: str, ordered: bool = True) -> DataFrame:
    """Read one Parquet source table, with its input order columns by default."""
    df = spark.read.parquet(table_path(spark, source_dir, name))
    return with_input_order(df) if ordered else df


def source_exists(spark: SparkSession, source_dir: str, name: str) -> bool:
    return path_exists(spark, table_path(spark, source_dir, name))


def drop_order(df: DataFrame) -> DataFrame:
    """Remove the input-order columns, if present."""
    present = [c for c in ORDER_COLUMNS if c in df.columns]
    return df.drop(*present) if present else df

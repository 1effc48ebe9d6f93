"""Data quality checks, profiles and audits.

Each check is an aggregate, and checks over one table share one scan. Key
comparisons are exact (case and blanks count). Foreign-key checks are
null-safe: a NULL child key is an orphan unless the parent also holds a
NULL. Orphans are counted by first rolling the child up per key, so a hot
key (a guest account with a large share of all orders) is one row by the
time it meets the parent keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import cents, cents_to_amount
from ledgerline.session import stack_concurrently

CRITICAL, HIGH, MEDIUM = "CRITICAL", "HIGH", "MEDIUM"

REPORT_SCHEMA = "check string, severity string, passed boolean, detail string"


def _check_row(name: str, severity: str, passed: Column, detail: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check"),
        F.lit(severity).alias("severity"),
        passed.alias("passed"),
        detail.alias("detail"),
    )


def orphan_count(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row, ``orphans``: child rows whose key equals no parent key (NULL-safe)."""
    per_key = child.groupBy(F.col(child_key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_key).alias("_p")).distinct()
    missing = per_key.join(parents, F.col("_k").eqNullSafe(F.col("_p")), "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphans"))


def check_unique(df: DataFrame, key: Sequence[str], name: str, severity: str = CRITICAL) -> DataFrame:
    """Surplus rows per key: rows minus distinct keys (NULL counts as a key)."""
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    dupes = per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("dupes"))
    return dupes.select(
        F.inline(F.array(_check_row(name, severity, F.col("dupes") == 0, F.concat(F.lit("dupes="), F.col("dupes")))))
    )


def check_foreign_key(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, name: str, severity: str = CRITICAL
) -> DataFrame:
    """Orphan child rows as a check row ``missing=N``."""
    n = orphan_count(child, child_key, parent, parent_key)
    return n.select(
        F.inline(
            F.array(_check_row(name, severity, F.col("orphans") == 0, F.concat(F.lit("missing="), F.col("orphans"))))
        )
    )


def order_header_checks(orders: DataFrame) -> DataFrame:
    """Uniqueness, non-negative total and known date, from one scan of orders.

    A NULL total fails the non-negative check but is not counted in its
    detail.
    """
    total, date = F.col("order_total"), F.col("order_date")
    per_key = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(total < 0).alias("_neg"),
        F.count_if(total.isNull()).alias("_null_total"),
        F.count_if(date.isNull()).alias("_null_date"),
    )
    agg = per_key.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("dupes"),
        F.coalesce(F.sum("_neg"), F.lit(0)).alias("negatives"),
        F.coalesce(F.sum("_null_total"), F.lit(0)).alias("null_totals"),
        F.coalesce(F.sum("_null_date"), F.lit(0)).alias("nulls"),
    )
    return agg.select(
        F.inline(
            F.array(
                _check_row("orders.order_id unique", CRITICAL, F.col("dupes") == 0,
                           F.concat(F.lit("dupes="), F.col("dupes"))),
                _check_row("orders.order_total non-negative", HIGH,
                           (F.col("negatives") == 0) & (F.col("null_totals") == 0),
                           F.concat(F.lit("negatives="), F.col("negatives"))),
                _check_row("orders.order_date not null", HIGH, F.col("nulls") == 0,
                           F.concat(F.lit("nulls="), F.col("nulls"))),
            )
        )
    )


def quality_report(silver: Mapping[str, DataFrame], parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The seven checks on silver tables, one row each, in a fixed order.

    ``parents`` are the tables that keys are looked up in, ``silver`` by
    default; they may hold repeated rows, which spares deduplicating them.
    """
    orders, parents = silver["shop_orders"], parents or silver
    header = order_header_checks(orders).withColumn("_pos", F.when(F.col("check").endswith("unique"), 1)
                                                     .when(F.col("check").endswith("non-negative"), 6).otherwise(7))
    fks = [
        (2, "orders.customer_id exists in customers", orders, "customer_id", parents["customers"], "customer_id", CRITICAL),
        (3, "order_items.order_id exists in orders", silver["order_lines"], "order_id", parents["shop_orders"], "order_id", CRITICAL),
        (4, "order_items.product_id exists in products", silver["order_lines"], "product_id", parents["products"],
         "product_id", CRITICAL),
    ]
    if "shipments" in silver:
        fks.append((5, "shipments.order_id exists in orders", silver["shipments"], "order_id", parents["shop_orders"],
                    "order_id", MEDIUM))
    parts = [header] + [
        check_foreign_key(child, ck, parent, pk, name, sev).withColumn("_pos", F.lit(pos))
        for pos, name, child, ck, parent, pk, sev in fks
    ]
    return stack_concurrently(parts).orderBy("_pos").drop("_pos")


def failed_critical(report: DataFrame) -> DataFrame:
    """Rows of the report that stop a run: CRITICAL and not passed."""
    return report.filter((F.col("severity") == F.lit(CRITICAL)) & ~F.col("passed"))


class QualityGateError(RuntimeError):
    """Raised when a critical quality check fails."""


def enforce_gate(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` listing failed critical checks.

    Only the failing rows (at most one per check) reach the driver.
    """
    failed = failed_critical(report).collect()
    if failed:
        listed = "; ".join(f"{r['check']} ({r['detail']})" for r in failed)
        raise QualityGateError(f"critical quality checks failed: {listed}")


# ---------------------------------------------------------------- keys


@dataclass(frozen=True)
class Relation:
    child: str
    child_column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.child_column} -> {self.parent}.{self.parent_column}"


#: Foreign keys among the source tables.
RELATIONS: tuple[Relation, ...] = (
    Relation("shop_orders", "customer_id", "customers", "customer_id"),
    Relation("support_cases", "customer_id", "customers", "customer_id"),
    Relation("order_lines", "order_id", "shop_orders", "order_id"),
    Relation("payments", "order_id", "shop_orders", "order_id"),
    Relation("shipments", "order_id", "shop_orders", "order_id"),
    Relation("order_returns", "order_id", "shop_orders", "order_id"),
    Relation("order_lines", "product_id", "products", "product_id"),
    Relation("crm_opportunities", "account_id", "crm_accounts", "account_id"),
    Relation("shop_orders", "warehouse_id", "warehouses", "warehouse_id"),
    Relation("customers", "geo_id", "geo_areas", "geo_id"),
)


def orphan_rows(
    tables: Mapping[str, DataFrame], parents: Mapping[str, DataFrame], relations: Sequence[Relation] = RELATIONS
) -> DataFrame:
    """One row per relation: child rows whose value has no parent row.

    ``parents`` may hold repeated rows: only their distinct keys matter. Each
    child is read once for all its relations and rolled up per value, and all
    relations meet their parents in one join.
    """

    def tagged(position: int, rel: Relation, value: str) -> Column:
        return F.struct(
            F.lit(position).alias("_pos"),
            F.lit(f"{rel.parent}.{rel.parent_column}").alias("_parent"),
            F.col(value).cast("string").alias("_key"),
        )

    by_child: dict[str, list[Column]] = {}
    known: dict[str, DataFrame] = {}
    for i, rel in enumerate(relations):
        by_child.setdefault(rel.child, []).append(tagged(i, rel, rel.child_column))
        key = tagged(i, rel, rel.parent_column)
        known[f"{rel.parent}.{rel.parent_column}"] = parents[rel.parent].select(key["_parent"], key["_key"])
    values = reduce(DataFrame.unionByName, [tables[t].select(F.inline(F.array(*v))) for t, v in by_child.items()])
    per_value = values.groupBy("_pos", "_parent", "_key").agg(F.count(F.lit(1)).alias("_n"))
    keys = reduce(DataFrame.union, known.values()).toDF("_in", "_k").distinct()
    orphans = per_value.join(keys, (F.col("_parent") == F.col("_in")) & F.col("_key").eqNullSafe(F.col("_k")), "left_anti")
    names = F.array(*[F.lit(rel.name) for rel in relations])
    # A relation without orphans still gets its row.
    every = values.sparkSession.range(len(relations)).select(F.col("id").cast("int").alias("_pos"), F.lit(0).alias("_n"))
    totals = orphans.select("_pos", "_n").unionByName(every).groupBy("_pos").agg(F.sum("_n").alias("orphan_rows"))
    return totals.orderBy("_pos").select(names[F.col("_pos")].alias("relation"), "orphan_rows")


def key_duplicate_counts(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per table: rows, distinct keys (NULL counts as a value) and surplus rows."""
    parts = []
    for i, (name, df) in enumerate(tables.items()):
        key = list(keys[name])
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        agg = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_keys"),
        )
        row = agg.select(
            F.lit(name).alias("table_name"),
            F.lit(",".join(key)).alias("key_columns"),
            "row_count",
            "distinct_keys",
            (F.col("row_count") - F.col("distinct_keys")).alias("dupes"),
            F.lit(i).alias("_pos"),
        )
        parts.append(row)
    return stack_concurrently(parts).orderBy("_pos").drop("_pos")


# ------------------------------------------------------------ profiles


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def profile_table(df: DataFrame, dataset: str) -> DataFrame:
    """Per column: type, rows, nulls, null % (2 places, half-even), exact distincts.

    One aggregate over the table: a null count and an exact distinct count
    per column (Spark expands each row once per distinct column and
    aggregates partially before the shuffle). NULL counts as one distinct
    value. A global aggregate always yields one row, so an empty table still
    gives one row per column, with zeros. The plan is written as two SQL
    expression lists, so building it costs two calls however wide the table.
    """
    aggs = ["count(1) AS _rows"]
    entries = []
    for i, field in enumerate(df.schema.fields):
        c = _quoted(field.name)
        aggs += [f"count_if({c} IS NULL) AS _n{i}", f"count(DISTINCT {c}) AS _d{i}"]
        entries.append(
            "named_struct("
            f"'dataset', {_text(dataset)}, 'column', {_text(field.name)}, "
            f"'dtype', {_text(field.dataType.simpleString())}, 'row_count', CAST(_rows AS BIGINT), "
            f"'null_count', CAST(_n{i} AS BIGINT), "
            f"'null_pct', CASE WHEN _rows > 0 THEN bround(CAST(_n{i} AS DOUBLE) * 100.0 / CAST(_rows AS DOUBLE), 2)"
            " ELSE 0.0 END, "
            f"'distinct_count', CAST(_d{i} + CASE WHEN _n{i} > 0 THEN 1 ELSE 0 END AS BIGINT), '_pos', {i})"
        )
    return df.selectExpr(*aggs).selectExpr(f"inline(array({', '.join(entries)}))")


def profile_tables(tables: Mapping[str, DataFrame], with_row_count: bool = True) -> DataFrame:
    """:func:`profile_table` for every table, stacked in table then column order."""
    parts = [profile_table(df, name).withColumn("_table", F.lit(i)) for i, (name, df) in enumerate(tables.items())]
    out = stack_concurrently(parts).orderBy("_table", "_pos").drop("_table", "_pos")
    return out if with_row_count else out.drop("row_count")


def schema_check(spark: SparkSession, datasets: Mapping[str, DataFrame], expected: Mapping[str, Sequence[str]]) -> DataFrame:
    """Expected against actual column names per dataset; order and types ignored."""
    rows = [(name, list(expected[name]), list(df.columns), i) for i, (name, df) in enumerate(datasets.items())]
    frame = spark.createDataFrame(rows, "dataset string, expected array<string>, actual array<string>, _pos long")
    missing = F.sort_array(F.array_except("expected", "actual"))
    unexpected = F.sort_array(F.array_except("actual", "expected"))
    return frame.select(
        "dataset",
        missing.alias("missing_columns"),
        unexpected.alias("unexpected_columns"),
        ((F.size(missing) == 0) & (F.size(unexpected) == 0)).alias("schema_valid"),
        "_pos",
    ).orderBy("_pos").drop("_pos")


# --------------------------------------------------------------- audits


def whole_row_duplicates(df: DataFrame) -> DataFrame:
    """One row: rows, columns and rows beyond the first of each identical group."""
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.lit(len(df.columns)).cast("long").alias("column_count"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


AUDIT_SCHEMA = (
    "file_name string, status string, row_count bigint, column_count bigint, duplicate_rows bigint, notes string"
)


def ingest_audit(spark: SparkSession, manifest: Sequence[tuple[str, DataFrame | None]]) -> DataFrame:
    """Per manifest entry: LOADED with counts, or MISSING with NULL counts."""
    parts = []
    for i, (file_name, df) in enumerate(manifest):
        if df is None:
            row = spark.createDataFrame(
                [(file_name, "MISSING", None, None, None, "Source file not found", i)], AUDIT_SCHEMA + ", _pos long"
            )
        else:
            row = whole_row_duplicates(df).select(
                F.lit(file_name).alias("file_name"),
                F.lit("LOADED").alias("status"),
                "row_count",
                "column_count",
                "duplicate_rows",
                F.lit("Loaded successfully").alias("notes"),
                F.lit(i).cast("long").alias("_pos"),
            )
        parts.append(row)
    return stack_concurrently(parts).orderBy("_pos").drop("_pos")


def order_totals_reconcile(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order: lines subtotal against the header, and the header arithmetic.

    ``subtotal_matches``: the lines' total is within half a cent of the
    subtotal. ``total_matches``: subtotal − discount + tax + shipping, in
    cents, is within half a cent of the order total. A NULL operand makes a
    flag false. Lines of unknown orders are ignored.
    """
    rollup = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(cents("line_total")).alias("_lines_cents")
    )
    joined = orders.select("order_id", "subtotal", "discount", "tax", "shipping_fee", "order_total").join(
        rollup, "order_id", "left"
    )
    lines_subtotal = cents_to_amount("_lines_cents")
    computed = cents_to_amount(cents("subtotal") - cents("discount") + cents("tax") + cents("shipping_fee"))
    half_cent = F.lit(0.005)
    return joined.select(
        "order_id",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        lines_subtotal.alias("lines_subtotal"),
        "subtotal",
        F.coalesce(F.abs(lines_subtotal - F.col("subtotal")) < half_cent, F.lit(False)).alias("subtotal_matches"),
        F.coalesce(F.abs(computed - F.col("order_total")) < half_cent, F.lit(False)).alias("total_matches"),
    )

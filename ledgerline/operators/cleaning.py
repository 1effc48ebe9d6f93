"""Typing and deduplication of source tables.

Three cleaning profiles exist, because three consumers want different
things:

* **silver** (:func:`silver_table`, :func:`build_silver`): every table typed
  and deduplicated on its key, keeping the first row in input order.
* **light** (:func:`light_clean`): the KPI-mart profile; only orders,
  products and customers are deduplicated, so repeated order lines and
  opportunities count twice, as the marts built from it expect.
* **staging** (:func:`stage_table`): every row kept, every column typed,
  empty text turned into NULL.

"First row" always means first in input order (files by path, rows by
position), captured at the scan by :func:`ledgerline.sources.tables.read_source`.
The dedup is a ``row_number`` over the key; Spark runs a partial group limit
before the shuffle, so a key repeated millions of times is cut to one row
per map task before anything moves.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from ledgerline.functions.dates import as_date, parse_iso_date
from ledgerline.sources.tables import ORDER_COLUMNS, SOURCE_SPECS, TableSpec, drop_order

_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _parse_text(text: Column, target: str) -> Column:
    """Text → ``target`` type; unparsable values become NULL."""
    if target == "double":
        v = F.when(text.rlike(_NUMBER), text.try_cast("double"))
        return F.when(~F.isnan(v), v)
    if target == "bigint":
        # Through a decimal so that "3.0" → 3, "3.7" → 4 and "1e3" → 1000.
        return F.when(text.rlike(_NUMBER), text.try_cast("decimal(38,0)")).try_cast("long")
    if target == "boolean":
        return F.lower(F.trim(text)).try_cast("boolean")
    if target == "date":
        return parse_iso_date(text)
    return text.try_cast(target)


def safe_cast(c: Column | str, source_type: DataType, target: str, empty_is_null: bool = False) -> Column:
    """Any stored value → ``target`` type without ever raising.

    A value already of the target type passes through untouched; text is
    parsed (numbers by shape, integers through a decimal, dates by the strict
    ISO rule), optionally with empty text as NULL; anything unconvertible is
    NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(source_type, StringType):
        if empty_is_null:
            col = F.nullif(col, F.lit(""))
        return _parse_text(col, target)
    if source_type.simpleString() == target:
        return col
    if target == "date":
        return as_date(col, source_type)
    return col.try_cast(target)


def _coerce(df: DataFrame, columns: Iterable[str], target: str) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in columns if c in types]
    return df.withColumns({c: safe_cast(c, types[c], target) for c in present}) if present else df


def coerce_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Listed columns → zone-less timestamps; bad values NULL; absent columns ignored."""
    return _coerce(df, columns, "timestamp_ntz")


def coerce_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Listed columns → dates by the strict ISO rule; bad values NULL; absent columns ignored."""
    return _coerce(df, columns, "date")


def coerce_numerics(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Listed columns → doubles; unparsable text and NaN become NULL; absent columns ignored."""
    return _coerce(df, columns, "double")


def conform(df: DataFrame, spec: TableSpec, empty_text_is_null: bool = False) -> DataFrame:
    """Select the spec's columns in order, each in its declared type.

    Columns already in the declared type pass through untouched; text columns
    are parsed; business dates follow the strict ISO rule. A spec column that
    the input lacks becomes a typed NULL. Extra input columns (such as input
    order) are kept after the declared ones.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, target in spec.columns:
        if name not in types:
            out.append(F.lit(None).cast(target).alias(name))
            continue
        src = types[name]
        if name in spec.dates:
            c = F.nullif(F.col(name), F.lit("")) if empty_text_is_null and isinstance(src, StringType) else F.col(name)
            expr = as_date(c, src)
        else:
            expr = safe_cast(name, src, target, empty_is_null=empty_text_is_null)
        out.append(expr.alias(name))
    extras = [F.col(c) for c in df.columns if c not in dict(spec.columns)]
    return df.select(*out, *extras)


def dedup_first(df: DataFrame, key: Iterable[str], order: Iterable[str] = ORDER_COLUMNS) -> DataFrame:
    """Keep the first row per key, by ``order`` ascending; NULL keys are equal.

    The order columns must identify rows uniquely (file path and row
    position do), which makes the result independent of partitioning.
    """
    w = Window.partitionBy(*[F.col(k) for k in key]).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def silver_table(df: DataFrame, name: str, keep_order: bool = False) -> DataFrame:
    """Typed, deduplicated silver version of source table ``name``."""
    spec = SOURCE_SPECS[name]
    typed = conform(df, spec)
    first = dedup_first(typed, spec.key)
    return first if keep_order else drop_order(first)


def build_silver(raw: Mapping[str, DataFrame], keep_order: bool = False) -> dict[str, DataFrame]:
    """Silver version of every table in ``raw``; each needs a declared shape."""
    if unknown := sorted(set(raw) - set(SOURCE_SPECS)):
        raise ValueError(f"no declared shape for: {', '.join(unknown)}")
    return {name: silver_table(df, name, keep_order) for name, df in raw.items()}


#: Tables the KPI-mart profile deduplicates; all others keep every row.
LIGHT_DEDUP_TABLES = ("shop_orders", "products", "customers")


def light_clean(df: DataFrame, name: str) -> DataFrame:
    """KPI-mart cleaning: type every column; dedup only orders, products, customers."""
    spec = SOURCE_SPECS[name]
    typed = conform(df, spec)
    if name in LIGHT_DEDUP_TABLES:
        typed = dedup_first(typed, spec.key[:1])
    return drop_order(typed)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Warehouse staging: every row kept, declared types, empty text → NULL."""
    return drop_order(conform(df, SOURCE_SPECS[name], empty_text_is_null=True))

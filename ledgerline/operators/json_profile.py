"""What free-form JSON texts hold: their properties, with types and values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import safe_ratio


def _json_type(schema: Column) -> Column:
    """JSON type of a value by its schema, as ``schema_of_variant`` writes it."""
    kinds = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    kind = F.lit("number")
    for start, name in kinds.items():
        kind = F.when(schema.startswith(start), name).otherwise(kind)
    return kind


def _number_text(value: Column, schema: Column) -> Column:
    """A number as plain text, the same for 1, 1.0 and 1e0."""
    double = F.try_variant_get(value, "$", "double")
    plain = double.try_cast("decimal(38,18)")
    trimmed = F.regexp_replace(plain.cast("string"), r"\.?0+$", "")
    exponent_form = F.when(plain.cast("double") == double, trimmed).otherwise(double.cast("string"))
    return F.when(schema == "DOUBLE", exponent_form).otherwise(F.try_variant_get(value, "$", "string"))


def property_profile(texts: DataFrame, column: str) -> DataFrame:
    """One row per property and JSON type found in the texts of ``column``.

    ``property`` is the path through nested objects, joined by dots; arrays are
    not entered. ``distinct_values`` is exact, with numbers compared by value,
    and NULL for objects and arrays. Texts that are no valid JSON, or that hold
    one name twice in an object, form a row of type ``broken``. NULL texts are
    left out.

    Objects are opened level by level, as deep as the texts go. Equal values are
    counted before they meet, so a value that most texts hold is one row per task.
    """
    known = texts.where(F.col(column).isNotNull()).select(F.try_parse_json(column).alias("value"))
    known = known.withColumn("schema", F.schema_of_variant("value"))
    total = known.agg(F.count("*")).scalar()
    level = known.select(F.lit(None).cast("string").alias("property"), "value", "schema")
    broken = level.where("value is null").groupBy("property").agg(F.count("*").alias("events"))
    counts = broken.select("property", F.lit("broken").alias("type"), "events", F.lit(None).cast("long").alias("distinct_values"))
    while not (objects := level.where(F.col("schema").startswith("OBJECT<"))).isEmpty():
        members = texts.sparkSession.tvf.variant_explode(F.col("value").outer()).toDF("pos", "name", "inner")
        inside = objects.select("property", "value").lateralJoin(members)
        level = inside.select(F.concat_ws(".", "property", "name").alias("property"), F.col("inner").alias("value"))
        level = level.withColumn("schema", F.schema_of_variant("value"))
        kind = _json_type(F.col("schema"))
        text = F.when(kind == "number", _number_text(F.col("value"), F.col("schema"))).when(
            ~kind.isin("object", "array"), F.coalesce(F.try_variant_get("value", "$", "string"), F.lit(""))
        )
        values = level.groupBy("property", kind.alias("type"), text.alias("text")).agg(F.count("*").alias("events"))
        counts = counts.union(values.groupBy("property", "type").agg(F.sum("events"), F.nullif(F.count("text"), F.lit(0))))
    merged = counts.groupBy("property", "type").agg(F.sum("events").alias("events"), F.sum("distinct_values").alias("distinct_values"))
    return merged.select("property", "type", "events", safe_ratio("events", total).alias("share"), "distinct_values")

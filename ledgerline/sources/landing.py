"""Bronze landing: an untouched, all-text audit copy of each source table.

Every value is rendered as text with no trimming or case change, NULL stays
NULL, and each row keeps the file it came from and its position in that
file, so reading the copy back in (file, position) order reproduces the
source exactly as delivered, repeated rows included.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import run_concurrently
from ledgerline.sources.files import write_parquet
from ledgerline.sources.tables import SOURCE_FILE, SOURCE_POS, read_source, source_exists

LANDED_FILE = "_source_file"
LANDED_ROW = "_source_row"


def as_text(df: DataFrame) -> DataFrame:
    """Every data column cast to text; input order renamed to audit columns."""
    data = [c for c in df.columns if c not in (SOURCE_FILE, SOURCE_POS)]
    return df.select(
        *[F.col(f"`{c}`").cast("string").alias(c) for c in data],
        F.col(SOURCE_FILE).alias(LANDED_FILE),
        F.col(SOURCE_POS).cast("long").alias(LANDED_ROW),
    )


def land_bronze(spark: SparkSession, source_dir: str, tables: Iterable[str], bronze_dir: str) -> DataFrame:
    """Land each present table under ``bronze_dir/<table>``; returns rows landed.

    Tables are landed as concurrent jobs. The counts are read back from the
    landed copies (Parquet footers), so they report what was actually written.
    """
    present = [name for name in tables if source_exists(spark, source_dir, name)]
    paths = {name: os.path.join(bronze_dir, name) for name in present}
    run_concurrently(
        [lambda n=name: write_parquet(as_text(read_source(spark, source_dir, n)), paths[n]) for name in present]
    )
    out = None
    for i, name in enumerate(present):
        landed = spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("rows_landed"))
        row = landed.select(F.lit(name).alias("table_name"), "rows_landed", F.lit(i).alias("_pos"))
        out = row if out is None else out.unionByName(row)
    if out is None:
        return spark.createDataFrame([], "table_name string, rows_landed bigint")
    return out.orderBy("_pos").drop("_pos")


def read_bronze(spark: SparkSession, bronze_dir: str, name: str) -> DataFrame:
    """A landed copy, with its audit columns, in original file order."""
    return spark.read.parquet(os.path.join(bronze_dir, name)).orderBy(LANDED_FILE, LANDED_ROW)

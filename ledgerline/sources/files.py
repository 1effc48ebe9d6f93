"""Reading and writing files: Parquet layers, headered CSV, audit logs."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.session import run_concurrently
from ledgerline.sources.tables import SOURCE_FILE, SOURCE_POS, path_exists


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing the table written there before."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_parquet_tables(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each table of a set under ``out_dir/<name>``, as concurrent jobs."""
    names = list(tables)
    paths = run_concurrently(
        [lambda n=n: write_parquet(tables[n], os.path.join(out_dir, n)) for n in names]
    )
    return dict(zip(names, paths))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Headered CSV with quotes escaped by doubling and outer blanks kept.

    ``single_file`` is for small, already-sorted aggregates (a report of a
    few hundred rows): one task writes them, in order. Large tables are
    written by every task in parallel.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


#: Fields that stand for a missing value, beside the empty one.
MISSING_MARKS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
    "NaN", "None", "n/a", "nan", "null",
)


def read_csv_text(spark: SparkSession, path: str, missing: Sequence[str] = MISSING_MARKS) -> DataFrame:
    """Headered CSV read with every column as text, plus its input order.

    A field that is empty or one of ``missing`` is NULL; blanks, leading zeros
    and line breaks within quotes stay. As a line break may be part of a field,
    each file is read by one task: large tables should come as a folder of
    several files. CSV has no row position, so ``_src_pos`` is an id that grows
    within each task; with the file path it gives the order of the rows.
    """
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .csv(path)
    )
    marks = ["", *missing]
    return df.select(
        *[F.when(~F.col(f"`{c}`").isin(marks), F.col(f"`{c}`")).alias(c) for c in df.columns],
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.monotonically_increasing_id().alias(SOURCE_POS),
    )


def read_csv_sources(spark: SparkSession, input_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """Read ``<input_dir>/<name>.csv`` for every name, all columns as text.

    A missing file is an error naming every missing table; nothing is read
    until all are present.
    """
    paths = {name: os.path.join(input_dir, f"{name}.csv") for name in names}
    missing = [name for name, p in paths.items() if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"missing source files: {', '.join(missing)}")
    return {name: read_csv_text(spark, p) for name, p in paths.items()}


def read_csv_inferred(spark: SparkSession, path: str, date_columns: tuple[str, ...] = ()) -> DataFrame:
    """Headered CSV with inferred column types; listed columns become dates.

    A time of day is dropped, also where Spark took the whole column for points in time.
    """
    df = spark.read.option("header", True).option("escape", '"').option("inferSchema", True).csv(path)
    return df.withColumns({c: as_date(c, df.schema[c].dataType) for c in date_columns}) if date_columns else df


def read_csv_typed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Headered CSV read with a declared schema (for re-publishing reports)."""
    return spark.read.option("header", True).option("escape", '"').schema(schema).csv(path)


def append_audit_log(report: DataFrame, log_dir: str, run_ts: str) -> str:
    """Append a report under its run timestamp; earlier runs stay untouched."""
    (
        report.withColumn("run_ts", F.lit(run_ts))
        .coalesce(1)
        .write.mode("append")
        .partitionBy("run_ts")
        .option("header", True)
        .csv(log_dir)
    )
    return log_dir

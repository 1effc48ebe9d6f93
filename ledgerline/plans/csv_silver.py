"""From a folder of CSV extracts to silver tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import silver_table
from ledgerline.session import run_concurrently
from ledgerline.sources.files import read_csv_sources, write_parquet
from ledgerline.sources.tables import SOURCE_SPECS

REPORT = "table_name string, source_rows bigint, silver_rows bigint, null_values bigint"


def build_silver_from_csv(spark: SparkSession, csv_dir: str, silver_dir: str) -> DataFrame:
    """Type and deduplicate every ``<csv_dir>/<table>.csv`` and write it to ``<silver_dir>/<table>``.

    Fifteen tables are expected; if one is missing, the job ends with an error
    before it writes anything. Tables written earlier are replaced. Returns for
    each table the rows read, the rows kept (the first of each key in input
    order) and the NULL values among these.
    """
    raw = read_csv_sources(spark, csv_dir, list(SOURCE_SPECS))

    def build(name: str) -> tuple[str, int, int, int]:
        path = write_parquet(silver_table(raw[name], name), os.path.join(silver_dir, name))
        silver = spark.read.parquet(path)
        nulls = sum((F.count_if(F.col(c).isNull()) for c in silver.columns), F.lit(0))
        kept = silver.agg(F.count("*").alias("rows"), nulls.alias("nulls")).first()
        return name, raw[name].count(), kept["rows"], kept["nulls"]

    return spark.createDataFrame(run_concurrently([lambda n=n: build(n) for n in raw]), REPORT)

"""From raw documents to token counts of a clean training corpus.

Each stage works on all that the one before has kept, and its result is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe
from ledgerline.llm.contamination import find_passages
from ledgerline.llm.line_dedup import drop_repeated_lines
from ledgerline.llm.parity_join import near_duplicates
from ledgerline.llm.resampling import classify_quality
from ledgerline.llm.tables import read_table, same_plan, saved


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not among ``ids``."""
    return docs.join(same_plan(ids.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that do not read like those labelled good, and toxic ones."""
    return _without(docs, classify_quality(docs, read_table(spark, folder, "labels")).where("not selected"))


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave each repeated line to the first document that holds it.

    A document that loses all its text is left out.
    """
    kept = drop_repeated_lines(docs).where("n_dropped = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies (five words, 0.8)."""
    return _without(docs, near_duplicates(docs, words=5, percent=80).where("doc_id <> component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return _without(docs, find_passages(docs, read_table(spark, folder, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts, and digests of the ids and of the decoded text."""
    return bpe.encode_documents(docs, bpe.read_definition(spark))


STAGES = [
    ("quality", keep_good_text),
    ("lines", drop_lines_seen_before),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_text),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; returns the last one's result."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs

"""The text operators applied to a folder of tables.

Every job takes ``(spark, folder)``, reads ``documents``, ``labels``,
``benchmark``, ``pages`` or ``embeddings`` there in full and returns one row per
document, page or vector, or one per finding.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, url_rules
from ledgerline.llm.alignment import align_tokenizers, read_model
from ledgerline.llm.backoff import backoff_scores
from ledgerline.llm.contamination import find_passages
from ledgerline.llm.language import fit_language_models, identify_language
from ledgerline.llm.line_dedup import drop_repeated_lines
from ledgerline.llm.parity_join import near_duplicates
from ledgerline.llm.phrases import collocations
from ledgerline.llm.resampling import classify_quality
from ledgerline.llm.secrets import BASE_KINDS, find_secrets, joined
from ledgerline.llm.tables import read_table
from ledgerline.llm.url_rules import ALLOW, BLOCK, UrlRule
from ledgerline.llm.vectors import near_vectors

#: Sections of sites that are wanted or not.
SITE_RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
]
#: Hosts that advertise; they decide where no section rule fits.
AD_PATTERNS = [UrlRule(BLOCK, f"*{word}*") for word in ("casino", "cheap-", "-pills", "spam", "viagra", "free-money")]


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_language(docs, fit_language_models(docs.where(~held_out).select("lang", "text")))
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    return bpe.encode_documents(read_table(spark, folder, "documents"), bpe.read_definition(spark))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what stays."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to crawl, by site section and by host."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), SITE_RULES, AD_PATTERNS)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual each document's words, word pairs and word triples are in the whole corpus."""
    return backoff_scores(read_table(spark, folder, "documents"))


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like those labelled good."""
    return classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=90)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the fixed forms, their digest, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind.name) for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, exactly or with a few edits."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the word-piece tokenizer in ``$TOKENIZER_DIR`` cut every document."""
    definition = bpe.read_definition(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return align_tokenizers(read_table(spark, folder, "documents"), definition, read_model(spark))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embedding vectors with a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, folder, "embeddings"), cosine=0.9)


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most above chance."""
    return collocations(read_table(spark, folder, "documents"), min_count=100, top=2000)

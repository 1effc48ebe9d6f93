"""ledgerline: revenue-operations analytics on Spark.

Raw commerce, CRM and support tables go through typing and deduplication,
quality checks and a star schema into KPI marts, trends, alerts and short
written insights. Every step is a DataFrame operation built from Spark's own
functions, so the same code runs on one machine or a large cluster.

Package layout:

* ``functions`` – column expressions (strict date parsing, date keys, exact
  cent arithmetic, code tables, display formats).
* ``sources`` – reading source tables with their input order, writing Parquet
  and CSV, bronze landing, catalog namespaces and views.
* ``operators`` – DataFrame-to-DataFrame steps: cleaning, the star schema,
  marts, trends, summaries, quality checks, sketches and upserts.
* ``plans`` – runnable jobs that take ``(spark, source_dir)`` and return a
  DataFrame: one per report, plus the end-to-end pipelines.
* ``streaming`` – Structured Streaming versions of the marts that survive
  stops and restarts.
"""

__version__ = "0.1.0"

"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``sql/`` holds, for many reports, an independent SQL statement of the same
result over the raw source tables (DuckDB dialect), used to check the Spark
plans against a second engine.
"""

from __future__ import annotations

from importlib import resources


def report_sql(name: str) -> str:
    """The SQL statement of report ``name`` (raises if there is none)."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def report_sql_names() -> list[str]:
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))

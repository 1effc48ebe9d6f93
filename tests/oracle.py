"""Compare a Spark result with DuckDB running the report's SQL statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from ledgerline.sources.tables import SOURCE_SPECS


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET threads TO 1")
    for name in [*SOURCE_SPECS, "events"]:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_match(spark_rows, duck_rows, columns) -> tuple[bool, str]:
    """Order-insensitive equality with a float tolerance."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference:\n spark {dict(zip(columns, a))}\n duck  {dict(zip(columns, b))}"
    return True, ""

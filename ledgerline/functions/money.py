"""Exact money arithmetic.

Amounts are stored as doubles holding whole cents. Summing doubles gives
results that depend on the order rows arrive in, so every total is computed
on integer cents (a fixed-width long, which keeps Spark's hash aggregation
and whole-stage code generation) and turned back into an amount at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: Column | str) -> Column:
    """Amount → whole cents as bigint; NULL, NaN and infinities become NULL."""
    scaled = F.round(_col(c).cast("double") * F.lit(100.0))
    return scaled.try_cast("long")


def cents_to_amount(c: Column | str) -> Column:
    """Whole cents (e.g. a sum of :func:`cents`) → amount as double."""
    return _col(c).cast("double") / F.lit(100.0)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))

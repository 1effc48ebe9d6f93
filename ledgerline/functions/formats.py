"""Display formats for written findings.

``format_number`` rounds half to even, matching the ``{:,.0f}`` and
``{:.1%}`` conventions used in finance write-ups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_money(c: Column | str) -> Column:
    """1669951.4 → ``$1,669,951``; negatives as ``-$1,234``."""
    v = _col(c).cast("double")
    body = F.format_number(F.abs(v), 0)
    return F.when(v.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(F.bround(v, 0) < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), body)
    )


def format_pct(c: Column | str) -> Column:
    """Fraction 0.33512 → ``33.5%``."""
    v = _col(c).cast("double") * F.lit(100.0)
    return F.when(v.isNull(), F.lit(None)).otherwise(F.concat(F.format_number(v, 1), F.lit("%")))


def format_month(c: Column | str) -> Column:
    """DATE → ``yyyy-MM``."""
    return F.date_format(_col(c), "yyyy-MM")

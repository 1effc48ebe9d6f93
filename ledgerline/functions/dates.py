"""Date expressions.

Business dates arrive as text. A value counts as a date only when it is
``YYYY-MM-DD`` naming a real calendar day, optionally followed by an ISO time
of day (``T10:00:00``, fractions and a zone allowed) that is dropped. Blanks
around the value, other layouts (``2025/03/04``, ``03/04/2025``), impossible
days (``2025-02-30``) and placeholders such as ``N/A`` all become NULL. The
rule is applied per value, so one bad row never changes how others parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

_TIME = r"T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}(" + _TIME + r")?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """Text → DATE under the strict ISO rule above; anything else is NULL.

    ``try_to_date`` with an explicit pattern rejects impossible days, and the
    shape check rejects the partial or padded forms Spark would otherwise
    accept (``2024``, ``2024-01-05 junk``).
    """
    text = _col(c).cast("string")
    return F.when(
        text.rlike(ISO_DATE_PATTERN),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def as_date(c: Column | str, data_type) -> Column:
    """Any stored representation of a business date → DATE."""
    if isinstance(data_type, DateType):
        return _col(c)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.to_date(_col(c))
    return parse_iso_date(c)


def date_key(c: Column | str) -> Column:
    """DATE → integer ``yyyyMMdd`` as bigint; NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def month_start(c: Column | str) -> Column:
    """First day of the month, as a DATE (not a zoned timestamp)."""
    return F.trunc(_col(c), "month")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Signed fractional hours from ``start`` to ``end``.

    The difference of two zone-less timestamps is a day-to-second interval;
    read as a decimal it is the exact number of seconds, so no session time
    zone or daylight-saving change can shift it (``timestampdiff`` would
    truncate instead).
    """
    seconds = (_col(end) - _col(start)).cast("decimal(20,6)")
    return seconds.cast("double") / F.lit(3600.0)

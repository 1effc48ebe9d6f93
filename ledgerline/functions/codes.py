"""Fixed business code tables and the expressions that apply them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Win probability (percent) that each opportunity stage implies.
STAGE_PROBABILITY: dict[str, int] = {
    "Prospecting": 10,
    "Discovery": 25,
    "Solutioning": 45,
    "Negotiation": 70,
    "Closed Won": 100,
    "Closed Lost": 0,
}

# Service-level target, in hours to first response, for each case priority.
PRIORITY_SLA_HOURS: dict[str, float] = {
    "Low": 72.0,
    "Medium": 48.0,
    "High": 24.0,
    "Critical": 6.0,
}

# Stock movement types that add to stock; every other type removes stock.
INBOUND_MOVEMENT_TYPES: tuple[str, ...] = ("RECEIPT", "TRANSFER_IN", "ADJUSTMENT")


def lookup(c: Column | str, table: Mapping[str, object], data_type: str) -> Column:
    """Exact-text lookup in a small fixed table; unknown or NULL text → NULL.

    Built as a CASE chain rather than a join, so it stays inside generated
    code and never shuffles.
    """
    key = F.col(c) if isinstance(c, str) else c
    expr = None
    for k, v in table.items():
        expr = (F.when if expr is None else expr.when)(key == F.lit(k), F.lit(v))
    return expr.cast(data_type)


def signed_quantity(movement_type: Column | str, quantity: Column | str) -> Column:
    """Positive magnitude for inbound movement types, negative otherwise."""
    t = F.col(movement_type) if isinstance(movement_type, str) else movement_type
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    magnitude = F.abs(q)
    return F.when(t.isin(*INBOUND_MOVEMENT_TYPES), magnitude).otherwise(-magnitude)

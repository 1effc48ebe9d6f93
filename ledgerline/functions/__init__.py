"""Column expressions shared by every operator."""

from ledgerline.functions.codes import (
    PRIORITY_SLA_HOURS,
    STAGE_PROBABILITY,
    lookup,
    signed_quantity,
)
from ledgerline.functions.dates import (
    date_key,
    hours_between,
    month_start,
    parse_iso_date,
)
from ledgerline.functions.formats import format_money, format_month, format_pct
from ledgerline.functions.money import cents, cents_to_amount, safe_ratio

__all__ = [
    "PRIORITY_SLA_HOURS",
    "STAGE_PROBABILITY",
    "cents",
    "cents_to_amount",
    "date_key",
    "format_money",
    "format_month",
    "format_pct",
    "hours_between",
    "lookup",
    "month_start",
    "parse_iso_date",
    "safe_ratio",
    "signed_quantity",
]

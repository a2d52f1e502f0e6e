"""Column expressions shared by the jobs. All are built-in Spark expressions except
``nfc``, a vectorised pandas UDF, because Spark SQL has no Unicode normaliser."""

from lakestage.functions.columns import qcol, resolve_columns
from lakestage.functions.keys import json_key, staging_key
from lakestage.functions.ledger import (
    HSL_PERIODS,
    actual_leading,
    hsl_movement,
    hsl_total,
    unit_code,
)
from lakestage.functions.receivables import (
    RECEIVABLE_KEY,
    first_of_month,
    has_full_key,
    signed_amount,
)
from lakestage.functions.text import clean_text, is_blank, nfc, trim_ws

__all__ = [
    "HSL_PERIODS",
    "RECEIVABLE_KEY",
    "actual_leading",
    "clean_text",
    "first_of_month",
    "has_full_key",
    "hsl_movement",
    "hsl_total",
    "is_blank",
    "json_key",
    "nfc",
    "qcol",
    "resolve_columns",
    "signed_amount",
    "staging_key",
    "trim_ws",
    "unit_code",
]

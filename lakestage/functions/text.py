"""Text cleaning for reporting: trim surrounding white space, compose Unicode (NFC)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def trim_ws(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_blank(text: Column) -> Column:
    """True for null or for text that is empty once trimmed."""
    return text.isNull() | (trim_ws(text) == "")


def _nfc_udf():
    # Defined in a closure so executors receive the function itself and need
    # no access to this package.
    def to_nfc(texts: pd.Series) -> pd.Series:
        import unicodedata as ud

        return texts.map(lambda t: ud.normalize("NFC", t) if isinstance(t, str) else t)

    return F.pandas_udf(to_nfc, StringType())


def nfc(text: Column) -> Column:
    """Unicode NFC form, computed batch by batch through Arrow."""
    return _nfc_udf()(text)


def clean_text(text: Column) -> Column:
    """Trimmed, NFC text; null when null or blank."""
    trimmed = trim_ws(text)
    return F.when(trimmed != "", nfc(trimmed))

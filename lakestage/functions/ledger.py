"""Ledger-total expressions.

A ledger-totals row carries a carry-forward amount (``hslvt``) and sixteen
period amounts (``hsl01`` to ``hsl16``: periods 1 to 12 and special periods 13
to 16), in local currency; ``tsl*`` are the same in transaction currency.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period numbers 1..16 as the two-digit suffixes of the amount columns.
PERIODS = [f"{p:02d}" for p in range(1, 17)]
HSL_PERIODS = [f"hsl{p}" for p in PERIODS]
TSL_PERIODS = [f"tsl{p}" for p in PERIODS]
# Carry-forward first, then the periods: the 17 local-currency amount columns.
HSL_ALL = ["hslvt", *HSL_PERIODS]
TSL_ALL = ["tslvt", *TSL_PERIODS]


def _sum_columns(names: list[str]) -> Column:
    return reduce(lambda a, b: a + b, [F.col(n) for n in names])


def hsl_movement() -> Column:
    """Sum of the sixteen period amounts of one row (no carry-forward)."""
    return _sum_columns(HSL_PERIODS)


def hsl_total() -> Column:
    """Carry-forward plus the sixteen period amounts of one row."""
    return _sum_columns(HSL_ALL)


def actual_leading() -> Column:
    """Actual values (record type '0') of the leading ledger ('0L')."""
    return (F.col("rrcty") == "0") & (F.col("rldnr") == "0L")


def unit_code(code: Column) -> Column:
    """A business-area code as an integer unit code.

    Surrounding spaces are removed; one to four digits read as an integer
    ('0000' gives 0); anything else, including null and '', gives null.
    """
    trimmed = F.trim(code)
    return F.when(trimmed.rlike(r"^[0-9]{1,4}\z"), trimmed.cast("bigint"))

"""Receivable line-item expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A document line: company, document number, fiscal year, line number.
RECEIVABLE_KEY = ["bukrs", "belnr", "gjahr", "buzei"]


def has_full_key(columns: list[str] = RECEIVABLE_KEY) -> Column:
    """True when no key part is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def signed_amount(amount: str = "dmbtr", side: str = "shkzg") -> Column:
    """The amount with debit ('S') positive and credit ('H') negative; null for other sides."""
    return F.when(F.col(side) == "S", F.col(amount)).when(F.col(side) == "H", -F.col(amount))


def first_of_month(date_col: str) -> Column:
    """The first day of the month of a date column."""
    return F.trunc(F.col(date_col), "month")


def latest_version_order() -> list[Column]:
    """Ordering of a line's versions, greatest last: change time, then a cleared version (non-null ``augdt``)."""
    return [F.col("changed_at"), F.col("augdt").isNotNull()]

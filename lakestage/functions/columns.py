"""Safe column references."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """A column by its exact name, quoted so dots, hyphens and spaces are not parsed."""
    return F.col("`" + name.replace("`", "``") + "`")


def resolve_columns(available: Iterable[str], wanted: Iterable[str]) -> tuple[list[str], list[str]]:
    """Match ``wanted`` names to ``available`` ones without regard to case.

    Returns the matched names as the table spells them, in ``wanted`` order, and
    the wanted names that the table lacks.
    """
    by_lower = {}
    for name in available:
        by_lower.setdefault(name.lower(), name)
    found, missing = [], []
    for name in wanted:
        match = by_lower.get(name.lower())
        if match is None:
            missing.append(name)
        else:
            found.append(match)
    return found, missing

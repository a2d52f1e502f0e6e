"""Small helpers for Spark's higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of ``value``, evaluating ``value`` once however often the function uses it."""
    return F.get(F.transform(F.array(value), function), F.lit(0))

"""Prepend a staging key to a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakestage.functions.columns import qcol, resolve_columns
from lakestage.functions.keys import STAGING_KEY, json_key, staging_key


def key_columns(df: DataFrame, declared: Sequence[str] | None) -> list[str]:
    """The declared key columns as the table spells them; an absent list means no key."""
    found, missing = resolve_columns(df.columns, list(declared or []))
    if missing:
        raise ValueError(f"key columns {missing} are not in the table (columns: {df.columns})")
    return found


def with_staging_key(df: DataFrame, declared: Sequence[str] | None, name: str = STAGING_KEY) -> DataFrame:
    """``ID_stg`` first, then every source column unchanged and in order."""
    keys = key_columns(df, declared)
    return df.select(staging_key(keys).alias(name), *[qcol(c) for c in df.columns])


def with_json_key(df: DataFrame, declared: Sequence[str], name: str = "json_key") -> DataFrame:
    """The unambiguous JSON key first, then every source column."""
    keys = key_columns(df, declared)
    return df.select(json_key(keys).alias(name), *[qcol(c) for c in df.columns])

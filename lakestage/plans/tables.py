"""Loading the named tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestage.sources.files import parquet_tables


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<root>/<name>.parquet``."""
    return parquet_tables(root).scan(spark, name)

"""Code lookups delivered as one multi-line JSON document: ``{"val_map2": [{code, txt, mnm}, ...]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOOKUP_SCHEMA = "val_map2 array<struct<code: bigint, txt: string, mnm: string>>"


def read_lookup_document(spark: SparkSession, path: str, field: str = "val_map2") -> DataFrame:
    """Flatten the document's list into a dimension table ``code, txt, mnm`` (fields taken by name)."""
    doc = spark.read.option("multiLine", "true").schema(LOOKUP_SCHEMA.replace("val_map2", field)).json(path)
    return doc.select(F.inline(F.col(field))).select(
        F.col("code").cast("bigint").alias("code"), F.col("txt"), F.col("mnm")
    )

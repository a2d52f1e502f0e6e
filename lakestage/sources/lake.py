"""Lake zones: folders of stored tables that later SQL reads by name.

A zone is a root folder and a format (``delta`` when the Delta connector is on
the class path, otherwise Parquet, ORC and so on). Stored names may carry
hyphens, which SQL identifiers cannot; such a table is registered under the
name with every hyphen replaced by an underscore while its path keeps the
hyphen.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def view_name(stored_name: str) -> str:
    """The SQL name for a stored table: hyphens become underscores."""
    return stored_name.replace("-", "_")


@dataclass(frozen=True)
class LakeZone:
    root: str
    format: str = "parquet"

    def path(self, table: str) -> str:
        """The path of one stored table."""
        return f"{self.root.rstrip('/')}/{table}"

    def load(self, spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
        """The latest snapshot of a stored table."""
        reader = spark.read.format(self.format)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(table))

    def register(self, spark: SparkSession, table: str) -> str:
        """Register the stored table as a session view and return the view's name."""
        name = view_name(table)
        self.load(spark, table).createOrReplaceTempView(name)
        return name

    def query(self, spark: SparkSession, table: str, sql: str, args: Mapping[str, Any] | None = None) -> DataFrame:
        """Register ``table`` under its SQL name, then run ``sql`` (which reads it by that name)."""
        self.register(spark, table)
        return spark.sql(sql, args=dict(args) if args else None)

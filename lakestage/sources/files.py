"""Templated file scans.

A stored table is a format plus a path template with a slot for the table
name, for example ``s3a://lake/raw/{}`` or ``/data/sf1/{}.parquet``. The scan
passes the format's options and, when given, a declared schema, so CSV and JSON
extracts read back with the source's names, order and types instead of
whatever inference guesses.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Options that make CSV round trips exact: a header row, quoted multi-line
# values, an explicit null marker and no trimming, so null, '' and padded text
# stay distinct.
CSV_EXACT_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def table_path(template: str, table: str) -> str:
    """Fill a table name into a path template (``{}`` or ``{table}`` slot)."""
    if "{table}" in template:
        return template.replace("{table}", table)
    if "{}" in template:
        return template.replace("{}", table)
    return f"{template.rstrip('/')}/{table}"


@dataclass(frozen=True)
class FileSource:
    """Tables stored as files: ``template`` locates each table, ``format`` reads it."""

    template: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        """The path of one table."""
        return table_path(self.template, table)

    def reader(self, spark: SparkSession, schema: StructType | None = None):
        """A reader with the format, its exact-round-trip options and an optional schema."""
        reader = spark.read.format(self.format)
        options = dict(CSV_EXACT_OPTIONS) if self.format == "csv" else {}
        options.update(self.options)
        if options:
            reader = reader.options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader

    def scan(self, spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
        """Load one table. Filters and projections applied later reach the scan."""
        return self.reader(spark, schema).load(self.path(table))

    def exists(self, spark: SparkSession, table: str) -> bool:
        """True when the table's path holds data, checked through Hadoop's file system."""
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(path))


def parquet_tables(root: str) -> FileSource:
    """The common layout of one Parquet file or folder per table: ``<root>/<table>.parquet``."""
    return FileSource(f"{root.rstrip('/')}/{{}}.parquet")

"""Overwriting lake tables.

``overwrite`` replaces a table in any Spark format:

* compact: at most ``max_files`` data files. The data is repartitioned to that
  many tasks just before the write, so the stages before it keep their full
  parallelism (``coalesce`` would shrink them too).
* partitioned: one folder per value of the partition columns. The rows are
  shuffled by the partition values so every value is written by one task as
  one file, in parallel across values. The whole table is replaced: partitions
  missing from the new data disappear (static overwrite), unless
  ``replace="partitions"`` asks to replace only the partitions present in the
  new data (dynamic overwrite).
* schema merging: with Delta the ``mergeSchema`` option keeps the union of old
  and new columns. File formats have no table schema to merge, so the old
  columns are carried explicitly: the new rows are widened by name to the old
  column list followed by the new columns, old-only columns being null.

Overwriting a path that the DataFrame itself reads would delete its input
before reading it; such a request is refused before anything is touched.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.sinks.paths import hadoop_fs, normalize_plain, qualify


class OverlapError(ValueError):
    """The write target overlaps a path that the data is read from."""


def guard_overlap(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Refuse when ``path`` contains, or lies inside, a file that ``df`` reads."""
    target = qualify(spark, path)
    for f in df.inputFiles():
        # Input files come fully qualified and URL-encoded; decode them without a JVM call per file.
        source = normalize_plain(unquote(f.replace("+", "%2B"))).rstrip("/")
        if source == target or source.startswith(target + "/") or target.startswith(source + "/"):
            raise OverlapError(f"refusing to overwrite {path}: the data is read from {f}")


def _existing_columns(spark: SparkSession, path: str, fmt: str) -> list[tuple[str, str]]:
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    try:
        schema = spark.read.format(fmt).load(path).schema
    except AnalysisException:  # a folder without readable data files has no columns to keep
        return []
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def overwrite(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    max_files: int | None = None,
    partition_by: Sequence[str] | None = None,
    merge_schema: bool = False,
    replace: str = "table",
    options: dict[str, str] | None = None,
) -> None:
    """Replace the table at ``path`` with ``df``."""
    spark = df.sparkSession
    guard_overlap(spark, df, path)
    partition_by = list(partition_by or [])
    if merge_schema:
        if fmt == "delta":
            options = {**(options or {}), "mergeSchema": "true"}
        else:
            old = _existing_columns(spark, path, fmt)
            new_names = {c.lower() for c in df.columns}
            carried = [(n, t) for n, t in old if n.lower() not in new_names]
            if carried:
                old_names = {n.lower() for n, _ in old}
                df = df.select(
                    *[F.col(n) if n.lower() in new_names else F.lit(None).cast(t).alias(n) for n, t in old],
                    *[F.col(c) for c in df.columns if c.lower() not in old_names],
                )
    if partition_by:
        # Rows of one partition value go to one task; adaptive execution splits
        # a value that holds too many rows across several tasks and files.
        df = df.hint("rebalance", *partition_by)
    elif max_files is not None:
        df = df.repartition(max_files)
    else:
        df = df.hint("rebalance")
    writer = df.write.format(fmt).mode("overwrite")
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        mode = "dynamic" if replace == "partitions" else "static"
        writer = writer.option("partitionOverwriteMode", mode)
    writer.save(path)

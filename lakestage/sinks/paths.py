"""One spelling for file paths.

Spark spells a file three ways: ``_metadata.file_path`` and ``inputFiles()``
are URL-encoded (``file:/`` or ``file:///``), while the ``binaryFile`` source
gives the plain path. Manifests and file comparisons use the plain form with a
``file:`` scheme collapsed to ``file:/``. Decoding protects a literal ``+`` first,
which plain URL decoding would turn into a space.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F


def decoded_path(encoded: Column) -> Column:
    """Plain path from an encoded ``_metadata.file_path``."""
    return normalized_path(F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))))


def normalized_path(plain: Column) -> Column:
    """Collapse ``file:///x`` and ``file:/x`` to ``file:/x``; other schemes are kept."""
    return F.regexp_replace(plain, r"^file:/+", "file:/")


def qualify(spark, path: str) -> str:
    """The fully qualified, plain form of a path given by the caller."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    q = str(fs.makeQualified(p).toUri().toString())
    q = unquote(q.replace("+", "%2B"))
    if q.startswith("file:"):
        q = "file:/" + q[len("file:"):].lstrip("/")
    return q.rstrip("/")


def hadoop_fs(spark, path: str):
    """Hadoop's file system for a path, with the path itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def normalize_plain(path: str) -> str:
    """Python-side twin of ``normalized_path`` for a single plain path."""
    if path.startswith("file:"):
        return "file:/" + path[len("file:"):].lstrip("/")
    return path

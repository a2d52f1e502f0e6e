"""Delta Lake upkeep, used when the Delta connector is on the class path.

Delta keeps its own transaction log, so schema merging, the outside-reader
manifest and vacuum are its commands rather than file jobs. The import is
lazy: without the connector these functions raise, and the file-based forms
in ``sinks.manifest`` and ``sinks.vacuum`` apply.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def delta_available() -> bool:
    """True when the Delta Lake Python package can be imported."""
    import importlib.util

    return importlib.util.find_spec("delta") is not None


def _table(spark: SparkSession, path: str):
    try:
        from delta.tables import DeltaTable
    except ImportError as exc:
        raise RuntimeError("the Delta Lake connector is not installed") from exc
    return DeltaTable.forPath(spark, path)


def delta_manifest(spark: SparkSession, path: str) -> None:
    """Publish the symlink-format manifest of the table's current snapshot."""
    _table(spark, path).generate("symlink_format_manifest")


def delta_vacuum(spark: SparkSession, path: str, retain_hours: float = 168.0) -> None:
    """Delete files the table's snapshots older than ``retain_hours`` no longer use."""
    _table(spark, path).vacuum(retain_hours)

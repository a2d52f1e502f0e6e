"""Lake tables published through their manifest.

Each write lands in a fresh version folder under the table root; only after
the data is complete is a manifest of the new files written and made the current one, and
only then are files of older versions removed. Readers load what the manifest
names, so a table is always replaced whole or not at all, a failed or
abandoned write is invisible, and a job may read the current version while
writing the next one (which a plain overwrite of the same path forbids).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakestage.sinks.manifest import manifest_path, read_from_manifest, read_manifest, write_manifest
from lakestage.sinks.overwrite import overwrite
from lakestage.sinks.paths import normalize_plain, qualify
from lakestage.sinks.vacuum import vacuum


@dataclass(frozen=True)
class VersionedTable:
    root: str
    format: str = "parquet"

    def version_path(self, version: str) -> str:
        """The folder of one version."""
        return f"{self.root.rstrip('/')}/{version}"

    def exists(self, spark: SparkSession) -> bool:
        """True once a version has been published."""
        return manifest_path(spark, self.root) is not None

    def current_version(self, spark: SparkSession) -> str | None:
        """The version folder the manifest points at (``None`` before the first commit)."""
        if not self.exists(spark):
            return None
        first = read_manifest(spark, self.root).select("path").first()
        if first is None:
            return None
        prefix = qualify(spark, self.root) + "/"
        path = normalize_plain(first.path)
        return path[len(prefix):].split("/", 1)[0] if path.startswith(prefix) else None

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """The published version, read through the manifest."""
        return read_from_manifest(spark, self.root, schema=schema, fmt=self.format)

    def write_version(self, df: DataFrame, version: str | None = None, max_files: int | None = None) -> str:
        """Write ``df`` as a new, not yet visible version and return its name."""
        version = version or f"v-{uuid.uuid4().hex[:12]}"
        overwrite(df, self.version_path(version), fmt=self.format, max_files=max_files)
        return version

    def publish(self, spark: SparkSession, version: str, clean: bool = True) -> None:
        """Point the manifest at ``version``; then remove files no longer named."""
        write_manifest(spark, self.version_path(version), target=self.root, fmt=self.format)
        if clean:
            vacuum(spark, self.root)

    def commit(self, df: DataFrame, version: str | None = None, max_files: int | None = None) -> str:
        """Write a new version, publish it and remove older files; return its name."""
        version = self.write_version(df, version, max_files)
        self.publish(df.sparkSession, version)
        return version

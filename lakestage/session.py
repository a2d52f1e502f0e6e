"""Session-level helpers: where jobs keep their lake folders and checkpoints.

Jobs never invent a machine-local folder on a cluster. They work under the
shared folder that the cluster names in ``spark.checkpoint.dir`` (or the
directory set with ``SparkContext.setCheckpointDir``). Only a local-mode
session without that setting gets a fresh temporary folder, which is what tests
and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder that every executor shares"
        )
    local = tempfile.mkdtemp(prefix="lakestage-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job run.

    DataFrames are lazy, so a job's lake tables must outlive the function that
    returns them; every call therefore gets its own folder and nothing is reused.
    """
    return f"{shared_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"

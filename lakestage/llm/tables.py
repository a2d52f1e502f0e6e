"""Reading the corpus tables and keeping intermediate results where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestage.session import new_run_folder


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the session's shared root and read it back.

    This cuts the lineage: lost executors cost a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Lake upkeep jobs: publishing, manifests, overwrites, appends, merges and validation on load.

Each function takes the DataFrames and lake paths it works on and returns a
small summary read back from the lake, so a caller can see what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.functions.receivables import RECEIVABLE_KEY, has_full_key, latest_version_order
from lakestage.operators.keys import with_staging_key
from lakestage.operators.reconcile import row_counts_by_side
from lakestage.plans.receivables import split_valid
from lakestage.plans.tables import load
from lakestage.session import new_run_folder
from lakestage.sinks.manifest import read_from_manifest, read_manifest, write_manifest
from lakestage.sinks.overwrite import overwrite
from lakestage.sinks.upsert import append_changed_since, read_partitioned, upsert_partitioned
from lakestage.sinks.vacuum import vacuum
from lakestage.sources.lake import LakeZone

DEC23 = "decimal(23,2)"


def keyed_receivables(items: DataFrame) -> DataFrame:
    """Receivable items with their composite staging key first."""
    return with_staging_key(items, RECEIVABLE_KEY)


def publish_partitioned(df: DataFrame, table_path: str, partition_col: str) -> DataFrame:
    """Replace the whole table partitioned by ``partition_col`` (schema may grow), manifest it, vacuum it.

    Returns per partition value the rows read back through the manifest and
    the number of live data files the manifest lists.
    """
    spark = df.sparkSession
    overwrite(df, table_path, partition_by=[partition_col], merge_schema=True)
    write_manifest(spark, table_path, partition_by=[partition_col])
    vacuum(spark, table_path)
    back = read_from_manifest(spark, table_path, schema=df.schema)
    rows = back.groupBy(partition_col).agg(F.count(F.lit(1)).alias("n"))
    files = read_manifest(spark, table_path).groupBy(partition_col).agg(F.count_distinct("path").alias("files"))
    return rows.join(files, partition_col, "left").select(partition_col, "n", F.col("files").cast("bigint"))


def manifest_read_back(df: DataFrame, table_path: str, partition_col: str) -> DataFrame:
    """Write partitioned, manifest the live files, and count rows per partition reading only those files."""
    spark = df.sparkSession
    overwrite(df, table_path, partition_by=[partition_col])
    write_manifest(spark, table_path, partition_by=[partition_col])
    back = read_from_manifest(spark, table_path, schema=df.schema)
    return back.groupBy(partition_col).agg(F.count(F.lit(1)).alias("n"))


def overwrite_compact(df: DataFrame, target: str, max_files: int = 5) -> DataFrame:
    """Replace ``target`` with ``df`` in at most ``max_files`` files; summarize what is there afterwards."""
    spark = df.sparkSession
    overwrite(df, target, max_files=max_files)
    back = spark.read.schema(df.schema).parquet(target)
    return back.groupBy("bukrs").agg(
        F.count(F.lit(1)).alias("n"), F.sum("dmbtr").cast(DEC23).alias("dmbtr_sum")
    )


def overwrite_partitioned_static(df: DataFrame, target: str, partition_col: str = "gjahr") -> DataFrame:
    """Replace the whole partitioned table; partitions the new rows lack disappear."""
    spark = df.sparkSession
    overwrite(df, target, partition_by=[partition_col], replace="table")
    back = spark.read.schema(df.schema).parquet(target).select(*df.columns)
    return back.groupBy(partition_col).agg(F.count(F.lit(1)).alias("n"))


def overwrite_merging_schema(df: DataFrame, target: str) -> DataFrame:
    """Overwrite keeping the union of the old and new columns; return the table read back."""
    overwrite(df, target, merge_schema=True)
    return df.sparkSession.read.parquet(target)


def replace_partitions(batch: DataFrame, target: str, partition_col: str = "gjahr") -> DataFrame:
    """Replace only the partitions present in ``batch``; report per partition whether it holds the batch's rows."""
    spark = batch.sparkSession
    overwrite(batch, target, partition_by=[partition_col], replace="partitions")
    # Partition columns come back last; restore the batch's order for the positional comparison.
    back = spark.read.schema(batch.schema).parquet(target).select(*batch.columns)
    counts = row_counts_by_side(back, batch)
    per_part = counts.groupBy(partition_col).agg(
        F.sum("source_count").alias("n"),
        F.min((F.col("source_count") == F.col("target_count")).cast("int")).alias("all_equal"),
        F.sum("target_count").alias("batch_rows"),
    )
    return per_part.where(F.col("n") > 0).select(
        partition_col, "n", ((F.col("all_equal") == 1) & (F.col("batch_rows") > 0)).alias("from_batch")
    )


def incremental_append(source: DataFrame, lake_path: str) -> DataFrame:
    """Append the source rows changed after the lake's latest change time (with ``ID_stg``); return them."""
    return append_changed_since(source.sparkSession, keyed_receivables(source), lake_path)


def upsert_latest(updates: DataFrame, target: str) -> DataFrame:
    """Merge receivable rows into the keyed lake table, partitioned by fiscal year.

    Rows with a null key part are skipped. Only the years the rows touch are
    rewritten; the merged table is returned as read back.
    """
    spark = updates.sparkSession
    keyed = keyed_receivables(updates.where(has_full_key()))
    upsert_partitioned(spark, target, keyed, RECEIVABLE_KEY, latest_version_order(), "gjahr")
    return read_partitioned(spark, target, keyed.schema)


def quarantine_on_load(items: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write passing rows to the clean table and failing rows, with reasons, to quarantine."""
    spark = items.sparkSession
    clean, quarantined = split_valid(items)
    overwrite(clean, clean_path)
    overwrite(quarantined, quarantine_path)
    return spark.read.parquet(quarantine_path).select("bukrs", "belnr", "gjahr", "buzei", "changed_at", "reasons")


ZONE_SUMMARY_SQL = """
select bukrs, count(*) as n, count_if(augdt is null) as open_rows
from receivable_items group by bukrs
"""


def zone_query_hyphenated(spark: SparkSession, zone: LakeZone, stored_name: str, sql: str = ZONE_SUMMARY_SQL) -> DataFrame:
    """Query the latest snapshot of a zone table whose stored name holds hyphens, by its underscore name."""
    return zone.query(spark, stored_name, sql)


def run_publish_receivables_partitioned(spark: SparkSession, root: str) -> DataFrame:
    table = new_run_folder(spark, "publish") + "/receivable_items"
    return publish_partitioned(keyed_receivables(load(spark, root, "receivable_items")), table, "gjahr")


def run_manifest_read_back(spark: SparkSession, root: str) -> DataFrame:
    table = new_run_folder(spark, "manifest") + "/receivable_items"
    return manifest_read_back(load(spark, root, "receivable_items"), table, "waers")


def run_quarantine_invalid_receivables(spark: SparkSession, root: str) -> DataFrame:
    lake = new_run_folder(spark, "quarantine")
    return quarantine_on_load(load(spark, root, "receivable_items"), f"{lake}/clean", f"{lake}/quarantine")


def scan_round_trip(spark: SparkSession, source: DataFrame, sources: dict, table: str) -> DataFrame:
    """Read ``table`` through each file source with the source's schema and compare it with the source as a bag."""
    frames = []
    for fmt, src in sources.items():
        back = src.scan(spark, table, schema=source.schema)
        counts = row_counts_by_side(source, back)
        frames.append(counts.agg(
            F.coalesce(F.sum("target_count"), F.lit(0)).alias("n"),
            (F.coalesce(F.sum(F.abs(F.col("source_count") - F.col("target_count"))), F.lit(0)) == 0).alias("same_as_source"),
        ).select(F.lit(fmt).alias("format"), F.col("n").cast("bigint"), "same_as_source"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


MANIFEST_READ_BACK_SQL = "select waers, count(*) as n from receivable_items group by waers"

QUARANTINE_INVALID_RECEIVABLES_SQL = """
with r as (
  select bukrs, belnr, gjahr, buzei, changed_at,
         list_filter([
           case when bukrs is null or belnr is null or gjahr is null or buzei is null then 'null_key' end,
           case when shkzg is null or shkzg not in ('S', 'H') then 'bad_side' end,
           case when waers is null or not regexp_full_match(waers, '[A-Z]{3}') then 'bad_currency' end,
           case when dmbtr is null or dmbtr < 0 then 'bad_amount' end], lambda x: x is not null) as reasons
  from receivable_items
)
select * from r where len(reasons) > 0
"""

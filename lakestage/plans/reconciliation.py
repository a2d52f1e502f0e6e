"""Source-to-lake reconciliation of the receivable extract.

The source side is the extract as the source system serves it, with the
staging key prepended by the source-side query; the lake side is the lake
table as stored, read by name. Every comparison is one tagged union grouped
by all columns (``operators.reconcile``): a single shuffle, null-safe, and
immune to heavily repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.functions.receivables import RECEIVABLE_KEY
from lakestage.operators.keys import with_staging_key
from lakestage.operators.reconcile import column_diff_by_key, missing_rows, row_counts_by_side, two_way_counts
from lakestage.operators.sql import register
from lakestage.plans.tables import load
from lakestage.sources.files import parquet_tables

# The source-side query: the extract with its composite staging key first.
SOURCE_SIDE_SQL = """
select concat(cast(bukrs as string), cast(belnr as string), cast(gjahr as string), cast(buzei as string)) as ID_stg, *
from IDENTIFIER(:source_table)
"""

KEYED_SOURCE_SQL = """
select bukrs || belnr || gjahr::varchar || buzei::varchar as ID_stg, * from receivable_items
"""


def keyed_source(items: DataFrame) -> DataFrame:
    """Receivable items with their composite staging key first."""
    return with_staging_key(items, RECEIVABLE_KEY)


def source_side(spark: SparkSession, source_view: str) -> DataFrame:
    """Run the source-side query against the registered source table."""
    return spark.sql(SOURCE_SIDE_SQL, args={"source_table": source_view})


def reconcile_receivables_with_lake(spark: SparkSession, source: DataFrame, lake: DataFrame,
                                    source_view: str = "source_receivable_items",
                                    lake_view: str = "lake_receivable_items") -> DataFrame:
    """Distinct source rows (with ``ID_stg``) equal to no lake row, compared by position."""
    register(source, source_view)
    register(lake, lake_view)
    return missing_rows(source_side(spark, source_view), spark.table(lake_view))


RECONCILE_RECEIVABLES_WITH_LAKE_SQL = f"""
select * from ({KEYED_SOURCE_SQL}) except select * from lake_receivable_items
"""


def reconcile_two_way_counts(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Distinct rows whose occurrence counts differ between source and lake, with both counts."""
    return two_way_counts(keyed_source(source), lake).withColumnRenamed("target_count", "lake_count")


RECONCILE_TWO_WAY_COUNTS_SQL = f"""
with s as (select *, count(*) as source_count from ({KEYED_SOURCE_SQL}) group by all),
     l as (select *, count(*) as lake_count from lake_receivable_items group by all),
     j as (
  select coalesce(s.ID_stg, l.ID_stg) as ID_stg, coalesce(s.mandt, l.mandt) as mandt, coalesce(s.bukrs, l.bukrs) as bukrs,
         coalesce(s.kunnr, l.kunnr) as kunnr, coalesce(s.belnr, l.belnr) as belnr, coalesce(s.gjahr, l.gjahr) as gjahr,
         coalesce(s.buzei, l.buzei) as buzei, coalesce(s.budat, l.budat) as budat, coalesce(s.bldat, l.bldat) as bldat,
         coalesce(s.cpudt, l.cpudt) as cpudt, coalesce(s.zfbdt, l.zfbdt) as zfbdt, coalesce(s.zbd1t, l.zbd1t) as zbd1t,
         coalesce(s.shkzg, l.shkzg) as shkzg, coalesce(s.dmbtr, l.dmbtr) as dmbtr, coalesce(s.wrbtr, l.wrbtr) as wrbtr,
         coalesce(s.waers, l.waers) as waers, coalesce(s.hkont, l.hkont) as hkont, coalesce(s.gsber, l.gsber) as gsber,
         coalesce(s.xblnr, l.xblnr) as xblnr, coalesce(s.sgtxt, l.sgtxt) as sgtxt, coalesce(s.augdt, l.augdt) as augdt,
         coalesce(s.augbl, l.augbl) as augbl, coalesce(s.changed_at, l.changed_at) as changed_at,
         coalesce(source_count, 0) as source_count, coalesce(lake_count, 0) as lake_count
  from s full join l on s.ID_stg is not distinct from l.ID_stg and s.mandt is not distinct from l.mandt
   and s.bukrs is not distinct from l.bukrs and s.kunnr is not distinct from l.kunnr and s.belnr is not distinct from l.belnr
   and s.gjahr is not distinct from l.gjahr and s.buzei is not distinct from l.buzei and s.budat is not distinct from l.budat
   and s.bldat is not distinct from l.bldat and s.cpudt is not distinct from l.cpudt and s.zfbdt is not distinct from l.zfbdt
   and s.zbd1t is not distinct from l.zbd1t and s.shkzg is not distinct from l.shkzg and s.dmbtr is not distinct from l.dmbtr
   and s.wrbtr is not distinct from l.wrbtr and s.waers is not distinct from l.waers and s.hkont is not distinct from l.hkont
   and s.gsber is not distinct from l.gsber and s.xblnr is not distinct from l.xblnr and s.sgtxt is not distinct from l.sgtxt
   and s.augdt is not distinct from l.augdt and s.augbl is not distinct from l.augbl and s.changed_at is not distinct from l.changed_at
)
select * from j where source_count <> lake_count
"""


def reconcile_summary_by_company(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Per company: distinct rows missing from the lake, extra in it, and row totals per side."""
    counts = row_counts_by_side(keyed_source(source), lake)
    return counts.groupBy("bukrs").agg(
        F.count(F.when((F.col("source_count") > 0) & (F.col("target_count") == 0), 1)).alias("missing_rows"),
        F.count(F.when((F.col("target_count") > 0) & (F.col("source_count") == 0), 1)).alias("extra_rows"),
        F.sum("source_count").alias("source_rows"),
        F.sum("target_count").alias("lake_rows"),
    )


RECONCILE_SUMMARY_BY_COMPANY_SQL = f"""
with s as (select * from ({KEYED_SOURCE_SQL})),
m as (select bukrs, count(*) as missing_rows from (select * from s except select * from lake_receivable_items) group by bukrs),
e as (select bukrs, count(*) as extra_rows from (select * from lake_receivable_items except select * from s) group by bukrs),
sc as (select bukrs, count(*) as source_rows from s group by bukrs),
lc as (select bukrs, count(*) as lake_rows from lake_receivable_items group by bukrs),
b as (select bukrs from sc union select bukrs from lc)
select b.bukrs, coalesce(missing_rows, 0) as missing_rows, coalesce(extra_rows, 0) as extra_rows,
       coalesce(source_rows, 0) as source_rows, coalesce(lake_rows, 0) as lake_rows
from b left join m on m.bukrs is not distinct from b.bukrs left join e on e.bukrs is not distinct from b.bukrs
left join sc on sc.bukrs is not distinct from b.bukrs left join lc on lc.bukrs is not distinct from b.bukrs
"""


def reconcile_column_diff_by_key(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Per version identity (``ID_stg``, ``changed_at``): missing, extra, changed (with columns) or ambiguous."""
    return column_diff_by_key(keyed_source(source), lake, ["ID_stg", "changed_at"])


def reconcile_totals_by_partition(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Row counts and amount totals per company and fiscal year on both sides, flagging differences."""
    cols = ["bukrs", "gjahr", "dmbtr"]
    both = source.select(*cols, F.lit(1).alias("s")).unionByName(lake.select(*cols, F.lit(0).alias("s")))
    is_s, is_l = F.col("s") == 1, F.col("s") == 0
    zero = F.lit(0).cast("decimal(23,2)")
    agg = both.groupBy("bukrs", "gjahr").agg(
        F.count(F.when(is_s, 1)).alias("source_rows"),
        F.count(F.when(is_l, 1)).alias("lake_rows"),
        F.coalesce(F.sum(F.when(is_s, F.col("dmbtr"))), zero).alias("source_dmbtr"),
        F.coalesce(F.sum(F.when(is_l, F.col("dmbtr"))), zero).alias("lake_dmbtr"),
    )
    return agg.withColumn(
        "equal",
        (F.col("source_rows") == F.col("lake_rows")) & (F.col("source_dmbtr") == F.col("lake_dmbtr")),
    )


RECONCILE_TOTALS_BY_PARTITION_SQL = """
with b as (
  select bukrs, gjahr, dmbtr, 1 as s from receivable_items
  union all select bukrs, gjahr, dmbtr, 0 from lake_receivable_items
), a as (
  select bukrs, gjahr, count(*) filter (where s = 1) as source_rows, count(*) filter (where s = 0) as lake_rows,
         cast(coalesce(sum(dmbtr) filter (where s = 1), 0) as decimal(23,2)) as source_dmbtr,
         cast(coalesce(sum(dmbtr) filter (where s = 0), 0) as decimal(23,2)) as lake_dmbtr
  from b group by all
)
select *, source_rows = lake_rows and source_dmbtr = lake_dmbtr as equal from a
"""


def lake_freshness_by_company(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Per company: latest change time in source and lake, and source rows changed since the lake's."""
    lake_latest = lake.groupBy(F.col("bukrs").alias("lake_bukrs")).agg(F.max("changed_at").alias("lake_latest"))
    # Counted first, so that a company with very many rows meets the lake's figure as one row for each change time.
    changes = source.groupBy("bukrs", "changed_at").agg(F.count(F.lit(1)).alias("n"))
    rows = changes.join(lake_latest, F.col("bukrs").eqNullSafe(F.col("lake_bukrs")), "left")
    after = F.col("lake_latest").isNull() | (F.col("changed_at") > F.col("lake_latest"))
    return rows.groupBy("bukrs").agg(
        F.max("changed_at").alias("source_latest"),
        F.max("lake_latest").alias("lake_latest"),
        F.coalesce(F.sum(F.when(after, F.col("n"))), F.lit(0)).alias("rows_after"),
    )


LAKE_FRESHNESS_BY_COMPANY_SQL = """
with l as (select bukrs, max(changed_at) as lake_latest from lake_receivable_items group by bukrs)
select s.bukrs, max(s.changed_at) as source_latest, max(l.lake_latest) as lake_latest,
       count(*) filter (where l.lake_latest is null or s.changed_at > l.lake_latest) as rows_after
from receivable_items s left join l on l.bukrs is not distinct from s.bukrs group by s.bukrs
"""


def schema_drift_report(spark: SparkSession, source: DataFrame, lake: DataFrame) -> DataFrame:
    """Columns added, dropped or retyped between a source table and its lake copy (names case-insensitive)."""

    def listing(df: DataFrame, side: str) -> DataFrame:
        rows = [(f.name, f.name.lower(), f.dataType.simpleString(), i + 1) for i, f in enumerate(df.schema.fields)]
        return spark.createDataFrame(rows, f"{side}_name string, k string, {side}_type string, {side}_position int")

    joined = listing(source, "source").join(listing(lake, "lake"), "k", "full")
    status = (
        F.when(F.col("lake_type").isNull(), "source_only")
        .when(F.col("source_type").isNull(), "lake_only")
        .when(F.col("source_type") != F.col("lake_type"), "type_differs")
        .otherwise("same")
    )
    return joined.select(
        F.coalesce("source_name", "lake_name").alias("column_name"),
        "source_type", "lake_type", "source_position", "lake_position", status.alias("status"),
    )


def sampled_missing_rate(source: DataFrame, lake: DataFrame, fraction: float = 0.82, seed: int = 42) -> DataFrame:
    """Estimate per company the share of source rows missing from the lake, from a sample.

    The sample is taken by a seeded hash of the whole row, on both sides at
    once: a sampled source row and every equal lake row fall in the sample
    together, so the membership test only shuffles the sampled fraction of
    both tables.
    """
    keyed = keyed_source(source)
    if len(keyed.columns) != len(lake.columns):
        raise ValueError("source and lake differ in column count")
    # Equal values of different types hash differently, so the lake's columns take the source's types
    # (by position) before sampling; the comparison itself is positional anyway.
    lake = lake.select(*[
        F.col(f"`{t.name}`").cast(s.dataType).alias(t.name) if t.dataType != s.dataType else F.col(f"`{t.name}`")
        for s, t in zip(keyed.schema.fields, lake.schema.fields)
    ])
    buckets = 1_000_000

    def sample(df: DataFrame) -> DataFrame:
        h = F.pmod(F.xxhash64(F.lit(seed), *[df[c] for c in df.columns]), F.lit(buckets))
        return df.withColumn("__h", h).where(F.col("__h") < F.lit(int(fraction * buckets))).drop("__h")

    counts = row_counts_by_side(sample(keyed), sample(lake))
    return counts.where(F.col("source_count") > 0).groupBy("bukrs").agg(
        F.sum("source_count").alias("sampled_rows"),
        (F.sum(F.when(F.col("target_count") == 0, F.col("source_count")).otherwise(0)) / F.sum("source_count"))
        .cast("double").alias("est_missing_rate"),
    )


def _load_pair(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, root, "receivable_items"), load(spark, root, "lake_receivable_items")


def run_reconcile_receivables_with_lake(spark: SparkSession, root: str) -> DataFrame:
    source = parquet_tables(root).scan(spark, "receivable_items")
    lake = parquet_tables(root).scan(spark, "lake_receivable_items")
    return reconcile_receivables_with_lake(spark, source, lake)


def run_reconcile_two_way_counts(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_two_way_counts(*_load_pair(spark, root))


def run_reconcile_summary_by_company(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_summary_by_company(*_load_pair(spark, root))


def run_reconcile_column_diff_by_key(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_column_diff_by_key(*_load_pair(spark, root))


def run_reconcile_totals_by_partition(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_totals_by_partition(*_load_pair(spark, root))


def run_lake_freshness_by_company(spark: SparkSession, root: str) -> DataFrame:
    return lake_freshness_by_company(*_load_pair(spark, root))


def run_schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return schema_drift_report(spark, *_load_pair(spark, root))


def run_sampled_missing_rate(spark: SparkSession, root: str) -> DataFrame:
    return sampled_missing_rate(*_load_pair(spark, root))


RECONCILE_COLUMN_DIFF_BY_KEY_SQL = f"""
with s as (select distinct * from ({KEYED_SOURCE_SQL})),
     t as (select distinct * from lake_receivable_items),
     marked as (
  select ID_stg, mandt, bukrs, kunnr, belnr, gjahr, buzei, budat, bldat, cpudt, zfbdt, zbd1t, shkzg, dmbtr, wrbtr, waers, hkont, gsber, xblnr, sgtxt, augdt, augbl, changed_at,
         max(in_s) as s_side, max(in_t) as t_side
  from (select *, 1 as in_s, 0 as in_t from s union all select *, 0, 1 from t)
  group by ID_stg, mandt, bukrs, kunnr, belnr, gjahr, buzei, budat, bldat, cpudt, zfbdt, zbd1t, shkzg, dmbtr, wrbtr, waers, hkont, gsber, xblnr, sgtxt, augdt, augbl, changed_at
),
per as (
  select ID_stg, changed_at,
         sum(s_side) as n_s, sum(t_side) as n_t, sum(s_side * t_side) as n_both,
         any_value(marked) filter (where s_side = 1 and t_side = 0) as s_row,
         any_value(marked) filter (where t_side = 1 and s_side = 0) as t_row
  from marked group by ID_stg, changed_at
)
select ID_stg, changed_at,
       case when n_t = 0 then 'missing_in_lake' when n_s = 0 then 'extra_in_lake'
            when n_s = 1 and n_t = 1 then 'changed' else 'ambiguous' end as status,
       case when n_s = 1 and n_t = 1 and n_t > 0 and n_s > 0 then list_filter([
           case when s_row.ID_stg is distinct from t_row.ID_stg then 'ID_stg' end,
           case when s_row.mandt is distinct from t_row.mandt then 'mandt' end,
           case when s_row.bukrs is distinct from t_row.bukrs then 'bukrs' end,
           case when s_row.kunnr is distinct from t_row.kunnr then 'kunnr' end,
           case when s_row.belnr is distinct from t_row.belnr then 'belnr' end,
           case when s_row.gjahr is distinct from t_row.gjahr then 'gjahr' end,
           case when s_row.buzei is distinct from t_row.buzei then 'buzei' end,
           case when s_row.budat is distinct from t_row.budat then 'budat' end,
           case when s_row.bldat is distinct from t_row.bldat then 'bldat' end,
           case when s_row.cpudt is distinct from t_row.cpudt then 'cpudt' end,
           case when s_row.zfbdt is distinct from t_row.zfbdt then 'zfbdt' end,
           case when s_row.zbd1t is distinct from t_row.zbd1t then 'zbd1t' end,
           case when s_row.shkzg is distinct from t_row.shkzg then 'shkzg' end,
           case when s_row.dmbtr is distinct from t_row.dmbtr then 'dmbtr' end,
           case when s_row.wrbtr is distinct from t_row.wrbtr then 'wrbtr' end,
           case when s_row.waers is distinct from t_row.waers then 'waers' end,
           case when s_row.hkont is distinct from t_row.hkont then 'hkont' end,
           case when s_row.gsber is distinct from t_row.gsber then 'gsber' end,
           case when s_row.xblnr is distinct from t_row.xblnr then 'xblnr' end,
           case when s_row.sgtxt is distinct from t_row.sgtxt then 'sgtxt' end,
           case when s_row.augdt is distinct from t_row.augdt then 'augdt' end,
           case when s_row.augbl is distinct from t_row.augbl then 'augbl' end,
           case when s_row.changed_at is distinct from t_row.changed_at then 'changed_at' end], lambda x: x is not null) else []::varchar[] end as changed_columns
from per where not (n_s = n_both and n_t = n_both)
"""

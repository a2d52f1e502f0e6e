"""The receivables mart: current lines with names and due dates, for readers outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.functions.ledger import unit_code
from lakestage.functions.receivables import has_full_key, signed_amount
from lakestage.functions.text import clean_text
from lakestage.operators.sizing import broadcast_if_small
from lakestage.plans.receivables import SURVIVORS_SQL, current_items
from lakestage.plans.statements import first_text
from lakestage.plans.tables import load
from lakestage.session import new_run_folder
from lakestage.sinks.manifest import read_from_manifest, write_manifest
from lakestage.sinks.overwrite import overwrite

AMOUNT = "decimal(13,2)"
READ = ["kunnr", "budat", "zfbdt", "zbd1t", "shkzg", "dmbtr", "wrbtr", "waers", "hkont", "gsber"]


def receivables_mart(items: DataFrame, account_texts: DataFrame, units: DataFrame, chart: str = "PC01",
                     languages=("P", "E", "D")) -> DataFrame:
    """Each line's current version with due date, signed amounts, account name and unit name.

    Names are cleaned once per account, before the join. Lines of unknown accounts or units stay,
    with null names; lines without a full key have no current version and are left out.
    """
    names = first_text(account_texts.where(F.col("ktopl") == chart), ["saknr"], "txt50", list(languages))
    accounts = names.select(F.col("saknr").alias("hkont"), clean_text(F.col("text")).alias("account_name"))
    unit_names = units.select(F.col("code").alias("unit_code"), F.col("txt").alias("unit_name"))
    lines = current_items(items, READ).withColumn("unit_code", unit_code(F.col("gsber")))
    named = lines.join(broadcast_if_small(accounts), "hkont", "left").join(broadcast_if_small(unit_names), "unit_code", "left")
    return named.select(
        "bukrs", "belnr", "gjahr", "buzei", "kunnr", "budat",
        F.date_add("zfbdt", F.col("zbd1t").cast("int")).alias("due_date"),
        F.col("augdt").alias("cleared_on"),
        signed_amount("dmbtr").cast(AMOUNT).alias("local_amount"),
        signed_amount("wrbtr").cast(AMOUNT).alias("document_amount"),
        F.upper(F.trim("waers")).alias("document_currency"),
        "hkont", "account_name", "unit_name",
    )


def publish_receivables_mart(items: DataFrame, account_texts: DataFrame, units: DataFrame, table_path: str,
                             quarantine_path: str) -> DataFrame:
    """Replace the published mart, one folder per fiscal year, and return it as its readers see it.

    Rows without a full key go to ``quarantine_path`` first, as they are and as often as they
    occur. The manifest, written last, names the data files that belong to the table.
    """
    spark = items.sparkSession
    overwrite(items.where(~has_full_key()), quarantine_path)
    mart = receivables_mart(items, account_texts, units)
    overwrite(mart, table_path, partition_by=["gjahr"])
    write_manifest(spark, table_path, partition_by=["gjahr"])
    return read_from_manifest(spark, table_path, schema=mart.schema).select(*mart.columns)


def run_publish_receivables_mart(spark: SparkSession, root: str) -> DataFrame:
    lake = new_run_folder(spark, "mart")
    return publish_receivables_mart(
        load(spark, root, "receivable_items"), load(spark, root, "gl_account_texts"), load(spark, root, "units"),
        f"{lake}/receivables", f"{lake}/quarantine",
    )


PUBLISH_RECEIVABLES_MART_SQL = f"""
with i as ({SURVIVORS_SQL}),
a as (
  select saknr, arg_min(txt50, case spras when 'P' then 0 when 'E' then 1 else 2 end) as txt
  from gl_account_texts where ktopl = 'PC01' and spras in ('P', 'E', 'D') and trim(txt50) <> '' group by saknr
)
select bukrs, belnr, gjahr, buzei, kunnr, budat, cast(zfbdt + zbd1t as date) as due_date, augdt as cleared_on,
       case shkzg when 'S' then dmbtr when 'H' then -dmbtr end as local_amount,
       case shkzg when 'S' then wrbtr when 'H' then -wrbtr end as document_amount,
       upper(trim(waers)) as document_currency, hkont, nfc_normalize(trim(a.txt)) as account_name, u.txt as unit_name
from i left join a on a.saknr = i.hkont
left join units u on u.code = case when regexp_full_match(trim(gsber), '[0-9]{{1,4}}') then cast(trim(gsber) as bigint) end
"""

"""Receivables analytics over the line-item extract.

The extract holds one row per extracted version of a document line. Reports
that need each line's current state first reduce it to its surviving version:
the greatest ``changed_at``, a cleared version (non-null ``augdt``) winning a
tie. That reduction is a single partially-aggregated ``max(struct)`` (see
``operators.latest``), never a sort of each key's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestage.functions.ledger import actual_leading, hsl_total, unit_code
from lakestage.functions.receivables import RECEIVABLE_KEY, first_of_month, has_full_key, signed_amount
from lakestage.operators.latest import receivable_survivors, surviving_versions
from lakestage.operators.sizing import broadcast_if_small
from lakestage.plans.tables import load

DEC38 = "decimal(38,2)"


def current_items(items: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each complete-keyed line's surviving version.

    ``columns`` names the columns a report needs; only those (with the key,
    ``changed_at`` and ``augdt``) are carried through the aggregate, so the
    scan reads just them.
    """
    if columns is not None:
        keep = [*RECEIVABLE_KEY, "changed_at", "augdt"]
        items = items.select(*keep, *[c for c in columns if c not in keep])
    return receivable_survivors(items.where(has_full_key()), RECEIVABLE_KEY)


SURVIVORS_SQL = """
with keyed as (select * from receivable_items where bukrs is not null and belnr is not null and gjahr is not null and buzei is not null),
ranked as (
  select *, row_number() over (partition by bukrs, belnr, gjahr, buzei
                               order by changed_at desc, (augdt is not null) desc) as rn
  from keyed
)
select * exclude (rn) from ranked where rn = 1
"""


def late_entries_by_month(items: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Rows entered late (entry date more than ``late_after_days`` after posting) per company and month."""
    lag = F.datediff(F.to_date("cpudt"), F.col("budat"))
    return (
        items.select("bukrs", first_of_month("budat").alias("month"), lag.alias("lag_days"))
        .groupBy("bukrs", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("lag_days") > late_after_days, 1)).alias("late_rows"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


LATE_ENTRIES_BY_MONTH_SQL = """
select bukrs, date_trunc('month', budat)::date as month, count(*) as rows,
       count(*) filter (where cast(cpudt as date) - budat > 30) as late_rows,
       max(cast(cpudt as date) - budat)::int as max_lag_days
from receivable_items group by all
"""


def receivables_aging(items: DataFrame, as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Open items per company and days-past-due bucket as of ``as_of``."""
    asof = F.lit(as_of)
    current = current_items(items, ["budat", "zfbdt", "zbd1t", "shkzg", "dmbtr"])
    open_items = current.where(
        (F.col("augdt").isNull() | (F.col("augdt") > asof)) & (F.col("budat") <= asof)
    ).select("bukrs", F.datediff(asof, F.date_add("zfbdt", F.col("zbd1t"))).alias("overdue"),
             signed_amount().alias("amount"))
    bucket = (
        F.when(F.col("overdue") <= 0, "not_due")
        .when(F.col("overdue") <= 30, "1-30")
        .when(F.col("overdue") <= 60, "31-60")
        .when(F.col("overdue") <= 90, "61-90")
        .when(F.col("overdue") <= 180, "91-180")
        .otherwise("over_180")
    )
    return (
        open_items.where(F.col("amount").isNotNull())
        .groupBy("bukrs", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("items"), F.sum("amount").cast(DEC38).alias("amount"))
    )


RECEIVABLES_AGING_SQL = f"""
with s as ({SURVIVORS_SQL}),
o as (
  select bukrs, date '2026-12-31' - (zfbdt + zbd1t) as overdue,
         case shkzg when 'S' then dmbtr when 'H' then -dmbtr end as amount
  from s where (augdt is null or augdt > date '2026-12-31') and budat <= date '2026-12-31'
)
select bukrs,
       case when overdue <= 0 then 'not_due' when overdue <= 30 then '1-30' when overdue <= 60 then '31-60'
            when overdue <= 90 then '61-90' when overdue <= 180 then '91-180' else 'over_180' end as bucket,
       count(*) as items, cast(sum(amount) as decimal(38,2)) as amount
from o where amount is not null group by all
"""


def payment_behaviour_by_customer(items: DataFrame) -> DataFrame:
    """Cleared debit items per customer: count, mean days late at clearing and share cleared late."""
    cleared = current_items(items, ["kunnr", "zfbdt", "zbd1t", "shkzg"]).where(F.col("augdt").isNotNull() & (F.col("shkzg") == "S"))
    late = F.datediff(F.col("augdt"), F.date_add("zfbdt", F.col("zbd1t")))
    return (
        cleared.select("kunnr", late.alias("days_late"))
        .groupBy("kunnr")
        .agg(
            F.count(F.lit(1)).alias("cleared_items"),
            F.avg("days_late").cast("double").alias("avg_days_late"),
            (F.count(F.when(F.col("days_late") > 0, 1)) / F.count(F.lit(1))).cast("double").alias("late_share"),
        )
    )


PAYMENT_BEHAVIOUR_BY_CUSTOMER_SQL = f"""
with s as ({SURVIVORS_SQL})
select kunnr, count(*) as cleared_items, avg(augdt - (zfbdt + zbd1t))::double as avg_days_late,
       (count(*) filter (where augdt - (zfbdt + zbd1t) > 0))::double / count(*) as late_share
from s where augdt is not null and shkzg = 'S' group by kunnr
"""


def open_balances(items: DataFrame) -> DataFrame:
    """Open surviving items with a debit/credit amount: company, customer, account, signed amount."""
    current = current_items(items, ["kunnr", "hkont", "shkzg", "dmbtr"]).where(F.col("augdt").isNull())
    return current.select("bukrs", "kunnr", "hkont", signed_amount().alias("amount")).where(
        F.col("amount").isNotNull()
    )


def top_customers_by_open_amount(items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` customers of each company by open amount.

    The ranking filter lets Spark keep only the best ``top`` rows per company
    inside each task before the window's shuffle, so a large company is never
    sorted whole in one task.
    """
    per_customer = open_balances(items).groupBy("bukrs", "kunnr").agg(
        F.sum("amount").alias("open_amount"), F.count(F.lit(1)).alias("open_items")
    )
    w = Window.partitionBy("bukrs").orderBy(F.col("open_amount").desc(), F.col("kunnr").asc())
    ranked = per_customer.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "bukrs", F.col("rank").cast("int"), "kunnr", F.col("open_amount").cast(DEC38), "open_items"
    )


TOP_CUSTOMERS_BY_OPEN_AMOUNT_SQL = f"""
with s as ({SURVIVORS_SQL}),
c as (
  select bukrs, kunnr, sum(case shkzg when 'S' then dmbtr else -dmbtr end) as open_amount, count(*) as open_items
  from s where augdt is null and shkzg in ('S', 'H') and dmbtr is not null group by all
),
r as (select *, row_number() over (partition by bukrs order by open_amount desc, kunnr) as rank from c)
select bukrs, rank::int as rank, kunnr, cast(open_amount as decimal(38,2)) as open_amount, open_items from r where rank <= 10
"""


def monthly_billing_by_unit(items: DataFrame, units: DataFrame) -> DataFrame:
    """Invoiced (debit) amount per posting month and business unit, from each line's first version."""
    needed = items.select(*RECEIVABLE_KEY, "changed_at", "budat", "gsber", "shkzg", "dmbtr")
    first = surviving_versions(needed.where(has_full_key()), RECEIVABLE_KEY, [F.col("changed_at")], pick="min")
    billed = first.where(F.col("shkzg") == "S").select(
        first_of_month("budat").alias("month"), unit_code(F.col("gsber")).alias("unit_code"), "dmbtr"
    )
    per_unit = billed.groupBy("month", "unit_code").agg(
        F.count(F.lit(1)).alias("items"), F.sum("dmbtr").alias("amount")
    )
    lookup = broadcast_if_small(units.select(F.col("code").alias("unit_code"), "txt"))
    return per_unit.join(lookup, "unit_code", "left").select(
        "month", "unit_code", "txt", "items", F.col("amount").cast(DEC38).alias("amount")
    )


MONTHLY_BILLING_BY_UNIT_SQL = """
with keyed as (select * from receivable_items where bukrs is not null and belnr is not null and gjahr is not null and buzei is not null),
f as (select * from keyed qualify changed_at = min(changed_at) over (partition by bukrs, belnr, gjahr, buzei)),
b as (
  select distinct on (bukrs, belnr, gjahr, buzei) * from f
),
t as (
  select date_trunc('month', budat)::date as month,
         case when regexp_full_match(trim(gsber), '[0-9]{1,4}') then cast(trim(gsber) as bigint) end as unit_code,
         count(*) as items, sum(dmbtr) as amount
  from b where shkzg = 'S' group by all
)
select t.month, t.unit_code, u.txt, t.items, cast(t.amount as decimal(38,2)) as amount
from t left join units u on u.code = t.unit_code
"""


def conflicting_item_versions(items: DataFrame) -> DataFrame:
    """Lines whose extract holds different rows for the same key and change time.

    Distinct rows are grouped by (key, change time); a column differs when its
    minimum and maximum differ or when it is null on some rows only. Both are
    partial aggregates, so no group is ever collected.
    """
    key = [*RECEIVABLE_KEY, "changed_at"]
    others = [c for c in items.columns if c not in key]
    distinct = items.distinct()
    aggs = [F.count(F.lit(1)).alias("distinct_rows")]
    for c in others:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"), F.count(c).alias(f"n_{c}")]
    grouped = distinct.groupBy(*key).agg(*aggs).where(F.col("distinct_rows") > 1)
    differs = [
        F.when(
            (F.col(f"min_{c}") != F.col(f"max_{c}"))
            | ((F.col(f"n_{c}") > 0) & (F.col(f"n_{c}") < F.col("distinct_rows"))),
            F.lit(c),
        )
        for c in items.columns
        if c in others
    ]
    return grouped.select(*key, "distinct_rows", F.array_compact(F.array(*differs)).alias("columns"))


def receivable_version_history(items: DataFrame) -> DataFrame:
    """Successive versions of each line with the interval during which each was current.

    Versions are numbered within each line's days, so a line with very many versions spreads
    over several tasks; a small summary per day (row count, first change time) supplies
    the day's offset and the change time that follows its last row.
    """
    others = [c for c in items.columns if c not in (*RECEIVABLE_KEY, "changed_at", "augdt")]
    order = [F.col("changed_at").asc(), F.col("augdt").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in others]]
    distinct = items.where(has_full_key()).distinct().withColumn("day", F.to_date("changed_at"))
    day_key = [*RECEIVABLE_KEY, "day"]
    within = Window.partitionBy(*day_key).orderBy(*order)
    ranked = distinct.select(
        *day_key, "changed_at", "augdt",
        F.row_number().over(within).alias("day_no"),
        F.lead("changed_at").over(within).alias("next_that_day"),
    )
    per_day = distinct.groupBy(*day_key).agg(F.count(F.lit(1)).alias("n"), F.min("changed_at").alias("first_at"))
    across = Window.partitionBy(*RECEIVABLE_KEY).orderBy("day")
    offsets = per_day.select(
        *day_key,
        F.coalesce(F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.lead("first_at").over(across).alias("next_day_at"),
    )
    valid_to = F.coalesce("next_that_day", "next_day_at")
    return ranked.join(offsets, day_key).select(
        *RECEIVABLE_KEY,
        (F.col("day_no") + F.col("offset")).cast("int").alias("version_no"),
        F.col("changed_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "augdt",
    )


def quarantine_reasons() -> F.Column:
    """Names of the failing validation rules, in rule order."""
    key_null = F.lit(False)
    for c in RECEIVABLE_KEY:
        key_null = key_null | F.col(c).isNull()
    rules = [
        ("null_key", key_null),
        ("bad_side", ~F.coalesce(F.col("shkzg").isin("S", "H"), F.lit(False))),
        ("bad_currency", ~F.coalesce(F.col("waers").rlike(r"^[A-Z]{3}\z"), F.lit(False))),
        ("bad_amount", F.col("dmbtr").isNull() | (F.col("dmbtr") < 0)),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def split_valid(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: passing rows as they are, failing rows with their ``reasons``."""
    flagged = items.withColumn("reasons", quarantine_reasons())
    clean = flagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = flagged.where(F.size("reasons") > 0)
    return clean, quarantined


def gl_subledger_reconciliation(gl: DataFrame, items: DataFrame, year: int = 2026) -> DataFrame:
    """Ledger balance of the receivable reconciliation accounts against the open subledger items."""
    accounts = items.select(F.col("hkont").alias("account")).distinct()
    # Summed first: the join then meets one row for each company and account, not the ledger's rows.
    ledger = (
        gl.where(actual_leading() & (F.col("ryear") == year))
        .groupBy("bukrs", F.col("racct").alias("account"))
        .agg(F.sum(hsl_total()).alias("gl_balance"))
        .join(accounts, "account", "left_semi")
    )
    sub = open_balances(items).groupBy("bukrs", F.col("hkont").alias("account")).agg(
        F.sum("amount").alias("open_balance")
    )
    zero = F.lit(0)
    both = ledger.join(sub, ["bukrs", "account"], "full")
    return both.select(
        "bukrs", "account",
        F.coalesce("gl_balance", zero).cast(DEC38).alias("gl_balance"),
        F.coalesce("open_balance", zero).cast(DEC38).alias("open_balance"),
        (F.coalesce("gl_balance", zero) - F.coalesce("open_balance", zero)).cast(DEC38).alias("difference"),
    )


GL_SUBLEDGER_RECONCILIATION_SQL = f"""
with s as ({SURVIVORS_SQL}),
sub as (
  select bukrs, hkont as account, sum(case shkzg when 'S' then dmbtr else -dmbtr end) as open_balance
  from s where augdt is null and shkzg in ('S', 'H') and dmbtr is not null group by all
),
led as (
  select bukrs, racct as account,
         sum(hslvt+hsl01+hsl02+hsl03+hsl04+hsl05+hsl06+hsl07+hsl08+hsl09+hsl10+hsl11+hsl12+hsl13+hsl14+hsl15+hsl16) as gl_balance
  from gl_totals where rrcty = '0' and rldnr = '0L' and ryear = 2026
    and racct in (select hkont from receivable_items) group by all
)
select coalesce(l.bukrs, s.bukrs) as bukrs, coalesce(l.account, s.account) as account,
       cast(coalesce(gl_balance, 0) as decimal(38,2)) as gl_balance,
       cast(coalesce(open_balance, 0) as decimal(38,2)) as open_balance,
       cast(coalesce(gl_balance, 0) - coalesce(open_balance, 0) as decimal(38,2)) as difference
from led l full join sub s on l.bukrs = s.bukrs and l.account = s.account
"""


def approx_amount_quantiles(items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of line amounts per company (rank error about 1/accuracy)."""
    q = F.percentile_approx(F.col("dmbtr").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        items.where(F.col("dmbtr").isNotNull())
        .groupBy("bukrs")
        .agg(q.alias("q"))
        .select("bukrs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_distinct_customers_by_month(items: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct billed customers per company and posting month.

    A DataSketches HLL sketch per group: small groups are held as exact
    coupon lists, large ones as a sketch with about 0.8% relative error, and
    sketches merge partially in every task before the shuffle.
    """
    return (
        items.where(F.col("shkzg") == "S")
        .groupBy("bukrs", first_of_month("budat").alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("kunnr").isNotNull(), F.xxhash64("kunnr")), lg_config_k)).cast("double").alias("est_customers"))
    )


def run_late_entries_by_month(spark: SparkSession, root: str) -> DataFrame:
    return late_entries_by_month(load(spark, root, "receivable_items"))


def run_receivables_aging(spark: SparkSession, root: str) -> DataFrame:
    return receivables_aging(load(spark, root, "receivable_items"))


def run_payment_behaviour_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return payment_behaviour_by_customer(load(spark, root, "receivable_items"))


def run_top_customers_by_open_amount(spark: SparkSession, root: str) -> DataFrame:
    return top_customers_by_open_amount(load(spark, root, "receivable_items"))


def run_monthly_billing_by_unit(spark: SparkSession, root: str) -> DataFrame:
    return monthly_billing_by_unit(load(spark, root, "receivable_items"), load(spark, root, "units"))


def run_conflicting_item_versions(spark: SparkSession, root: str) -> DataFrame:
    return conflicting_item_versions(load(spark, root, "receivable_items"))


def run_receivable_version_history(spark: SparkSession, root: str) -> DataFrame:
    return receivable_version_history(load(spark, root, "receivable_items"))


def run_gl_subledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return gl_subledger_reconciliation(load(spark, root, "gl_totals"), load(spark, root, "receivable_items"))


def run_approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_amount_quantiles(load(spark, root, "receivable_items"))


def run_approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_by_month(load(spark, root, "receivable_items"))


RECEIVABLE_VERSION_HISTORY_SQL = """
with d as (
  select distinct * from receivable_items
  where bukrs is not null and belnr is not null and gjahr is not null and buzei is not null
), w as (
  select bukrs, belnr, gjahr, buzei,
         row_number() over k as version_no, changed_at as valid_from,
         lead(changed_at) over k as valid_to, augdt
  from d
  window k as (partition by bukrs, belnr, gjahr, buzei order by changed_at, augdt nulls first)
)
select bukrs, belnr, gjahr, buzei, version_no::int as version_no, valid_from, valid_to,
       valid_to is null as is_current, augdt
from w
"""

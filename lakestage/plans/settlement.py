"""How receivables are settled: credits set against invoices, and balances rolled forward by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestage.functions.receivables import RECEIVABLE_KEY, first_of_month, signed_amount
from lakestage.plans.receivables import DEC38, SURVIVORS_SQL, current_items
from lakestage.plans.tables import load

#: Days since 1970 of invoices without a due date: they are filled last.
_NO_DUE_DAY = 2**31 - 1


def allocate_open_credits(items: DataFrame) -> DataFrame:
    """Set each customer's open credits against their oldest open invoices.

    Invoices are filled by due date, then document. The sum of invoices before each one is taken in two steps:
    within the customer's due date, and over the customer's due dates. So a customer with very many
    invoices spreads over tasks, and only one row for each due date is put in order as a whole.
    """
    current = current_items(items, ["kunnr", "zfbdt", "zbd1t", "shkzg", "dmbtr"])
    due = F.date_add("zfbdt", F.col("zbd1t"))
    # Keys without nulls, so that the windows and the join share one partitioning.
    customer = F.coalesce(F.concat(F.lit("k"), "kunnr"), F.lit(""))
    day = F.coalesce(F.unix_date(due), F.lit(_NO_DUE_DAY))
    entries = current.where(F.col("augdt").isNull() & (F.col("dmbtr") > 0) & F.col("shkzg").isin("S", "H")).select(
        *RECEIVABLE_KEY, "kunnr", due.alias("due_date"), F.col("dmbtr").alias("amount"), "shkzg", customer.alias("customer"), day.alias("day")
    )
    per_day = entries.groupBy("bukrs", "customer", "day").agg(
        F.sum(F.when(F.col("shkzg") == "S", F.col("amount"))).alias("invoices"), F.sum(F.when(F.col("shkzg") == "H", F.col("amount"))).alias("credits")
    )
    whole = Window.partitionBy("bukrs", "customer")
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(DEC38)
    left = F.coalesce(F.sum("credits").over(whole), zero) - F.coalesce(F.sum("invoices").over(earlier), zero)
    that_day = Window.partitionBy("bukrs", "customer", "day").orderBy("belnr", "gjahr", "buzei").rowsBetween(Window.unboundedPreceding, -1)
    invoices = entries.where(F.col("shkzg") == "S").withColumn("before", F.coalesce(F.sum("amount").over(that_day), zero))
    joined = invoices.join(per_day.select("bukrs", "customer", "day", left.alias("left")), ["bukrs", "customer", "day"])
    applied = F.greatest(zero, F.least(F.col("amount"), F.col("left") - F.col("before"))).cast(DEC38)
    return joined.select(
        *RECEIVABLE_KEY, "kunnr", "due_date", "amount", applied.alias("applied"), (F.col("amount") - applied).cast(DEC38).alias("remaining")
    )


ALLOCATE_OPEN_CREDITS_SQL = f"""
with s as ({SURVIVORS_SQL}),
o as (select *, zfbdt + zbd1t as due_date from s where augdt is null and dmbtr > 0 and shkzg in ('S', 'H')),
c as (select bukrs, kunnr, sum(dmbtr) as credits from o where shkzg = 'H' group by all),
i as (
  select *, coalesce(sum(dmbtr) over (partition by bukrs, kunnr order by due_date nulls last, belnr, gjahr, buzei
                                      rows between unbounded preceding and 1 preceding), 0) as before
  from o where shkzg = 'S'
), a as (
  select i.*, greatest(0, least(i.dmbtr, coalesce(c.credits, 0) - i.before)) as applied
  from i left join c on c.bukrs = i.bukrs and c.kunnr is not distinct from i.kunnr
)
select bukrs, belnr, gjahr, buzei, kunnr, due_date, dmbtr as amount, cast(applied as decimal(38,2)) as applied,
       cast(dmbtr - applied as decimal(38,2)) as remaining
from a
"""


def receivables_rollforward(items: DataFrame) -> DataFrame:
    """Each company's receivables by month: opening balance, items posted, items cleared, closing balance.

    Months without an event are filled in. Items are summed by month before anything is put in order,
    so the running balance goes over a few rows for each company.
    """
    current = current_items(items, ["budat", "shkzg", "dmbtr"]).select("bukrs", "budat", "augdt", signed_amount().alias("amount"))
    zero = F.lit(0).cast(DEC38)
    posted = F.struct(first_of_month("budat").alias("month"), F.col("amount").alias("posted"), zero.alias("cleared"))
    cleared = F.struct(first_of_month("augdt").alias("month"), zero.alias("posted"), F.col("amount").alias("cleared"))
    events = current.where(F.col("amount").isNotNull()).select("bukrs", F.inline(F.array(posted, cleared))).where(F.col("month").isNotNull())
    by_month = events.groupBy("bukrs", "month").agg(F.sum("posted").alias("posted"), F.sum("cleared").alias("cleared"))
    company = Window.partitionBy("bukrs").orderBy("month")
    following = F.lead("month").over(company)
    # Every month with events stands for itself and the empty ones after it.
    spans = by_month.withColumn("until", F.coalesce(F.add_months(following, -1), F.col("month")))
    months = spans.select(
        "bukrs", F.col("month").alias("event"), F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"), "posted", "cleared"
    )
    happened = F.col("month") == F.col("event")
    filled = months.select("bukrs", "month", *[F.when(happened, F.col(c)).otherwise(zero).cast(DEC38).alias(c) for c in ("posted", "cleared")])
    closing = F.sum(F.col("posted") - F.col("cleared")).over(company).cast(DEC38)
    return filled.withColumn("closing", closing).select(
        "bukrs", "month", (F.col("closing") - F.col("posted") + F.col("cleared")).cast(DEC38).alias("opening"), "posted", "cleared", "closing"
    )


RECEIVABLES_ROLLFORWARD_SQL = f"""
with s as ({SURVIVORS_SQL}),
v as (select *, case shkzg when 'S' then dmbtr when 'H' then -dmbtr end as amount from s),
e as (
  select bukrs, date_trunc('month', budat)::date as month, amount as posted, 0 as cleared from v where amount is not null
  union all select bukrs, date_trunc('month', augdt)::date, 0, amount from v where amount is not null and augdt is not null
), m as (select bukrs, month, sum(posted) as posted, sum(cleared) as cleared from e where month is not null group by all),
f as (select bukrs, unnest(generate_series(min(month)::timestamp, max(month)::timestamp, interval 1 month))::date as month from m group by bukrs),
r as (
  select f.bukrs, f.month, coalesce(posted, 0) as posted, coalesce(cleared, 0) as cleared
  from f left join m on m.bukrs = f.bukrs and m.month = f.month
), c as (select *, sum(posted - cleared) over (partition by bukrs order by month) as closing from r)
select bukrs, month, cast(closing - posted + cleared as decimal(38,2)) as opening, cast(posted as decimal(38,2)) as posted,
       cast(cleared as decimal(38,2)) as cleared, cast(closing as decimal(38,2)) as closing
from c
"""


def run_allocate_open_credits(spark: SparkSession, root: str) -> DataFrame:
    return allocate_open_credits(load(spark, root, "receivable_items"))


def run_receivables_rollforward(spark: SparkSession, root: str) -> DataFrame:
    return receivables_rollforward(load(spark, root, "receivable_items"))

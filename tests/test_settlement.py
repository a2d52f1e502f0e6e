"""Credit allocation and the monthly rollforward: laws, one hot customer, and a plain walk over the odd tables."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from lakestage.plans import settlement
from lakestage.plans.receivables import current_items


def walked(items):
    """Every invoice's applied credit, filling one invoice after another."""
    credits, invoices, applied = defaultdict(Decimal), defaultdict(list), {}
    for r in current_items(items).collect():
        if r.augdt is None and r.dmbtr is not None and r.dmbtr > 0 and r.shkzg in ("S", "H"):
            if r.shkzg == "H":
                credits[r.bukrs, r.kunnr] += r.dmbtr
            else:
                due = r.zfbdt + dt.timedelta(days=r.zbd1t) if r.zfbdt and r.zbd1t is not None else None
                invoices[r.bukrs, r.kunnr].append((due is None, due or dt.date.min, r.belnr, r.gjahr, r.buzei, r.dmbtr))
    for customer, listed in invoices.items():
        for *_, belnr, gjahr, buzei, amount in sorted(listed):
            taken = min(amount, credits[customer])
            credits[customer] -= taken
            applied[customer[0], belnr, gjahr, buzei] = (amount, taken, amount - taken)
    return applied


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_credits_fill_the_oldest_invoices(spark, data_dir, scale):
    items = spark.read.parquet(os.path.join(data_dir, scale, "receivable_items.parquet"))
    found = {(r.bukrs, r.belnr, r.gjahr, r.buzei): (r.amount, r.applied, r.remaining) for r in settlement.allocate_open_credits(items).collect()}
    assert found == walked(items)


def item(belnr, kunnr="K", side="S", amount="10.00", due=0, cleared=None, posted=dt.date(2025, 1, 15), bukrs="C"):
    """A made-up receivable line."""
    return (bukrs, belnr, 2025, 1, kunnr, posted, dt.date(2025, 1, 1) + dt.timedelta(days=due), 30, side, Decimal(amount), cleared, dt.datetime(2025, 1, 1))


SCHEMA = (
    "bukrs string, belnr string, gjahr int, buzei int, kunnr string, budat date, zfbdt date, zbd1t int, shkzg string,"
    " dmbtr decimal(13,2), augdt date, changed_at timestamp_ntz"
)


def test_one_customer_with_most_of_the_invoices(spark):
    rows = [item(f"{n:06d}", due=n % 60) for n in range(6000)] + [item("H", side="H", amount="25005.00"), item("X", kunnr=None, side="H"), item("Y", kunnr=None)]
    found = settlement.allocate_open_credits(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    hot = sorted((r.due_date, r.belnr, r.applied) for r in found if r.kunnr == "K")
    assert [a for _, _, a in hot] == [Decimal(10)] * 2500 + [Decimal(5)] + [Decimal(0)] * 3499
    assert [r.remaining for r in found if r.kunnr is None] == [0]
    assert settlement.allocate_open_credits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_months_without_events_are_filled(spark):
    day = dt.date
    rows = [item("1", cleared=day(2025, 5, 2)), item("2", side="H", amount="4.00", posted=day(2025, 5, 31)), item("3", bukrs="D", side="x")]
    rows += [item("4", bukrs="E", posted=day(2024, 12, 31), cleared=day(2024, 11, 1))]  # cleared before it was posted
    found = [tuple(map(str, r)) for r in settlement.receivables_rollforward(spark.createDataFrame(rows, SCHEMA)).orderBy("bukrs", "month").collect()]
    assert found == [
        ("C", "2025-01-01", "0.00", "10.00", "0.00", "10.00"), ("C", "2025-02-01", "10.00", "0.00", "0.00", "10.00"),
        ("C", "2025-03-01", "10.00", "0.00", "0.00", "10.00"), ("C", "2025-04-01", "10.00", "0.00", "0.00", "10.00"),
        ("C", "2025-05-01", "10.00", "-4.00", "10.00", "-4.00"),
        ("E", "2024-11-01", "0.00", "0.00", "10.00", "-10.00"), ("E", "2024-12-01", "-10.00", "10.00", "0.00", "0.00"),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_last_closing_equals_the_open_items(spark, data_dir, scale):
    from pyspark.sql import functions as F

    from lakestage.functions.receivables import signed_amount

    items = spark.read.parquet(os.path.join(data_dir, scale, "receivable_items.parquet"))
    months = settlement.receivables_rollforward(items)
    last = {r.bukrs: r.closing for r in months.groupBy("bukrs").agg(F.max_by("closing", "month").alias("closing")).collect()}
    current = current_items(items).withColumn("amount", signed_amount()).where("amount is not null")
    is_open = F.when(F.col("augdt").isNull(), F.col("amount")).otherwise(0)
    assert last == {r.bukrs: r.amount for r in current.groupBy("bukrs").agg(F.sum(is_open).alias("amount")).collect()}

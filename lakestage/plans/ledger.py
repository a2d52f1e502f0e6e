"""Ledger-total reports: trial balance, period balances, year-end checks and unit totals.

Every report filters and projects before its first shuffle, so the Parquet
scan reads only the columns it needs with the filters pushed into it, and
every aggregate runs partially in each task before shuffling (a company or
account holding a large share of the rows still ships one partial row per
task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.functions.ledger import HSL_ALL, TSL_ALL, actual_leading, hsl_movement, hsl_total, unit_code
from lakestage.operators.keys import with_staging_key
from lakestage.operators.sizing import broadcast_if_small
from lakestage.plans.tables import load

DEC38 = "decimal(38,2)"


def trial_balance(gl: DataFrame) -> DataFrame:
    """Opening balance, debit and credit movements and closing balance per company, year and account."""
    movement = hsl_movement()
    side = F.col("drcrk")
    agg = (
        gl.where(actual_leading())
        .groupBy("bukrs", "ryear", "racct")
        .agg(
            F.sum("hslvt").alias("opening"),
            F.sum(F.when(side == "S", movement).otherwise(F.lit(0))).alias("debit_movement"),
            F.sum(F.when(side == "H", movement).otherwise(F.lit(0))).alias("credit_movement"),
        )
    )
    return agg.select(
        "bukrs", "ryear", "racct",
        F.col("opening").cast(DEC38).alias("opening"),
        F.col("debit_movement").cast(DEC38).alias("debit_movement"),
        F.col("credit_movement").cast(DEC38).alias("credit_movement"),
        (F.col("opening") + F.col("debit_movement") + F.col("credit_movement")).cast(DEC38).alias("closing"),
    )


TRIAL_BALANCE_SQL = """
select bukrs, ryear, racct,
       cast(sum(hslvt) as decimal(38,2)) as opening,
       cast(sum(case when drcrk = 'S' then hsl01+hsl02+hsl03+hsl04+hsl05+hsl06+hsl07+hsl08+hsl09+hsl10+hsl11+hsl12+hsl13+hsl14+hsl15+hsl16 else 0 end) as decimal(38,2)) as debit_movement,
       cast(sum(case when drcrk = 'H' then hsl01+hsl02+hsl03+hsl04+hsl05+hsl06+hsl07+hsl08+hsl09+hsl10+hsl11+hsl12+hsl13+hsl14+hsl15+hsl16 else 0 end) as decimal(38,2)) as credit_movement,
       cast(sum(hslvt+hsl01+hsl02+hsl03+hsl04+hsl05+hsl06+hsl07+hsl08+hsl09+hsl10+hsl11+hsl12+hsl13+hsl14+hsl15+hsl16) as decimal(38,2)) as closing
from gl_totals where rrcty = '0' and rldnr = '0L'
group by bukrs, ryear, racct
"""


def account_period_balances(gl: DataFrame) -> DataFrame:
    """One row per account and period 0..16 with the period amount and the running balance.

    The 17 period sums are aggregated once per account; the running balances
    are plain column additions on that one row and the 17 rows come from an
    ``inline`` of an array, so no window or second shuffle is needed.
    """
    sums = gl.where(actual_leading()).groupBy("bukrs", "ryear", "racct").agg(
        *[F.sum(c).alias(f"p{i}") for i, c in enumerate(HSL_ALL)]
    )
    periods = []
    running = None
    for i in range(len(HSL_ALL)):
        amount = F.col(f"p{i}")
        running = amount if running is None else running + amount
        periods.append(
            F.struct(
                F.lit(i).alias("period"),
                amount.cast(DEC38).alias("amount"),
                running.cast(DEC38).alias("balance"),
            )
        )
    return sums.select("bukrs", "ryear", "racct", F.inline(F.array(*periods)))


ACCOUNT_PERIOD_BALANCES_SQL = """
with base as (
  select bukrs, ryear, racct, p.period,
         case p.period when 0 then hslvt when 1 then hsl01 when 2 then hsl02 when 3 then hsl03
           when 4 then hsl04 when 5 then hsl05 when 6 then hsl06 when 7 then hsl07 when 8 then hsl08
           when 9 then hsl09 when 10 then hsl10 when 11 then hsl11 when 12 then hsl12 when 13 then hsl13
           when 14 then hsl14 when 15 then hsl15 when 16 then hsl16 end as v
  from gl_totals, (select range::int as period from range(17)) p
  where rrcty = '0' and rldnr = '0L'
), amounts as (
  select bukrs, ryear, racct, period, sum(v) as amount from base group by all
)
select bukrs, ryear, racct, period, cast(amount as decimal(38,2)) as amount,
       cast(sum(amount) over (partition by bukrs, ryear, racct order by period) as decimal(38,2)) as balance
from amounts
"""


def carry_forward_check(gl: DataFrame, first_year: int = 2020, last_year: int = 2026) -> DataFrame:
    """Balance-sheet accounts whose opening balance differs from the previous year's closing.

    Per (company, account, year) the opening and closing are aggregated once.
    Each aggregate row then speaks for two years -- its own opening and the
    next year's previous closing -- and one more aggregate lines them up, so a
    missing year counts as zero without any join.
    """
    per_year = (
        gl.where(actual_leading() & F.substring("racct", 1, 1).isin("1", "2", "3"))
        .groupBy("bukrs", "racct", "ryear")
        .agg(F.sum("hslvt").alias("opening"), F.sum(hsl_total()).alias("closing"))
    )
    zero = F.lit(0).cast(DEC38)
    as_current = per_year.select("bukrs", "racct", "ryear", F.col("opening").cast(DEC38).alias("opening"),
                                 zero.alias("previous_closing"))
    as_next = per_year.select("bukrs", "racct", (F.col("ryear") + 1).alias("ryear"), zero.alias("opening"),
                              F.col("closing").cast(DEC38).alias("previous_closing"))
    lined = (
        as_current.unionByName(as_next)
        .where(F.col("ryear").between(first_year, last_year))
        .groupBy("bukrs", "racct", "ryear")
        .agg(F.sum("opening").alias("opening"), F.sum("previous_closing").alias("previous_closing"))
    )
    return lined.where(F.col("opening") != F.col("previous_closing")).select(
        "bukrs", "racct", "ryear",
        F.col("opening").cast(DEC38).alias("opening"),
        F.col("previous_closing").cast(DEC38).alias("previous_closing"),
        (F.col("opening") - F.col("previous_closing")).cast(DEC38).alias("difference"),
    )


CARRY_FORWARD_CHECK_SQL = """
with y as (
  select bukrs, racct, ryear, sum(hslvt) as opening,
         sum(hslvt+hsl01+hsl02+hsl03+hsl04+hsl05+hsl06+hsl07+hsl08+hsl09+hsl10+hsl11+hsl12+hsl13+hsl14+hsl15+hsl16) as closing
  from gl_totals
  where rrcty = '0' and rldnr = '0L' and substr(racct, 1, 1) in ('1', '2', '3')
  group by all
), keys as (
  select bukrs, racct, ryear from y union select bukrs, racct, ryear + 1 from y
)
select k.bukrs, k.racct, k.ryear,
       cast(coalesce(c.opening, 0) as decimal(38,2)) as opening,
       cast(coalesce(p.closing, 0) as decimal(38,2)) as previous_closing,
       cast(coalesce(c.opening, 0) - coalesce(p.closing, 0) as decimal(38,2)) as difference
from keys k
left join y c on c.bukrs = k.bukrs and c.racct = k.racct and c.ryear = k.ryear
left join y p on p.bukrs = k.bukrs and p.racct = k.racct and p.ryear = k.ryear - 1
where k.ryear between 2020 and 2026 and coalesce(c.opening, 0) <> coalesce(p.closing, 0)
"""


def currency_consistency_check(gl: DataFrame, local_currency: str = "BRL") -> DataFrame:
    """Local-currency rows whose transaction and local amounts differ in some period."""
    differs = F.lit(False)
    for t, h in zip(TSL_ALL, HSL_ALL):
        differs = differs | ~F.col(t).eqNullSafe(F.col(h))
    return (
        gl.where(F.col("rtcur") == local_currency)
        .groupBy("bukrs")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(differs, 1)).alias("inconsistent"))
    )


CURRENCY_CONSISTENCY_CHECK_SQL = """
select bukrs, count(*) as rows,
       count(*) filter (where tslvt is distinct from hslvt or tsl01 is distinct from hsl01 or tsl02 is distinct from hsl02
         or tsl03 is distinct from hsl03 or tsl04 is distinct from hsl04 or tsl05 is distinct from hsl05
         or tsl06 is distinct from hsl06 or tsl07 is distinct from hsl07 or tsl08 is distinct from hsl08
         or tsl09 is distinct from hsl09 or tsl10 is distinct from hsl10 or tsl11 is distinct from hsl11
         or tsl12 is distinct from hsl12 or tsl13 is distinct from hsl13 or tsl14 is distinct from hsl14
         or tsl15 is distinct from hsl15 or tsl16 is distinct from hsl16) as inconsistent
from gl_totals where rtcur = 'BRL' group by bukrs
"""


def sign_consistency_check(gl: DataFrame) -> DataFrame:
    """Rows whose amounts carry a sign opposite to their debit/credit indicator."""
    any_negative = F.lit(False)
    any_positive = F.lit(False)
    for c in HSL_ALL:
        any_negative = any_negative | (F.col(c) < 0)
        any_positive = any_positive | (F.col(c) > 0)
    flagged = ((F.col("drcrk") == "S") & any_negative) | ((F.col("drcrk") == "H") & any_positive)
    return gl.groupBy("bukrs", "ryear").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(flagged, 1)).alias("flagged")
    )


SIGN_CONSISTENCY_CHECK_SQL = """
select bukrs, ryear, count(*) as rows,
       count(*) filter (where (drcrk = 'S' and least(hslvt,hsl01,hsl02,hsl03,hsl04,hsl05,hsl06,hsl07,hsl08,hsl09,hsl10,hsl11,hsl12,hsl13,hsl14,hsl15,hsl16) < 0)
                           or (drcrk = 'H' and greatest(hslvt,hsl01,hsl02,hsl03,hsl04,hsl05,hsl06,hsl07,hsl08,hsl09,hsl10,hsl11,hsl12,hsl13,hsl14,hsl15,hsl16) > 0)) as flagged
from gl_totals group by bukrs, ryear
"""


def year_over_year_movement(gl: DataFrame) -> DataFrame:
    """Each year's movement per company and account beside the previous year's.

    After the per-year aggregate each account has at most one row per year, so
    the window that finds the previous year works on aggregated rows only.
    """
    from pyspark.sql import Window

    per_year = gl.where(actual_leading()).groupBy("bukrs", "racct", "ryear").agg(
        F.sum(hsl_movement()).alias("movement")
    )
    w = Window.partitionBy("bukrs", "racct").orderBy("ryear")
    prev_year = F.lag("ryear").over(w)
    prev_mv = F.lag("movement").over(w)
    previous = F.when(prev_year == F.col("ryear") - 1, prev_mv)
    return per_year.select(
        "bukrs", "racct", "ryear",
        F.col("movement").cast(DEC38).alias("movement"),
        previous.cast(DEC38).alias("previous_movement"),
    ).withColumn("change", (F.col("movement") - F.col("previous_movement")).cast(DEC38))


YEAR_OVER_YEAR_MOVEMENT_SQL = """
with y as (
  select bukrs, racct, ryear,
         sum(hsl01+hsl02+hsl03+hsl04+hsl05+hsl06+hsl07+hsl08+hsl09+hsl10+hsl11+hsl12+hsl13+hsl14+hsl15+hsl16) as movement
  from gl_totals where rrcty = '0' and rldnr = '0L' group by all
)
select c.bukrs, c.racct, c.ryear, cast(c.movement as decimal(38,2)) as movement,
       cast(p.movement as decimal(38,2)) as previous_movement,
       cast(c.movement - p.movement as decimal(38,2)) as change
from y c left join y p on p.bukrs = c.bukrs and p.racct = c.racct and p.ryear = c.ryear - 1
"""


def heavy_accounts(gl: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``min_share`` of all ledger-total rows, with their share.

    The shares are exact: a per-account count (partially aggregated in every
    task) over the table's row count, which Parquet answers from file footers.
    """
    total = gl.count()
    if total == 0:
        return gl.sparkSession.createDataFrame([], "racct string, est_share double")
    counts = gl.groupBy("racct").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "racct", (F.col("n") / F.lit(float(total))).alias("est_share")
    )


def totals_by_business_unit(gl: DataFrame, units: DataFrame) -> DataFrame:
    """Movement per company, year and decoded business unit; unknown codes stay as their own group.

    The lookup joins after the aggregate, on one row per group instead of one per ledger row.
    """
    per_unit = (
        gl.where(actual_leading())
        .groupBy("bukrs", "ryear", unit_code(F.col("rbusa")).alias("unit_code"))
        .agg(F.sum(hsl_movement()).alias("movement"))
    )
    lookup = broadcast_if_small(units.select(F.col("code").alias("unit_code"), "txt"))
    return per_unit.join(lookup, "unit_code", "left").select(
        "bukrs", "ryear", "unit_code", "txt", F.col("movement").cast(DEC38).alias("movement")
    )


UNIT_CODE_SQL = "case when regexp_full_match(trim({c}), '[0-9]{{1,4}}') then cast(trim({c}) as bigint) end"

TOTALS_BY_BUSINESS_UNIT_SQL = f"""
with t as (
  select bukrs, ryear, {UNIT_CODE_SQL.format(c='rbusa')} as unit_code,
         sum(hsl01+hsl02+hsl03+hsl04+hsl05+hsl06+hsl07+hsl08+hsl09+hsl10+hsl11+hsl12+hsl13+hsl14+hsl15+hsl16) as movement
  from gl_totals where rrcty = '0' and rldnr = '0L' group by all
)
select t.bukrs, t.ryear, t.unit_code, u.txt, cast(t.movement as decimal(38,2)) as movement
from t left join units u on u.code = t.unit_code
"""


def decode_business_units(gl: DataFrame, units: DataFrame) -> DataFrame:
    """Every ledger-total row with its business unit's name and mnemonic (null when unknown)."""
    lookup = broadcast_if_small(units.select(F.col("code").alias("unit_code"), "txt", "mnm"))
    rows = gl.select(
        "bukrs", "ryear", "racct", "rbusa",
        unit_code(F.col("rbusa")).alias("unit_code"),
        hsl_total().cast("decimal(25,2)").alias("hsl_total"),
    )
    return rows.join(lookup, "unit_code", "left").select(
        "bukrs", "ryear", "racct", "rbusa", "unit_code", "txt", "mnm", "hsl_total"
    )


DECODE_BUSINESS_UNITS_SQL = f"""
select g.bukrs, g.ryear, g.racct, g.rbusa, {UNIT_CODE_SQL.format(c='g.rbusa')} as unit_code, u.txt, u.mnm,
       cast(hslvt+hsl01+hsl02+hsl03+hsl04+hsl05+hsl06+hsl07+hsl08+hsl09+hsl10+hsl11+hsl12+hsl13+hsl14+hsl15+hsl16 as decimal(25,2)) as hsl_total
from gl_totals g left join units u on u.code = {UNIT_CODE_SQL.format(c='g.rbusa')}
"""


def extract_totals_keyed(gl: DataFrame) -> DataFrame:
    """Extract the ledger totals with the constant staging key and summarize it per company and year."""
    keyed = with_staging_key(gl, [])
    return keyed.groupBy("bukrs", "ryear").agg(
        F.max("ID_stg").alias("id_stg"),
        F.count(F.lit(1)).alias("n"),
        F.sum(hsl_total()).cast(DEC38).alias("hsl_total"),
    )


EXTRACT_TOTALS_KEYED_SQL = """
select bukrs, ryear, 1 as id_stg, count(*) as n,
       cast(sum(hslvt+hsl01+hsl02+hsl03+hsl04+hsl05+hsl06+hsl07+hsl08+hsl09+hsl10+hsl11+hsl12+hsl13+hsl14+hsl15+hsl16) as decimal(38,2)) as hsl_total
from gl_totals group by bukrs, ryear
"""


def run_trial_balance(spark: SparkSession, root: str) -> DataFrame:
    return trial_balance(load(spark, root, "gl_totals"))


def run_account_period_balances(spark: SparkSession, root: str) -> DataFrame:
    return account_period_balances(load(spark, root, "gl_totals"))


def run_carry_forward_check(spark: SparkSession, root: str) -> DataFrame:
    return carry_forward_check(load(spark, root, "gl_totals"))


def run_currency_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return currency_consistency_check(load(spark, root, "gl_totals"))


def run_sign_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return sign_consistency_check(load(spark, root, "gl_totals"))


def run_year_over_year_movement(spark: SparkSession, root: str) -> DataFrame:
    return year_over_year_movement(load(spark, root, "gl_totals"))


def run_heavy_accounts(spark: SparkSession, root: str) -> DataFrame:
    return heavy_accounts(load(spark, root, "gl_totals"))


def run_totals_by_business_unit(spark: SparkSession, root: str) -> DataFrame:
    return totals_by_business_unit(load(spark, root, "gl_totals"), load(spark, root, "units"))


def run_decode_business_units(spark: SparkSession, root: str) -> DataFrame:
    return decode_business_units(load(spark, root, "gl_totals"), load(spark, root, "units"))


def run_extract_totals_keyed(spark: SparkSession, root: str) -> DataFrame:
    return extract_totals_keyed(load(spark, root, "gl_totals"))

"""Financial-statement structures: account ranges, the item tree, rollups and captions.

Statement versions, items and ranges are small dimension tables; the ledger
totals and the account master are the large inputs. Range tables are
broadcast after a measured size check (``operators.ranges``), and item trees
are resolved once into an ancestor closure (``operators.hierarchy``) that
rollups join against, so amounts climb the whole tree with one join and one
aggregate instead of one pass per level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.functions.ledger import actual_leading, hsl_movement, hsl_total
from lakestage.functions.text import clean_text, trim_ws
from lakestage.operators.hierarchy import ancestor_closure
from lakestage.operators.ranges import within_ranges
from lakestage.operators.sizing import broadcast_if_small
from lakestage.plans.tables import load

DEC38 = "decimal(38,2)"


def _ranges(fs_item_accounts: DataFrame) -> DataFrame:
    return fs_item_accounts.select(
        "versn", "ergsl", F.col("ktopl").alias("r_ktopl"), "vonkt", "bilkt",
        (F.col("soll") == "X").alias("takes_debit"), (F.col("haben") == "X").alias("takes_credit"),
    )


def fs_item_account_assignment(fs_item_accounts: DataFrame, gl_accounts: DataFrame) -> DataFrame:
    """Accounts of each chart assigned to every statement item whose range holds them."""
    accounts = gl_accounts.select("ktopl", "saknr").distinct()
    hits = within_ranges(accounts, "saknr", _ranges(fs_item_accounts), equi=[("ktopl", "r_ktopl")])
    return hits.groupBy("versn", "ktopl", "saknr", "ergsl").agg(
        F.max("takes_debit").alias("debit"), F.max("takes_credit").alias("credit")
    )


FS_ITEM_ACCOUNT_ASSIGNMENT_SQL = """
select r.versn, a.ktopl, a.saknr, r.ergsl, bool_or(r.soll = 'X') as debit, bool_or(r.haben = 'X') as credit
from (select distinct ktopl, saknr from gl_accounts) a
join fs_item_accounts r on r.ktopl = a.ktopl and r.vonkt <= r.bilkt and a.saknr between r.vonkt and r.bilkt
group by all
"""


def account_balances(gl: DataFrame) -> DataFrame:
    """Balance (carry-forward plus all periods) per account over every company and year."""
    return gl.where(actual_leading()).groupBy("racct").agg(F.sum(hsl_total()).alias("balance"))


def unassigned_accounts(gl: DataFrame, fs_item_accounts: DataFrame) -> DataFrame:
    """Accounts with a non-zero balance that no range of a statement version covers."""
    balances = account_balances(gl).where(F.col("balance") != 0)
    hits = within_ranges(balances, "racct", _ranges(fs_item_accounts), keep_keys=True)
    covered = hits.groupBy("racct", "balance").agg(F.collect_set("versn").alias("covered_by"))
    # Every account is judged under every version: that product is the report before its filter.
    versions = fs_item_accounts.select("versn").distinct()
    return covered.crossJoin(versions).where(~F.array_contains("covered_by", F.col("versn"))).select(
        "versn", "racct", F.col("balance").cast(DEC38).alias("balance")
    )


UNASSIGNED_ACCOUNTS_SQL = """
with b as (
  select racct, sum(hslvt+hsl01+hsl02+hsl03+hsl04+hsl05+hsl06+hsl07+hsl08+hsl09+hsl10+hsl11+hsl12+hsl13+hsl14+hsl15+hsl16) as balance
  from gl_totals where rrcty = '0' and rldnr = '0L' group by racct
), v as (select distinct versn from fs_item_accounts)
select v.versn, b.racct, cast(b.balance as decimal(38,2)) as balance
from b, v
where b.balance <> 0 and not exists (
  select 1 from fs_item_accounts r where r.versn = v.versn and r.vonkt <= r.bilkt and b.racct between r.vonkt and r.bilkt)
"""


def overlapping_account_ranges(fs_item_accounts: DataFrame) -> DataFrame:
    """Pairs of valid ranges of one version that overlap and feed the same balance side.

    Of two overlapping ranges, the one that starts later starts inside the
    other. So each range's start is looked up among the ranges that hold it (see ``operators.ranges``).
    """
    valid = fs_item_accounts.where(F.col("vonkt") <= F.col("bilkt")).select(
        "versn", "ergsl", "vonkt", "bilkt", (F.col("soll") == "X").alias("s"), (F.col("haben") == "X").alias("h")
    ).distinct()
    spans, starts = (valid.select(*[F.col(c).alias(f"{c}_{side}") for c in valid.columns]) for side in "ab")
    pairs = within_ranges(starts, "vonkt_b", spans, "vonkt_a", "bilkt_a", equi=[("versn_b", "versn_a")]).where(
        ((F.col("s_a") & F.col("s_b")) | (F.col("h_a") & F.col("h_b")))
        & ~((F.col("ergsl_a") == F.col("ergsl_b")) & (F.col("vonkt_a") == F.col("vonkt_b")))
    )
    first = F.struct("ergsl_a", "vonkt_a") < F.struct("ergsl_b", "vonkt_b")
    return pairs.select(
        F.col("versn_a").alias("versn"),
        F.when(first, F.col("ergsl_a")).otherwise(F.col("ergsl_b")).alias("ergsl_a"),
        F.when(first, F.col("vonkt_a")).otherwise(F.col("vonkt_b")).alias("vonkt_a"),
        F.when(first, F.col("ergsl_b")).otherwise(F.col("ergsl_a")).alias("ergsl_b"),
        F.when(first, F.col("vonkt_b")).otherwise(F.col("vonkt_a")).alias("vonkt_b"),
    ).distinct()


OVERLAPPING_ACCOUNT_RANGES_SQL = """
with r as (select * from fs_item_accounts where vonkt <= bilkt)
select a.versn, a.ergsl as ergsl_a, a.vonkt as vonkt_a, b.ergsl as ergsl_b, b.vonkt as vonkt_b
from r a join r b on a.versn = b.versn and a.vonkt <= b.bilkt and b.vonkt <= a.bilkt
 and ((a.soll = 'X' and b.soll = 'X') or (a.haben = 'X' and b.haben = 'X'))
 and (a.ergsl < b.ergsl or (a.ergsl = b.ergsl and a.vonkt < b.vonkt))
"""


def fs_hierarchy_paths(fs_items: DataFrame) -> DataFrame:
    """Every item's status and, when its chain reaches a root, the root, depth and path."""
    _, ends = ancestor_closure(fs_items)
    return ends.select(
        F.col("g").alias("versn"), F.col("n").alias("ergsl"), "status", "root",
        F.col("depth").cast("int").alias("depth"),
        F.when(F.col("status") == "ok", F.reverse("chain")).alias("path"),
    )


FS_HIERARCHY_PATHS_SQL = """
with recursive walk(versn, ergsl, cur, parent, depth, path, status) as (
  select versn, ergsl, ergsl, parent, 0, [ergsl], case when parent is null then 'ok' end from fs_items
  union all
  select w.versn, w.ergsl, p.ergsl, p.parent, w.depth + 1, list_prepend(p.ergsl, w.path),
         case when p.ergsl is null then 'orphan' when list_contains(w.path, p.ergsl) then 'cycle'
              when p.parent is null then 'ok' end
  from walk w left join fs_items p on p.versn = w.versn and p.ergsl = w.parent
  where w.status is null
)
select versn, ergsl, status,
       case when status = 'ok' then cur end as root,
       case when status = 'ok' then depth end::int as depth,
       case when status = 'ok' then path end as path
from walk where status is not null
"""


def fs_hierarchy_integrity(fs_items: DataFrame, fs_versions: DataFrame) -> DataFrame:
    """Per statement version: items, roots, orphans, cycle items, depth and whether it has a text."""
    _, ends = ancestor_closure(fs_items)
    per_version = ends.groupBy(F.col("g").alias("versn")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when((F.col("status") == "ok") & (F.col("depth") == 0), 1)).alias("roots"),
        F.count(F.when(F.col("status") == "orphan", 1)).alias("orphan_items"),
        F.count(F.when(F.col("status") == "cycle", 1)).alias("cycle_items"),
        F.max("depth").cast("int").alias("max_depth"),
    )
    texts = fs_versions.select("versn").distinct().withColumn("has_text", F.lit(True))
    versions = fs_items.select("versn").union(fs_versions.select("versn")).distinct()
    zero = F.lit(0).cast("bigint")
    return (
        versions.join(per_version, "versn", "left")
        .join(texts, "versn", "left")
        .select(
            "versn",
            F.coalesce("items", zero).alias("items"),
            F.coalesce("roots", zero).alias("roots"),
            F.coalesce("orphan_items", zero).alias("orphan_items"),
            F.coalesce("cycle_items", zero).alias("cycle_items"),
            "max_depth",
            F.coalesce("has_text", F.lit(False)).alias("has_text"),
        )
    )


def _statement(values: DataFrame, fs_items: DataFrame, ranges: DataFrame, version: str, group_cols: list[str],
               shown: DataFrame) -> DataFrame:
    """The amount of every ``shown`` item for every group of ``values``, over the item's whole subtree.

    A value goes to the item of every range that takes it (debit side > 0, credit side < 0). Groups
    whose values no range takes stay in the joins, so one pass over the ledger also lists the groups.
    """
    hits = within_ranges(values, "racct", _ranges(ranges.where(F.col("versn") == version)), keep_keys=True)
    takes = (F.col("takes_debit") & (F.col("value") > 0)) | (F.col("takes_credit") & (F.col("value") < 0))
    received = hits.select(*group_cols, "value", F.when(takes, F.col("ergsl")).alias("taker"))
    pairs, _ = ancestor_closure(fs_items.where(F.col("versn") == version))
    closure = broadcast_if_small(pairs.select(F.col("n").alias("taker"), F.col("a").alias("ancestor")))
    amounts = received.join(closure, "taker", "left").groupBy(*group_cols, "ancestor").agg(F.sum("value").alias("amount"))
    entry = F.when(F.col("ancestor").isNotNull(), F.struct("ancestor", "amount"))
    per_group = amounts.groupBy(*group_cols).agg(F.map_from_entries(F.collect_list(entry)).alias("amounts"))
    # A statement shows all its items for every group.
    return per_group.crossJoin(shown.select("ergsl").distinct()).select(
        *group_cols, "ergsl", F.coalesce(F.try_element_at("amounts", F.col("ergsl")), F.lit(0)).cast(DEC38).alias("amount")
    )


def fs_statement_rollup(gl: DataFrame, fs_items: DataFrame, fs_item_accounts: DataFrame,
                        version: str = "BRGA", year: int = 2025) -> DataFrame:
    """Balance sheet and income statement per company for one year, summed up the item tree."""
    rows = gl.where(actual_leading() & (F.col("ryear") == year))
    balances = rows.groupBy("bukrs", "racct").agg(F.sum(hsl_total()).alias("value"))
    return _statement(balances, fs_items, fs_item_accounts, version, ["bukrs"], fs_items.where(F.col("versn") == version))


def income_statement_by_company(gl: DataFrame, fs_items: DataFrame, fs_item_accounts: DataFrame,
                                version: str = "DRE1", max_level: int = 1) -> DataFrame:
    """Income statement per company and year at the top levels of a P&L statement version."""
    movements = gl.where(actual_leading()).groupBy("bukrs", "ryear", "racct").agg(F.sum(hsl_movement()).alias("value"))
    shown = fs_items.where((F.col("versn") == version) & (F.col("stufe") <= max_level))
    return _statement(movements, fs_items, fs_item_accounts, version, ["bukrs", "ryear"], shown)


def first_text(texts: DataFrame, keys: list[str], text_col: str, languages: list[str],
                type_col: str | None = None, types: list[str] | None = None) -> DataFrame:
    """Per key (and text type) the first language, in preference order, with a non-blank text."""
    order = F.lit(len(languages))
    for i, lang in reversed(list(enumerate(languages))):
        order = F.when(F.col("spras") == lang, F.lit(i)).otherwise(order)
    usable = texts.where(F.col("spras").isin(*languages) & (trim_ws(F.col(text_col)) != ""))
    pick = F.struct(order.alias("o"), F.col(text_col).alias("t"))
    if type_col is None:
        return usable.groupBy(*keys).agg(F.min(pick)["t"].alias("text"))
    return usable.where(F.col(type_col).isin(*types)).groupBy(*keys).agg(
        *[F.min(F.when(F.col(type_col) == ty, pick))["t"].alias(f"text_{ty}") for ty in types]
    )


def fs_item_captions(fs_items: DataFrame, fs_item_texts: DataFrame, languages=("P", "E")) -> DataFrame:
    """Every item's caption ('K') and total-line text ('E'), by language preference, cleaned."""
    chosen = first_text(fs_item_texts, ["versn", "ergsl"], "txt45", list(languages), "txtyp", ["K", "E"])
    return fs_items.join(chosen, ["versn", "ergsl"], "left").select(
        "versn", "ergsl", "stufe", "seqno",
        clean_text(F.col("text_K")).alias("caption"),
        clean_text(F.col("text_E")).alias("total_text"),
    )


FS_ITEM_CAPTIONS_SQL = """
with t as (
  select versn, ergsl, txtyp, txt45, case spras when 'P' then 0 else 1 end as o
  from fs_item_texts where spras in ('P', 'E') and trim(txt45) <> ''
), k as (
  select versn, ergsl, arg_min(txt45, o) filter (where txtyp = 'K') as cap, arg_min(txt45, o) filter (where txtyp = 'E') as tot
  from t group by versn, ergsl
)
select i.versn, i.ergsl, i.stufe, i.seqno, nfc_normalize(trim(k.cap)) as caption, nfc_normalize(trim(k.tot)) as total_text
from fs_items i left join k on k.versn = i.versn and k.ergsl = i.ergsl
"""


def account_dimension(gl_accounts: DataFrame, gl_account_texts: DataFrame, account_groups: DataFrame,
                      languages=("P", "E", "D"), group_languages=("P", "E")) -> DataFrame:
    """The GL account dimension with description and group name chosen by language, cleaned."""
    descriptions = first_text(gl_account_texts, ["ktopl", "saknr"], "txt50", list(languages))
    groups = broadcast_if_small(
        first_text(account_groups, ["ktopl", "ktoks"], "txt30", list(group_languages)).withColumnRenamed(
            "text", "group_text"
        )
    )
    return (
        gl_accounts.join(descriptions, ["ktopl", "saknr"], "left")
        .join(groups, ["ktopl", "ktoks"], "left")
        .select(
            "ktopl", "saknr", "ktoks",
            clean_text(F.col("text")).alias("description"),
            clean_text(F.col("group_text")).alias("group_name"),
            (F.col("xbilk") == "X").alias("is_balance_sheet"),
            (F.col("xloev") == "X").alias("deleted"),
        )
    )


ACCOUNT_DIMENSION_SQL = """
with d as (
  select ktopl, saknr, arg_min(txt50, case spras when 'P' then 0 when 'E' then 1 else 2 end) as txt
  from gl_account_texts where spras in ('P', 'E', 'D') and trim(txt50) <> '' group by all
), g as (
  select ktopl, ktoks, arg_min(txt30, case spras when 'P' then 0 else 1 end) as txt
  from account_groups where spras in ('P', 'E') and trim(txt30) <> '' group by all
)
select a.ktopl, a.saknr, a.ktoks, nfc_normalize(trim(d.txt)) as description, nfc_normalize(trim(g.txt)) as group_name,
       a.xbilk = 'X' as is_balance_sheet, a.xloev = 'X' as deleted
from gl_accounts a left join d on d.ktopl = a.ktopl and d.saknr = a.saknr
left join g on g.ktopl = a.ktopl and g.ktoks = a.ktoks
"""


def account_text_coverage(gl_accounts: DataFrame, gl_account_texts: DataFrame, languages=("P", "E", "D")) -> DataFrame:
    """Per chart and language: accounts, those with a usable description, and those missing one."""
    accounts = gl_accounts.select("ktopl", "saknr")
    described = (
        gl_account_texts.where(F.col("spras").isin(*languages) & (trim_ws(F.col("txt50")) != ""))
        .select("ktopl", "saknr", "spras")
        .distinct()
        .join(accounts, ["ktopl", "saknr"], "inner")
        .groupBy("ktopl", "spras")
        .agg(F.count(F.lit(1)).alias("described"))
    )
    per_chart = accounts.groupBy("ktopl").agg(F.count(F.lit(1)).alias("accounts"))
    grid = per_chart.select("ktopl", F.explode(F.array(*[F.lit(x) for x in languages])).alias("spras"), "accounts")
    return grid.join(described, ["ktopl", "spras"], "left").select(
        "ktopl", "spras", "accounts",
        F.coalesce("described", F.lit(0).cast("bigint")).alias("described"),
        (F.col("accounts") - F.coalesce("described", F.lit(0).cast("bigint"))).alias("missing"),
    )


ACCOUNT_TEXT_COVERAGE_SQL = """
with l as (select unnest(['P', 'E', 'D']) as spras),
c as (select ktopl, count(*) as accounts from gl_accounts group by ktopl)
select c.ktopl, l.spras, c.accounts,
       (select count(*) from gl_accounts a where a.ktopl = c.ktopl and exists (
          select 1 from gl_account_texts t where t.ktopl = a.ktopl and t.saknr = a.saknr and t.spras = l.spras
            and trim(t.txt50) <> '')) as described,
       c.accounts - (select count(*) from gl_accounts a where a.ktopl = c.ktopl and exists (
          select 1 from gl_account_texts t where t.ktopl = a.ktopl and t.saknr = a.saknr and t.spras = l.spras
            and trim(t.txt50) <> '')) as missing
from c, l
"""


def run_fs_item_account_assignment(spark: SparkSession, root: str) -> DataFrame:
    return fs_item_account_assignment(load(spark, root, "fs_item_accounts"), load(spark, root, "gl_accounts"))


def run_unassigned_accounts(spark: SparkSession, root: str) -> DataFrame:
    return unassigned_accounts(load(spark, root, "gl_totals"), load(spark, root, "fs_item_accounts"))


def run_overlapping_account_ranges(spark: SparkSession, root: str) -> DataFrame:
    return overlapping_account_ranges(load(spark, root, "fs_item_accounts"))


def run_fs_hierarchy_paths(spark: SparkSession, root: str) -> DataFrame:
    return fs_hierarchy_paths(load(spark, root, "fs_items"))


def run_fs_hierarchy_integrity(spark: SparkSession, root: str) -> DataFrame:
    return fs_hierarchy_integrity(load(spark, root, "fs_items"), load(spark, root, "fs_versions"))


def run_fs_statement_rollup(spark: SparkSession, root: str) -> DataFrame:
    return fs_statement_rollup(load(spark, root, "gl_totals"), load(spark, root, "fs_items"),
                               load(spark, root, "fs_item_accounts"))


def run_income_statement_by_company(spark: SparkSession, root: str) -> DataFrame:
    return income_statement_by_company(load(spark, root, "gl_totals"), load(spark, root, "fs_items"),
                                       load(spark, root, "fs_item_accounts"))


def run_fs_item_captions(spark: SparkSession, root: str) -> DataFrame:
    return fs_item_captions(load(spark, root, "fs_items"), load(spark, root, "fs_item_texts"))


def run_account_dimension(spark: SparkSession, root: str) -> DataFrame:
    return account_dimension(load(spark, root, "gl_accounts"), load(spark, root, "gl_account_texts"),
                             load(spark, root, "account_groups"))


def run_account_text_coverage(spark: SparkSession, root: str) -> DataFrame:
    return account_text_coverage(load(spark, root, "gl_accounts"), load(spark, root, "gl_account_texts"))


_WALK_SQL = """
walk(versn, ergsl, anc, parent, path) as (
  select versn, ergsl, ergsl, parent, [ergsl] from fs_items where versn = '{v}'
  union all
  select w.versn, w.ergsl, p.ergsl, p.parent, list_append(w.path, p.ergsl)
  from walk w join fs_items p on p.versn = w.versn and p.ergsl = w.parent
  where not list_contains(w.path, p.ergsl)
)"""

FS_STATEMENT_ROLLUP_SQL = f"""
with recursive {_WALK_SQL.format(v='BRGA')},
sel as (select * from gl_totals where rrcty = '0' and rldnr = '0L' and ryear = 2025),
bal as (select bukrs, racct,
          sum(hslvt+hsl01+hsl02+hsl03+hsl04+hsl05+hsl06+hsl07+hsl08+hsl09+hsl10+hsl11+hsl12+hsl13+hsl14+hsl15+hsl16) as v
        from sel group by all),
r as (select * from fs_item_accounts where versn = 'BRGA' and vonkt <= bilkt),
recv as (select b.bukrs, r.ergsl, b.v from bal b join r on b.racct between r.vonkt and r.bilkt
         where (r.soll = 'X' and b.v > 0) or (r.haben = 'X' and b.v < 0)),
amt as (select recv.bukrs, w.anc as ergsl, sum(recv.v) as amount from recv join walk w on w.ergsl = recv.ergsl group by all),
co as (select distinct bukrs from sel),
it as (select ergsl from fs_items where versn = 'BRGA')
select co.bukrs, it.ergsl, cast(coalesce(amt.amount, 0) as decimal(38,2)) as amount
from co cross join it left join amt on amt.bukrs = co.bukrs and amt.ergsl = it.ergsl
"""

INCOME_STATEMENT_BY_COMPANY_SQL = f"""
with recursive {_WALK_SQL.format(v='DRE1')},
sel as (select * from gl_totals where rrcty = '0' and rldnr = '0L'),
mv as (select bukrs, ryear, racct,
          sum(hsl01+hsl02+hsl03+hsl04+hsl05+hsl06+hsl07+hsl08+hsl09+hsl10+hsl11+hsl12+hsl13+hsl14+hsl15+hsl16) as v
       from sel group by all),
r as (select * from fs_item_accounts where versn = 'DRE1' and vonkt <= bilkt),
recv as (select m.bukrs, m.ryear, r.ergsl, m.v from mv m join r on m.racct between r.vonkt and r.bilkt
         where (r.soll = 'X' and m.v > 0) or (r.haben = 'X' and m.v < 0)),
amt as (select recv.bukrs, recv.ryear, w.anc as ergsl, sum(recv.v) as amount
        from recv join walk w on w.ergsl = recv.ergsl group by all),
per as (select distinct bukrs, ryear from sel),
it as (select ergsl from fs_items where versn = 'DRE1' and stufe <= 1)
select per.bukrs, per.ryear, it.ergsl, cast(coalesce(amt.amount, 0) as decimal(38,2)) as amount
from per cross join it left join amt on amt.bukrs = per.bukrs and amt.ryear = per.ryear and amt.ergsl = it.ergsl
"""

FS_HIERARCHY_INTEGRITY_SQL = f"""
with recursive walk(versn, ergsl, cur, parent, depth, path, status) as (
  select versn, ergsl, ergsl, parent, 0, [ergsl], case when parent is null then 'ok' end from fs_items
  union all
  select w.versn, w.ergsl, p.ergsl, p.parent, w.depth + 1, list_prepend(p.ergsl, w.path),
         case when p.ergsl is null then 'orphan' when list_contains(w.path, p.ergsl) then 'cycle'
              when p.parent is null then 'ok' end
  from walk w left join fs_items p on p.versn = w.versn and p.ergsl = w.parent
  where w.status is null
), ends as (select * from walk where status is not null),
per as (
  select versn, count(*) as items, count(*) filter (where status = 'ok' and depth = 0) as roots,
         count(*) filter (where status = 'orphan') as orphan_items, count(*) filter (where status = 'cycle') as cycle_items,
         (max(depth) filter (where status = 'ok'))::int as max_depth
  from ends group by versn
), v as (select versn from fs_items union select versn from fs_versions)
select v.versn, coalesce(items, 0) as items, coalesce(roots, 0) as roots, coalesce(orphan_items, 0) as orphan_items,
       coalesce(cycle_items, 0) as cycle_items, max_depth,
       exists (select 1 from fs_versions f where f.versn = v.versn) as has_text
from v left join per on per.versn = v.versn
"""

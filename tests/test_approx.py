"""Estimating jobs against exact answers from DuckDB, within their stated error."""

import os

from helpers import duck
from lakestage.plans import ledger, receivables, reconciliation


def test_heavy_accounts(spark, sf):
    con = duck(sf)
    exact = dict(con.execute(
        "select racct, count(*) / (select count(*) from gl_totals) from gl_totals group by racct").fetchall())
    got = {r.racct: r.est_share for r in ledger.run_heavy_accounts(spark, sf).collect()}
    assert {a for a, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[a] >= 0.009 and abs(s - exact[a]) <= 0.05 * exact[a] for a, s in got.items())


def test_amount_quantiles_within_rank_error(spark, sf):
    con = duck(sf)
    values = {}
    for bukrs, v in con.execute("select bukrs, dmbtr::double from receivable_items where dmbtr is not null").fetchall():
        values.setdefault(bukrs, []).append(v)
    for r in receivables.run_approx_amount_quantiles(spark, sf).collect():
        vs = sorted(values[r.bukrs])
        n = len(vs)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and any((q - 0.01) * n <= k <= (q + 0.01) * n + 1 for k in ranks), (r.bukrs, q)


def test_distinct_customers_within_five_percent(spark, sf):
    con = duck(sf)
    exact = {(b, m): n for b, m, n in con.execute(
        "select bukrs, date_trunc('month', budat)::date, count(distinct kunnr) from receivable_items "
        "where shkzg = 'S' group by all").fetchall()}
    got = {(r.bukrs, r.month): r.est_customers for r in receivables.run_approx_distinct_customers_by_month(spark, sf).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _key(row):
    return tuple("<null>" if v is None else v for v in row)


def test_sampled_missing_rate_close_for_large_companies(spark, data_dir):
    import pandas as pd

    sf = os.path.join(data_dir, "sf0.1")
    source = pd.read_parquet(os.path.join(sf, "receivable_items.parquet"), dtype_backend="numpy_nullable")
    lake = pd.read_parquet(os.path.join(sf, "lake_receivable_items.parquet"), dtype_backend="numpy_nullable")
    parts = [source[c].astype("string") for c in ("bukrs", "belnr", "gjahr", "buzei")]
    source.insert(0, "ID_stg", parts[0] + parts[1] + parts[2] + parts[3])
    source = source.astype(object).where(source.notna(), None)
    lake = lake.astype(object).where(lake.notna(), None)
    lake_rows = {_key(r) for r in lake.itertuples(index=False, name=None)}
    missing = [_key(r) not in lake_rows for r in source.itertuples(index=False, name=None)]
    exact = pd.Series(missing).groupby(source["bukrs"].values).agg(["mean", "size"])
    got = {r.bukrs: r.est_missing_rate for r in reconciliation.run_sampled_missing_rate(spark, sf).collect()}
    for bukrs, row in exact.iterrows():
        if row["size"] >= 5000:
            assert abs(got[bukrs] - row["mean"]) <= 0.01
    assert got

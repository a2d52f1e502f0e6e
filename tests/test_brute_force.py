"""Jobs without a SQL statement, checked against plain-Python computations over the same rows."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from lakestage.plans import receivables, reconciliation

FOLDERS = ["sf0.01", "odd"]


def table_rows(folder, name):
    t = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    return t.column_names, [tuple(r.values()) for r in t.to_pylist()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_conflicting_item_versions(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    cols, rows = table_rows(root, "receivable_items")
    idx = {c: i for i, c in enumerate(cols)}
    key = ["bukrs", "belnr", "gjahr", "buzei", "changed_at"]
    groups = defaultdict(set)
    for r in set(rows):
        groups[tuple(r[idx[k]] for k in key)].add(r)
    want = {}
    for k, distinct in groups.items():
        if len(distinct) > 1:
            differing = [c for c in cols if c not in key and len({r[idx[c]] for r in distinct}) > 1]
            want[k] = (len(distinct), differing)
    got = {tuple(r[:5]): (r.distinct_rows, list(r.columns))
           for r in receivables.run_conflicting_item_versions(spark, root).collect()}
    assert got == want


def concat_key(values):
    if any(v is None for v in values):
        return None
    return "".join(str(v) for v in values)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_version_history_of_a_hot_line_split_over_days(spark, reuse):
    import datetime as dt

    from lakestage.plans.receivables import receivable_version_history

    spark.conf.set("spark.sql.exchange.reuse", reuse)
    base = dt.datetime(2025, 1, 1)
    rows = []
    # One made-up line carries 600 versions (most of the rows); a few other lines carry one or two.
    for i in range(600):
        rows.append(("C1", "0000000001", 2025, 1, base + dt.timedelta(hours=i // 2), dt.date(2025, 2, 1) if i % 2 else None))
    rows += [("C1", f"{n:010d}", 2025, 1, base, None) for n in range(2, 40)]
    rows += [("C2", "0000000002", 2025, 1, base, None), ("C2", "0000000002", 2025, 1, base + dt.timedelta(days=1), None)]
    schema = "bukrs string, belnr string, gjahr int, buzei int, changed_at timestamp_ntz, augdt date"
    df = spark.createDataFrame(rows, schema)
    got = {(r.bukrs, r.belnr, r.version_no): (r.valid_from, r.valid_to, r.is_current, r.augdt)
           for r in receivable_version_history(df).collect()}
    want = {}
    by_key = defaultdict(list)
    for r in set(rows):
        by_key[r[:4]].append(r)
    for key, versions in by_key.items():
        versions.sort(key=lambda r: (r[4], r[5] is not None, r[5] or dt.date.min))
        for i, r in enumerate(versions):
            nxt = versions[i + 1][4] if i + 1 < len(versions) else None
            want[(key[0], key[1], i + 1)] = (r[4], nxt, nxt is None, r[5])
    assert got == want
    spark.conf.unset("spark.sql.exchange.reuse")


def _spark_type(arrow_type):
    import pyarrow as pa

    if pa.types.is_string(arrow_type) or pa.types.is_large_string(arrow_type):
        return "string"
    if pa.types.is_int32(arrow_type):
        return "int"
    if pa.types.is_int64(arrow_type):
        return "bigint"
    if pa.types.is_date32(arrow_type):
        return "date"
    if pa.types.is_timestamp(arrow_type):
        return "timestamp_ntz"
    if pa.types.is_decimal(arrow_type):
        return f"decimal({arrow_type.precision},{arrow_type.scale})"
    return str(arrow_type)


def test_schema_drift_report(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    src = pq.read_schema(os.path.join(root, "receivable_items.parquet"))
    lake = pq.read_schema(os.path.join(root, "lake_receivable_items.parquet"))
    s = {f.name.lower(): (f.name, _spark_type(f.type), i + 1) for i, f in enumerate(src)}
    t = {f.name.lower(): (f.name, _spark_type(f.type), i + 1) for i, f in enumerate(lake)}
    want = {}
    for k in set(s) | set(t):
        a, b = s.get(k), t.get(k)
        status = "lake_only" if a is None else "source_only" if b is None else "same" if a[1] == b[1] else "type_differs"
        want[(a or b)[0]] = (a and a[1], b and b[1], a and a[2], b and b[2], status)
    got = {r.column_name: tuple(r)[1:] for r in reconciliation.run_schema_drift_report(spark, root).collect()}
    assert got == want


def test_publish_receivables_partitioned(spark, data_dir):
    from lakestage.plans import lake

    root = os.path.join(data_dir, "sf0.01")
    cols, rows = table_rows(root, "receivable_items")
    want = Counter(r[cols.index("gjahr")] for r in rows)
    got = {r.gjahr: (r.n, r.files) for r in lake.run_publish_receivables_partitioned(spark, root).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(want)
    assert all(files >= 1 for _, files in got.values())


def test_version_history_property(spark):
    import datetime as dt

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from lakestage.plans.receivables import receivable_version_history

    base = dt.datetime(2025, 1, 1)
    version = st.tuples(st.sampled_from(["1", "2"]), st.integers(0, 5), st.one_of(st.none(), st.integers(0, 2)))
    schema = "bukrs string, belnr string, gjahr int, buzei int, changed_at timestamp_ntz, augdt date"

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(versions=st.lists(version, max_size=25))
    def check(versions):
        rows = [("C1", b, 2025, 1, base + dt.timedelta(hours=9 * h), None if a is None else dt.date(2025, 2, 1 + a))
                for b, h, a in versions]
        got = sorted((r.belnr, r.version_no, r.valid_from, r.valid_to, r.is_current, r.augdt)
                     for r in receivable_version_history(spark.createDataFrame(rows, schema)).collect())
        want = []
        by_key = defaultdict(set)
        for r in rows:
            by_key[r[1]].add(r)
        for belnr, vs in by_key.items():
            ordered = sorted(vs, key=lambda r: (r[4], r[5] is not None, r[5] or dt.date.min))
            for i, r in enumerate(ordered):
                nxt = ordered[i + 1][4] if i + 1 < len(ordered) else None
                want.append((belnr, i + 1, r[4], nxt, nxt is None, r[5]))
        assert got == sorted(want)

    check()

"""Properties over generated rows: self-reconciliation, bag equality and key injectivity."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakestage.functions.keys import json_key, staging_key
from lakestage.operators.reconcile import missing_rows, two_way_counts

SCHEMA = "a string, b int, c string"
text = st.one_of(st.none(), st.text(alphabet="ab1 é", max_size=3))
number = st.one_of(st.none(), st.integers(min_value=-3, max_value=30))
rows = st.lists(st.tuples(text, number, text), max_size=12)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(data=rows)
def test_a_table_reconciles_with_itself(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    assert missing_rows(df, df).count() == 0
    assert two_way_counts(df, df).count() == 0


@SETTINGS
@given(left=rows, right=rows)
def test_two_way_counts_match_bag_difference(spark, left, right):
    got = {tuple(r)[:3]: (r.source_count, r.target_count)
           for r in two_way_counts(spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)).collect()}
    cl, cr = Counter(left), Counter(right)
    want = {k: (cl[k], cr[k]) for k in set(cl) | set(cr) if cl[k] != cr[k]}
    assert got == want
    missing = {tuple(r) for r in missing_rows(spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)).collect()}
    assert missing == set(cl) - set(cr)


@SETTINGS
@given(data=rows)
def test_json_key_never_merges_tuples(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    out = df.select("a", "b", "c", json_key(["a", "b", "c"]).alias("j"), staging_key(["a", "b", "c"]).alias("k")).collect()
    by_json = {}
    for r in out:
        by_json.setdefault(r.j, set()).add((r.a, r.b, r.c))
        if None in (r.a, r.b, r.c):
            assert r.k is None
        else:
            assert r.k == f"{r.a}{r.b}{r.c}"
    assert all(len(tuples) == 1 for tuples in by_json.values())

"""Reconciliation: one-way source-minus-lake, two-way counts and per-key column differences."""

import pytest
from pyspark.sql import functions as F

from lakestage.operators.reconcile import column_diff_by_key, missing_rows, two_way_counts


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "source,target,schema,expected",
    [
        ([(1, "a"), (2, "b")], [(1, "a")], "i int, s string", [(2, "b")]),
        ([(1, "a")], [(1, "z")], "i int, s string", [(1, "a")]),
        ([(1,), (1,)], [(1,), (2,)], "i int", []),
        ([(1,), (1,)], [], "i int", [(1,)]),
        ([(1, None)], [(1, None)], "i int, s string", []),
        ([(float("nan"), -0.0)], [(float("nan"), 0.0)], "a double, b double", []),
        ([("a ",)], [("a",)], "s string", [("a ",)]),
    ],
)
def test_missing_rows(spark, source, target, schema, expected):
    s = spark.createDataFrame(source, schema)
    t = spark.createDataFrame(target, schema)
    assert rows(missing_rows(s, t)) == sorted(expected)


def test_columns_match_by_position(spark):
    s = spark.createDataFrame([(1, 2)], "a int, b int")
    t = spark.createDataFrame([(2, 1)], "b int, a int")
    assert rows(missing_rows(s, t)) == [(1, 2)]


def test_column_count_mismatch_is_an_error(spark):
    s = spark.createDataFrame([(1, 2)], "a int, b int")
    t = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        missing_rows(s, t)


def test_text_against_number_is_refused(spark):
    s = spark.createDataFrame([("001",)], "a string")
    t = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(TypeError):
        missing_rows(s, t)


def test_two_way_counts_is_empty_exactly_for_equal_bags(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "i int, s string")
    b = spark.createDataFrame([(2, None), (1, "x"), (1, "x")], "i int, s string")
    assert two_way_counts(a, b).count() == 0
    c = spark.createDataFrame([(2, None), (1, "x"), (3, "y")], "i int, s string")
    assert rows(two_way_counts(a, c)) == [(1, "x", 2, 1), (3, "y", 0, 1)]


def test_column_diff_by_key(spark):
    schema = "k string, t int, v string, w int"
    s = spark.createDataFrame(
        [("a", 1, "x", 1), ("b", 1, "x", 1), ("c", 1, "x", 1), ("d", 1, "x", 1), ("d", 1, "y", 1), (None, 1, "x", 1)],
        schema,
    )
    t = spark.createDataFrame(
        [("a", 1, "x", 1), ("b", 1, "X", 2), ("e", 1, "x", 1), ("d", 1, "x", 1), (None, 1, "x", 1), ("a", 1, "x", 1)],
        schema,
    )
    got = rows(column_diff_by_key(s, t, ["k", "t"]))
    assert got == [
        ("b", 1, "changed", ["v", "w"]),
        ("c", 1, "missing_in_lake", []),
        ("d", 1, "ambiguous", []),
        ("e", 1, "extra_in_lake", []),
    ]


def test_sampled_rate_ignores_type_width_differences(spark):
    import datetime as dt
    import decimal

    from lakestage.plans.reconciliation import sampled_missing_rate

    schema = ("mandt string, bukrs string, kunnr string, belnr string, gjahr int, buzei int, budat date, "
              "bldat date, cpudt timestamp_ntz, zfbdt date, zbd1t int, shkzg string, dmbtr decimal(13,2), "
              "wrbtr decimal(13,2), waers string, hkont string, gsber string, xblnr string, sgtxt string, "
              "augdt date, augbl string, changed_at timestamp_ntz")
    d, t = dt.date(2025, 1, 1), dt.datetime(2025, 1, 1)
    # Made-up receivable lines; the lake copy stores fiscal year and line as bigint.
    rows = [("100", "C1", "K", f"{i:010d}", 2025, 1, d, d, t, d, 30, "S", decimal.Decimal("1.00"),
             decimal.Decimal("1.00"), "BRL", "1", "0001", None, None, None, None, t) for i in range(400)]
    source = spark.createDataFrame(rows, schema)
    lake = source.select(
        F.concat("bukrs", "belnr", F.col("gjahr").cast("string"), F.col("buzei").cast("string")).alias("ID_stg"),
        *[F.col(c).cast("bigint").alias(c) if c in ("gjahr", "buzei") else F.col(c) for c in source.columns])
    got = sampled_missing_rate(source, lake, fraction=0.5).collect()
    assert got and all(r.est_missing_rate == 0.0 for r in got)

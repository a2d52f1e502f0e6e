"""Range joins and overlapping ranges against plain comparisons."""


def test_range_join_matches_a_plain_comparison(spark):
    from lakestage.operators.ranges import within_ranges

    keys = spark.createDataFrame(
        [(k,) for k in ["1100000001", "1105000000", "11A0000000", "11", "2999999999", "5000000000", "", None, "A1"]],
        "acct string",
    )
    ranges = spark.createDataFrame(
        [("r1", "1100000000", "1104999999"), ("r2", "1100000000", "1200000000"), ("r3", "2000000000", "2999999999"),
         ("r4", "3000000000", "1000000000"), ("r5", "1", "12"), ("r6", "A0", "B0"), ("r7", "0", "9")],
        "item string, vonkt string, bilkt string",
    )
    got = sorted((r.acct, r.item) for r in within_ranges(keys, "acct", ranges).collect())
    want = sorted(
        (k, item)
        for (k,) in keys.collect()
        for item, lo, hi in ranges.collect()
        if k is not None and lo <= hi and lo <= k <= hi
    )
    assert got == want


def test_overlapping_ranges_match_all_pairs(spark):
    from lakestage.plans.statements import overlapping_account_ranges

    # Made-up ranges: nested, touching, inverted, one-sided, lettered bounds, two versions.
    rows = [
        ("V", "A", "1100000000", "1199999999", "X", ""), ("V", "B", "1150000000", "1300000000", "X", "X"),
        ("V", "C", "1199999999", "1199999999", "X", ""), ("V", "D", "1300000000", "1400000000", "", "X"),
        ("V", "E", "1500000000", "1400000000", "X", "X"), ("V", "F", "11A0", "11B0", "X", ""),
        ("V", "G", "1100000000", "1100000000", "", "X"), ("W", "A", "1100000000", "1199999999", "X", ""),
        ("W", "B", "1000000000", "1100000000", "X", ""),
    ]
    df = spark.createDataFrame(rows, "versn string, ergsl string, vonkt string, bilkt string, soll string, haben string")
    got = sorted(tuple(r) for r in overlapping_account_ranges(df).collect())
    valid = [r for r in rows if r[2] <= r[3]]
    want = set()
    for a in valid:
        for b in valid:
            if a[0] == b[0] and (a[1], a[2]) < (b[1], b[2]) and a[2] <= b[3] and b[2] <= a[3]:
                if (a[4] == "X" and b[4] == "X") or (a[5] == "X" and b[5] == "X"):
                    want.add((a[0], a[1], a[2], b[1], b[2]))
    assert got == sorted(want)


def test_range_join_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from lakestage.operators.ranges import within_ranges

    account = st.text(alphabet="0129A", min_size=0, max_size=6)

    @settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(keys=st.lists(st.one_of(st.none(), account), max_size=10),
           ranges=st.lists(st.tuples(account, account), max_size=6))
    def check(keys, ranges):
        k = spark.createDataFrame([(x,) for x in keys], "acct string")
        r = spark.createDataFrame([(f"r{i}", lo, hi) for i, (lo, hi) in enumerate(ranges)],
                                  "item string, vonkt string, bilkt string")
        got = sorted((row.acct, row.item) for row in within_ranges(k, "acct", r).collect())
        want = sorted((x, f"r{i}") for x in keys for i, (lo, hi) in enumerate(ranges)
                      if x is not None and lo <= hi and lo <= x <= hi)
        assert got == want

    check()


def test_every_number_of_a_range_has_exactly_one_of_its_prefixes(spark):
    import random

    from pyspark.sql import functions as F

    from lakestage.operators.ranges import covering_prefixes

    pick = random.Random(4)
    bounds = [("000", "999"), ("120", "120"), ("100", "199"), ("099", "100"), ("001", "998"), ("110", "134")]
    bounds += [tuple(sorted(f"{pick.randrange(1000):03d}" for _ in "ab")) for _ in range(60)]
    found = spark.createDataFrame(bounds, "lo string, hi string").select("lo", "hi", covering_prefixes(F.col("lo"), F.col("hi")).alias("p"))
    for lo, hi, prefixes in found.collect():
        for number in (f"{n:03d}" for n in range(1000)):
            assert sum(number.startswith(p) for p in prefixes) == (lo <= number <= hi), (lo, hi, number, prefixes)
    widest = spark.createDataFrame([("0111111111", "9888888888")], "lo string, hi string")
    assert widest.select(F.size(covering_prefixes(F.col("lo"), F.col("hi")))).first()[0] <= 172


def test_keys_outside_all_ranges_can_be_kept(spark):
    from pyspark.sql import functions as F

    from lakestage.operators.ranges import within_ranges

    keys = spark.range(0, 90_000, 100).select(F.format_string("%010d", "id").alias("acct"))
    ranges = spark.createDataFrame([("a", "0000001000", "0000049999"), ("b", "0000050000", "0000089999")], "item string, vonkt string, bilkt string")
    hits = within_ranges(keys, "acct", ranges, keep_keys=True).groupBy("item").count().collect()
    assert {r.item: r["count"] for r in hits} == {None: 900, "a": 490, "b": 400}
    assert within_ranges(keys, "acct", ranges.limit(0), keep_keys=True).count() == 900
    assert within_ranges(keys, "acct", ranges.limit(0)).count() == 0

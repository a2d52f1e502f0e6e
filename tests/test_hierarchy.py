"""Item trees: paths, orphans and cycles against a brute-force walk over rows the test builds."""

from lakestage.operators.hierarchy import ancestor_closure
from lakestage.plans.statements import fs_hierarchy_integrity, fs_hierarchy_paths

ITEMS = [
    ("V", "r", None), ("V", "a", "r"), ("V", "b", "a"), ("V", "c", "b"),
    ("V", "o", "missing"), ("V", "o2", "o"),
    ("V", "x", "y"), ("V", "y", "x"), ("V", "z", "x"), ("V", "s", "s"),
    ("W", "r", None), ("W", "a", "r"),
]


def brute(items):
    parent = {(v, n): p for v, n, p in items}
    out = {}
    for v, n, _ in items:
        path, cur = [n], n
        while True:
            p = parent[(v, cur)]
            if p is None:
                out[(v, n)] = ("ok", path[0], len(path) - 1, path)
                break
            if (v, p) not in parent:
                out[(v, n)] = ("orphan", None, None, None)
                break
            if p in path:
                out[(v, n)] = ("cycle", None, None, None)
                break
            path.insert(0, p)
            cur = p
    return out


def frame(spark):
    return spark.createDataFrame([(v, n, p, 0, 0) for v, n, p in ITEMS],
                                 "versn string, ergsl string, parent string, stufe int, seqno int")


def test_paths_match_brute_force(spark):
    got = {(r.versn, r.ergsl): (r.status, r.root, r.depth, r.path) for r in fs_hierarchy_paths(frame(spark)).collect()}
    assert got == brute(ITEMS)


def test_integrity_counts(spark):
    versions = spark.createDataFrame([("100", "V", "P"), ("100", "EMPTY", "P")], "mandt string, versn string, spras string")
    got = {r.versn: tuple(r)[1:] for r in fs_hierarchy_integrity(frame(spark), versions).collect()}
    assert got["V"] == (10, 1, 2, 4, 3, True)
    assert got["W"] == (2, 1, 0, 0, 1, False)
    assert got["EMPTY"] == (0, 0, 0, 0, None, True)


def test_closure_lists_each_ancestor_once(spark):
    pairs, _ = ancestor_closure(frame(spark))
    per_node = {}
    for r in pairs.collect():
        per_node.setdefault((r.g, r.n), []).append(r.a)
    assert all(len(v) == len(set(v)) for v in per_node.values())
    assert sorted(per_node[("V", "c")]) == ["a", "b", "c", "r"]
    assert sorted(per_node[("V", "z")]) == ["x", "y", "z"]


def test_deep_chain_and_long_cycle(spark):
    depth = 20
    items = [("D", "n0", None)] + [("D", f"n{i}", f"n{i - 1}") for i in range(1, depth + 1)]
    items += [("D", f"c{i}", f"c{(i + 1) % 12}") for i in range(12)]
    df = spark.createDataFrame([(v, n, p, 0, 0) for v, n, p in items],
                               "versn string, ergsl string, parent string, stufe int, seqno int")
    got = {(r.versn, r.ergsl): (r.status, r.root, r.depth, r.path) for r in fs_hierarchy_paths(df).collect()}
    assert got == brute(items)
    assert got[("D", f"n{depth}")][2] == depth


def test_very_deep_chain_needs_few_rounds(spark):
    depth = 400
    items = [("V", "n0", None)] + [("V", f"n{i}", f"n{i - 1}") for i in range(1, depth + 1)]
    df = spark.createDataFrame([(v, n, p, 0, 0) for v, n, p in items],
                               "versn string, ergsl string, parent string, stufe int, seqno int")
    got = {r.ergsl: (r.status, r.root, r.depth, len(r.path)) for r in fs_hierarchy_paths(df).collect()}
    assert all(got[f"n{i}"] == ("ok", "n0", i, i + 1) for i in range(depth + 1))

"""Links between shingle sets where counts are large and candidates fill several blocks."""

import numpy as np

from lakestage.llm import similar_sets

from .conftest import prose


def test_large_sets_just_below_and_at_the_limit():
    every = np.arange(1_000_013)
    for common, linked in ((850_011, []), (850_012, [(0, 1)])):
        a, b = np.append(every[:common], every[common:925_000]), np.append(every[:common], every[925_000:])
        assert similar_sets.find_links(np.array([len(a), len(b)]), [a, b], [[a[:9], b[:9]]] * 2, 85) == linked


def test_candidates_share_first_shingles_under_every_order():
    sets = [np.arange(100), np.arange(100), np.arange(100)]
    firsts = [[np.array([1]), np.array([1]), np.array([1])], [np.array([2]), np.array([3]), np.array([2])]]
    assert similar_sets.find_links(np.array([100] * 3), sets, firsts, 85) == [(0, 2)]


def test_groups_of_several_blocks(spark, monkeypatch):
    base, other = prose(21, 300).split(), prose(22, 300).split()
    rows = []
    for n in range(70):  # each text differs from the one before it in a word, so only neighbours are alike
        base[4 * n] = f"changed{n}"
        rows.append((n, " ".join(base)))
    rows += [(1000 + n, " ".join(other[:n] + [f"word{n}"] + other[n:])) for n in range(0, 60, 3)]
    rows += [(2000 + n, " ".join(other[:60]) + " " + prose(100 + n, 200)) for n in range(30)]  # a passage alone links nobody
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    expected = {i: 0 if i < 1000 else 1000 if i < 2000 else i for i, _ in rows}
    for block, shingles in ((1024, 1 << 23), (8, 1 << 23), (1024, 2000)):
        monkeypatch.setattr(similar_sets, "BLOCK", block)
        monkeypatch.setattr(similar_sets, "BLOCK_SHINGLES", shingles)
        assert {r.doc_id: r.component_id for r in similar_sets.link_documents(docs).collect()} == expected


def test_near_copies_meet_in_proportion_to_their_number(spark, monkeypatch):
    words, met = prose(23, 300).split(), []

    def counted(df, label):
        out = stored(df, label)
        if label == "tasks":
            met.append(out.count())
        return out

    stored = similar_sets.stored
    monkeypatch.setattr(similar_sets, "stored", counted)
    monkeypatch.setattr(similar_sets, "BLOCK", 8)
    rows = [(n, " ".join(words[: 3 * n] + [f"word{n}"] + words[3 * n :])) for n in range(80)]
    linked = similar_sets.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in linked} == {0}
    assert sum(met) < 4 * len(rows)

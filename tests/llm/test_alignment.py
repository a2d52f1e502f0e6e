"""Aligned tokens and clustered vectors against comparisons of everything with everything."""

import hashlib
import os
from collections import Counter

import numpy as np

from lakestage.llm import centroids, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def spans(ids, octets):
    ends = np.cumsum([len(octets[i]) for i in ids]).tolist()
    return list(zip([0, *ends[:-1]], ends))


def aligned(texts):
    """Each text's figures from comparing all pairs of its tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    octets_a = token_alignment.byte_tokenizer(os.path.join(FOLDER, "byte_bpe_50k.json"))[1]
    octets_b = token_alignment.piece_tokenizer(os.path.join(FOLDER, "piece_bpe_32k.model"))[1]
    found = []
    for text in texts:
        a, b = (library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        if text and any(b"".join(o[i] for i in ids) != (" " + text).encode() for ids, o in ((a, octets_a), (b, octets_b))):
            a, b = [], []
        places_a, places_b = spans(a, octets_a), spans(b, octets_b)
        links = [(x, y) for x, (s, e) in zip(a, places_a) for y, (t, f) in zip(b, places_b) if s < f and t < e]
        ends = sorted({e for _, e in places_a} & {f for _, f in places_b})
        groups = []
        for start, end in zip([0, *ends], ends):
            names = [",".join(str(i) for i, (_, e) in zip(ids, places) if start < e <= end) for ids, places in ((a, places_a), (b, places_b))]
            groups.append("|".join(names))
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    counts = Counter(link for *_, links, _ in found for link in links)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return [
        (n_a, n_b, n_groups, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for n_a, n_b, n_groups, links, digest in found
    ]


def test_alignment_equals_comparing_all_tokens(spark, odd_texts, monkeypatch):
    texts = [t for t in odd_texts if t is None or len(t) < 4000] + ["a <|endoftext|> b <s> </s>", "▁ is lost", "ﬁn    ½", "\ttabs\n\n", "x" * 700]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 1), (1, "repeated id", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a long").repartition(3)
    expected = sorted((repr(r[0]), *figures) for r, figures in zip(rows, aligned([t for _, t, _ in rows])))
    for common in (token_alignment.COMMON_PAIRS, 40, 0):
        found = token_alignment.align(docs, common_pairs=common).drop("n_group_links").collect()
        assert sorted((repr(r[0]), *r[1:]) for r in found) == expected
    assert token_alignment.align(docs.limit(0)).count() == 0


def test_products_in_runs(monkeypatch):
    random = np.random.default_rng(3)
    lengths = random.integers(1, 9, 400)
    ends_a = np.cumsum(lengths)
    ends_b = np.unique(np.append(random.integers(1, ends_a[-1], 300), ends_a[-1]))
    whole = np.concatenate([np.stack(p) for p in token_alignment.overlaps(ends_a, ends_b)], axis=1)
    monkeypatch.setattr(token_alignment, "RUN_BYTES", 20)
    runs = np.concatenate([np.stack(p) for p in token_alignment.overlaps(ends_a, ends_b)], axis=1)
    starts_a, starts_b = np.append(0, ends_a[:-1]), np.append(0, ends_b[:-1])
    every = np.argwhere((starts_a[:, None] < ends_b) & (starts_b < ends_a[:, None])).T
    assert (whole == every).all() and (runs == every).all()


def test_product_of_any_matrices():
    random = np.random.default_rng(4)
    left, right = random.random((30, 20)) < 0.2, random.random((20, 25)) < 0.2
    rows, columns = np.nonzero(left)
    of_row, values = np.nonzero(right)
    bounds = np.searchsorted(of_row, np.arange(21))
    product = np.stack(token_alignment.multiply(rows, columns, bounds, values))
    assert (product == np.stack(np.nonzero(left.astype(int) @ right))).all()


def clustered(rows, k, rounds, dimensions):
    kept = [(i, [int(np.floor(float(x) * 64)) for x in v]) for i, v in rows if v and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{'null' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    vectors = np.array([v for _, v in kept], object)
    centres = vectors[:k].copy()
    for turn in range(rounds + 1):
        distances = np.array([[((v - c) ** 2).sum() for c in centres] for v in vectors])
        own = distances.astype(np.int64).argmin(axis=1)
        if turn < rounds:
            centres = np.array([vectors[own == j].sum(axis=0) // (own == j).sum() if (own == j).any() else c for j, c in enumerate(centres)], object)
    best = distances.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return [(i, j, d, best[own == j].sum(), best.sum(), digests[j]) for (i, _), j, d in zip(kept, own, best)]


def test_clusters_equal_measuring_everything(spark):
    random = np.random.default_rng(5)
    blobs = random.normal(size=(6, 8))
    vectors = (blobs[random.integers(0, 6, 500)] + 0.4 * random.normal(size=(500, 8))).astype(np.float32)
    vectors[40:90] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3, vectors[7].tolist()), (None, vectors[9].tolist()), (900, None), (901, []), (902, [1.0] * 7), (903, [None] * 8), (904, [float("inf")] * 8), (905, [float("nan")] * 8)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, cluster int").repartition(3)
    for k, rounds in ((16, 3), (5, 8), (1, 1)):
        found = centroids.cluster(table, k=k, rounds=rounds, dimensions=8).collect()
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [(i, int(j), int(d), int(e), int(t), h) for i, j, d, e, t, h in clustered(rows, k, rounds, 8)]))
    assert centroids.cluster(table.limit(0), dimensions=8).count() == 0
    few = centroids.cluster(table.where("vec_id < 3"), dimensions=8).collect()
    assert len(few) == 3 and all(r.distance == 0 for r in few)


def test_bounds_save_comparisons():
    random = np.random.default_rng(6)
    vectors = np.concatenate([random.integers(-20, 20, (200, 4)), random.integers(480, 520, (200, 4))])
    history = np.array([[[0] * 4, [500] * 4], [[1] * 4, [499] * 4]])
    import pyarrow as pa

    columns = [pa.array(range(400)), pa.array(vectors.tolist(), pa.list_(pa.int32())), pa.array([0] * 400, pa.int32())]
    columns += [pa.array([0.0] * 400), pa.array([0.0] * 400), pa.array([-1] * 400, pa.int32())]
    batch = pa.record_batch(columns, ["vec_id", "units", "cluster", "near", "next", "measured"])
    for last in (1, 2):
        batch = next(centroids.assign(history[:last])(iter([batch])))
    assert set(batch["measured"].to_pylist()) == {0}  # nothing was measured again

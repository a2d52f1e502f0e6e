"""Document operators against plain versions that compare everything with everything."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakestage.llm import backoff_model, ngrams, packing, personal_data, piece_lattice, quality_rules, repeated_text, resampling, similar_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i != 16), 0) for i in (6, 7, 8, 10, 11, 14, 15, 16)] + [(None, 1, None)], "doc_id long, quality int, toxic int")


def test_rule_figures(docs, labels):
    def figures(text):
        words, windows, covered = WORD.findall(text or ""), Counter(), set()
        windows.update(zip(words, words[1:], words[2:]))
        for i, window in enumerate(zip(words, words[1:], words[2:])):
            if windows[window] > 1:
                covered |= {i, i + 1, i + 2}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed

    found = quality_rules.apply_rules(docs, labels).drop("kept", "score")
    assert rows(found) == sorted(((r.doc_id, *figures(r.text)) for r in docs.collect()), key=str)


def test_bucket_counts_cover_every_ngram(spark, docs):
    # A text made up for the test: white space that parts words, and other blanks that do not.
    odd = spark.createDataFrame([("a\tb\nc\x0bd\x0ce\rf g\x1ch\x85i\u00a0j\u2003k",)], "text string")
    assert odd.select(ngrams.words(F.col("text"))).first()[0] == ["a", "b", "c", "d", "e", "f", "g\x1ch\x85i\u00a0j\u2003k"]
    texts = docs.select("text").union(odd)
    grams = [gram for row in texts.select(ngrams.hashed_ngrams(ngrams.words(F.col("text")))).collect() for gram in row[0]]
    expected = np.bincount([gram % ngrams.BUCKETS for gram in grams], minlength=ngrams.BUCKETS) + 0.5
    assert (ngrams.bucket_counts(texts, 0.5) == expected).all()


def test_no_labels_keep_what_passes_the_rules(docs, labels):
    judged = quality_rules.apply_rules(docs, labels.limit(0)).collect()
    assert all(r.kept == (not r.base_failed) for r in judged)


def test_resampling_keeps_text_like_the_trusted_and_drops_the_rest(spark):
    from tests.llm.conftest import prose

    good = [(i, prose(i, 120)) for i in range(300)]
    bad = [(1000 + i, prose(i, 120).replace(" ", "$$$ ")) for i in range(60)]  # junk made up for the test
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 300, 2)] + [(1000, 0, 0)], "doc_id long, quality int, toxic int")
    kept = resampling.resample(resampling.with_importance(docs, labels)).where("kept").select("document.doc_id").toPandas().doc_id
    assert (kept < 1000).sum() >= 297 and (kept >= 1000).sum() <= 1


def test_toxic_documents_of_good_text_go(spark):
    from tests.llm.conftest import prose

    # Insults made up for the test: two words in texts that are like the others in all else, some of them long.
    insult = lambda i: f" you {('blorp', 'snarg', 'quimble')[i % 3]} and {('snarg', 'quimble', 'blorp')[i % 3]} "
    clean = [(i, prose(i, 120)) for i in range(300)]
    toxic = [(1000 + i, prose(2000 + i, 60) + insult(i) + prose(3000 + i, 3000 if i % 10 == 0 else 60)) for i in range(80)]
    docs = spark.createDataFrame(clean + toxic, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i >= 1000)) for i, _ in (clean + toxic)[::2]], "doc_id long, quality int, toxic int")
    drawn = resampling.resample(resampling.with_importance(docs, labels)).where("kept").select("document.doc_id").toPandas().doc_id
    judged = quality_rules.apply_rules(docs, labels).where("kept").toPandas().doc_id
    for kept in (drawn, judged):
        assert (kept < 1000).sum() >= 295 and (kept >= 1000).sum() == 0


def test_thresholds_come_from_every_trusted_document(spark):
    word = "transform(sequence(1, 12), i -> concat('w', pmod(xxhash64(id, i), 50)))"
    docs = spark.range(30_000).selectExpr("id as doc_id", f"array_join({word}, ' ') as text").repartition(8)
    labels = docs.selectExpr("doc_id", "1 as quality", "0 as toxic")
    scored = resampling.with_importance(docs, labels, deviations=0.0).select("document.doc_id", "importance", "usual")
    found = scored.withColumn("unseen", F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(2)) != 0).toPandas()
    mean = found.importance[found.unseen].mean()
    assert found.importance[found.usual].min() >= mean - 1e-12 and found.importance[~found.usual].max() <= mean + 1e-12


def test_largest_finds_the_kth_value(spark):
    draws = spark.range(1000).select((F.col("id") * 0.37 - 50).alias("draw"))
    for k in (1, 10, 999, 1000):
        assert draws.where(F.col("draw") >= resampling.largest(draws, k)).count() == k


def test_packing_places_every_token_once(docs):
    packed = packing.pack(docs, capacity=64).toPandas()
    import os

    encode = packing.byte_bpe_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert packed.length.sum() == sum(len(encode(r.text or "")) + 1 for r in docs.collect())
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 64
    assert packed.length.sum() >= 0.97 * packed.groupby("sequence_id").padded_length.max().sum()


def test_pieces_of_each_document(spark, odd_texts):
    import os

    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    large = 1152921504606846977  # has no exact floating-point form
    given = [(None if i == 4 else large + i, t) for i, t in enumerate(odd_texts)]
    packed = packing.pack(spark.createDataFrame(given, "doc_id long, text string").coalesce(1), capacity=64)
    found = {}
    for r in packed.orderBy("doc_id", "start").collect():
        found.setdefault(r.doc_id, []).append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    assert set(found) == {i for i, _ in given}
    for i, text in given:
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 1], 0
        for start, length, crc, tokens in found[i]:
            assert (start, tokens, crc) == (at, len(ids), zlib.crc32(np.array(ids[at : at + length], "<u4").tobytes()))
            at += length
        assert at == len(ids)


def test_encoder_equals_the_tokenizers_library(odd_texts):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, library = packing.byte_bpe_encoder(path), Tokenizer.from_file(path)
    for text in [t or "" for t in odd_texts] + ["a  b\n\n c <|endoftext|> x", "<|endoftext|>", "<|endoftext |>", "  ", "don't I'LL 1²３\x85\x85 zz"]:
        assert list(encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_windows_are_filled_as_full_as_the_best_choice():
    assert packing.fill_window({5: 2, 4: 1, 7: 1}, 14) == {5: 2, 4: 1}
    assert packing.fill_window({5: 1}, 4) == {}
    plan = packing.plan_windows({60: 5, 4: 5, 30: 3, 33: 2}, 64)
    used = Counter()
    for content, windows in plan:
        assert sum(k * n for k, n in content.items()) <= 64
        used.update({k: n * windows for k, n in content.items()})
    assert used == {60: 5, 4: 5, 30: 3, 33: 2}


def test_links_between_similar_documents(docs):
    given = [(r.doc_id, WORD.findall((r.text or "").translate(LOWER))) for r in docs.collect()]
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for _, w in given]
    least = [i for i, _ in given]
    smaller = lambda a, b: b if a is None else a if b is None else min(a, b)
    for _ in given:  # spread the smallest id along links until nothing changes
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    least[a] = smaller(least[a], least[b])
    expected = sorted(((i, len(s), m) for (i, _), s, m in zip(given, sets, least)), key=str)
    assert rows(similar_sets.link_documents(docs).select("doc_id", "n_shingles", "component_id")) == expected


def test_one_document_of_each_group_stays(docs):
    kept = similar_sets.one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == 15 and {0, 1, 2, 3, 4, 6, None} <= set(ids) and not {5, 7, 8, 9} & set(ids)


def test_repeated_strings_are_removed_byte_by_byte(docs):
    length, given = 400, [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(data[p : p + length] for _, data in given for p in range(len(data) - length + 1))
    expected = []
    for doc_id, data in given:
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - length + 1):
            if seen[data[p : p + length]] > 1:
                gone[p : p + length] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.append((doc_id, len(data), int(gone.sum()), int((np.diff(np.append(0, gone)) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    found = repeated_text.remove_repeats(docs, length).select("document.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert rows(found) == sorted(expected, key=str)


def test_repeated_passages_of_short_words_are_cut(spark):
    import random

    import corpus_pipeline
    from tests.llm.conftest import prose

    pick = random.Random(5)
    passage = " ".join("".join(pick.choices("abcdefghij", k=3 + i % 2)) for i in range(51))  # made up for the test
    rows = [(i, f"{prose(10 + i, 60)} {passage} {prose(20 + i, 60)}", 0) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert not any(passage[5:-5] in r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect())


#: Identifiers made up for the test.
PERSONAL = [
    "a@b.co_x@d.com e@f.g🙂 +1 (499) 555-6503", "  1.2.3.4.5.6.7.8 999.1.1.1 001.2.3.4", "4754543480058766 4754 5434 8005 8766, 4754--5434",
    "x@y.z@w.v", "1 " * 3000, "😀😀 q@r.st 😀 10.0.0.1", "phone 5.5.5.5\n+12 345 678 9012 34567 8",
]


def test_fixed_patterns_of_personal_data(spark, docs):
    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    digits = lambda v: re.sub("[^0-9]", "", v)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    ]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(PERSONAL, 100)), "doc_id long, text string"))
    expected = []
    for r in texts.collect():
        spans = [[f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, r.text or "") if ok(m[0])] for k, p, ok in rules]
        expected.append((r.doc_id, *map(len, spans), hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest()))
    assert rows(personal_data.summarise(personal_data.find(texts)).drop("spans")) == sorted(expected, key=str)


def test_contexts_lead_to_unseen_identifiers(spark):
    # Numbers and names made up for the test.
    known = [(i, f"please mobile: +44 20 7946 {1000 + i} today") for i in range(20)]
    texts = spark.createDataFrame(known + [(50, "please mobile: 02079461234 soon"), (51, "in room 02079461234x now")], "doc_id long, text string")
    added = {r.doc_id: r.added for r in personal_data.find(texts).collect()}
    assert [tuple(a) for a in added[50]] == [("phone", 15, 26)] and not added[51]
    assert personal_data.mask(texts.where("doc_id < 20")).first().text == "please mobile: <phone> today"


def test_overlapping_personal_data_is_masked_whole(spark):
    # Numbers and names made up for the test.
    texts = ["call +49 170 1234567 99jane@example.com now", "a@b.example and 10.0.0.1", "10.0.0.1@b.example, c@d.example"]
    masked = personal_data.mask(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["call <phone> now", "<email> and <ip>", "<ip>, <email>"]


def test_backoff_model(docs):
    given = [(r.doc_id, [*WORD.findall((r.text or "").translate(LOWER)), None]) for r in docs.collect()]
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 5 == 1
    counts = Counter(w for i, words in given if not held(i) for w in words)
    total = sum(counts.values())
    alone = lambda w: math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1)))
    expected = sorted(((i, held(i), len(w), sum(counts[x] > 0 for x in w), total, round(sum(map(alone, w)), 5)) for i, w in given), key=str)
    scored = backoff_model.score(docs)
    assert rows(scored.drop("score").withColumn("base_score", F.round("base_score", 5))) == expected
    assert scored.where("score > 0 or isnan(score) or score is null").count() == 0


def katz(texts):
    """A backoff model in plain Python: log10 probability of a text's words and end, after checking that every history's probabilities sum to one."""
    words = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip(["<start>", *t], t))
    histories = Counter(h for t in texts for h in ["<start>", *t[:-1]])
    alone = lambda w: (words[w] + 0.5) / (sum(words.values()) + 0.5 * (len(words) + 1))
    have = Counter(pairs.values())
    beyond = 6 * have[6] / have[1]
    assert beyond < 1
    discount = {r: min(1, max(0.1, ((r + 1) * have[r + 1] / have[r] / r - beyond) / (1 - beyond))) for r in range(1, 6) if have[r]}
    after = {}
    for (h, w), n in pairs.items():
        after.setdefault(h, {})[w] = discount.get(n, 1) * n
    weight = {}
    for h, found in after.items():
        used = sum(found.values())
        total = histories[h] + (used >= histories[h] * (1 - 1e-12))
        after[h] = {w: n / total for w, n in found.items()}
        weight[h] = (1 - used / total) / (1 - sum(map(alone, found)))
    probability = lambda h, w: after[h][w] if w in after.get(h, {}) else weight.get(h, 1) * alone(w)
    for h in after:
        assert abs(sum(probability(h, w) for w in [*words, "never seen"]) - 1) < 1e-9
    return lambda t: sum(math.log10(probability(h, w)) for h, w in zip(["<start>", *t], t))


@pytest.mark.parametrize("frequent", [0, 12, 1 << 17])
def test_backoff_scores_equal_a_plain_model(docs, frequent):
    given = [(r.doc_id, [*WORD.findall((r.text or "").translate(LOWER)), "<end>"]) for r in docs.collect()]
    model = katz([t for i, t in given if zlib.crc32(("" if i is None else str(i)).encode()) % 5 != 1])
    found = sorted(((r.doc_id, r.n_tokens, r.score) for r in backoff_model.score(docs, frequent).collect()), key=str)
    expected = sorted(((i, len(t), model(t)) for i, t in given), key=str)
    assert [f[:2] for f in found] == [e[:2] for e in expected]
    assert np.allclose([f[2] for f in found], [e[2] for e in expected], rtol=1e-9)


def test_packed_pairs_are_small():
    random = np.random.default_rng(7)
    hashes = random.integers(1, 1 << 63, 50_000).astype(np.uint64)
    vocabulary = backoff_model.Vocabulary(hashes, 1_000_000 // np.arange(1, 50_001), 1.0)
    words = hashes[np.minimum(random.zipf(1.2, 400_000), 50_000) - 1]
    place, history = vocabulary.places(words)
    pairs, owners, keys = history << 32 | place, np.sort(random.integers(0, 2000, len(words))), random.integers(-9, 1 << 62, 2000)
    dealt = pa.Table.from_batches([backoff_model.dealt(5, pairs, owners, keys, 3)])
    opened = [(pairs, keys[owners]) for _, pairs, keys, owners in backoff_model.opened(dealt)]
    assert sorted(zip(*map(np.concatenate, zip(*opened)))) == sorted(zip(pairs, keys[owners]))
    assert (vocabulary.hashes()[place] == words).all()
    size = sum(len(octets) for c in ("pairs", "owners") for octets in dealt[c].to_pylist())
    assert size < 2 * len(pairs)


@pytest.mark.parametrize("frequent", [0, 12, piece_lattice.FREQUENT])
def test_pieces_equal_the_library_and_decode_to_the_text(spark, odd_texts, frequent):
    texts = [t for t in odd_texts if t is None or len(t) < 3500] + ["  a  b \n\nc ", " lead", "tab\tx " + "ab1" * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = piece_lattice.encode(docs, frequent=frequent).cache()
    library = piece_lattice.load(piece_lattice.model_file(None))
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in piece_lattice.decode(encoded).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_pieces_are_encoded_without_shuffling_for_texts_of_any_length(spark, odd_texts):
    # Texts made up for the test: rare words in many scripts, unknown characters and long words.
    pick = random.Random(5)
    rare = [" ".join("".join(pick.choice("abcdeßéжи日🙂▁\u0378") for _ in range(pick.choice([1, 3, 9, 47, 48, 49]))) for _ in range(400)) for _ in range(5)]
    texts = odd_texts + rare
    encoded = piece_lattice.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    library = piece_lattice.load(piece_lattice.model_file(None))
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()


def test_empty_tables(docs, labels):
    none = docs.limit(0)
    for result in (
        quality_rules.apply_rules(none, labels), resampling.resample(resampling.with_importance(none, labels)), packing.pack(none),
        similar_sets.link_documents(none), repeated_text.remove_repeats(none), personal_data.find(none), backoff_model.score(none), piece_lattice.encode(none),
    ):
        assert result.count() == 0


def test_repeats_shuffle_documents_with_more_columns_once(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        docs = spark.createDataFrame([(1, "a text", "en")], "doc_id long, text string, lang string")
        plan = repeated_text.remove_repeats(docs)._jdf.queryExecution().executedPlan().toString()
        assert "ReusedExchange" in plan
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)

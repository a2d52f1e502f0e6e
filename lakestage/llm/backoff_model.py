"""Katz backoff language model: learned from part of a corpus, applied to all of it.

Counts cover every word and every pair of neighbouring words of the training texts. Pair counts
are discounted by the Good-Turing estimate, and each history's backoff weight makes its
probabilities sum to one exactly. A pair that was not seen falls back to the word alone.

Because the fallback is a product, a text's score is a sum over words (probability alone), over
histories (backoff weight) and over seen pairs (their gain over the fallback). What is known of
words and histories stands in tables keyed by word, the pairs in tables keyed by history and word.

Most of a text is made of few words. Those, a fixed number, are also held in every task: pairs
among them travel packed as small numbers, and pairs with any other word as plain rows. This
changes how much is shuffled, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.llm.hashing import mixed, runs, signed, word_hashes
from lakestage.llm.tables import stored

#: Stands for the end of a text among the words' hashes; as a history, for the start of a text.
END = np.uint64(0)
#: Pair counts up to this one are discounted.
DISCOUNTED = 5
#: Packed pairs are dealt to parts of about this many training tokens.
PART_TOKENS = 4_000_000
#: Leading bits of a hash by which a word is looked up.
LEADING = 20
#: Of a history's successors: how many were seen once, twice, ..., the sum of higher counts, and their probability alone.
SUMS = [*(f"seen{r}" for r in range(1, DISCOUNTED + 2)), "often", "alone"]


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, hashes of their words each followed by END, text of each token)."""
    for row, octets, offsets in runs(texts):
        words, bounds = word_hashes(octets, offsets)
        words = np.maximum(words, np.uint64(1))
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        ends = np.arange(len(offsets) - 1)
        yield row, np.insert(words, bounds[1:], END), np.insert(owner, bounds[1:], ends)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [words for _, words, _ in tokens(batch.column(0))]
        if hashes:
            words, counts = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.record_batch([pa.array(signed(words)), pa.array(counts)], ["word", "n"])


class Vocabulary:
    """The frequent words: hashes in order, with training counts, and totals and backoff weights once known.

    The more frequent a word is, the smaller is its place, so that most places need few bits.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, smallest: float):
        places = np.lexsort((words, -counts))
        order = np.argsort(words[places])
        self.words, self.place, self.counts, self.smallest = words[places][order], order.astype(np.int32), counts[places].astype(float), smallest
        #: For each start of a hash, the first word that may have it.
        self.first = np.searchsorted(self.words >> np.uint64(64 - LEADING), np.arange(1 << LEADING, dtype=np.uint64)).astype(np.int32)
        self.start = len(words)  # the history of a text's first word
        self.totals, self.backoff = np.ones(self.start + 1), np.zeros(self.start + 1)

    def index(self, words: np.ndarray) -> np.ndarray:
        """The place of each word, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        last = len(self.words) - 1
        found = np.minimum(self.first[words >> np.uint64(64 - LEADING)], last)
        early = np.flatnonzero((self.words[found] < words) & (found < last))
        while len(early):
            found[early] += 1
            early = early[(self.words[found[early]] < words[early]) & (found[early] < last)]
        return np.where(self.words[found] == words, self.place[found], -1).astype(np.int64)

    def hashes(self) -> np.ndarray:
        """The hash at each place; END at the place of text starts."""
        hashes = np.full(self.start + 1, END)
        hashes[self.place] = self.words
        return hashes

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of every token and of the token before it."""
        place = self.index(words)
        return place, np.where(before(words) == END, self.start, np.append(-1, place[:-1]))

    def learn(self, histories: np.ndarray, totals: np.ndarray, backoff: np.ndarray) -> None:
        place = np.where(histories == END, self.start, self.index(histories))
        self.totals[place], self.backoff[place] = totals, backoff

    def alone(self, place: np.ndarray) -> np.ndarray:
        """Probability of words regardless of history."""
        return (self.counts[place] + 0.5) / self.smallest


def before(words: np.ndarray) -> np.ndarray:
    """The word before each token; END, which closes the text before, at a text's start."""
    return np.append(END, words[:-1])


def totals(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the values for each index below ``size``; of type float also without values."""
    return np.bincount(index, weights=values, minlength=size).astype(float)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed with all their lowest bytes first, then all second ones and so on."""
    return pa.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), "zstd", asbytes=True)


def unpacked(octets: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(octets, size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def steps(pairs: np.ndarray) -> np.ndarray:
    """Sorted pairs as smaller numbers: how far the history is from the one before, and the word from the one before under that history."""
    history, word = pairs >> 32, pairs & 0xFFFFFFFF
    step = np.diff(history, prepend=0)
    return step << 32 | np.where(step == 0, np.diff(word, prepend=0), word)


def summed(steps: np.ndarray) -> np.ndarray:
    """The pairs that ``steps`` came from."""
    step, word = steps >> 32, steps & 0xFFFFFFFF
    first, sums = np.flatnonzero(step), np.cumsum(word)
    before_first = np.append(0, sums[first] - word[first])
    return np.cumsum(step) << 32 | sums - before_first[np.cumsum(step != 0)]


def dealt(batch: int, pairs: np.ndarray, owner: np.ndarray, keys: np.ndarray, parts: int) -> pa.RecordBatch:
    """Pairs dealt to ``parts``, sorted and packed, with the texts they are from."""
    part = (mixed(pairs.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(pairs)
    order = order[np.argsort(part[order].astype(np.min_scalar_type(parts)), kind="stable")]
    present, first = np.unique(part[order], return_index=True)
    rows = []
    for p, mine in zip(present, np.split(order, first[1:])):
        here = np.zeros(len(keys), bool)
        here[owner[mine]] = True
        texts, index = np.flatnonzero(here), (np.cumsum(here) - 1)[owner[mine]]
        rows.append((batch, p, len(mine), packed(steps(pairs[mine])), keys[texts], packed(index.astype(np.uint32))))
    columns = zip(*rows) if rows else [[]] * 6
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["batch", "part", "n", "pairs", "keys", "owners"])


DEALT = "batch long, part long, n long, pairs binary, keys array<long>, owners binary"


def opened(part: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Batch, pairs, keys and each pair's place among the keys, for every packed row."""
    for row in part.to_pylist():
        pairs, owners = summed(unpacked(row["pairs"], row["n"], np.int64)), unpacked(row["owners"], row["n"], np.uint32)
        yield row["batch"], pairs, np.array(row["keys"], np.int64), owners


def count_frequent(train: DataFrame, vocabulary: Vocabulary, parts: int) -> DataFrame:
    """Training counts of pairs of frequent words: ``part, n, pairs, counts``, one packed row for each part."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, words, _ in tokens(batch.column(0)):
                place, history = vocabulary.places(words)
                both = (place >= 0) & (history >= 0)
                found.append(history[both] << 32 | place[both])
            if found:
                pairs, counts = np.unique(np.concatenate(found), return_counts=True)
                # The counts take the place of the texts.
                sizes, index = np.unique(counts, return_inverse=True)
                yield dealt(0, pairs, index, sizes, parts)

    def total(part: pa.Table) -> pa.Table:
        pairs, counts = map(np.concatenate, zip(*((pairs, keys[owners]) for _, pairs, keys, owners in opened(part))))
        pairs, index = np.unique(pairs, return_inverse=True)
        counts = np.bincount(index, weights=counts).astype(np.int64)
        columns = {"pairs": pa.array([packed(steps(pairs))], pa.binary()), "counts": pa.array([packed(counts)], pa.binary())}
        return pa.table({"part": part["part"][:1], "n": pa.array([len(pairs)]), **columns})

    return train.mapInArrow(send, DEALT).groupBy("part").applyInArrow(total, "part long, n long, pairs binary, counts binary")


def opened_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Pairs in order and their counts, from a row of ``count_frequent``."""
    return summed(unpacked(row["pairs"], row["n"], np.int64)), unpacked(row["counts"], row["n"], np.int64)


def sum_frequent(counted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``SUMS`` of each history over its successors in each part of ``count_frequent``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = vocabulary.hashes()
        for batch in batches:
            for pairs, counts in map(opened_counts, batch.to_pylist()):
                history, index = np.unique(pairs >> 32, return_inverse=True)
                values = [*(counts == r for r in range(1, DISCOUNTED + 2)), np.where(counts > DISCOUNTED, counts, 0), vocabulary.alone(pairs & 0xFFFFFFFF)]
                sums = [pa.array(totals(index, v, len(history))) for v in values]
                yield pa.record_batch([pa.array(signed(hashes[history])), *sums], ["history", *SUMS])

    return counted.select("n", "pairs", "counts").mapInArrow(add_up, "history long, " + ", ".join(f"{c} double" for c in SUMS))


def other_pairs(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``text_id, history, word`` for every neighbouring pair of which a word is not frequent."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).to_numpy()
            for row, words, owner in tokens(batch.column(0)):
                place, history = vocabulary.places(words)
                rest = (place < 0) | (history < 0)
                yield pa.record_batch(
                    [pa.array(keys[owner[rest] + row]), pa.array(signed(before(words)[rest])), pa.array(signed(words[rest]))], ["text_id", "history", "word"]
                )

    return texts.select("text", "text_id").mapInArrow(send, "text_id long, history long, word long")


def look_up(rows: DataFrame, key: str, table: DataFrame, frequent: DataFrame) -> DataFrame:
    """``rows`` joined with ``table`` on ``key``.

    ``frequent`` holds the rows of ``table`` for the frequent words. It is small and broadcast, so
    that no task gets all rows of a common word.
    """
    common = rows.join(F.broadcast(frequent), key)
    return common.unionByName(rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(table, key))


def good_turing(seen: list[float]) -> list[float]:
    """Katz's discounts for the counts 1, 2, ..., from how many pairs have the counts 1, 2, ... and one more."""
    discounts, most = [1.0] * DISCOUNTED, len(seen)
    if seen[0]:
        beyond = most * seen[-1] / seen[0]
        for r in range(1, most):
            if seen[r - 1] and beyond < 1:
                discounts[r - 1] = min(max(((r + 1) * seen[r] / seen[r - 1] / r - beyond) / (1 - beyond), 0.1), 1.0)
    return discounts


def discounted(count: Column, discounts: list[float]) -> Column:
    return count * F.coalesce(F.get(F.array(*map(F.lit, discounts)), (count - 1).cast("int")), F.lit(1.0))


def weigh(sums: DataFrame, counts: DataFrame, texts: int, discounts: list[float]) -> DataFrame:
    """``history, total, backoff``: what pair counts are divided by, and the log10 weight of the fallback."""
    starts = counts.sparkSession.range(1).select(F.lit(0).cast("long").alias("history"), F.lit(texts).cast("long").alias("n"))
    occurrences = counts.where("word <> 0").select(F.col("word").alias("history"), "n").unionByName(starts)
    used = sum((F.col(c) * F.lit(r * d) for r, (c, d) in enumerate(zip(SUMS, discounts), 1)), F.col("often"))
    # A history whose successors use up all its probability gets one imagined occurrence more.
    total = F.col("n") + F.when(F.col("used") >= F.col("n") * (1 - 1e-12), 1).otherwise(0)
    found = sums.join(occurrences, "history").withColumn("used", used).withColumn("total", total)
    return found.select("history", "total", F.log10((1 - F.col("used") / F.col("total")) / (1 - F.col("alone"))).alias("backoff"))


def frequent_gains(given: DataFrame, counted: DataFrame, vocabulary: Vocabulary, discounts: list[float], parts: int) -> DataFrame:
    """``text_id, gain``: what seen pairs of frequent words add to each text's score by words alone and backoff weights."""
    kept = np.append(1.0, discounts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            keys, pairs, owners = batch.column(0).to_numpy(), [], []
            for row, words, owner in tokens(batch.column(1)):
                place, history = vocabulary.places(words)
                both = (place >= 0) & (history >= 0)
                pairs.append(history[both] << 32 | place[both])
                owners.append(owner[both] + row)
            if pairs:
                yield dealt(task | number, np.concatenate(pairs), np.concatenate(owners), keys, parts)

    def answer(sent: pa.Table, model: pa.Table) -> pa.Table:
        """For each packed row, its texts with their gains."""
        rows = []
        if len(model) and len(sent):
            known, counts = opened_counts(model.slice(0, 1).to_pylist()[0])
            history, word = known >> 32, known & 0xFFFFFFFF
            seen = kept[np.where(counts > DISCOUNTED, 0, counts)] * counts / vocabulary.totals[history]
            gain = np.log10(seen / vocabulary.alone(word)) - vocabulary.backoff[history]
            for batch, pairs, keys, owners in opened(sent):
                place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                rows.append((batch, keys, totals(owners, np.where(known[place] == pairs, gain[place], 0), len(keys))))
        columns = zip(*rows) if rows else [[]] * 3
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["batch", "keys", "gains"])

    def add_up(answers: pa.Table) -> pa.Table:
        keys, index = np.unique(pc.list_flatten(answers["keys"]).to_numpy(), return_inverse=True)
        return pa.table({"text_id": keys, "gain": totals(index, pc.list_flatten(answers["gains"]).to_numpy(), len(keys))})

    sent = given.select("text_id", "text").mapInArrow(send, DEALT)
    answers = sent.groupBy("part").cogroup(counted.groupBy("part")).applyInArrow(answer, "batch long, keys array<long>, gains array<double>")
    return answers.groupBy("batch").applyInArrow(add_up, "text_id long, gain double")


def frequent_words(given: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For each text: its tokens, what frequent words give, and its other words with how often they occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, words, owner in tokens(batch.column(1)):
                size = int(owner[-1]) + 1
                place, history = vocabulary.places(words)
                here = place >= 0
                known = np.bincount(owner[here], minlength=size)
                alone = totals(owner[here], np.log10(vocabulary.alone(place[here])), size)
                weight = totals(owner, np.where(history >= 0, vocabulary.backoff[history], 0), size)
                of, other = owner[~here], signed(words[~here])
                order = np.lexsort((other, of))
                of, other = of[order], other[order]
                new = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(other, prepend=0) != 0))
                ends = np.searchsorted(of[new], np.arange(size + 1)).astype(np.int32)
                rare = pa.StructArray.from_arrays([pa.array(other[new]), pa.array(np.diff(new, append=len(of)))], ["word", "times"])
                yield pa.record_batch(
                    [
                        pa.array(keys[row : row + size]), pa.array(np.bincount(owner, minlength=size)), pa.array(known),
                        pa.array(alone), pa.array(weight), pa.ListArray.from_arrays(pa.array(ends), rare),
                    ],
                    ["text_id", "n", "known", "alone", "gain", "rare"],
                )

    figures = "text_id long, n long, known long, alone double, gain double, rare array<struct<word: long, times: long>>"
    return given.select("text_id", "text").mapInArrow(count, figures)


def score(docs: DataFrame, frequent: int = 1 << 18) -> DataFrame:
    """Learn from the training part of ``docs(doc_id, text)`` and score every document.

    A document is held out if the CRC-32 of its id as text leaves 1 on division by 5; a null id
    counts as empty text. Tokens are the words, A-Z as a-z, and one end. Returns ``doc_id,
    held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by words alone) and ``score`` (log10 probability by the model), one row
    for each input row. A null text counts as empty: its one token is the end. Texts of any length
    are read whole. An empty table gives no rows.

    ``frequent`` is how many of the most frequent words every task holds, at 36 bytes each and 4 MB; the result is the same for any number.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_id"), held_out.alias("held_out"), text.alias("text"))
    train = given.where(~F.col("held_out"))

    counts = stored(train.select("text").mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    all_tokens, all_words, texts = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("word") == 0, F.col("n"))), F.lit(0))).first()
    smallest = all_tokens + 0.5 * (all_words + 1)
    parts = max(16, all_tokens // PART_TOKENS)
    top = stored(counts.orderBy(F.desc("n"), "word").limit(frequent), "frequent-words")
    held = top.toPandas()
    vocabulary = Vocabulary(held["word"].to_numpy(np.int64).view(np.uint64), held["n"].to_numpy(np.int64), smallest)

    # Pairs of frequent words are counted packed, the others as rows with the word's probability alone.
    packed = stored(count_frequent(train.select("text"), vocabulary, parts), "frequent-pairs")
    pairs = other_pairs(train, vocabulary).groupBy("history", "word").agg(F.count("*").alias("times"))
    pairs = stored(look_up(pairs, "word", counts, top).select("history", "word", "times", ((F.col("n") + 0.5) / smallest).alias("alone")), "other-pairs")
    times = F.col("times")
    seen = [F.sum((times == r).cast("double")).alias(c) for r, c in enumerate(SUMS[: DISCOUNTED + 1], 1)]
    sums = pairs.groupBy("history").agg(*seen, F.sum(F.when(times > DISCOUNTED, times).otherwise(0).cast("double")).alias("often"), F.sum("alone").alias("alone"))
    sums = stored(sums.unionByName(sum_frequent(packed, vocabulary)).groupBy("history").agg(*(F.sum(c).alias(c) for c in SUMS)), "history-sums")
    discounts = good_turing([n or 0 for n in sums.agg(*(F.sum(c) for c in SUMS[: DISCOUNTED + 1])).first()])
    weights = stored(weigh(sums, counts, texts, discounts), "histories")
    starts = docs.sparkSession.range(1).select(F.lit(0).cast("long").alias("history"))
    often = weights.join(F.broadcast(top.select(F.col("word").alias("history")).union(starts).distinct()), "history")
    learned = often.toPandas()  # one row for each frequent word
    vocabulary.learn(learned["history"].to_numpy(np.int64).view(np.uint64), learned["total"].to_numpy(float), learned["backoff"].to_numpy(float))

    # What each text gets: from frequent words, from other words, from seen pairs of either kind.
    looked_up = stored(frequent_words(given, vocabulary), "lookups")
    words = counts.join(weights.select(F.col("history").alias("word"), "backoff"), "word", "left")
    probability = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / smallest)
    # The end of a text is no history; the weight under its hash is that of text starts.
    weight = F.when(F.col("word") == 0, 0.0).otherwise(F.coalesce("backoff", F.lit(0.0)))
    rare = looked_up.select("text_id", F.inline("rare")).join(words, "word", "left").groupBy("text_id").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * probability).alias("alone"), F.sum(F.col("times") * weight).alias("gain"),
    )
    gain = F.log10(discounted(times, discounts) / F.col("total") / F.col("alone")) - F.col("backoff")
    pair = F.xxhash64("history", "word").alias("pair")
    gains = look_up(pairs, "history", weights, often).select(pair, gain.alias("gain"))
    other = other_pairs(given, vocabulary).select("text_id", pair).join(gains, "pair").groupBy("text_id").agg(F.sum("gain").alias("gain"))
    # Written one after the other, so that a task's memory holds the words once.
    other = stored(other, "other-gains")
    common = stored(frequent_gains(given, packed, vocabulary, discounts, parts).groupBy("text_id").agg(F.sum("gain").alias("gain")), "frequent-gains")

    sums = looked_up.select("text_id", F.lit(1).alias("copies"), "n", "known", "alone", "gain")
    for more in (rare, other, common):
        sums = sums.unionByName(more, allowMissingColumns=True)
    figures = ("copies", "n", "known", "alone", "gain")
    sums = sums.groupBy("text_id").agg(*(F.sum(c).alias(c) for c in figures))
    # Copies of a text were summed up together.
    each = sums.select("text_id", *((F.col(c) / F.col("copies")).alias(c) for c in figures[1:]))
    return given.select("doc_id", "text_id", "held_out").join(each, "text_id").select(
        "doc_id", "held_out", F.round("n").cast("long").alias("n_tokens"), F.round("known").cast("long").alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"), F.col("alone").alias("base_score"), (F.col("alone") + F.col("gain")).alias("score"),
    )

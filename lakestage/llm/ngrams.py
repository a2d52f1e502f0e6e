"""Hashed n-gram models of trusted and raw text.

Words and word pairs are hashed into a fixed number of buckets. Every bucket is
counted, for all documents and for the trusted ones; the logarithm of the two
smoothed multinomials' ratio is each bucket's weight. The weights are one array of fixed
size, whatever the corpus.

Toxic text is told by single n-grams rather than by its average, so their hashes are kept whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.llm.tables import stored
from lakestage.operators.sizing import broadcast_if_small

BUCKETS = 1 << 15
#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\s+"


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), SPACE), "")


def hashed_ngrams(words: Column) -> Column:
    """A 64-bit hash of every word and every pair of neighbouring words."""

    def grams(words: Column) -> Column:
        singles = F.transform(words, lambda w: F.xxhash64(w))
        pairs = F.transform(
            F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
            lambda w, i: F.xxhash64(F.get(words, i), w),
        )
        return F.concat(singles, pairs)

    # Bound to a variable first: an expression would be evaluated anew for every pair.
    return F.flatten(F.transform(F.array(words), grams))


def bucket(gram: Column) -> Column:
    """The last bits of a hash: ``BUCKETS`` is a power of two."""
    return gram.bitwiseAND(F.lit(BUCKETS - 1))


def document_labels(labels: DataFrame) -> DataFrame:
    """``labelled_id, trusted, toxic_label, fit`` of every labelled document, one row for each id.

    ``trusted`` documents are labelled good and not toxic. ``toxic_label`` is 1 or 0, or null where no label says.
    ``fit`` marks the half that models are fitted on; the other half calibrates thresholds.
    """
    trusted = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("labelled_id")).agg(
        F.coalesce(F.max(trusted), F.lit(False)).alias("trusted"), (F.max("toxic") == 1).cast("long").alias("toxic_label")
    )
    return known.withColumn("fit", F.pmod(F.xxhash64(F.lit("fit"), "labelled_id"), F.lit(2)) == 0)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` of every labelled document with the columns of ``document_labels``, written out once for all models."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = broadcast_if_small(document_labels(labels))
    return stored(texts.join(known, F.col("doc_id") == F.col("labelled_id")).drop("doc_id", "labelled_id"), "labelled-texts")


def bucket_counts(texts: DataFrame, smoothing: float) -> np.ndarray:
    """How many n-grams of ``texts(text)`` fall into each bucket, plus ``smoothing``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy() & (BUCKETS - 1), minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.record_batch([filled, counts[filled]], ["bucket", "n"])

    counts = np.full(BUCKETS, smoothing)
    parts = texts.select(hashed_ngrams(words(F.col("text"))).alias("grams")).mapInArrow(counted, "bucket long, n long")
    for place, n in parts.groupBy("bucket").agg(F.sum("n")).collect():  # one row for each bucket at most
        counts[place] += n
    return counts


def bucket_weights(docs: DataFrame, known: DataFrame, smoothing: float = 1.0) -> Column:
    """log(p_trusted / p_raw) of every bucket, as a constant array.

    The raw counts cover all of ``docs(doc_id, text)``, the trusted ones half of the trusted documents
    among the ``labelled_texts`` in ``known``.
    """
    raw_n, trusted_n = bucket_counts(docs, smoothing), bucket_counts(known.where("trusted and fit"), smoothing)
    # Without a trusted document there is nothing to compare with: every weight is 0.
    fitted = trusted_n.sum() > smoothing * BUCKETS
    weights = np.log(trusted_n / trusted_n.sum()) - np.log(raw_n / raw_n.sum()) if fitted else np.zeros(BUCKETS)
    return F.split(F.lit(" ".join(f"{w:.4g}" for w in weights)), " ").cast("array<double>")


def mean_weight(grams: Column, weights: Column, prior: float) -> Column:
    """Sum of the weights of a text's ``hashed_ngrams`` divided by their number plus ``prior``; 0 for a text without words."""
    return F.aggregate(grams, F.lit(0.0), lambda total, gram: total + F.get(weights, bucket(gram))) / (F.size(grams) + prior)


def lowest_usual(known: DataFrame, weights: Column, prior: float, deviations: float) -> float:
    """The mean score of all trusted documents in ``known`` that the model has not seen, less some standard deviations.

    Minus infinity if there are none.
    """
    unseen = known.where("trusted and not fit").select(hashed_ngrams(words(F.col("text"))).alias("grams"))
    score = unseen.select(mean_weight(F.col("grams"), weights, prior).alias("score"))
    mean, deviation = score.agg(F.avg("score"), F.stddev_pop("score")).first()
    return float("-inf") if mean is None else mean - deviations * deviation


class Toxicity(NamedTuple):
    """N-grams that mark toxic text with their weights, and the highest score that clean text usually has."""

    grams: list[int]
    weights: list[float]
    highest_usual: float

    def score(self, grams: Column) -> Column:
        """Sum of the two highest weights among a text's ``hashed_ngrams``, however long the text is."""
        if not self.grams:
            return F.lit(0.0)
        listed = F.split(F.lit(" ".join(map(str, self.grams))), " ").cast("array<long>")
        weights = F.split(F.lit(" ".join(f"{w:.6g}" for w in self.weights)), " ").cast("array<double>")
        found = F.transform(F.array_intersect(grams, listed), lambda g: F.get(weights, (F.array_position(listed, g) - 1).cast("int")))
        return F.aggregate(F.slice(F.sort_array(found, asc=False), 1, 2), F.lit(0.0), lambda a, b: a + b)

    def marks(self, grams: Column) -> Column:
        return self.score(grams) > self.highest_usual


def toxicity(known: DataFrame, labels: DataFrame, evidence: float = 7.0, most: int = 2000, clean_share: float = 0.995) -> Toxicity:
    """What tells toxic from clean documents, learned from all ``labelled_texts`` in ``known`` and their ``labels``.

    On half of them, n-grams are compared by how many toxic and clean documents have them. Those
    whose log-likelihood ratio against chance reaches ``evidence`` count, ``most`` at most. The other half
    sets the cut: ``clean_share`` of its clean documents lie at or below it. Without toxic or
    without unseen clean documents nothing counts as toxic.
    """
    fitted = document_labels(labels).where("fit and toxic_label is not null")
    toxic_n, all_n = fitted.agg(F.coalesce(F.sum("toxic_label"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic_n < all_n:
        return Toxicity([], [], float("inf"))
    grams = known.select("toxic_label", "fit", hashed_ngrams(words(F.col("text"))).alias("grams"))
    counts = (
        grams.where("fit and toxic_label is not null").select("toxic_label", F.explode(F.array_distinct("grams")).alias("gram"))
        .groupBy("gram").agg(F.sum("toxic_label").alias("toxic"), F.count("*").alias("n"))
    )
    share, clean = toxic_n / all_n, F.col("n") - F.col("toxic")
    against_chance = F.col("toxic") * F.log(F.col("toxic") / (F.col("n") * share)) + F.when(
        clean > 0, clean * F.log(clean / (F.col("n") * (1 - share)))
    ).otherwise(0.0)
    weight = F.log((F.col("toxic") + 0.5) / (toxic_n + 1)) - F.log((clean + 0.5) / (all_n - toxic_n + 1))
    strong = counts.where(F.col("toxic") > F.col("n") * share).select("gram", weight.alias("weight"), against_chance.alias("evidence"))
    rows = strong.where(F.col("evidence") >= evidence).orderBy(F.desc("evidence"), "gram").limit(most).collect()
    model = Toxicity([r.gram for r in rows], [r.weight for r in rows], float("inf"))
    if not rows:
        return model
    unseen = grams.where("not fit and toxic_label = 0").select(model.score(F.col("grams")).alias("score"))
    cut = unseen.agg(F.expr(f"percentile_disc({clean_share}) within group (order by score)")).first()[0]
    return model if cut is None else model._replace(highest_usual=cut)

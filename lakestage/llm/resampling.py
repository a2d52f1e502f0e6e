"""Quality classification by importance resampling.

The importance of a document is the ratio of two hashed n-gram models, trusted over raw text.
Gumbel noise added to its logarithm turns the k largest values into a sample without
replacement, drawn in proportion to importance. ``k`` is the number of documents that look no
worse than the trusted ones, and ``sharpness`` says how strongly importance outweighs chance.
Toxic documents are never drawn, however good their text is otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.llm.ngrams import bucket_weights, hashed_ngrams, labelled_texts, lowest_usual, mean_weight, toxicity, words
from lakestage.llm.tables import stored

#: Keys are counted in this many bins, twice: over their whole range, then inside the bin that holds the cut.
BINS = 1 << 15


def gumbel(seed: int, *columns: str) -> Column:
    """Reproducible standard Gumbel noise from a hash of the given columns."""
    bits = F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)).cast("double")
    return -F.log(-F.log((bits + 0.5) / float(1 << 52)))


def with_importance(
    docs: DataFrame,
    labels: DataFrame,
    sharpness: float = 100.0,
    deviations: float = 5.0,
    prior: float = 20.0,
    seed: int = 7,
) -> DataFrame:
    """``document`` (each row of ``docs`` as a struct), ``importance``, ``draw`` and ``usual``.

    ``importance`` is the mean log ratio of the text's n-grams; ``draw`` adds Gumbel noise to it.
    ``usual`` says whether the importance is at most ``deviations`` standard deviations below the
    mean of trusted documents that the models have not seen. A toxic document, by the measure of
    ``ngrams.toxicity``, is not usual and its draw is minus infinity. A null or wordless text has importance 0.
    All labelled documents are used.
    """
    known = labelled_texts(docs, labels)
    weights = bucket_weights(docs, known)
    floor = lowest_usual(known, weights, prior, deviations)
    toxic = toxicity(known, labels)
    hashed = docs.select(F.struct("*").alias("document"), hashed_ngrams(words(F.col("text"))).alias("grams"))
    scored = hashed.select("document", mean_weight(F.col("grams"), weights, prior).alias("importance"), toxic.marks(F.col("grams")).alias("toxic"))
    draw = F.col("importance") * sharpness + gumbel(seed, "document.doc_id", "document.text")
    return scored.select(
        "document", "importance", F.when(F.col("toxic"), float("-inf")).otherwise(draw).alias("draw"),
        (~F.col("toxic") & (F.col("importance") >= floor)).alias("usual"),
    )


def largest(draws: DataFrame, k: int) -> float:
    """A bound that the ``k`` largest values of ``draws(draw)`` reach; values that tie with the last one do too."""
    low, high = draws.agg(F.min("draw"), F.max("draw")).first()
    if low is None or k <= 0:
        return float("inf")
    for _ in range(2):
        width = (high - low) / BINS or 1.0
        inside = draws.where(F.col("draw").between(low, high))
        place = F.least(F.floor((F.col("draw") - low) / width), F.lit(BINS - 1))
        for at, n in sorted(map(tuple, inside.groupBy(place).count().collect()), reverse=True):
            if k <= n:
                low, high = low + at * width, low + (at + 1) * width
                break
            k -= n
        else:
            return low
    return low


def resample(scored: DataFrame) -> DataFrame:
    """Adds ``kept`` to a table of ``with_importance``: as many rows are drawn as are usual."""
    draws = stored(scored.select("draw", "usual"), "draws").where(F.col("draw") > float("-inf"))
    return scored.withColumn("kept", F.col("draw") >= largest(draws, draws.where("usual").count()))

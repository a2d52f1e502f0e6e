"""Rule-based document quality: repetition and length rules, then a likelihood-ratio verdict.

The verdict is the length-normalised log-likelihood ratio of hashed n-grams between trusted
documents and the raw corpus, against a fixed threshold.
Text with n-grams that mark toxic documents fails too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.llm.ngrams import bucket_weights, hashed_ngrams, labelled_texts, lowest_usual, mean_weight, toxicity, words

SYMBOLS = r"#*$%&|<>"


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def repeated_words(words: Column, windows: Column) -> Column:
    """Words lying in three-word windows that occur twice or more; ``windows`` holds a hash of each."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    # One array_sort groups equal windows; the places of the repeated ones are then counted in text order.
    places = F.aggregate(
        F.array(ordered),
        F.array().cast("array<int>"),
        lambda _, rows: F.sort_array(
            F.transform(
                F.filter(rows, lambda r, k: same(r, F.get(rows, k + 1)) | same(r, F.get(rows, k - 1))), lambda r: r["i"]
            )
        ),
    )
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")),
    )["n"]
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(0)


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    deviations: float = 5.0,
    prior: float = 20.0,
) -> DataFrame:
    """Judge every document of ``docs(doc_id, text)``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, score``. ``score`` is the mean log-likelihood ratio of the document's
    n-grams (``prior`` pulls short texts towards 0); a document is kept if it passes the rules,
    its score is at most ``deviations`` standard deviations below the mean of trusted
    documents that the models have not seen, and it is not toxic by the measure of
    ``ngrams.toxicity``. A null text has no words and fails. Repeated rows
    are judged alike. ``labels(doc_id, quality, toxic)`` names trusted documents, which are
    all used; without any, the rules alone decide.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = labelled_texts(docs, labels)
    weights = bucket_weights(docs, known)
    threshold = lowest_usual(known, weights, prior, deviations)
    toxic = toxicity(known, labels)
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), words(text).alias("words"))
    window = lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    hashed = split.withColumn("windows", F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), window)).withColumn(
        "grams", hashed_ngrams(F.col("words"))
    )
    measured = hashed.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words"), F.col("windows")).cast("long").alias("n_repeat_words"),
        mean_weight(F.col("grams"), weights, prior).alias("score"),
        toxic.marks(F.col("grams")).alias("toxic"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold) & ~F.col("toxic")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )

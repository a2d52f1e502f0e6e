"""Cleaning a document corpus for language-model training, stage by stage.

Each stage takes all documents that the one before it kept and returns them with the columns of
``documents``; the last returns the packed sequences. Stages are written out and reread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.llm import packing, personal_data, repeated_text, resampling, similar_sets
from lakestage.llm.tables import read, stored

#: Shortest repeated passage that is removed, in bytes. The shortest 51 words in a row that ordinary text had, of
#: eight million such stretches in four languages, took 231.
PASSAGE_BYTES = 225


def with_text(documents: DataFrame, columns: list[str], text) -> DataFrame:
    """The structs in ``document`` as rows again, with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return documents.select(*(new.get(c, F.col("document")[c]).alias(c) for c in columns))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling draws; the others go."""
    scored = resampling.with_importance(docs, read(spark, sf_dir, "labels"))
    return resampling.resample(scored).where("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 per cent or more."""
    return similar_sets.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too; a character cut in two goes."""
    left = repeated_text.remove_repeats(docs, PASSAGE_BYTES)
    text = F.when(F.col("n_removed") > 0, F.try_validate_utf8(F.col("kept").cast("string"))).otherwise(F.col("document.text"))
    whole = F.when(text.isNotNull() | F.col("document.text").isNull(), text).otherwise(F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    return with_text(left, docs.columns, whole)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with e-mail and IP addresses, card and phone numbers replaced by their kind."""
    masked = personal_data.mask(docs)
    return with_text(masked.select(F.struct("*").alias("document")), docs.columns, F.col("document.text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of the documents' pieces in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents, writing and rereading the result of each."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

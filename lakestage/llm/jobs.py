"""The operators applied to the tables of a data folder, each as a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.llm import (
    backoff_model, centroids, chat_format, html_text, neighbours, packing, personal_data, piece_lattice, quality_rules, repeated_text,
    resampling, similar_sets, token_alignment,
)
from lakestage.llm.tables import read, stored


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SentencePiece ids."""
    return piece_lattice.encode(read(spark, root, "documents"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule figures and the likelihood-ratio verdict of every document."""
    return quality_rules.apply_rules(read(spark, root, "documents"), read(spark, root, "labels"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors for every 20th one."""
    vectors = read(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 tokens."""
    return packing.pack(read(spark, root, "documents"))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data.summarise(personal_data.find(read(spark, root, "documents")))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability under a backoff model learned from four fifths of them."""
    return backoff_model.score(read(spark, root, "documents"))


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's importance, its draw and whether the sample keeps it."""
    scored = resampling.with_importance(read(spark, root, "documents"), read(spark, root, "labels"))
    return resampling.resample(stored(scored.select("document.doc_id", "importance", "draw", "usual"), "importance"))


def link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies."""
    return similar_sets.link_documents(read(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")


def remove_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without byte strings that repeat in the corpus."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    left = repeated_text.remove_repeats(documents)
    return left.select("document.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read(spark, root, "pages"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Every conversation's turns and learned texts, as read back from its formatted text."""
    return chat_format.summarise(chat_format.format_conversations(turns))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document's bytes."""
    return token_alignment.align(read(spark, root, "documents"))


def cluster_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's cluster among 16, after three rounds."""
    return centroids.cluster(read(spark, root, "embeddings"))

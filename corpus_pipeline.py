"""Prepare a text corpus for training: from the ``documents`` table to packed token sequences.

Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.exact_dedup import exact_duplicates
from shopmetrics.llm.packing import pack_documents, tokenizer_file
from shopmetrics.llm.quality import score_quality, trusted_labels
from shopmetrics.llm.secrets import mask_secrets
from shopmetrics.llm.shingle_join import similar_documents
from shopmetrics.llm.tables import read_documents, written


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ``doc_id`` in ``dropped``: rows that share one go together, and rows with a null one stay."""
    return docs.join(dropped.select(F.col("doc_id").alias("_gone")).distinct(), F.col("doc_id") == F.col("_gone"), "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    return _without(docs, score_quality(docs, trusted_labels(spark, sf_dir)).where("not kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; of rows that repeat both ``doc_id`` and text, one stays."""
    gone = exact_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_gone"), "text_sha256").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_gone")) & (F.sha2(F.coalesce("text", F.lit("")), 256) == F.col("text_sha256"))
    return docs.join(gone, same, "left_anti").dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its word shingles."""
    return _without(docs, similar_documents(docs).where("doc_id != component_id"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences that the documents fill."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

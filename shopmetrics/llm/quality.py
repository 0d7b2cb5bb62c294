"""Tell well-written documents from junk by how well a language model predicts them.

An interpolated modified Kneser-Ney model of character n-grams learns from all trusted
texts.  A document is kept when its perplexity lies within a range set by
quantiles of the trusted texts of its language, or of all its texts where none is trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.ngram_model import all_chars, ngram_model, with_loss, with_range
from shopmetrics.llm.tables import few, read_documents, written


def score_quality(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity, low, high, kept`` for every row of ``documents``.

    ``trusted_ids`` has the ``doc_id`` of the texts to learn from.  A null or empty
    text has no perplexity and is kept.  Without trusted texts,
    all texts are about as likely, and all are kept.
    """
    ids = few(trusted_ids.select(F.col("doc_id").cast("long").alias("_id")).where("_id is not null").distinct().withColumn("_trusted", F.lit(True)))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    learned = rows.join(ids, F.col("doc_id") == F.col("_id"), "left_semi")
    scored = written(with_loss(rows, ngram_model(learned), all_chars(rows)), "quality-losses")
    held = with_range(scored.join(ids, F.col("doc_id") == F.col("_id"), "left"), F.col("_trusted"))
    kept = F.coalesce(F.col("perplexity").between(F.col("low"), F.col("high")), F.lit(True))
    return held.select("doc_id", "lang", "perplexity", "low", "high", kept.alias("kept"))


def trusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The perplexity of every document, and whether it is kept."""
    return score_quality(read_documents(spark, data_dir), trusted_labels(spark, data_dir))

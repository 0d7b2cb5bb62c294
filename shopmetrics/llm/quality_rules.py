"""Reject documents by simple rules and by how well an n-gram model predicts them.

The rules count words, symbols and repeats.  Documents that pass them are kept if
their perplexity lies within the range of their language: above it lies text that
hardly reads like language, below it text that repeats what everybody writes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.ngram_model import all_chars, ngram_model, with_loss, with_range
from shopmetrics.llm.quality import trusted_labels
from shopmetrics.llm.tables import few, read_documents, written

SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Characters of the model's longest n-grams.
ORDER = 5
#: Documents with fewer words, or a larger share of words in repeated phrases, are rejected.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50


def repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """For each list, how many of its words lie in some three words that stand there twice or more."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), sizes)
    numbers, known = pd.factorize(np.fromiter((w for ws in words for w in ws), object, len(owner)))
    phrases = owner
    for k in range(3):  # two phrases of a text get the same number when their first k + 1 words agree
        phrases, _ = pd.factorize(phrases[: max(0, len(owner) - k)] * max(1, len(known)) + numbers[k:])
        phrases = phrases[:-1] if k < 2 else phrases
    inside = owner[: len(phrases)] == owner[2:]
    often = (np.bincount(phrases[inside], minlength=1)[phrases * inside] > 1) & inside if len(phrases) else inside
    repeated = np.zeros(len(owner), bool)
    for k in range(3):
        repeated[k : k + len(often)] |= often
    return np.bincount(owner, repeated, len(words)).astype(np.int64)


def text_counts(texts: list[str]) -> dict[str, np.ndarray]:
    """The numbers of ``COUNTS`` for each text."""
    words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    lines = [[line for line in t.split("\n") if line.strip(SPACES)] for t in texts]
    by_text = [
        [len(w) for w in words],
        [len(t) - sum(map(t.count, SPACES)) for t in texts],
        [sum(map(t.count, SYMBOLS)) for t in texts],
        [len(x) - len(set(x)) for x in lines],
    ]
    return dict(zip(COUNTS, [*(np.array(c, np.int64) for c in by_text), repeated_words(words)]))


def judge_documents(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept``, ``perplexity``, ``low`` and ``high`` for every row of ``documents``.

    The model learns from the texts whose ``doc_id`` is in ``trusted_ids``.  Ranges come
    from all documents of a language that pass the rules, so each language is held
    against its own texts, trusted or not.  Null and empty texts fail the rules; a null language is one of its own.
    """
    learned = documents.join(few(trusted_ids.select("doc_id").distinct()), "doc_id", "left_semi")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    scored = with_loss(rows, ngram_model(learned, ORDER), all_chars(documents), ORDER, COUNTS, text_counts)
    scored = written(scored, "quality-rules").withColumn("base_failed", failed)
    judged = with_range(scored, ~F.col("base_failed"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("perplexity").between(F.col("low"), F.col("high")), F.lit(True))
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "perplexity", "low", "high")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the rules and the model say of every document."""
    return judge_documents(read_documents(spark, data_dir), trusted_labels(spark, data_dir))

"""Short fingerprints of texts whose likeness estimates how many word shingles two texts share.

Each shingle is hashed once.  The top bits of the hash choose one of ``BINS``
bins, and each bin keeps its smallest hash.  An empty bin borrows from a full
one, chosen at random but in the same way for every text.  Of each bin the
lowest ``BITS`` bits are stored, as one hexadecimal digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics.llm.tables import once, read_documents, texts

SHINGLE_WORDS = 5
BINS = 128
BITS = 4

_TOP = 64 - (BINS.bit_length() - 1)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, a string of ``BINS`` digits.

    A text of fewer words is one shingle; texts without words are all alike.  A null text counts as empty.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def hashes(w: Column) -> Column:
        last = F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))))

    def digits(kept: Column) -> Column:
        return once(F.transform(kept, lambda h: F.shiftright(h, _TOP) + BINS // 2), lambda full: spelled(kept, full))

    def spelled(kept: Column, full: Column) -> Column:
        """``full`` has the numbers of the bins that ``kept`` has the hashes of."""

        def lender(b: Column) -> Column:
            drawn = F.array_min(F.transform(full, lambda n: F.xxhash64(b, n).bitwiseAND(-BINS) + n))
            return drawn.bitwiseAND(BINS - 1)

        def digit(b: Column) -> Column:
            at = F.array_position(full, F.when(F.array_contains(full, b), b).otherwise(lender(b)))
            return F.lower(F.hex(F.get(kept, at.cast("int") - 1).bitwiseAND(2**BITS - 1)))

        return F.array_join(F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), digit), "")

    def smallest(ordered: Column) -> Column:
        """The first hash of each bin: bins are ranges of hashes."""
        return F.filter(ordered, lambda h, i: (i == 0) | (F.shiftright(h, _TOP) != F.shiftright(F.get(ordered, i - 1), _TOP)))

    return once(words, lambda w: once(F.sort_array(hashes(w)), lambda o: once(smallest(o), digits)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, from 0 to 1; digits that agree by chance are discounted."""
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: (x == y) & (x != "")), lambda x: x)) / F.lit(float(BINS))
    chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (same - chance) / (1 - chance))


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``doc_id`` and ``columns``, with ``next_<column>`` of the next row by descending ``doc_id``; after the last comes the first.

    Rows are dealt out by ranges of ``doc_id``.  The first row of each range is
    copied to the end of the range before, so no row is looked for elsewhere.
    Rows that repeat a ``doc_id`` follow by their columns; a null one comes last.
    """
    spark = documents.sparkSession
    rows = documents.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("_key"), "doc_id", *columns)
    keys = documents.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("_key"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = keys.agg(F.percentile_approx("_key", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    bounds = F.array(*(F.lit(b).cast("long") for b in sorted(set(bounds)))) if bounds else F.expr("cast(array() as array<long>)")
    rows = rows.withColumn("_range", F.size(F.filter(bounds, lambda b: b < F.col("_key"))))
    heads = keys.withColumn("_range", F.size(F.filter(bounds, lambda b: b < F.col("_key")))).groupBy("_range").agg(F.max("_key").alias("k"))
    heads = sorted((r["_range"], r["k"]) for r in heads.collect())  # one row for each range
    before = {k: heads[(i + 1) % len(heads)][0] for i, (_, k) in enumerate(heads)}
    to = F.lit(None).cast("int")
    for k, target in before.items():
        to = F.when(F.col("_key") == k, F.lit(target)).otherwise(to)
    copied = rows.where(F.col("_key").isin(list(before))).withColumn("_range", to).withColumn("_copy", F.lit(True))
    order = Window.partitionBy("_range").orderBy("_copy", F.desc("_key"), *columns)
    placed = rows.withColumn("_copy", F.lit(False)).unionByName(copied)
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return placed.select("doc_id", *columns, *following, "_copy").where("not _copy").drop("_copy")


def edited(text: Column, following: Column) -> Column:
    """``text`` with its second half replaced by as much of the start of ``following``."""
    n = F.char_length(text)
    half = F.floor(n / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), n - half), F.substring(following, F.lit(1), half))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to the next document and to a mixture of both."""
    own = texts(read_documents(spark, data_dir)).withColumn("fingerprint", fingerprint(F.col("text")))
    pairs = with_next(own, ["text", "fingerprint"]).withColumn("edited", edited(F.col("text"), F.col("next_text")))
    return pairs.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        "next_fingerprint",
    ).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )

"""Find lines that repeat, exactly or within a few edits, over all documents.

Two lines within ``k`` edits share at least one of ``k + 1`` segments of the
shorter one, as it is, at nearly the same place.  Every distinct line is indexed
by its segments, and looks up the substrings where those of a line of its own or
a slightly smaller length could stand.  Lines that meet must have nearly the same
number of each of some letters; those that do are compared by banded edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.tables import few, read_documents, texts, written

MAX_EDITS = 2
#: Shorter lines count as repeated only when they are equal: a few edits would change all of them.
MIN_CHARS = 20
#: Letters that are counted before lines are compared. Any 16 give the same pairs; common ones spare more comparisons.
LETTERS = "etaoinsrhldcumfp"


def _segment(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and size of segment ``i`` of a line of ``length``; the last one takes what is left over."""
    size = F.floor(length / (edits + 1)).cast("int")
    return size * i, size if i < edits else length - size * edits


def _entry(line: Column, length: Column, i: int, start: Column, size: Column) -> Column:
    return F.xxhash64(length, F.lit(i), F.substring(line, start + 1, size))


def _letter_counts(line: Column) -> Column:
    """How often each of ``LETTERS`` stands in a line, modulo 16, packed into one number."""
    counts = F.lit(0).cast("long")
    for i, letter in enumerate(LETTERS):
        n = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))
        counts = counts.bitwiseOR(F.shiftleft(n.bitwiseAND(15).cast("long"), 4 * i))
    return counts


def _counts_agree(a: str, b: str, edits: int) -> Column:
    """An edit changes at most two counts by one each."""
    apart = F.lit(0).cast("long")
    for i in range(len(LETTERS)):
        d = (F.shiftright(a, 4 * i).bitwiseAND(15) - F.shiftright(b, 4 * i).bitwiseAND(15)).bitwiseAND(15)
        apart = apart + F.least(d, 16 - d)
    return apart <= 2 * edits


def near_pairs(lines: DataFrame, edits: int) -> DataFrame:
    """``a, b``: ids of different lines (``id``, ``line``) within ``edits`` edits, the shorter first."""
    sized = lines.withColumn("n", F.char_length("line")).where(f"n >= {MIN_CHARS}")
    own = [_entry(F.col("line"), F.col("n"), i, *_segment(F.col("n"), i, edits)) for i in range(edits + 1)]
    tried = []
    for less in range(edits + 1):
        shorter = F.col("n") - less
        for i in range(edits + 1):
            start, size = _segment(shorter, i, edits)
            # Edits before the segment shift it by at most i; those after it by what is left of the difference.
            for shift in range(max(-i, less - (edits - i)), min(i, less + (edits - i)) + 1):
                if less or shift:  # the others are the line's own entries
                    at = start + shift
                    tried.append(F.when((at >= 0) & (at + size <= F.col("n")), _entry(F.col("line"), shorter, i, at, size)))
    moved = F.array_distinct(F.array_compact(F.array(*tried)))
    entries = written(sized.select("id", _letter_counts(F.col("line")).alias("letters"), F.array(*own).alias("own"), moved.alias("moved")), "line-entries")
    index = entries.select("id", "letters", F.explode("own").alias("entry"))
    pairs = []
    for probes, differ in ((index, F.col("x.id") < F.col("y.id")), (entries.select("id", "letters", F.explode("moved").alias("entry")), F.col("x.id") != F.col("y.id"))):
        same = (F.col("x.entry") == F.col("y.entry")) & differ & _counts_agree("x.letters", "y.letters", edits)
        pairs.append(index.alias("x").join(probes.alias("y"), same).select(F.col("x.id").alias("id"), F.col("y.id").alias("other")))
    met = written(pairs[0].union(pairs[1]).distinct(), "line-meetings")
    # Few lines meet another one, and only their texts are needed.
    compared = few(met.select("id").union(met.select("other")).distinct())
    held = written(lines.join(compared, "id", "left_semi").dropDuplicates(["id"]), "line-compared")
    left, right = held.toDF("id", "x"), held.toDF("other", "y")
    return met.join(left, "id").join(right, "other").where(F.levenshtein("x", "y", edits) >= 0).select(F.col("id").alias("a"), F.col("other").alias("b"))


def repeated_lines(documents: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """``doc_id, line_no, keep_doc_id, keep_line_no, exact`` for each line that goes, with the earlier one that it repeats.

    Lines are counted from 0 and compared without blanks around them; empty ones
    stay.  The first by ``doc_id`` and number stays of equal lines, and goes if it
    is within ``edits`` edits of an earlier first one.  A null text has no lines;
    rows with a null ``doc_id`` come before all others.
    """
    every = texts(documents).select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).withColumn("line", F.trim("line")).where("line != ''")
    every = every.withColumn("id", F.xxhash64("line"))
    firsts = written(every.groupBy("id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n")), "lines")
    # Most lines stand only once, so their texts are read where they are; of the others, the first one counts.
    often = few(firsts.where("n > 1").select("id", "first"))
    different = every.join(often, "id", "left").where(F.col("first").isNull() | F.struct("doc_id", "line_no").eqNullSafe(F.col("first")))
    pairs = near_pairs(different.select("id", "line"), edits)
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*")
    place = firsts.select("id", "first")
    earlier = both.join(place.toDF("a", "first"), "a").join(place.toDF("b", "before"), "b").where("before < first")
    near = written(earlier.groupBy(F.col("a").alias("id")).agg(F.min("before").alias("before")), "lines-near")
    going = firsts.join(near, "id", "left").where("n > 1 or before is not null").select("id", "first", "before")
    rows = every.select("id", F.struct("doc_id", "line_no").alias("place")).join(going, "id")
    gone = rows.where("before is not null or place != first").withColumn("keep", F.coalesce("before", "first"))
    return gone.select("place.doc_id", "place.line_no", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line_no").alias("keep_line_no"), F.col("before").isNull().alias("exact"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines of the documents that repeat an earlier line."""
    return repeated_lines(read_documents(spark, data_dir))

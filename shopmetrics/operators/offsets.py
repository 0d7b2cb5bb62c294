"""Read positions on the log topic: start reading at committed marks, and
compute the marks to commit after a run.

A mark is the next offset to read in one topic partition.  The marks table
has one row per partition, so its size is set by the topic's partition
count and never by the data; it is broadcast to the record scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.operators.logs import once_each

RECORD_COLUMNS = ["topic", "partition", "offset", "value", "timestamp"]


def records_from_marks(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Records at or after their partition's mark; unmarked partitions are read whole."""
    m = marks.select("topic", "partition", "next_offset")
    joined = records.join(F.broadcast(m), ["topic", "partition"], "left")
    kept = joined.where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
    return kept.drop("next_offset")


def read_from_offsets(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Distinct records from the marks on, with their own columns."""
    return once_each(records_from_marks(records.select(*RECORD_COLUMNS), marks).select(*RECORD_COLUMNS))


def next_marks(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Marks after consuming ``records``: never behind the old mark, unchanged where nothing arrived."""
    consumed = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_seen"))
    both = marks.select("topic", "partition", "next_offset").join(consumed, ["topic", "partition"], "full")
    return both.select(
        "topic",
        "partition",
        F.greatest(F.col("next_offset"), F.col("_seen")).alias("next_offset"),
    )

"""Ranking and paging over a total order without funnelling rows through one task.

``global_rank`` numbers every row of a DataFrame: a range-partitioned sort
puts the rows in order across partitions, each row gets its position inside
its partition, and a table of per-partition row counts (one row per
partition, so its size is bounded by the partition count, never by the data)
turns local positions into global ranks.  The sorted rows are checkpointed
between the two passes so both see the same partitioning.

``page`` returns one page, ranks ``offset+1 .. offset+size``: as a top-k
for shallow pages (each task keeps its best ``offset+size`` rows), and from
the global ranking for deep ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.session import shared_dir

_PART_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based BIGINT rank following ``order``, which must be a total order."""
    shared_dir(df.sparkSession)  # make sure a checkpoint folder exists
    positioned = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    positioned = positioned.withColumn("_part", F.shiftright(F.col("_pos"), _PART_BITS)).checkpoint(eager=True)
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    ranked = positioned.join(F.broadcast(offsets), "_part")
    local = F.col("_pos") - F.shiftleft(F.col("_part"), _PART_BITS)
    return ranked.withColumn(rank_col, F.col("_start") + local + 1).drop("_pos", "_part", "_start")


# Deepest page served by a top-k: each task keeps at most this many rows.
TOP_K_ROWS = 100_000


def page(df: DataFrame, order: list[Column], offset: int, size: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``offset+1 .. offset+size`` under ``order``, with their rank.

    Shallow pages are a top-k (each task keeps ``offset+size`` rows); a page
    deeper than ``TOP_K_ROWS`` is cut from the distributed global ranking
    instead, so no task ever holds more than its share of the data.
    """
    if offset < 0 or size < 0:
        raise ValueError("offset and size must be non-negative")
    if offset + size > TOP_K_ROWS:
        ranked = global_rank(df, order, rank_col)
        return ranked.where(F.col(rank_col).between(offset + 1, offset + size))
    top = df.orderBy(*order).offset(offset).limit(size) if offset else df.orderBy(*order).limit(size)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long") + F.lit(offset))

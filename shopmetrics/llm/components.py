"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.tables import written


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every node's neighbours to the smallest of them and itself.

    Either all larger neighbours, or all smaller ones and the node.  Neighbours
    are never gathered: a node with very many only has their minimum taken.
    """
    near = links.union(links.select("b", "a").toDF("a", "b")) if both_ways else links
    least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = near.join(least, "a")
    if both_ways:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return out.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (``a``, ``b``) but the smallest of its component, which names it."""
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "component")
        before = state
        links = written(_to_smallest(_to_smallest(links, True), False), "links")

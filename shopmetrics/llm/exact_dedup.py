"""Find exact copies of texts in a batch, within it and against stored snapshots.

A snapshot never changes, so its digests are summarised once in static binary
fuse filters, one per range of digests.  An incoming batch is first grouped by
digest.  The filters then screen the groups: most are new and are settled at
once; only the rest are joined with the snapshot's digests.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.tables import read_documents, written

#: Digests that one filter holds on average; a filter takes about 2.3 bytes a digest.
DIGESTS_PER_FILTER = 1 << 19


class BinaryFuseFilter:
    """A static set of 64-bit keys with 16-bit fingerprints in three overlapping segments.

    It always finds its own keys, and takes about one in 65,536 others for one.
    """

    def __init__(self, seed: int, segment: int, cells: np.ndarray):
        self.seed, self.segment, self.cells = seed, segment, cells

    @staticmethod
    def _hash(keys: np.ndarray, seed: int) -> np.ndarray:
        h = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
        return h ^ (h >> np.uint64(33))

    @classmethod
    def _cells_of(cls, h: np.ndarray, segment: int, size: int) -> np.ndarray:
        """Each key's three cells, in neighbouring segments."""
        first = ((h >> np.uint64(32)) * np.uint64(size - 2 * segment)) >> np.uint64(32)
        mask, step = np.uint64(segment - 1), np.uint64(segment)
        return np.stack([first, (first + step) ^ (h >> np.uint64(18) & mask), (first + step + step) ^ (h & mask)]).astype(np.int64)

    @staticmethod
    def _prints(h: np.ndarray) -> np.ndarray:
        return (h ^ (h >> np.uint64(32))).astype(np.uint16)

    @classmethod
    def build(cls, keys: np.ndarray) -> BinaryFuseFilter:
        keys = np.unique(keys.astype(np.uint64))
        n = max(2, len(keys))
        segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
        spare = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        size = (max(1, math.ceil(n * spare / segment)) + 2) * segment
        for seed in range(1, 1000):
            h = cls._hash(keys, seed)
            cells = cls._cells_of(h, segment, size)
            if (order := cls._peel(cells, size)) is not None:
                filled, prints = np.zeros(size, np.uint16), cls._prints(h)
                for k, cell in reversed(order):  # the cell is still empty, so it adds nothing
                    filled[cell] = prints[k] ^ filled[cells[0, k]] ^ filled[cells[1, k]] ^ filled[cells[2, k]]
                return cls(seed, segment, filled)
        raise RuntimeError("no seed gives a filter for these keys")

    @staticmethod
    def _peel(cells: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Rounds of keys that each have a cell to themselves once earlier rounds are gone."""
        numbers = np.arange(cells.shape[1])
        count = np.bincount(cells.ravel(), minlength=size)
        total = np.bincount(cells.ravel(), weights=np.tile(numbers, 3), minlength=size).astype(np.int64)
        order, left, single = [], len(numbers), np.flatnonzero(count == 1)
        while len(single):
            k, at = np.unique(total[single], return_index=True)
            order.append((k, single[at]))
            left -= len(k)
            touched = cells[:, k].ravel()
            np.subtract.at(count, touched, 1)
            np.subtract.at(total, touched, np.tile(k, 3))
            touched = np.unique(touched)
            single = touched[count[touched] == 1]
        return None if left else order

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        h = self._hash(keys, self.seed)
        a, b, c = self._cells_of(h, self.segment, len(self.cells))
        return self._prints(h) == self.cells[a] ^ self.cells[b] ^ self.cells[c]


def text_digests(documents: DataFrame) -> DataFrame:
    """``doc_id``, the SHA-256 of the text's UTF-8 bytes (null counts as empty) and their number."""
    text = F.coalesce(documents["text"], F.lit(""))
    return documents.select(
        documents["doc_id"].cast("long").alias("doc_id"),
        F.sha2(text, 256).alias("text_sha256"),
        F.octet_length(text).alias("n_bytes"),
    )


def distinct_texts(digests: DataFrame) -> DataFrame:
    """One row per text, counted before the shuffle: how many rows hold it and the largest ``doc_id``."""
    grouped = digests.groupBy("text_sha256", "n_bytes").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return grouped.withColumn("key", F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long"))


def snapshot_filters(snapshot: DataFrame, shards: int) -> DataFrame:
    """A filter for each shard of a snapshot's distinct texts."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = BinaryFuseFilter.build(rows["key"].to_numpy())
        return pd.DataFrame({"shard": rows["shard"][:1], "seed": made.seed, "segment": made.segment, "cells": [made.cells.tobytes()]})

    keys = snapshot.select("key", F.pmod("key", F.lit(shards)).alias("shard"))
    return keys.groupBy("shard").applyInPandas(build, "shard long, seed long, segment long, cells binary")


def screened(batch: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The batch's distinct texts with ``maybe_stored``: false where the snapshot surely lacks the text."""

    def screen(rows: pd.DataFrame, made: pd.DataFrame) -> pd.DataFrame:
        maybe = np.zeros(len(rows), bool)
        for seed, segment, cells in made[["seed", "segment", "cells"]].itertuples(index=False):
            maybe |= BinaryFuseFilter(seed, segment, np.frombuffer(cells, np.uint16)).may_hold(rows["key"].to_numpy())
        return rows.drop(columns="shard").assign(maybe_stored=maybe)

    sharded = batch.withColumn("shard", F.pmod("key", F.lit(shards)))
    schema = "text_sha256 string, n_bytes int, keep_id long, group_size long, key long, maybe_stored boolean"
    return sharded.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(screen, schema)


def merge_batch(snapshot: DataFrame, batch: DataFrame, shards: int) -> DataFrame:
    """Distinct texts of a snapshot and a batch together, from the distinct texts of each."""
    names = ["text_sha256", "n_bytes", "keep_id", "group_size"]
    checked = written(screened(batch, snapshot_filters(snapshot, shards), shards), "exact-dedup-screened")
    stored = snapshot.select("text_sha256", "n_bytes", F.struct("keep_id", "group_size").alias("stored"))
    met = checked.where("maybe_stored").join(stored, ["text_sha256", "n_bytes"], "left")
    met = written(met.select(*names, "stored"), "exact-dedup-met")
    both = met.select(
        "text_sha256",
        "n_bytes",
        F.greatest("keep_id", "stored.keep_id").alias("keep_id"),
        (F.col("group_size") + F.coalesce("stored.group_size", F.lit(0))).alias("group_size"),
    )
    only_stored = snapshot.join(met.where("stored is not null"), ["text_sha256", "n_bytes"], "left_anti")
    return checked.where("not maybe_stored").select(*names).union(both).union(only_stored.select(*names))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """For every row, the row that stays of those with the same text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  The largest
    ``doc_id`` stays; a null ``doc_id`` stays only if its text has no other row.
    Of rows that repeat a ``doc_id`` and its text, each is marked kept.

    One half of the table, by a hash of ``doc_id``, plays the stored snapshot
    and the other the incoming batch.
    """
    digests = written(text_digests(documents), "exact-dedup-digests")
    stored = F.coalesce(F.xxhash64("doc_id") % 2 == 0, F.lit(True))
    snapshot = written(distinct_texts(digests.where(stored)), "exact-dedup-snapshot")
    shards = max(1, -(-snapshot.count() // DIGESTS_PER_FILTER), int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    groups = merge_batch(snapshot, distinct_texts(digests.where(~stored)), shards)
    return digests.join(groups, ["text_sha256", "n_bytes"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return exact_duplicates(read_documents(spark, data_dir))

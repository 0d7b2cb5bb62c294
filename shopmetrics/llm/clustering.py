"""Lloyd's clustering in whole numbers, split by dimensions.

Vectors lie in chunks, and each chunk in blocks of columns.  A task works out the part
of every distance that its block adds, with only the block's slice of the centroids.
The parts of a chunk are added up to find the nearest centroids, and the slices are
then moved one by one.  All sums are exact, so any order of tasks gives the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.tables import read_embeddings, written

#: Components are counted in steps of 1 / STEPS, and larger ones than MOST in size count as MOST, so that distances fit a BIGINT.
STEPS, MOST = 64, 2**27
SIZE, CLUSTERS, ROUNDS = 64, 16, 3
#: Columns in a block, and vectors in a chunk.
WIDTH, CHUNK = 32, 2048

Slices = dict[int, np.ndarray]


def whole_vectors(embeddings: DataFrame, size: int = SIZE) -> DataFrame:
    """``vec_id`` and ``x``, whole numbers, of the vectors with ``size`` components, all of them finite."""
    vector = F.col("embedding")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(vector, lambda c: F.floor(F.least(F.greatest(c.cast("double") * STEPS, F.lit(-float(MOST))), F.lit(float(MOST)))).cast("int"))
    return embeddings.where((F.size(vector) == size) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), steps.alias("x"))


def in_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """The vectors as rows of ``chunk, block, ids, x``: some columns of some vectors, packed."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.slice(at, CHUNK)
                x = part["x"].flatten().to_numpy().reshape(len(part), -1)
                blocks = [x[:, i : i + width] for i in range(0, x.shape[1], width)]
                ids = pa.array([part["vec_id"].to_pylist()] + [None] * (len(blocks) - 1), pa.list_(pa.int64()))
                rows = [pa.array([chunk] * len(blocks)), pa.array(range(len(blocks)), pa.int32()), ids, pa.array([b.astype(np.int32).tobytes() for b in blocks])]
                yield pa.RecordBatch.from_arrays(rows, ["chunk", "block", "ids", "x"])
                chunk += 1

    return written(vectors.mapInArrow(pack, "chunk long, block int, ids array<long>, x binary"), "column-blocks")


def _with_parts(blocks: DataFrame, slices: Slices) -> DataFrame:
    """``blocks`` with ``part``, what each adds to the squared distances from all centroids."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for block, x in zip(batch["block"].to_pylist(), batch["x"].to_pylist()):
                centroids = slices[block]
                x = np.frombuffer(x, np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
                part = np.stack([((x - c) ** 2).sum(1) for c in centroids], 1)
                parts.append((part.astype(np.int32) if part.max(initial=0) < 2**31 else part).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.binary())], [*batch.schema.names, "part"])

    return blocks.mapInArrow(measure, "chunk long, block int, ids array<long>, x binary, part binary")


def _nearest(rows: pa.Table, slices: Slices) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector of a chunk, the first of equally near ones, and its squared distance."""
    k, distances = len(slices[0]), 0
    for block, x, part in zip(*(rows[c].to_pylist() for c in ("block", "x", "part"))):
        vectors = len(x) // (4 * slices[block].shape[1])
        distances = distances + np.frombuffer(part, np.int32 if len(part) == 4 * k * vectors else np.int64).reshape(-1, k).astype(np.int64)
    cluster = distances.argmin(1)
    return cluster, distances[np.arange(len(cluster)), cluster]


def _moved(blocks: DataFrame, slices: Slices) -> Slices:
    """The slices after one round: each centroid at the mean of its vectors, rounded down, or where it was if it has none."""

    def add(rows: pa.Table) -> pa.Table:
        cluster, _ = _nearest(rows, slices)
        members = [np.flatnonzero(cluster == j) for j in range(len(slices[0]))]
        sums = []
        for block, x in zip(rows["block"].to_pylist(), rows["x"].to_pylist()):
            x = np.frombuffer(x, np.int32).reshape(len(cluster), -1).astype(np.int64)
            sums.append(np.stack([x[m].sum(0) for m in members]).ravel())
        count = [len(m) for m in members]
        return pa.table({"block": rows["block"], "counts": [count] * len(sums), "sums": pa.array(sums)})

    summed = _with_parts(blocks, slices).groupBy("chunk").applyInArrow(add, "block int, counts array<long>, sums array<long>")
    # One row for each centroid and column; adding up starts in the tasks that found the rows.
    each = summed.select("block", "counts", F.posexplode("sums").alias("at", "value"))
    width = F.create_map(*(F.lit(v) for b, s in slices.items() for v in (b, s.shape[1])))[F.col("block")]
    count = F.get("counts", F.floor(F.col("at") / width).cast("int"))
    new = {b: s.copy() for b, s in slices.items()}
    for row in each.groupBy("block", "at").agg(F.sum("value").alias("total"), F.sum(count).alias("n")).where("n > 0").collect():
        new[row["block"]].flat[row["at"]] = row["total"] // row["n"]
    return new


def cluster_vectors(embeddings: DataFrame, first: Column, k: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, width: int = WIDTH) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every vector of ``size`` finite components.

    Centroids start at the ``k`` vectors that come first by ``first``, or at all if there are fewer.  Repeated
    ``vec_id`` are vectors of their own.  Other vectors, null ones too, get no row.
    """
    vectors = whole_vectors(embeddings, size)
    start = np.array([r["x"] for r in vectors.orderBy(first, "x").select("x").limit(k).collect()], np.int64).reshape(-1, size)
    schema = "vec_id long, cluster int, distance long"
    if len(start):
        slices = {i: start[:, at : at + width] for i, at in enumerate(range(0, size, width))}
        blocks = in_blocks(vectors, width)
        for _ in range(rounds):
            slices = _moved(blocks, slices)
        start = np.concatenate([slices[i] for i in sorted(slices)], 1)
        assigned = written(_with_parts(blocks, slices).groupBy("chunk").applyInArrow(_assignment(slices), schema), "clusters")
    else:
        assigned = embeddings.sparkSession.createDataFrame([], schema)
    digests = [(j, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for j, c in enumerate(start.tolist())]
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # k rows
    total = {r["cluster"]: r["cluster_inertia"] for r in inertia.collect()}
    known = [(j, total.get(j), sum(total.values()), digest) for j, digest in digests]
    clusters = assigned.sparkSession.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _assignment(slices: Slices) -> Callable[[pa.Table], pa.Table]:
    def assign(rows: pa.Table) -> pa.Table:
        cluster, distance = _nearest(rows, slices)
        ids = next(i for i in rows["ids"].to_pylist() if i is not None)
        return pa.table({"vec_id": pa.array(ids, pa.int64()), "cluster": cluster.astype(np.int32), "distance": distance})

    return assign


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 16 clusters, started from vectors in the order of a hash of their ids."""
    return cluster_vectors(read_embeddings(spark, data_dir), F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256))

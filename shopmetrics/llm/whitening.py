"""Whiten vectors: turn them onto the principal axes of their covariance, with variance one along each.

Every task keeps the eigenvectors of the scatter of the rows it has seen, and brings them
up to date by rank-one changes, solving a secular equation for each.  The spectra of tasks are merged in the
same way, a bounded number at a time.  A last pass over all rows projects
them on the axes found, which gives the exact axes by a small eigenproblem.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.tables import read_embeddings, written

#: Components are counted in steps of 1 / STEPS.
STEPS = 64
COMPONENTS = 16
#: Spectra merged by one task.
MERGED = 32
#: Axes with less than this share of the largest variance have none.
NOTHING = 1e-12

SPECTRUM = "part long, n long, total array<long>, values array<double>, axes array<double>"


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the steps of each component, of vectors whose components are all finite.

    Where lengths differ, the most frequent one counts (of equally frequent ones the largest), and others are left out.
    """
    vector = F.col("embedding")
    finite = embeddings.where((F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    size = finite.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))
    return finite.where(F.size(vector) == (size["size"] if size else 0)).select(F.col("vec_id").cast("long").alias("vec_id"), steps.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def add_outer(values: np.ndarray, axes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues and eigenvectors (in columns) of a symmetric matrix after adding ``row`` times itself.

    Axes that the row doesn't touch stay as they are, and of axes with equal values all but one are
    turned away from it; the secular equation is solved for the others only.
    """
    order = np.argsort(values)
    values, axes = values[order].copy(), axes[:, order].copy()
    z = axes.T @ row
    size = max(values[-1] + z @ z, 1e-300)
    for i in np.flatnonzero(np.diff(values) <= 1e-14 * size):
        length = np.hypot(z[i], z[i + 1])
        if length > 0:
            c, s = z[i + 1] / length, z[i] / length
            axes[:, i], axes[:, i + 1] = c * axes[:, i] - s * axes[:, i + 1], s * axes[:, i] + c * axes[:, i + 1]
            z[i], z[i + 1] = 0.0, length
    live = np.flatnonzero(z * z > 1e-16 * size)
    if not len(live):
        return values, axes
    d, z = values[live], z[live]
    gaps = d[None, :] - d[:, None]
    low, high = np.zeros(len(d)), np.append(np.diff(d), z @ z)
    for _ in range(50):  # one root above each value, below the next: 1 + sum(z^2 / (d - root)) rises from one to the other
        middle = (low + high) / 2
        above = 1 + (z * z / (gaps - middle[:, None])).sum(1) > 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    turned = z[:, None] / (gaps - high[:, None]).T
    values[live] = d + high
    axes[:, live] = axes[:, live] @ (turned / np.linalg.norm(turned, axis=0))
    return values, axes


class Spectrum:
    """Number, sum and scatter of the rows seen so far, the scatter as eigenvalues and eigenvectors."""

    def __init__(self, size: int):
        self.n, self.total = 0, np.zeros(size, np.int64)
        self.values, self.axes = np.zeros(size), np.eye(size)

    def add(self, n: int, total: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``n`` rows with the sum ``total`` and the centred scatter of ``rows``."""
        if self.n:
            apart = (total / n - self.total / self.n) * np.sqrt(self.n * n / (self.n + n))
            rows = np.vstack([rows, apart])
        for row in rows:
            self.values, self.axes = add_outer(self.values, self.axes, row)
        self.n, self.total = self.n + n, self.total + total

    def batch(self, part: int) -> pa.RecordBatch:
        columns = [[part], [self.n], [self.total.tolist()], [self.values.tolist()], [self.axes.ravel().tolist()]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "n", "total", "values", "axes"])


def spectrum(vectors: DataFrame) -> dict | None:
    """The merged ``SPECTRUM`` of the column ``x`` over all rows, or None if there are none."""

    def see(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = None
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"])
                seen = seen or Spectrum(x.shape[1])
                total = x.sum(0)
                # As many rows as there are components have the scatter of the whole batch.
                seen.add(len(x), total, np.linalg.qr(x - total / len(x), mode="r"))
        if seen:
            yield seen.batch(TaskContext.get().partitionId())

    def merge(rows: pa.Table) -> pa.Table:
        merged = None
        for row in sorted(rows.to_pylist(), key=lambda r: r["part"]):
            merged = merged or Spectrum(len(row["total"]))
            axes = np.array(row["axes"]).reshape(len(row["total"]), -1)
            merged.add(row["n"], np.array(row["total"]), (axes * np.sqrt(np.maximum(row["values"], 0))).T)
        return pa.Table.from_batches([merged.batch(rows["part"][0].as_py() // MERGED)])

    found = written(vectors.select("x").mapInArrow(see, SPECTRUM), "spectra")
    parts = (found.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        found = written(found.groupBy(F.floor(F.col("part") / MERGED).alias("of")).applyInArrow(merge, SPECTRUM), "spectra")
        parts = -(-parts // MERGED)
    row = found.first()
    return row.asDict() if row else None


def scatter(vectors: DataFrame, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The products of the columns of ``x - mean``, turned by ``axes``, summed over all rows."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1], axes.shape[1]))
        for batch in batches:
            turned = (_matrix(batch["x"]) - mean) @ axes if len(batch) else np.zeros((0, len(total)))
            total += turned.T @ turned
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.select("x").mapInArrow(multiply, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros(axes.shape[1] ** 2)
    for row in sums.collect():  # one row for each pair of axes
        total[row["at"]] = row["value"]
    return total.reshape(axes.shape[1], -1)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every usable vector and component.

    The axes are fitted to the different vectors, each once.  Axes without any variance are left out,
    so that fewer than two different vectors give no rows.  A ``deviation`` beyond a BIGINT is null.
    """
    vectors = whole_vectors(embeddings)
    fit = written(vectors.select("x").distinct(), "different-vectors")
    found = spectrum(fit)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not found:
        return embeddings.sparkSession.createDataFrame([], schema)
    n, total = found["n"], np.array(found["total"], np.int64)
    mean = total / n
    near, _ = np.linalg.qr(np.array(found["axes"]).reshape(len(total), -1))
    variances, turn = np.linalg.eigh(scatter(fit, mean, near) / n)
    variances, axes = variances[::-1], (near @ turn)[:, ::-1]
    kept = int((variances[:components] > NOTHING * max(variances[0], 1e-300)).sum())
    if not kept:
        return embeddings.sparkSession.createDataFrame([], schema)
    axes, explained = axes[:, :kept] / np.sqrt(variances[:kept]), variances[:kept] / max(variances.sum(), 1e-300)
    error = float(np.abs(scatter(fit, mean, axes) / n - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["x"])
            columns = [
                np.repeat(np.arange(len(x)), kept), np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x)),
                np.full(len(x) * kept, n), ((x - mean) @ axes).ravel(), np.tile(explained, len(x)), np.full(len(x) * kept, error),
            ]
            of, component, number, whitened, share, worst = map(pa.array, columns)
            rows = [batch["vec_id"].take(of), component, number, pa.array(deviations(x, n, total), pa.int64()).take(of), whitened, share, worst]
            yield pa.RecordBatch.from_arrays(rows, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """The sum of ``(n * x - total) ** 2`` for each row, exact, or None where it exceeds 64 bits."""
    if (n * np.abs(x).max(initial=0).astype(float) + np.abs(total).max(initial=0)) ** 2 * len(total) < 2**62:
        return ((n * x - total) ** 2).sum(1).tolist()
    exact = [sum((n * a - s) ** 2 for a, s in zip(row, total.tolist())) for row in x.tolist()]
    return [d if d < 2**63 else None for d in exact]


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 16 strongest axes."""
    return whiten(read_embeddings(spark, data_dir))

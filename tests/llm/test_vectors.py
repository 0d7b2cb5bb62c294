"""Clustering and whitening of vectors against plain-Python versions.  All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmetrics.llm import clustering, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, cluster int, block string"


@pytest.fixture(scope="module")
def vectors():
    rnd = random.Random(2)
    centres = [[rnd.uniform(-1, 1) for _ in range(64)] for _ in range(6)]
    rows = [(i, [rnd.gauss(c, 0.2) for c in centres[i % 6]]) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(200)]  # many copies of one vector
    odd = [None, [], [0.5] * 63, [0.5] * 63 + [None], [float("nan")] * 64, [float("inf")] * 64]
    return rows + [(900 + i, v) for i, v in enumerate(odd)] + [(0, rows[5][1]), (3, rows[3][1]), (None, rows[7][1])]


def table(spark, rows):
    return spark.createDataFrame([(i, v, "a", 7, None) for i, v in rows], SCHEMA).repartition(5)


def usable(rows):
    return [(i, np.array(v, np.float32)) for i, v in rows if v is not None and len(v) == 64 and None not in v and np.isfinite(v).all()]


def by_id(column="vec_id"):
    return F.sha2(F.concat(F.lit("1:"), F.col(column).cast("string")), 256)


@pytest.mark.parametrize("width", [32, 20, 64])
def test_clusters_match_plain_lloyd(spark, vectors, width):
    kept = [(i, [int(np.floor(64 * float(c))) for c in v]) for i, v in usable(vectors)]
    order = sorted(kept, key=lambda r: (r[0] is not None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:16]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(3):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, centroids)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    total = [sum(d for _, j, d in found if j == k) for k in range(16)]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = [(i, j, d, total[j], sum(total), digest[j]) for i, j, d in found]
    got = clustering.cluster_vectors(table(spark, vectors), by_id(), width=width).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_clusters_of_few_vectors(spark, vectors):
    assert clustering.cluster_vectors(table(spark, vectors[600:606]), by_id()).count() == 0
    got = clustering.cluster_vectors(table(spark, vectors[:3] + [(7, [3e38] * 64)]), by_id()).collect()
    assert sorted(r["cluster"] for r in got) == [0, 1, 2, 3] and {r["distance"] for r in got} == {0}


def test_rank_one_changes_keep_the_spectrum():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(40, 12)) * np.geomspace(1, 1e-3, 12)
    rows[5], rows[6], rows[20:] = 0, rows[4], rows[:20]  # rows that repeat or change nothing
    values, axes = np.zeros(12), np.eye(12)
    for row in rows:
        values, axes = whitening.add_outer(values, axes, row)
    assert np.allclose(np.sort(values), np.linalg.eigvalsh(rows.T @ rows), rtol=1e-6, atol=1e-9)
    assert np.allclose((axes * values) @ axes.T, rows.T @ rows, atol=1e-6)


def test_whitening_matches_an_eigendecomposition(spark, vectors):
    kept = [(i, [int(np.floor(64 * float(c))) + 1_000_000 for c in v]) for i, v in usable(vectors)]
    fit = np.array(sorted({tuple(x) for _, x in kept}))
    n, total = len(fit), fit.sum(0)
    covariance = np.cov((fit - 1_000_000).T, bias=True)
    variances, axes = np.linalg.eigh(covariance)
    got = whitening.whiten(table(spark, vectors)).collect()
    assert len(got) == 16 * len(kept) and {r["n"] for r in got} == {n} and {r["identity_error"] < 1e-9 for r in got} == {True}
    left = [((n * np.array(x) - total) ** 2).sum() for _, x in kept]
    assert sorted(left) == sorted(r["deviation"] for r in got if r["component"] == 1)
    of = {i: np.array(x) for i, x in kept if 10 < (i or 0) < 400}
    for r in got:
        assert r["explained"] == pytest.approx(variances[-r["component"]] / variances.sum(), rel=1e-9)
        if r["vec_id"] in of:
            want = (of[r["vec_id"]] - total / n) @ axes[:, -r["component"]] / np.sqrt(variances[-r["component"]])
            assert abs(r["whitened"]) == pytest.approx(abs(want), abs=1e-6)


def test_whitening_of_few_vectors(spark, vectors):
    assert whitening.whiten(table(spark, vectors[600:601])).count() == 0
    assert whitening.whiten(table(spark, [vectors[0], (8, vectors[0][1])])).count() == 0
    got = whitening.whiten(table(spark, [vectors[0], vectors[1], (8, vectors[0][1])])).collect()
    assert sorted((r["vec_id"], r["component"], abs(round(r["whitened"], 9))) for r in got) == [(0, 1, 1), (1, 1, 1), (8, 1, 1)]
    assert whitening.deviations(np.array([[2**40, 0]]), 2**20, np.array([0, 0])) == [None]

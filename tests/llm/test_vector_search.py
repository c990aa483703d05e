from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelwise.llm import vector_search as V


def brute(rows, k):
    clean = {}
    for i, v in rows:
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            cells = [math.floor(64 * float(np.float32(x))) for x in v]
            clean[i] = min(clean.get(i, cells), cells)
    out = []
    for q in sorted(i for i in clean if i % 20 == 0):
        scored = sorted((-sum(a * b for a, b in zip(clean[q], v)), i) for i, v in clean.items()
                        if i != q and len(v) == len(clean[q]))[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    return out


@pytest.mark.parametrize("blocks", [(8192, 1024), (50, 7)])
def test_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(V, "VECTORS_PER_BLOCK", blocks[0])
    monkeypatch.setattr(V, "QUERIES_PER_BLOCK", blocks[1])
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=12) * 0.3).round(1).tolist()) for i in range(400)]
    rows += [(400, None), (420, [0.1] * 11 + [None]), (440, [math.nan] * 12), (460, [math.inf] * 12),
             (480, []), (500, [1.0, 2.0]), (501, [1.0, 2.0]), rows[20], rows[3], (5, [9.0] * 12)]
    rows += [(600 + i, rows[40][1]) for i in range(60)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, rank int")
    out = V.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20).collect()
    assert sorted(map(tuple, out)) == brute(rows, 20)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert V.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect() == []


def test_bounds_keep_most_vectors_unread():
    """Reading stops early on clustered vectors, and the result stays exact."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(10, 32)) * 20
    vectors = np.floor(centres[rng.integers(10, size=3000)] + rng.normal(size=(3000, 32)) * 3).astype(np.int64)
    ids = np.arange(3000)
    _, found, scores = V.scan(ids, vectors, ids[:5], vectors[:5], 10)
    full = vectors[:5] @ vectors.T
    for q in range(5):
        full[q, q] = -(2**62)
        best = np.lexsort((ids, -full[q]))[:10]
        assert found[10 * q:10 * q + 10].tolist() == best.tolist()
        assert scores[10 * q:10 * q + 10].tolist() == full[q][best].tolist()

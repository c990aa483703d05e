from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelwise.llm import whitening as W


@pytest.mark.parametrize("bits", [1, 9, 17, 40])
def test_scatter_equals_products(bits):
    rng = np.random.default_rng(bits)
    values = rng.integers(0, 2**bits, (131, 5), dtype=np.uint64)
    parts = W.scatter(values, bits)
    exact = values.astype(object).T @ values.astype(object)
    for i in range(5):
        for j in range(i, 5):
            assert sum(int(part[i, j]) << (30 * k) for k, part in enumerate(parts)) == exact[i, j]


def rows_of(count, dims):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(count, dims)) @ rng.normal(size=(dims, dims)) * 0.2 + 30).astype(np.float32).tolist()
    odd = [None, [], [0.1] * (dims - 1) + [None], [math.nan] * dims, [math.inf] * dims, [1.0, 2.0]]
    return vectors + [vectors[0]] * 40 + odd


def test_equals_exact_arithmetic(spark):
    rows = rows_of(300, 6)
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "id long, embedding array<float>, cells string")
    model = W.fit(table, components=4)
    usable = {i: tuple(math.floor(256 * x) for x in v) for i, v in enumerate(rows[:340])}
    fitted = sorted(set(usable.values()))
    n, sums = len(fitted), [sum(c) for c in zip(*fitted)]
    covariance = np.array([[float(Fraction(n * sum(v[a] * v[b] for v in fitted) - sums[a] * sums[b], n * n))
                            for b in range(6)] for a in range(6)])
    variances, axes = np.linalg.eigh(covariance)
    assert model.n == n and model.identity_error < 1e-9
    assert np.allclose(model.variances, variances[::-1][:4], rtol=1e-12)
    assert np.allclose(model.explained, variances[::-1][:4] / variances.sum())
    out = {r["id"]: r["w"] for r in table.select("id", model.transform(F.col("embedding")).alias("w")).collect()}
    assert len(out) == len(rows) and {i for i, w in out.items() if w} == set(usable)
    for i, vector in usable.items():
        assert out[i]["deviation"] == sum((n * x - s) ** 2 for x, s in zip(vector, sums))
        want = [(np.array(vector) - np.array(sums) / n) @ axes[:, -k] / math.sqrt(variances[-k]) for k in range(1, 5)]
        assert np.allclose(np.abs(out[i]["whitened"]), np.abs(want), atol=1e-9)


def test_directions_without_variance_give_null(spark):
    table = spark.createDataFrame([([1.0, 0.0],), ([2.0, 0.0],), ([2.0, 0.0],)], "embedding array<double>")
    model = W.fit(table)
    out = table.select(model.transform(F.col("embedding")).alias("w")).collect()
    assert sorted(abs(r["w"]["whitened"][0]) for r in out) == pytest.approx([1, 1, 1])
    assert all(r["w"]["whitened"][1] is None for r in out)
    single = W.fit(table.limit(1))
    assert single.n == 1 and single.identity_error is None and single.explained == (None, None)


def test_very_large_components(spark):
    table = spark.createDataFrame([([1e30, 1.0],), ([-1e30, 3.0],), ([0.5, 2.0],)], "embedding array<double>")
    out = table.select(W.fit(table).transform(F.col("embedding")).alias("w")).collect()
    assert out[0]["w"]["deviation"] is None and all(abs(r["w"]["whitened"][0]) < 2 for r in out)


def test_nothing_to_fit(spark):
    assert W.fit(spark.createDataFrame([(None,), ([],)], "embedding array<float>")) is None

from __future__ import annotations

from statistics import median

import numpy as np
import pytest

from parcelwise.operators import comparables as C
from parcelwise.plans import search
from tests.conftest import compare_with_sql


def test_nth_smallest_of_any_stretch():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 64, 200):
        values = rng.integers(0, 30, size).astype(float)
        start = rng.integers(0, size, 50)
        end = np.array([rng.integers(a + 1, size + 1) for a in start])
        nth = np.array([rng.integers(0, b - a) for a, b in zip(start, end)])
        want = [sorted(values[a:b])[n] for a, b, n in zip(start, end, nth)]
        assert C.nth_smallest(values, start, end, nth).tolist() == want


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_catalog_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert compare_with_sql(search.comparable_price_gap(spark, root), search.COMPARABLE_PRICE_GAP_SQL, root)


@pytest.mark.parametrize("market", [65_536, 20])
def test_one_market_with_most_listings(spark, monkeypatch, market):
    """The large market is cut into pieces; many listings share a size or a value."""
    monkeypatch.setattr(C, "MARKET", market)
    monkeypatch.setattr(C, "RANGES", 8)
    rng = np.random.default_rng(2)
    rows = [(i, "big" if i % 5 else f"small{i % 3}", int(rng.choice([1000, 1000, 1100, *range(900, 1300, 7)])),
             float(rng.integers(100, 140))) for i in range(400)]
    rows.append((400, "alone", 1, 5.0))
    table = spark.createDataFrame([(*r, 0) for r in rows], "id int, city string, sqft int, value double, piece int")
    got = {r["id"]: (r["comparables"], r["median"]) for r in C.similar_medians(table, ["city"], "sqft", "value").collect()}
    for i, city, size, _ in rows:
        near = [v for j, c, s, v in rows if j != i and c == city and 10 * abs(s - size) <= size]
        assert got[i] == (len(near), median(near) if near else None)


def test_empty_catalog(spark):
    table = spark.createDataFrame([], "city string, sqft int, value double")
    assert C.similar_medians(table, ["city"], "sqft", "value").collect() == []

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from parcelwise.plans import market
from parcelwise.sources.tables import read_table
from tests.conftest import compare_with_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_survival_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert compare_with_sql(market.listed_days_survival(spark, root), market.LISTED_DAYS_SURVIVAL_SQL, root)


def cost(values, starts):
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
    return (sum(((p - p.mean()) ** 2).sum() for p in parts)
            + 3 * math.log(len(values)) * values.var() * len(parts))


def test_segments_are_the_cheapest_split():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 9, 11):
        values = rng.integers(0, 3, size) + np.where(np.arange(size) < size // 2, 0.0, 40.0)
        every = [(0, *inner) for n in range(size) for inner in itertools.combinations(range(1, size), n)]
        least = min(cost(values, starts) for starts in every)
        found = market.level_segments(values)
        assert cost(values, list(found)) == pytest.approx(least)
        assert (market.level_segments(values + 1000.1) == found).all()
    assert market.level_segments(np.full(50, 0.1)).tolist() == [0]
    assert market.level_segments(np.repeat([5.0, 90.0, 20.0], 40)).tolist() == [0, 40, 80]


def test_segments_cover_each_citys_days(spark, sf001):
    gaps = defaultdict(list)
    for r in read_table(spark, sf001, "snapshots").collect():
        if r["date"] and r["city"] and (r["tax_assessed_value"] or 0) > 0 and r["price"] is not None:
            gap = r["price"] - r["tax_assessed_value"]
            if gap < 200_000:
                gaps[" ".join(r["state"].upper().split()), " ".join(r["city"].upper().split()), r["date"]].append(gap)
    left = {key: median(found) for key, found in gaps.items()}
    for row in market.gap_level_shifts(spark, sf001).collect():
        days = [k for k in left if k[:2] == (row["state"], row["city"]) and row["first_date"] <= k[2] <= row["last_date"]]
        assert len(days) == row["days"]
        assert sum(left.pop(k) for k in days) / len(days) == pytest.approx(row["gap_level"])
    assert not left

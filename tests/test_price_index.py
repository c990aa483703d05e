from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelwise.operators import price_index as I

FIRST = dt.date(2025, 1, 1)


def table(spark, rows):
    return spark.createDataFrame([(h, FIRST + dt.timedelta(days=d), float(p)) for h, d, p in rows],
                                 "full_address string, date date, price double")


def levels(spark, rows):
    return {(r["date"] - FIRST).days: ((r["base_date"] - FIRST).days, r["homes"], r["price_index"])
            for r in I.same_home_index(table(spark, rows)).collect()}


def test_equals_least_squares_over_all_unknowns(spark, monkeypatch):
    monkeypatch.setattr(I, "DAYS", 7)
    rng = np.random.default_rng(2)
    rows = [(f"h{h}", int(d), rng.uniform(5, 500)) for h in range(60) for d in
            rng.choice(20, rng.integers(1, 9), replace=False) * 2 + (h % 2) * 41]  # two groups of days without a common home
    days = sorted({d for _, d, _ in rows})
    system = np.zeros((len(rows), 60 + len(days)))
    for i, (h, d, _) in enumerate(rows):
        system[i, int(h[1:])] = system[i, 60 + days.index(d)] = 1
    best = np.linalg.lstsq(system, np.log([p for *_, p in rows]), rcond=None)[0][60:]
    found = levels(spark, rows)
    assert sorted(found) == days
    for day, (base, homes, index) in found.items():
        assert base == min(d for d in days if d % 2 == day % 2)
        assert homes == sum(d == day for _, d, _ in rows)
        assert index == pytest.approx(100 * np.exp(best[days.index(day)] - best[days.index(base)]), rel=1e-9)


def test_only_changes_of_the_same_homes_count(spark):
    rows = [("a", 0, 100), ("a", 1, 110), ("b", 1, 9000), ("b", 2, 9900), ("alone", 9, 5)]
    found = levels(spark, rows)
    assert {d: round(v[2], 9) for d, v in found.items()} == {0: 100, 1: 110, 2: 121, 9: 100}
    assert found[9][0] == 9
    scaled = levels(spark, [(h, d, p * (7 if h == "b" else 1)) for h, d, p in rows])
    assert {d: v[2] for d, v in scaled.items()} == pytest.approx({d: v[2] for d, v in found.items()})
    assert I.same_home_index(table(spark, []).where(F.lit(False))).collect() == []

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from parcelwise.operators import day_sketches as D
from parcelwise.sources.tables import SNAPSHOTS, read_table


def close(value, values, part=0.02):
    """Whether ``value`` is about in the middle of ``values``."""
    if not values:
        return value is None
    values = sorted(values)
    low, high, half = bisect_left(values, value) + 1, bisect_right(values, value), len(values) / 2
    return low <= high and low - half <= part * len(values) + 1 and half - high <= part * len(values) + 1


def test_only_changed_days_are_replaced(spark, tmp_path):
    def history(*rows):
        return spark.createDataFrame([(a, "Alton", "DC", "1", p, v, dt.date(2025, m, 1), dt.datetime(2025, 5, 1))
                                      for a, p, v, m in rows], SNAPSHOTS)

    def ranges():
        return {(r["from_date"].month, r["to_date"].month): tuple(r)[2:]
                for r in D.month_ranges(D.read_entries(spark, store)).collect()}

    store = str(tmp_path / "entries")
    first, second = ("a", 5.0, 3.0, 1), ("a", None, 3.0, 3)
    assert D.refresh_entries(history(first, second), store) == [dt.date(2025, 1, 1), dt.date(2025, 3, 1)]
    assert ranges() == {(1, 1): (1, 1.0, 5.0, 2.0), (1, 3): (2, 1.0, 5.0, 2.0), (3, 3): (1, 1.0, None, None)}
    assert D.refresh_entries(history(second, first), store) == []
    assert D.refresh_entries(history(first, first, second), store) == [dt.date(2025, 1, 1)]
    assert ranges()[1, 3] == (3, 1.0, 5.0, 2.0)
    assert D.refresh_entries(history(second), store) == [dt.date(2025, 1, 1)]
    assert ranges() == {(3, 3): (1, 1.0, None, None)}
    assert D.refresh_entries(history(second).where(F.lit(False)), store) == [dt.date(2025, 3, 1)]
    assert ranges() == {}

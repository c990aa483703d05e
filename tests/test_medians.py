from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from parcelwise.operators.medians import exact_medians


def brute(rows):
    by = {}
    for g, v in rows:
        if v is not None:
            by.setdefault(g, []).append(v)
    return {g: (len(vs), sum(vs) / len(vs), statistics.median(vs)) for g, vs in by.items()}


def test_exact_medians_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    # One hot group with far more distinct values than value ranges, many repeats.
    rows += [("hot", float(rnd.randint(0, 5000))) for _ in range(20000)]
    rows += [("hot", 2500.0)] * 3000
    # Even and odd sizes, one value, all equal values, negatives, NULLs.
    rows += [("even", v) for v in (1.0, 2.0, 3.0, 10.0)]
    rows += [("odd", v) for v in (-5.0, 7.0, 7.5)]
    rows += [("single", 42.0)]
    rows += [("same", 3.0)] * 101
    rows += [("with_nulls", None), ("with_nulls", 1.0), ("with_nulls", None), ("with_nulls", 4.0)]
    rows += [("only_null", None)]
    rows += [(None, 5.0), (None, 6.0)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE").repartition(8)
    got = {r.g: (r.v_rows, r.v_mean, r.v_median)
           for r in exact_medians(df, ["g"], {"v": F.col("v")}).collect()}
    want = brute(rows)
    # A group with no value in any measure has no row at all.
    assert set(got) == set(want)
    for g, (n, mean, med) in want.items():
        assert got[g][0] == n
        assert abs(got[g][1] - mean) < 1e-9 * max(1.0, abs(mean))
        assert got[g][2] == med, g


def test_exact_median_without_group_keys(spark):
    values = [float(v) for v in range(1, 1001)] + [500.0] * 10
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    row = exact_medians(df, [], {"v": F.col("v")}).first()
    assert row.v_rows == len(values) and row.v_median == statistics.median(values)

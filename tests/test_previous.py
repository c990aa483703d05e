from __future__ import annotations

import random

from parcelwise.operators.previous import with_previous


def brute(rows):
    by = {}
    for k, o, v in rows:
        by.setdefault(k, []).append((o, v))
    out = {}
    for k, seq in by.items():
        seq.sort(key=lambda r: r[0])
        for i, (o, v) in enumerate(seq):
            out[(k, o)] = (i > 0, seq[i - 1][1] if i > 0 else None)
    return out


def run(spark, rows, ranges):
    df = spark.createDataFrame(rows, "k STRING, o BIGINT, v DOUBLE").repartition(8)
    got = with_previous(df, ["k"], "o", ["v"], ranges=ranges).collect()
    return {(r.k, r.o): (r.has_previous, r.previous_v) for r in got}, len(got)


def test_previous_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    # One key with most rows, spread over every range of the order column.
    orders = rnd.sample(range(1, 1_000_000), 6000)
    rows += [("hot", o, float(rnd.randint(0, 3))) for o in orders]
    # Short keys, a single-row key, NULL values next to numbers, a NULL key.
    rows += [("a", 5, 1.0), ("a", 900_000, None), ("a", 950_000, 2.0)]
    rows += [("single", 42, 7.0)]
    rows += [("nulls", 1, None), ("nulls", 2, None), ("nulls", 3, 0.0)]
    rows += [(None, 10, 1.0), (None, 20, 3.0)]
    want = brute(rows)
    for ranges in (1, 4, 64):
        got, n = run(spark, rows, ranges)
        assert n == len(rows)
        assert got == want, ranges


def test_previous_with_all_orders_equal_across_keys(spark):
    # Every key has the same order values, so many cuts coincide.
    rows = [(f"k{i}", o, float(o * i)) for i in range(20) for o in (1, 2, 3)]
    got, n = run(spark, rows, 16)
    assert n == len(rows) and got == brute(rows)

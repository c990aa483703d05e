from __future__ import annotations

import random

from parcelwise.operators import graph


def brute(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def components(spark, links):
    table = spark.createDataFrame(links, "src long, dst long")
    rows = graph.connected_components(table).collect()
    found = {r["node"]: r["component"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_random_links(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(900, 900), (5, 5)]
    assert components(spark, links + links[:9] + [(None, 3)]) == brute(links)


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rng = random.Random(7)
    names = rng.sample(range(10_000), 600)
    rounds = []
    real = graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda links: rounds.append(1) or real(links))
    found = components(spark, list(zip(names, names[1:])))
    assert set(found) == set(names) and set(found.values()) == {min(names)}
    assert len(rounds) <= 14


def test_no_links(spark):
    assert components(spark, []) == {}

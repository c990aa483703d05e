from __future__ import annotations

import random
from itertools import combinations

from parcelwise.llm import jaccard_join

SCHEMA = "doc_id long, text string, component string"


def shingles(text: str) -> frozenset:
    words = text.split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def brute_force(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    """Smallest key of the class and number of links of every text."""
    sets = {key: shingles(text) for key, text in texts.items()}
    near = {key: {key} for key in texts}
    for a, b in combinations(texts, 2):
        both = len(sets[a] & sets[b])
        if both and both >= 0.8 * len(sets[a] | sets[b]):
            near[a].add(b)
            near[b].add(a)
    root = {key: key for key in texts}
    for _ in texts:
        root = {key: min(root[k] for k in near[key]) for key in texts}
    return {key: (root[key], len(near[key]) - 1) for key in texts}


def test_same_classes_as_by_brute_force(spark):
    draw = random.Random(8)
    texts: dict[int, str] = {}
    for key in range(300):
        words = [f"w{draw.randrange(300)}" for _ in range(draw.choice([1, 3, 4, 5, 30, 90, 200]))]
        if key > 20 and draw.random() < 0.7:  # an edited copy of an earlier text
            words = texts[draw.randrange(key // 3)].split()
            for _ in range(draw.choice([0, 0, 1, 2, 4])):
                words[draw.randrange(len(words))] = f"n{draw.randrange(99)}"
        texts[key] = " ".join(words)
    df = spark.createDataFrame([(k, t, "") for k, t in texts.items()], SCHEMA).repartition(5)
    found = {r["doc_id"]: tuple(r["_near"]) for r in jaccard_join.join_near_copies(df).collect()}
    assert found == brute_force(texts)
    left = jaccard_join.drop_near_copies(df)
    assert left.columns == df.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({c for c, _ in found.values()})


def test_large_group_of_near_copies(spark):
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*words[:200 + i % 7], f"own{i}", *words[200 + i % 7:]]), "") for i in range(700)]
    found = jaccard_join.join_near_copies(spark.createDataFrame(rows, SCHEMA)).select("_near.*").distinct().collect()
    assert [tuple(r) for r in found] == [(0, 699)]


def test_slots_of_a_large_group_are_read_once_per_split(spark, monkeypatch):
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*words, f"own{i}"]), "") for i in range(300)]
    split, read = jaccard_join._split, []
    monkeypatch.setattr(jaccard_join, "_split", lambda texts: read.append(texts.count()) or split(texts))
    found = jaccard_join.join_near_copies(spark.createDataFrame(rows, SCHEMA)).select("_near.*").distinct().collect()
    assert [tuple(r) for r in found] == [(0, 299)]
    assert len(read) > 1 and max(read) <= len(rows)


def test_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(30_000))
    rows = [(1, None, "a"), (2, None, "a"), (3, "", "a"), (4, " \n", "a"), (5, "same five words in here", "a"),
            (5, "same five words in here", "a"), (6, "same five words in here", "b"), (7, long, None),
            (8, long + " end", None)]
    found = jaccard_join.join_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    near = sorted((r["doc_id"], *r["_near"]) for r in found)
    assert near == [(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 0), (5, 5, 2), (5, 5, 2), (6, 5, 2), (7, 7, 1), (8, 7, 1)]


def test_texts_without_a_key_of_their_own_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(20)) for name in "abcd"]
    rows = [(None, texts[0], "x"), (None, texts[1], "x"), (None, texts[1], "x"), (5, texts[2], "x"), (5, texts[3], "x"),
            (5, texts[3] + " more", "x"), (None, None, "x"), (None, " ", "x")]
    left = jaccard_join.drop_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    found = sorted((r["doc_id"] or 0, (r["text"] or "").removesuffix(" more").strip()) for r in left)
    assert found == [(0, ""), (0, ""), (0, texts[0]), (0, texts[1]), (5, texts[2]), (5, texts[3])]


def test_empty_table(spark):
    assert jaccard_join.join_near_copies(spark.createDataFrame([], SCHEMA)).collect() == []

from __future__ import annotations

import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from parcelwise.llm import language_id as L

PIECES = {p: i for i, p in enumerate(["▁", "▁a", "a", "b", "ab", "▁ab", "aba", "ba", "c"])}


def all_segmentations(word: str):
    for n in range(len(word)):
        for at in itertools.combinations(range(1, len(word)), n):
            yield [word[i:j] for i, j in zip((0, *at), (*at, len(word)))]


def test_forward_sums_over_all_segmentations():
    rng = random.Random(1)
    chance = {i: rng.random() for i in PIECES.values()}
    for word in ("▁a", "▁abab", "▁ababa", "▁cabac"):
        expected = sum(math.prod(chance[PIECES[p]] for p in cut)
                       for cut in all_segmentations(word) if all(p in PIECES for p in cut))
        assert math.exp(L.forward(L.cuts(word, PIECES, 3), chance)[-1]) == pytest.approx(expected)


def test_learning_raises_the_likelihood():
    words = {"abab": 5, "ba": 3, "aba": 4, "c": 1}

    def likelihood(rounds):
        chance = L.learn(words, PIECES, rounds)
        return sum(n * L.forward(L.cuts("▁" + w, PIECES, 3), chance)[-1] for w, n in words.items())

    scores = [likelihood(r) for r in range(5)]
    assert scores == sorted(scores)


def test_words_together_as_on_their_own():
    models = {"x": L.learn({"abab": 9, "b": 1}, PIECES), "y": L.learn({"cab": 9, "a": 2}, PIECES)}
    rng = random.Random(2)
    words = ["▁" + "".join(rng.choice("abcz") for _ in range(rng.randrange(31))) for _ in range(200)]
    scores = L.WordScores(models, PIECES)
    seen = {n for m in models.values() for n in m}
    known = {p: n for p, n in PIECES.items() if n in seen}
    rare = L.SMOOTHING / (1000 + L.SMOOTHING * len(PIECES)) / 100
    long = ["▁" + "".join(rng.choice("abcz") for _ in range(size)) for size in (31, 32, 33, 100, 5000)] + ["▁" + "z" * 300]
    for word, found in [*zip(words, scores.of_words(words)), *((w, scores.of_long(w)) for w in [*words, *long])]:
        for model, score in zip(models.values(), found):
            chance = {n: model.get(n, rare) for n in seen}
            assert score == pytest.approx(L.forward(L.cuts(word, known, 3), chance)[-1])


def test_odd_texts(spark):
    pieces = PIECES
    models = {"x": L.learn({"ab": 9}, pieces), "y": L.learn({"c": 9}, pieces)}
    texts = [None, "", " \n", "12 34!", "ab", "c", "ab" * 5000, "\U0001f511z", "漢字" * 400]
    docs = spark.createDataFrame([(i, t, "q") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    out = {r["doc_id"]: r for r in L.identify(docs.select("doc_id", "text"), models, pieces).collect()}
    assert [out[i]["lang_pred"] for i in range(7)] == ["und"] * 4 + ["x", "y", "x"]
    assert all(0 <= r["score"] <= 1 for r in out.values())
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert L.train(empty, pieces) == {}
    assert {r["lang_pred"] for r in L.identify(docs.select("doc_id", "text"), {}, pieces).collect()} == {"und"}


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    pieces = L.piece_numbers(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    held = L.held_out(F.col("doc_id"))
    models = L.train(docs.where(~held), pieces, docs_per_language=30)
    out = L.identify(docs.where(held & F.col("lang").isNotNull()).select("lang", "text"), models, pieces)
    right = out.where("lang_pred != 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95

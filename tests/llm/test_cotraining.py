from __future__ import annotations

import random

import pytest

from parcelwise.llm import cotraining

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, _quality string"


@pytest.fixture(scope="module")
def rows():
    """Made-up prose and junk; mostly, junk comes from one source."""
    draw = random.Random(6)
    found = []
    for key in range(900):
        good = key % 3 > 0
        words = [draw.choice(["the", "river", "runs", "to", "a", "wide", "green", "sea"]) if good
                 else draw.choice(["BUY", "now", "$$$", "click", "###", "win"]) for _ in range(60)]
        source = "press" if good == (draw.random() < 0.9) else "spam"
        text = " ".join(words)
        found.append((key, text, source, "en", len(text), "x"))
    return found


def test_held_out_accuracy(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(0, 900, 4)], "doc_id long, quality int")
    model = cotraining.train(docs, labels)
    scored = cotraining.score_documents(docs, model).collect()
    assert len(scored) == len(rows)
    unseen = [r for r in scored if r["doc_id"] % 4]
    right = sum((r["_quality"]["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in unseen)
    assert right >= 0.98 * len(unseen)
    by_page = sum((r["_quality"]["by_page"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in unseen)
    assert by_page >= 0.8 * len(unseen)


def test_odd_rows(spark, rows):
    odd = [(None, None, None, None, None, None), (2, "", None, "en", 0, "x"), (2, "", None, "en", 0, "x"),
           (3, "word " * 50_000, "press", None, 250_000, "x")]
    docs = spark.createDataFrame(odd + rows[:50], SCHEMA)
    none = spark.createDataFrame([(None, None), (5, None), (6, 7)], "doc_id long, quality int")
    for labels in (none, none.limit(0)):
        scores = [r["_quality"]["score"] for r in
                  cotraining.score_documents(docs, cotraining.train(docs, labels)).collect()]
        assert scores == [0.5] * 54  # nothing is known without labels
    assert cotraining.score_documents(docs.limit(0), cotraining.Model(0.0)).collect() == []


def test_order_of_rows_does_not_matter(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(0, 900, 4)], "doc_id long, quality int")
    first, second = (cotraining.train(d, labels, max_labelled=150, max_unlabelled=100)
                     for d in (docs.repartition(2), docs.orderBy("text").repartition(5)))
    assert (first.text.weights == second.text.weights).all() and (first.page.weights == second.page.weights).all()

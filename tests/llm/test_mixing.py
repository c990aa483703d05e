from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parcelwise.llm import mixing, queries


def made_up_docs(sizes: dict, per_source: int = 200):
    rng = random.Random(11)
    rows = []
    for source, words in sizes.items():
        for _ in range(per_source):
            n = rng.randrange(words)
            rows.append((len(rows), "w " * n if n else rng.choice([None, "", " "]), source, "size"))
    return rows


def wanted(sizes: dict[str | None, int], weights=(5, 2, 1)) -> dict[str | None, float]:
    """Targets by repeated resharing, as a plain loop."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, target, free = 1.5 * sum(sizes.values()), {}, set(names)
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > 2 * sizes[s]}
        if not over:
            target |= {s: left * weight[s] / total for s in free}
            break
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2.0 * sizes[s] for s in over)
        free -= over
    return target


def test_targets_and_taken_words(spark):
    rows = made_up_docs({"b": 60, "a": 9, "é": 30, "Z": 100, None: 20, "c": 400})
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    out = mixing.schedule_documents(docs).select("doc_id", "source", "size", F.col("_mix").alias("m")).collect()
    assert len(out) == len(rows)
    text = {r[0]: r[1] for r in rows}
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in out:
        assert r["size"] == "size"
        assert r["m"]["size"] == len(re.findall(mixing.WORD, text[r["doc_id"]] or ""))
        assert 0 <= r["m"]["copies"] <= 2 and len(r["m"]["due"]) == r["m"]["copies"]
        assert all(0 <= t <= 1 for t in r["m"]["due"])
        sizes[r["source"]] += r["m"]["size"]
        taken[r["source"]] += r["m"]["size"] * r["m"]["copies"]
        targets[r["source"]] = r["m"]["target"]
    assert targets == pytest.approx(wanted(sizes))
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= 400


def test_curriculum_follows_its_schedule(spark):
    """Half-way through training each source has delivered the first half of its integral."""
    rows = [(i, "w " * 10, "abc"[i % 3]) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    due = (mixing.schedule_documents(docs, total_share=0.5).select("source", F.explode("_mix.due").alias("t"))
           .groupBy("source").agg(F.avg((F.col("t") <= 0.5).cast("double")).alias("half")).collect())
    half = {r["source"]: r["half"] for r in due}
    assert half["a"] == pytest.approx(0.5, abs=0.02)
    assert half["b"] == pytest.approx(1.5 / 2 / 2, abs=0.02)
    assert half["c"] == pytest.approx(1.25 / 2, abs=0.02)


def test_mix_repeats_rows_in_order_and_reruns_agree(spark):
    rows = made_up_docs({"a": 30, "b": 30})
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    first = [r["doc_id"] for r in mixing.mix_documents(docs).collect()]
    again = [r["doc_id"] for r in mixing.mix_documents(docs.repartition(7)).collect()]
    assert first == again
    assert mixing.mix_documents(docs).columns == docs.columns
    planned = mixing.schedule_documents(docs).agg(F.sum("_mix.copies")).first()[0]
    assert len(first) == planned
    copies = [tuple(r) for r in mixing.mix_documents(docs, copy="copy").select("doc_id", "copy").collect()]
    assert [doc for doc, _ in copies] == first and len(set(copies)) == planned


def test_empty_and_wordless_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.schedule_documents(spark.createDataFrame([], schema)).collect() == []
    blank = spark.createDataFrame([(1, None, None), (1, "", "a")], schema)
    assert [r["_mix"]["copies"] for r in mixing.schedule_documents(blank).collect()] == [0, 0]


def test_plan_without_texts_is_the_same(spark):
    rows = made_up_docs({"a": 30, "b": 9, None: 12})
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    slim = mixing.schedule_documents(docs, columns=["doc_id"])
    assert slim.columns == ["doc_id", "_mix"]
    whole = mixing.schedule_documents(docs).select("doc_id", "_mix")
    assert sorted(map(str, slim.collect())) == sorted(map(str, whole.collect()))


def test_other_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 7, 8, 9)], "doc_id long, text string, source string, _copy int, _due int, _row int")
    assert mixing.mix_documents(docs, copy="copy").first().asDict() == {
        "doc_id": 1, "text": "a b", "source": "x", "_copy": 7, "_due": 8, "_row": 9, "copy": 0}


def test_taken_words_are_counted_in_the_mix(spark, tmp_path, monkeypatch):
    rows = [r[:3] for r in made_up_docs({"a": 30, "b": 9, None: 12}, per_source=60)]
    rows += rows[:5] + [(None, "x y", "a"), (None, "x y", "b"), (None, "z", "a"), (None, None, "a"), (None, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    whole, mixes = mixing.mix_documents, []
    monkeypatch.setattr(mixing, "mix_documents", lambda *args, **named: mixes.append(whole(*args, **named)) or mixes[-1])
    out = queries.mix_sources(spark, str(tmp_path))
    planned = mixing.schedule_documents(docs).select(
        "doc_id", "_mix.size", "_mix.source_size", "_mix.target", (F.col("_mix.size") * F.col("_mix.copies")).alias("taken"), "_mix.due")
    assert sorted(map(str, out.collect())) == sorted(map(str, planned.collect()))
    words = mixes[0].agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == out.agg(F.sum("taken")).first()[0]
    assert "Sort [_due" in out._jdf.queryExecution().optimizedPlan().toString()

from __future__ import annotations

import random

from pyspark.sql import functions as F

from parcelwise.llm import line_runs

SCHEMA = "doc_id long, text string, _rank int"


def brute_force(docs: list[tuple[int, str]], min_words: int) -> dict[int, str]:
    """Deletes every line of a run of enough words that begins earlier as well, but for those of its first copy."""
    places, lines = [], {}
    for key, text in sorted(docs):
        lines[key] = text.split("\n")
        places.append((key, [(i, line) for i, line in enumerate(lines[key]) if line.split()]))
    gone = {key: set() for key, _ in docs}
    seen: dict[tuple[str, ...], tuple[int, int]] = {}
    for key, worded in places:
        for start in range(len(worded)):
            for end in range(len(worded), start, -1):
                run = tuple(line for _, line in worded[start:end])
                if sum(len(line.split()) for line in run) < min_words:
                    break
                first, at = seen.setdefault(run, (key, start))
                if (first, at) != (key, start):
                    kept = at + len(run) if first == key else 0
                    gone[key] |= {i for i, _ in worded[max(start, kept):end]}
        for (a, _), (b, _) in zip(worded, worded[1:]):
            if {a, b} <= gone[key]:
                gone[key] |= set(range(a, b))
    return {key: "\n".join(line for i, line in enumerate(lines[key]) if i not in gone[key]) for key in lines}


def test_same_lines_go_as_by_brute_force(spark):
    draw = random.Random(4)
    kinds = [" ".join(f"w{i}x{j}" for j in range(draw.choice([0, 1, 1, 2, 3, 9, 14]))) for i in range(14)]
    docs = []
    for key in range(60):
        lines = [draw.choice(kinds) for _ in range(draw.randrange(12))]
        if key > 9 and draw.random() < 0.6:  # a stretch of an earlier document
            other = docs[draw.randrange(key)][1].split("\n")
            at = draw.randrange(len(other))
            lines[3:3] = other[at:at + draw.randrange(1, 12)]
        docs.append((key, "\n".join(lines)))
    df = spark.createDataFrame([(*d, 1) for d in docs], SCHEMA).repartition(3)
    for min_words in (1, 10, 17):
        found = {r["doc_id"]: r["text"] for r in line_runs.remove_repeated_runs(df, min_words=min_words).collect()}
        assert found == brute_force(docs, min_words)


def test_odd_rows(spark):
    passage = "\n".join(f"line {i} " + "word " * 12 for i in range(6))
    rows = [(None, None, 1), (None, passage, 1), (1, "", 1), (2, passage, 2), (3, "own\n" + passage + "\nend", 3),
            (4, "first\n" + passage, 4), (4, "first\n" + passage, 4), (4, "other text", 5), (5, "\n\n \n", 6)]
    found = line_runs.remove_repeated_runs(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "_rank", "_removed"]
    # A null key comes first, so it keeps the passage; rows equal in key and text stay alike.
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (None, None, 1, 0), (None, passage, 1, 0), (1, "", 1, 0), (2, "", 2, 6), (3, "own\nend", 3, 6),
        (4, "first", 4, 6), (4, "first", 4, 6), (4, "other text", 5, 0), (5, "\n\n \n", 6, 0)], key=str)


def test_empty_table(spark):
    assert line_runs.remove_repeated_runs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_common_passage_stays_once(spark):
    passage = "a common passage " * 20
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit(passage + "\n"), F.col("id").cast("string")).alias("text"))
    left = line_runs.remove_repeated_runs(docs).where(F.col("text").contains("common"))
    assert [r["doc_id"] for r in left.collect()] == [0]


def test_first_copy_stays_whole(spark):
    """Twenty equal lines of ten words hold a passage of fifty words that goes on and on."""
    lines = ["ten words make a line that comes again and again"] * 20
    docs = spark.createDataFrame([(1, "\n".join(lines), 0), (2, "\n".join(lines), 0)], SCHEMA)
    found = {r["doc_id"]: r["text"] for r in line_runs.remove_repeated_runs(docs).collect()}
    assert found == {1: "\n".join(lines[:5]), 2: ""}

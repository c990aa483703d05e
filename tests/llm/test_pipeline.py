"""Each stage of the corpus pipeline, and all of them, over made-up documents with odd ones among them."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGE = dict(P.STAGES)


def prose(rng, words):
    return " ".join("".join(rng.choice("aeioubdfglmnprst") for _ in range(rng.randrange(2, 9))) for _ in range(words))


def row(i, text, source="web"):
    return i, text, "en", source, None if text is None else len(text)


def ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=lambda i: (i is None, i))


@pytest.fixture
def docs(spark):
    def make(*rows):
        return spark.createDataFrame(rows, SCHEMA)

    return make


def test_poor_documents_go_and_good_ones_stay(spark, docs, tmp_path):
    rng = random.Random(1)
    good = [row(i, ".\n".join(prose(rng, 12).capitalize() for _ in range(5))) for i in range(200)]
    junk = [row(i, " ".join(rng.choice(["$$$", "|||", "###", "BUY", "<<>>", "!!!"]) for _ in range(60))) for i in range(200, 400)]
    odd = [row(None, good[0][1]), row(400, None), row(401, ""), (402, good[1][1], None, None, None), good[2]]
    labels = spark.createDataFrame([(i, int(i < 200), 0) for i in range(400) if i % 4], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = STAGE["quality"](spark, docs(*good, *junk, *odd), str(tmp_path))
    assert kept.columns == docs().columns
    found = Counter(r["doc_id"] for r in kept.collect())
    assert all(found[i] == 1 + (i == 2) for i in range(200)) and found[None] == found[402] == 1
    assert not any(found[i] for i in range(200, 400))
    assert STAGE["quality"](spark, docs(), str(tmp_path)).collect() == []


def test_later_copies_of_passages_are_cut(spark, docs, tmp_path):
    rng = random.Random(2)
    passage, own = prose(rng, 70), [prose(rng, 20) for _ in range(3)]
    rows = [row(1, f"{own[0]}\n{passage}"), row(2, f"{own[1]}\n{passage}\n{own[2]}"), row(3, passage), row(4, None), row(5, ""),
            row(6, own[0])]
    out = STAGE["passages"](spark, docs(*rows), str(tmp_path))
    assert out.columns == docs().columns
    left = {r["doc_id"]: r for r in out.collect()}
    # The third document held nothing else; documents that were empty before are left as they are.
    assert sorted(left) == [1, 2, 4, 5, 6]
    assert left[1]["text"] == rows[0][1] and left[2]["text"] == f"{own[1]}\n{own[2]}" and left[6]["text"] == own[0]
    assert left[2]["n_chars"] == len(left[2]["text"])
    assert STAGE["passages"](spark, docs(), str(tmp_path)).collect() == []


def test_one_of_near_copies_stays(spark, docs, tmp_path):
    rng = random.Random(3)
    text, other = prose(rng, 200), prose(rng, 200)
    rows = [row(1, text), row(2, text + " end"), row(3, text), row(4, other), row(None, prose(rng, 50)), row(None, prose(rng, 50)),
            row(5, None), row(6, None), row(7, ""), row(4, prose(rng, 80))]
    out = STAGE["near copies"](spark, docs(*rows), str(tmp_path))
    assert ids(out) == [1, 4, 4, 5, 6, 7, None, None] and out.columns == docs().columns


def test_all_stages(spark, docs, tmp_path):
    rng = random.Random(4)
    rows = [row(i, prose(rng, 60), rng.choice(["web", "books", None])) for i in range(60)]
    docs(*rows, row(60, None), row(61, ""), rows[0]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 3)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    assert os.environ["TOKENIZER_DIR"]
    found = Counter(r["doc_id"] for r in P.run(spark, str(tmp_path)).collect())
    # Documents without words take no room in the mix and are planned like those around them.
    assert set(found) <= set(range(62)) and len(found) > 40 and max(found.values()) <= 2

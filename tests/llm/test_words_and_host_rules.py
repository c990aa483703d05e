from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from parcelwise.llm import host_rules
from parcelwise.llm import words as W

ODD_TEXTS = ["", " ", "\n", "a", "a b c a b c", "x\ny\nx\n\n \nx ", "é#* $ü%\té#* $ü%\né#* $ü%", "   w",
             "#&<>|", "one two one two one two", "\r\n\r\n", "a\vb\fc"]


def brute_counts(text: str | None) -> list[int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + j for i, w in enumerate(windows) if w in often for j in range(3)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(covered)]


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choice(["a", "b", "é", " ", " ", "\n", "#", "ab", "\t"]) for _ in range(rng.randrange(80)))
            for _ in range(n)]


def test_counts_match_a_plain_loop(spark):
    texts = [None, *ODD_TEXTS, *made_up_texts(300), "long line " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: [r[c] for c in host_rules.COUNTS] for r in host_rules.count_rules(docs).collect()}
    assert rows == {i: brute_counts(t) for i, t in enumerate(texts)}


def test_slices_do_not_change_the_result(monkeypatch):
    column = pa.array([None, *ODD_TEXTS, *made_up_texts(60)])
    whole = [host_rules.count_texts(t).tolist() for t in W.text_slices(column)]
    monkeypatch.setattr(W, "SLICE_BYTES", 40)
    parts = [host_rules.count_texts(t).tolist() for t in W.text_slices(column)]
    assert len(parts) > len(whole)
    assert sum(parts, []) == sum(whole, [])


def test_bad_host_is_rejected_and_small_one_is_not(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, "short", "bad") for i in range(95)] + [(i, good, "bad") for i in range(95, 100)]
    rows += [(100 + i, good, "good") for i in range(300)]
    rows += [(500, "short", "tiny"), (501, good, "tiny"), (600, good, None), (600, good, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, n_words int")
    out = host_rules.judge_documents(docs).collect()
    kept = {r["doc_id"]: r["kept"] for r in out}
    assert len(out) == len(rows)
    assert not any(kept[i] for i in range(100))
    assert all(kept[100 + i] for i in range(300))
    assert kept[501] and kept[600] and not kept[500]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert host_rules.judge_documents(docs).collect() == []


@pytest.mark.parametrize("size", [1, 3, 5])
def test_windows_stay_in_one_text(size):
    texts = ["a b c", "", "d", "a b c d e f"]
    for t in W.text_slices(pa.array(texts)):
        first, hashes = t.windows(size)
        assert len(first) == sum(max(0, len(x.split()) - size + 1) for x in texts)
        if size == 3:
            assert hashes[0] == hashes[1]


def test_regular_strings_have_different_hashes():
    """These two collide under every sum of powers modulo 2^64."""
    first = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    second = "".join("ba"[i.bit_count() % 2] for i in range(2048))
    texts = next(W.text_slices(pa.array([first + " " + second + " " + first])))
    hashes = texts.word_hashes()
    assert hashes[0] == hashes[2] != hashes[1]

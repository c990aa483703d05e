from __future__ import annotations

import os
import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcelwise.llm import byte_bpe as B

tiktoken = pytest.importorskip("tiktoken")


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary(ranks):
    with open(ranks, "rb") as file:
        return B.Vocabulary.read(file.read().splitlines())


@pytest.fixture(scope="module")
def plain(vocabulary):
    return tiktoken.Encoding("plain", pat_str=B.SPLIT, special_tokens={},
                             mergeable_ranks={token: i for i, token in enumerate(vocabulary.tokens)})


def odd_texts(count):
    rng = random.Random(3)
    known = [c for c in map(chr, range(0x20000)) if unicodedata.category(c) not in ("Cn", "Cs")]
    yield from ("", " ", "\n\n  x", "<|endoftext|>", "it's we'LL 12345 naïve", "a" * 5000, "ab" * 3000 + "'s", " " * 999 + "x")
    for _ in range(count):
        yield "".join(rng.choice(known) if rng.random() < 0.2 else rng.choice("abe  1\n'tsré中の") for _ in range(rng.randrange(300)))


def test_equals_the_plain_encoder(vocabulary, plain):
    texts = list(odd_texts(500))
    encoder = B.Encoder(vocabulary)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_limits_do_not_change_tokens(vocabulary, monkeypatch):
    texts = list(odd_texts(50))
    whole = list(B.Encoder(vocabulary).encode(texts))
    for name, value in (("TOGETHER", 100), ("CELLS", 50), ("REMEMBERED", 10), ("REMEMBERED_LENGTH", 3)):
        monkeypatch.setattr(B, name, value)
    assert list(B.Encoder(vocabulary).encode(texts)) == whole


def test_vocabulary_that_merges_cannot_reach_is_refused():
    single = {bytes([i]): i for i in range(256)}
    B.Vocabulary(single | {b"ab": 256, b"abc": 257}).check()
    with pytest.raises(ValueError, match="abcd"):
        B.Vocabulary(single | {b"ab": 256, b"abcd": 257}).check()


def test_columns(spark, ranks, plain):
    texts = [None, "", *odd_texts(20)]
    encode, decode = B.tokenizer(spark, ranks)
    table = spark.createDataFrame(list(enumerate(texts)), "ids int, text string")
    out = table.withColumn("tokens", encode("text")).withColumn("back", decode("tokens")).orderBy("ids").collect()
    for row, text in zip(out, texts, strict=True):
        assert np.frombuffer(row["tokens"], "<u4").tolist() == plain.encode_ordinary(text or "")
        assert row["back"] == (text or "").encode()
    assert table.where(F.lit(False)).select(encode("text")).collect() == []


def test_large_batches_are_answered_in_small_parts(spark, ranks):
    """A worker holds the results of few rows at a time."""
    texts = pa.array(["one two", None, "x"] * B.ROWS)
    encode, decode = B.tokenizer(spark, ranks)
    tokens = list(encode.func(iter([texts])))
    assert max(map(len, tokens)) <= B.ROWS
    back = list(decode.func(iter([pa.concat_arrays(tokens)])))
    assert max(map(len, back)) <= B.ROWS
    assert pa.concat_arrays(back).to_pylist() == [b"one two", b"", b"x"] * B.ROWS

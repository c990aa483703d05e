from __future__ import annotations

import os
import random

import numpy as np
import pytest

from parcelwise.llm import merge_dropout as M

ODD_TEXTS = ["", " ", "   ", "\n", "a", "▁", "a▁b ▁ c", "▁▁", "hello  world\n\n next\tline ", "ünï 漢字 \U0001f600",
             "\0", "\0\0a", "x" * 300, "the " * 50, "a\r\n b", "Mixed CASE words, and punctuation!? (yes)"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return M.MergeModel(path)


def test_without_dropout_equals_the_library(path, model):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(4)
    texts = [t for t in ODD_TEXTS if t and "▁" not in t and "\0" not in t]
    texts += ["".join(rng.choice(["th", "e", "in", "g", " ", "  ", "\n", "ion", "é", ",", "A"]) for _ in range(60))
              for _ in range(200)]
    encoder = M.Encoder(model, dropout=0.0)
    for text in texts:
        assert encoder.encode([text], [0])[0].tolist() == library.encode(text), repr(text)


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.5, 1.0])
def test_round_trip(model, dropout):
    encoder = M.Encoder(model, dropout)
    found = encoder.encode(ODD_TEXTS, list(range(len(ODD_TEXTS))))
    assert [model.decode(pieces.tolist()) for pieces in found] == ODD_TEXTS


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.5])
def test_units_together_as_on_their_own(model, dropout):
    rng = random.Random(5)
    units = ["".join(rng.choice(["th", "e", "in", "g", "ation", "é", ",", "A", "漢", "▁"])
                     for _ in range(rng.randrange(1, 14))) for _ in range(3000)]
    units += [" " + u for u in units] + [" ", "   ", "\n", "x" * 200]
    together = model.encode_units(units, dropout, key=77)
    assert [np.frombuffer(u, np.int32).tolist() for u in together] == [
        model.encode_unit(u, dropout, key=77) for u in units]


def test_dropout_varies_by_key_and_repeats_by_seed(model):
    text = "considerable international organisations " * 5
    one, two = M.Encoder(model, 0.3, seed=1), M.Encoder(model, 0.3, seed=2)
    found = [tuple(p) for p in one.encode([text] * 20, list(range(20)))]
    assert len(set(found)) > 10
    assert tuple(two.encode([text], [0])[0]) != found[0]
    assert tuple(M.Encoder(model, 0.3, seed=1).encode([text], [3])[0]) == found[3]
    assert len(M.Encoder(model, 1.0).encode(["word"], [0])[0]) == 5


def test_short_words_vary_over_many_documents(model):
    words = "of in to is at he we on as by".split()
    encoder = M.Encoder(model, 0.1)
    for word in words:
        found = encoder.encode([word] * 500, list(range(500)))
        assert len({tuple(pieces) for pieces in found}) > 1, word
    long = encoder.encode(["considerable"] * 5000, list(range(5000)))
    assert len({tuple(pieces) for pieces in long}) > 20


@pytest.mark.parametrize("dropout", [0.1, 0.6])
def test_remembered_pieces_are_those_of_each_word(model, dropout, monkeypatch):
    asked = []
    text = "international organisations and considerable 漢字 things " * 40
    encoder = M.Encoder(model, dropout)
    skip = encoder._skip
    monkeypatch.setattr(encoder, "_skip", lambda every, node, keys: (asked.append((every, keys)), skip(every, node, keys)))
    found = encoder.encode([text], [3])[0].tolist()
    (every, keys), = asked
    assert found == [p for unit, key in zip(every, keys.tolist()) for p in model.encode_unit(unit, dropout, key)]


def test_copies_of_a_document_differ(spark, path):
    docs = spark.createDataFrame([(1, i, "considerable international organisations " * 9) for i in range(2)],
                                 "doc_id long, copy int, text string")
    one, two = M.encode_documents(docs, path, key=["doc_id", "copy"]).collect()
    assert one["pieces"] != two["pieces"]


def test_documents(spark, path):
    rows = [(i, t, 1) for i, t in enumerate([None, *ODD_TEXTS])] + [(None, "no key", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    out = M.encode_documents(docs, path).collect()
    assert len(out) == len(rows) and all(r["lossless"] for r in out)
    by_id = {r["doc_id"]: r for r in out}
    assert by_id[0]["pieces"] is None and by_id[0]["n_pieces"] == 0
    assert all(r["n_pieces"] == len(r["pieces"]) for r in out if r["pieces"] is not None)
    assert M.encode_documents(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []

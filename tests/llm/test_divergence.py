from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from parcelwise.llm import divergence as D


def brute(rows, min_docs, top):
    """The same result from whole count tables."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in
                 re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang, found in docs.items():
        kept = sorted(t for t, n in found.items() if n >= min_docs)
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        whole = sum(groups.values(), Counter())

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return [1 + 10**9 * (c[t] + 2) // total for t in kept]

        def rank(source, part, values, limit=None, lang=lang):
            order = sorted(values, key=lambda v: (-v[1], v[0].encode()))[:limit]
            return [(lang, source, part, item, value, i) for i, (item, value) in enumerate(order, 1)]

        share = {s: shares(c) for s, c in groups.items()}
        for s, p in share.items():
            out += rank(s, "pair", [(o, sum((a - b) ** 2 // (a + b) for a, b in zip(p, q)))
                                    for o, q in share.items() if o != s])
            out += rank(s, "term", [(t, (a - b) ** 2 // (a + b)) for t, a, b in zip(kept, p, shares(whole))
                                    if groups[s][t] and a > b], top)
    return sorted(out)


@pytest.mark.parametrize("blocks", [(64, 16_384), (2, 3)])
def test_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(D, "GROUPS_PER_BLOCK", blocks[0])
    monkeypatch.setattr(D, "TERMS_PER_BLOCK", blocks[1])
    monkeypatch.setattr(D, "_HELD", 20)
    monkeypatch.setattr(D, "_CUT", 30)
    rng = random.Random(5)
    words = ["The", "the", "ÉTÉ", "été", "naïve", "a1b", "x_y", "中文", "cat", "Dog", "Zebra", "rare"]
    rows = [(" ".join(rng.choices(words, range(1, 13), k=rng.randrange(40))), rng.choice(["en", "fr", None]),
             rng.choice(["a", "b", "é", "Z", None, ""])) for _ in range(150)]
    rows += [(None, "en", "no text"), ("", "de", "only one"), ("few words", "it", "p"), (None, "it", "q"), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")
    assert sorted(map(tuple, D.audit_sources(table, min_docs=5, top_terms=3).collect())) == brute(rows, 5, 3)


def test_shares_are_exact_beyond_64_bits(spark):
    count, total = 3 * 10**12 + 1, 7 * 10**12
    table = spark.createDataFrame([(count, total, 5)], "n long, total long, kinds long")
    got = table.select(D._share(table.n, table.total, table.kinds)).first()[0]
    assert got == 1 + 10**9 * (count + 2) // (total + 10)


def test_empty_table(spark):
    assert D.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []

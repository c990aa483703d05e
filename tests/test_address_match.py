from __future__ import annotations

import random
import re
import zlib

from parcelwise.operators import address_match as M
from parcelwise.operators.address_match import closest_addresses


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_equals_comparing_all_pairs(spark):
    """Invented addresses with up to three random edits each, and some very short texts."""
    rng = random.Random(6)
    streets = ["Oak St", "Elm St", "Ash Ave", "Élan Way", "Oakley Rd"]
    known = {f"{rng.randrange(1, 40)} {rng.choice(streets)}, {rng.choice(['Alton', 'Belton'])} DC" for _ in range(400)}
    known |= {"", "a", "ab", "abc 1", "Ab", "1 OAK  ST, Alton DC", "no digits, Alton DC"}
    typed = {"", "b", "abcd", "ac 1", None, "no digit, Alton DC", " 1 oak st, alton DC "}
    for text in sorted(known):
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "x", "a", "7", "é"]) + text[at + rng.randrange(2):]
        typed.add(text)

    def plain(text):
        return " ".join(text.split()).upper()

    def digits(text):
        return re.sub("[^0-9]", "", text)

    want = {}
    for t in typed - {None}:
        near = [(edits(plain(t), plain(k)), k) for k in known if digits(t) == digits(k)]
        if near and min(near)[0] <= 2:
            want[t] = min(near)[::-1]
    found = closest_addresses(spark.createDataFrame([(t,) for t in typed for _ in range(2)], "typed_address string"),
                              spark.createDataFrame([(k,) for k in [*known, None]], "full_address string")).collect()
    assert len(found) == len(want) > 150
    assert {r["typed_address"]: (r["matched_address"], r["edits"]) for r in found} == want


def test_house_numbers_are_not_looked_up_as_pieces(spark, monkeypatch):
    """All addresses of a number would share such a piece, and be compared with each other."""
    counted = []
    monkeypatch.setattr(M, "_piece_counts", lambda texts, count=M._piece_counts: counted.append(count(texts)) or counted[0])
    known = spark.createDataFrame([("1234 Oak St, Alton DC",), ("1234 Elm Rd, Belton DC",)], "full_address string")
    typed = spark.createDataFrame([("1234 Ok St, Alton DC",), ("1234 Em R, Belton DC",)], "typed_address string")
    found = M.closest_addresses(typed, known).orderBy("edits").collect()
    assert [tuple(r) for r in found] == [("1234 Ok St, Alton DC", "1234 Oak St, Alton DC", 1),
                                         ("1234 Em R, Belton DC", "1234 Elm Rd, Belton DC", 2)]
    assert [counted[0][zlib.crc32(p) % M.SLOTS] for p in (b"123", b"234", b" DC")] == [0, 0, 2]

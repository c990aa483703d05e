from __future__ import annotations

import random
import re
import string

from pyspark.sql import functions as F

from parcelwise.llm import queries
from parcelwise.llm import secret_scan as S

KINDS = {
    "assign": re.compile(r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}


def brute_spans(text: str | None) -> list[tuple[int, int, int]]:
    found = []
    for kind, (name, pattern) in enumerate(KINDS.items()):
        for m in pattern.finditer(text or ""):
            enough = {"assign": lambda: len(m[2]) >= 12, "access": lambda: len(m[0]) >= 18,
                      "hex": lambda: len(m[0]) >= 16}[name]
            if enough():
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def made_up_key(rng: random.Random, size: int, letters: str = string.ascii_letters + string.digits) -> str:
    """A random string made up for the test; it opens nothing."""
    return "".join(rng.choice(letters) for _ in range(size))


def test_patterns_match_a_plain_search(spark):
    rng = random.Random(5)
    pieces = ["token=", "Secret : ", "api_key='", "APIKEY=", "password", "\U0001f511", " ", "\n", ":", "=", "é",
              "AKIA", "AKIAAKIA", "word", "my-secret: "]
    texts: list[str | None] = [None, "", "token=my-secret: abcdefghijklmnop", "AKIA" * 5, "0" * 16, "0" * 15]
    for _ in range(300):
        texts.append("".join(rng.choice([*pieces, made_up_key(rng, rng.randrange(4, 20)),
                                         made_up_key(rng, rng.randrange(12, 20), "0123456789abcdef"),
                                         made_up_key(rng, 16, string.ascii_uppercase)]) for _ in range(12)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    out = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"] if s["kind"] < 3]
           for r in S.find_secrets(docs).collect()}
    assert out == {i: brute_spans(t) for i, t in enumerate(texts)}


def test_models_find_random_strings_and_leave_identifiers(spark):
    rng = random.Random(8)
    words = ["user", "account", "session", "handler", "request", "manager", "internal", "configuration", "module",
             "parser", "response", "number", "value", "counter", "service", "table", "update", "customer"]

    def name() -> str:
        return "_".join(rng.choice(words) for _ in range(4))

    rows = [(i, f"call {name()} then {name()}") for i in range(400)]
    rows += [(1000 + i, f"token={made_up_key(rng, 32)}") for i in range(150)]
    rows += [(2000 + i, f"value {made_up_key(rng, 32)} here") for i in range(50)]
    found = S.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    hits = {r["doc_id"] for r in found.where(F.exists("spans", lambda s: s["kind"] == 3)).collect()}
    assert len([i for i in hits if i >= 2000]) >= 45
    assert len([i for i in hits if i < 1000]) <= 4
    assert not [i for i in hits if 1000 <= i < 2000]


def test_no_python_in_the_plan_and_empty_table(spark):
    found = S.find_secrets(spark.createDataFrame([], "doc_id long, text string"))
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert found.collect() == []


def test_counts_by_kind_do_not_depend_on_the_order_of_spans(spark, tmp_path):
    # Keys made up for the test; they open nothing.
    digest, access, value = "0123456789abcdef", "AKIA" + "QX7Z" * 4, "zzzz-yyyy-xxxx"
    texts = [f"{digest} then {digest}", f"{access} token={value} {digest}", f"{digest} {access} {access}", "none", None]
    rows = [(i, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = {r["doc_id"]: (r["n_assign"], r["n_access"], r["n_hex"]) for r in queries.scan_secrets(spark, str(tmp_path)).collect()}
    assert out == {0: (0, 0, 2), 1: (1, 1, 1), 2: (0, 2, 1), 3: (0, 0, 0), 4: (0, 0, 0)}


def test_span_text(spark):
    row = spark.sql("select array(named_struct('start', 3, 'kind', 0, 'end', 9), "
                    "named_struct('start', 3, 'kind', 2, 'end', 5)) as s")
    assert row.select(S.span_text(F.col("s"))).first()[0] == "assign:3:9,hex:3:5"

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from parcelwise.operators import lookups as L
from parcelwise.operators import timelines as T
from parcelwise.plans import lookups as P
from parcelwise.sources.tables import read_table

TABLES = ("match_responses", "property_responses", "tax_responses")


def known_at(rows, moment):
    """Per key, the value of the latest fetch among those made until ``moment``."""
    best = {}
    for key, seq, at, value in rows:
        if at <= moment and (key not in best or seq > best[key][0]):
            best[key] = (seq, value)
    return {key: value for key, (_, value) in best.items()}


def brute(found, pages, records):
    """Resolves every address anew at every moment at which anything was fetched."""
    out = defaultdict(list)
    for moment in sorted({at for rows in (found, pages, records) for _, _, at, _ in rows}):
        urls, ids, values = (known_at(rows, moment) for rows in (found, pages, records))
        for address, url in urls.items():
            value = values.get(ids.get(url), -1.0)
            if not out[address] or out[address][-1][1] != value:
                out[address].append((moment, value))
    return sorted((a, at, end, v) for a, steps in out.items()
                  for (at, v), (end, _) in zip(steps, [*steps[1:], (None, None)]))


def check_history(spark, found, pages, records):
    """Runs the stored form of parsed rows through the library and compares it with ``brute``."""
    def table(rows, key, body):
        return spark.createDataFrame([(k, s, at, 200, body(v)) for k, s, at, v in rows],
                                     f"{key}, fetch_seq long, fetched_at timestamp, status_code int, body string")

    matches = table(found, "full_address string", lambda url: "{}&&" + json.dumps(
        {"errorMessage": "Success", "payload": {"exactMatch": {"url": url}}}))
    properties = table(pages, "url string", lambda i: json.dumps({"payload": {"responseCode": 200, "propertyId": i}}))
    taxes = table(records, "property_id long", lambda v: json.dumps({"payload": {"publicRecordsInfo": {"allTaxInfo": [
        {"rollYear": 2020, "taxableLandValue": 5}, {"rollYear": 2021, "taxableLandValue": v}]}}}))
    got = sorted(map(tuple, L.assessment_history(matches, properties, taxes).collect()))
    assert got == brute(found, pages, records)
    last = {a: v for a, _, end, v in got if end is None}
    assert last == dict(map(tuple, L.resolve_assessments(matches, properties, taxes).collect()))


@pytest.mark.parametrize("seed,ranges", [(1, 512), (2, 4)])
def test_equals_resolving_at_every_moment(spark, monkeypatch, seed, ranges):
    """Responses invented for the test; address ``a0`` and its url are fetched most."""
    import random
    rng = random.Random(seed)
    monkeypatch.setattr(L, "RANGES", ranges)
    start = datetime(2025, 1, 1)

    def fetches(count, keys, values):
        seqs = rng.sample(range(10_000), count)
        return [(rng.choice(keys), seq, start + timedelta(hours=rng.randrange(60)), rng.choice(values)) for seq in seqs]

    check_history(spark,
                  fetches(120, ["a0"] * 8 + ["a1", "a2", "a3", "a4"], ["u0", "u0", "u1", "u2", None]),
                  fetches(90, ["u0"] * 4 + ["u1", "u3"], [7, 7, 8, 9, None]),
                  fetches(90, [7] * 4 + [8, 10], [100.0, 200.0, None]))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stored_tables(spark, request, which):
    """Periods join up without gaps, differ from their neighbours, and end at today's value."""
    root = request.getfixturevalue(which)
    steps = defaultdict(list)
    for row in P.assessment_history(spark, root).collect():
        steps[row["full_address"]].append(tuple(row)[1:])
    for of_address in steps.values():
        of_address.sort()
        assert [end for _, end, _ in of_address] == [*(at for at, _, _ in of_address[1:]), None]
        assert all(a[2] != b[2] for a, b in zip(of_address, of_address[1:]))
    today = dict(map(tuple, L.resolve_assessments(*(read_table(spark, root, t) for t in TABLES)).collect()))
    assert {address: of_address[-1][2] for address, of_address in steps.items()} == today


def test_follow_an_empty_timeline(spark):
    first = spark.createDataFrame([("a", 1, "x"), ("a", 5, None)], "key string, at long, value string")
    second = spark.createDataFrame([], "key string, at long, value long")
    assert sorted(map(tuple, T.follow(first, second, []).collect())) == [("a", 1, None), ("a", 5, None)]


@pytest.mark.parametrize("busy,calm", [(None, "a"), ("a", None)])
def test_null_keys_and_repeated_rows(spark, busy, calm):
    """Every response comes twice; one key holds most rows, and its time is cut into ranges."""
    import random
    rng = random.Random(5)
    rows = [(rng.choice([busy] * 8 + [calm, "b"]), order, rng.randrange(40), rng.choice(["x", "y", None])) for order in range(200)]
    responses = spark.createDataFrame(rows * 2, "key string, order long, at long, value string")
    cuts = [9.5, 19.5, 29.5]
    of_busy = responses.where(F.col("key").eqNullSafe(F.lit(busy)))
    assert T.busy_keys(responses, "key", 4) == [of_busy.select(F.hash("key")).first()[0]]

    want = defaultdict(list)
    for moment in range(40):
        for key, value in known_at(rows, moment).items():
            if not want[key] or want[key][-1][1] != value:
                want[key].append((moment, value))
    timeline = T.latest_known(responses, "key", "order", "value", cuts).persist()
    assert sorted(map(tuple, timeline.collect()), key=str) == sorted(((k, at, v) for k, steps in want.items() for at, v in steps), key=str)
    spans = T.periods(timeline, cuts).select("key", F.unix_micros("valid_from"), F.unix_micros("valid_to"), "value").collect()
    assert sorted(map(tuple, spans), key=str) == sorted(((k, at, end, v) for k, steps in want.items() for (at, v), (end, _) in zip(
        steps, [*steps[1:], (None, None)])), key=str)


def test_rows_are_read_once_unless_a_key_is_busy(spark, tmp_path):
    spark.range(900).selectExpr("id % 300 AS key", "id AS order", "id AS at", "id AS value").write.parquet(str(tmp_path / "r"))
    timeline = T.latest_known(spark.read.parquet(str(tmp_path / "r")), "key", "order", "value", [300.0, 600.0])
    assert timeline._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert timeline.count() == 900

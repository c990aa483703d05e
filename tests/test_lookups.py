from __future__ import annotations

import pytest

from parcelwise.operators import lookups as L
from parcelwise.plans import lookups as P
from tests.conftest import compare_with_sql

CASES = [
    (P.latest_match_response, P.LATEST_MATCH_RESPONSE_SQL),
    (P.latest_property_response, P.LATEST_PROPERTY_RESPONSE_SQL),
    (P.latest_tax_response, P.LATEST_TAX_RESPONSE_SQL),
    (P.parse_match_responses, P.PARSE_MATCH_RESPONSES_SQL),
    (P.parse_property_responses, P.PARSE_PROPERTY_RESPONSES_SQL),
    (P.tax_records_per_year, P.TAX_RECORDS_PER_YEAR_SQL),
    (P.tax_record_counts, P.TAX_RECORD_COUNTS_SQL),
    (P.latest_tax_record, P.LATEST_TAX_RECORD_SQL),
    (P.assessed_value_per_property, P.ASSESSED_VALUE_PER_PROPERTY_SQL),
    (P.assessment_changes_between_fetches, P.ASSESSMENT_CHANGES_BETWEEN_FETCHES_SQL),
    (P.resolve_assessments, P.RESOLVE_ASSESSMENTS_SQL),
    (P.stale_assessments, P.STALE_ASSESSMENTS_SQL),
    (P.assessment_growth, P.ASSESSMENT_GROWTH_SQL),
    (P.lookup_coverage, P.LOOKUP_COVERAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    compare_with_sql(query(spark, root), sql, root)


def test_tax_records_are_read_once_per_response(spark):
    taxes = spark.createDataFrame([(1, 1, 200, "{}")], "property_id long, fetch_seq long, status_code int, body string")
    plan = L.tax_values(taxes)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("allTaxInfo") == 1


def _frames(spark, homes):
    """Stored responses for hand-made homes; bodies are invented for the test."""
    matches, props, taxes = [], [], []
    for k, (status, match_body, prop_body, tax_body) in enumerate(homes, start=1):
        addr = f"{k} Main St, Town S1"
        matches.append((addr, k, status, "XXXX" + match_body))
        if prop_body is not None:
            props.append((f"/home/{k}", k, 200, prop_body))
        if tax_body is not None:
            taxes.append((k, k, 200, tax_body))
    m = spark.createDataFrame(matches, "full_address string, fetch_seq long, status_code int, body string")
    p = spark.createDataFrame(props, "url string, fetch_seq long, status_code int, body string")
    t = spark.createDataFrame(taxes, "property_id long, fetch_seq long, status_code int, body string")
    return m, p, t


def _home(k, match_ok=True, code=200, records='{"rollYear":2021,"taxableLandValue":100}'):
    match = ('{"errorMessage":"Success","payload":{"exactMatch":{"url":"/home/%d"}}}' % k
             if match_ok else '{"errorMessage":"Success","payload":{}}')
    prop = '{"payload":{"responseCode":%d,"propertyId":%d}}' % (code, k)
    tax = '{"payload":{"publicRecordsInfo":{"allTaxInfo":[%s]}}}' % records
    return match, prop, tax


def test_each_failure_gives_its_reason(spark):
    homes = [
        (503, *_home(1)[0:1], None, None),
        (200, "<html>", None, None),
        (200, '{"errorMessage":"Invalid","payload":{}}', None, None),
        (200, _home(4, match_ok=False)[0], None, None),
        (200, _home(5)[0], None, None),
        (200, _home(6)[0], _home(6, code=404)[1], None),
        (200, _home(7)[0], _home(7)[1], None),
        (200, *_home(8, records="")[0:3]),
        (200, *_home(9, records='{"taxableLandValue":7}')[0:3]),
        (200, *_home(10, records='{"rollYear":2020,"taxableImprovementValue":5},{"rollYear":2021,"taxableLandValue":100}')[0:3]),
        (200, *_home(11, records='{"rollYear":2021,"taxableLandValue":100}')[0:3]),
        (200, *_home(12, records='{"rollYear":2021,"taxableLandValue":1,"taxableImprovementValue":2},'
                                 '{"rollYear":2021,"taxableLandValue":900,"taxableImprovementValue":9},'
                                 '{"rollYear":2019,"taxableLandValue":5000}')[0:3]),
    ]
    m, p, t = _frames(spark, homes)
    got = {r["full_address"].split()[0]: (r["reason"], r["tax_assessed_value"])
           for r in L.lookup_trace(m, p, t).collect()}
    assert got["1"] == ("match_status", -1.0)
    assert got["2"] == ("match_json", -1.0)
    assert got["3"] == ("match_not_success", -1.0)
    assert got["4"] == ("no_exact_match", -1.0)
    assert got["5"] == ("no_property_response", -1.0)
    assert got["6"] == ("property_code", -1.0)
    assert got["7"] == ("no_tax_response", -1.0)
    assert got["8"] == ("no_tax_records", -1.0)
    assert got["9"] == ("no_roll_year", -1.0)
    assert got["10"] == ("value_missing", None)
    assert got["11"] == ("ok", 100.0)
    assert got["12"] == ("ok", 3.0)


def test_latest_fetch_wins_even_when_failed(spark):
    rows = [("a", 1, 100.0), ("a", 3, None), ("a", 2, 5.0), ("b", 7, -1.0), ("b", 1, 9.0)]
    df = spark.createDataFrame(rows, "full_address string, fetch_seq long, v double")
    from pyspark.sql import functions as F
    maps = df.select("fetch_seq", F.create_map("full_address", "v").alias("result"))
    got = {r[0]: r[1] for r in L.flatten_results(maps).collect()}
    assert got == {"a": None, "b": -1.0}


def test_address_groups_match_union_find(spark, odd):
    import json
    import os

    import pyarrow.parquet as pq

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    addresses = set()
    for r in pq.read_table(os.path.join(odd, "match_responses.parquet")).to_pylist():
        addresses.add(r["full_address"])
        find(("a", r["full_address"]))
        try:
            j = json.loads(r["body"][4:])
        except ValueError:
            continue
        if r["status_code"] == 200 and isinstance(j, dict) and j.get("errorMessage") == "Success":
            url = ((j.get("payload") or {}).get("exactMatch") or {}).get("url")
            if url is not None:
                union(("a", r["full_address"]), ("u", url))
    for r in pq.read_table(os.path.join(odd, "property_responses.parquet")).to_pylist():
        try:
            j = json.loads(r["body"])
        except ValueError:
            continue
        p = (j or {}).get("payload") or {}
        if r["status_code"] == 200 and p.get("responseCode") == 200 and p.get("propertyId") is not None:
            union(("u", r["url"]), ("p", p["propertyId"]))
    members = {}
    for a in addresses:
        members.setdefault(find(("a", a)), []).append(a)
    want = {a: (min(g), len(g)) for g in members.values() for a in g}
    got = {r["full_address"]: (r["group_key"], r["group_size"])
           for r in P.address_variant_groups(spark, odd).collect()}
    assert got == want


def test_addresses_linked_through_an_unsearched_url_form_one_group(spark, tmp_path):
    """Urls of property pages that no search returned still link two addresses."""
    import json

    def search(address, seq, url):
        body = "{}&&" + json.dumps({"errorMessage": "Success", "payload": {"exactMatch": {"url": url}}})
        return address, seq, None, 200, body

    def page(url, seq, number):
        return url, seq, None, 200, json.dumps({"payload": {"responseCode": 200, "propertyId": number}})

    fetched = "fetch_seq long, fetched_at timestamp, status_code int, body string"
    spark.createDataFrame([search("A", 1, "/a"), search("B", 2, "/b"), search("C", 3, "/c")],
                          f"full_address string, {fetched}").write.parquet(f"{tmp_path}/match_responses.parquet")
    spark.createDataFrame([page("/a", 1, 7), page("/x", 2, 7), page("/x", 3, 8), page("/b", 4, 8), page("/c", 5, 9)],
                          f"url string, {fetched}").write.parquet(f"{tmp_path}/property_responses.parquet")
    rows = P.address_variant_groups(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == [("A", "A", 2), ("B", "A", 2), ("C", "C", 1)]


@pytest.mark.parametrize("body,valid", [
    ('{"a":1}', True), (' {"a":1}\n', True), ('{"a":1}] junk', False), ('{"a":1},2', False), ('{"a":1} {"b":2}', False),
    ('{"a":1},', False), ("", False), (" ", False), ("1", True), ("null", True), ('{"a":', False), (None, False)])
def test_only_whole_bodies_are_json(spark, body, valid):
    from parcelwise.functions.responses import parse_body
    table = spark.createDataFrame([(body,)], "body string")
    assert table.select(parse_body("body").isNotNull()).first()[0] == valid


@pytest.mark.parametrize("code,want", [("200", 200), ("200.0", 200), ("200.7", None), ('"200"', None), ("true", None), ("null", None)])
def test_response_codes_are_whole_numbers(spark, code, want):
    from parcelwise.functions.responses import parse_body, response_code
    table = spark.createDataFrame([('{"payload":{"responseCode":%s}}' % code,)], "body string")
    assert table.select(response_code(parse_body("body"))).first()[0] == want

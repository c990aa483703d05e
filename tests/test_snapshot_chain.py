"""The way from a search page to history rows, over a few rows written by hand."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json

import pyarrow as pa
import pytest

from parcelwise.operators import lookups as L
from parcelwise.plans import exports as P
from parcelwise.sources import exports as X
from parcelwise.sources import history as H
from parcelwise.sources import tables as T

HEADER = "ADDRESS,CITY,STATE OR PROVINCE,ZIP OR POSTAL CODE,PRICE"
DAY, NEXT = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
NOON = dt.datetime(2025, 3, 1, 12)


def _search(found: str | None) -> str:
    match = {"exactMatch": {"url": found}} if found else {}
    return "{}&&" + json.dumps({"errorMessage": "Success", "payload": match})


def _taxes(land: float, house: float) -> str:
    record = {"rollYear": 2024, "taxableLandValue": land, "taxableImprovementValue": house}
    return json.dumps({"payload": {"publicRecordsInfo": {"allTaxInfo": [record]}}})


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Invented pages and responses: 1 Oak St is assessed, 2 Elm St failed, 3 Ash St was never searched for."""
    page = (f"{HEADER}\n1 Oak St,Alton,DC,02001,500000\n1 Oak St,Alton,DC,02001,510000\n"
            "2 Elm St,Alton,DC,02002,400000\n3 Ash St,Alton,DC,02003,300000\n,Alton,DC,02004,1\n")
    folder = tmp_path_factory.mktemp("tables")
    tables = {
        "listing_exports": (T.LISTING_EXPORTS, [
            (1, 1, 1, NOON, 200, page), (2, 1, 2, NOON, 200, "ADDRESS,CITY\n1 Oak St,Alton\n"),
            (3, 1, 3, NOON, 503, "busy"), (4, 1, 1, NOON + dt.timedelta(days=1), 200, HEADER + "\n")]),
        "match_responses": (T.MATCH_RESPONSES, [
            ("1 Oak St, Alton DC", 1, NOON, 200, _search("/oak")), ("2 Elm St, Alton DC", 2, NOON, 200, _search(None)),
            ("9 Far Rd, Alton DC", 3, NOON, 200, _search("/far"))]),
        "property_responses": (T.PROPERTY_RESPONSES, [
            ("/oak", 4, NOON, 200, json.dumps({"payload": {"responseCode": 200, "propertyId": 7}}))]),
        "tax_responses": (T.TAX_RESPONSES, [(7, 5, NOON, 200, _taxes(100_000, 250_000.5))]),
        "snapshots": (T.SNAPSHOTS, [
            ("old", "Alton", "DC", "02001", 1.0, 2.0, DAY, NOON), ("older", "Alton", "DC", "02001", 3.0, 4.0, NEXT, NOON)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


OAK = [("1 Oak St", "Alton", "DC", "02001", price, 350_000.5, DAY) for price in (500_000.0, 510_000.0)]
ELM = ("2 Elm St", "Alton", "DC", "02002", 400_000.0, -1.0, DAY)


def test_listings_meet_their_assessments(spark, root):
    assert _rows(P.attach_assessments(spark, root)) == [
        (1, 1, "1 Oak St, Alton DC", 500_000.0, 350_000.5), (1, 2, "1 Oak St, Alton DC", 510_000.0, 350_000.5),
        (1, 3, "2 Elm St, Alton DC", 400_000.0, -1.0)]
    assert _rows(P.select_snapshot(spark, root, DAY)) == [*OAK, ELM]
    assert _rows(P.listings_without_assessment(spark, root)) == [(1, 4, "3 Ash St, Alton DC")]


def test_snapshot_keeps_assessed_listings(spark, root):
    assert _rows(P.take_snapshot(spark, root, DAY)) == OAK
    assert _rows(P.take_snapshot(spark, root, NEXT)) == []


def test_rerun_replaces_only_its_day(spark, root):
    old, older = (("old", "Alton", "DC", "02001", 1.0, 2.0, DAY), ("older", "Alton", "DC", "02001", 3.0, 4.0, NEXT))
    assert _rows(P.replace_snapshot_day(spark, root, DAY)) == [*OAK, older]
    # The next day's page holds no listing, so its rows stay.
    assert _rows(P.replace_snapshot_day(spark, root, NEXT)) == [old, older]


def test_unreadable_pages_are_set_aside(spark, root, tmp_path):
    P.ingest_exports(T.read_table(spark, root, "listing_exports"), f"{tmp_path}/rows", f"{tmp_path}/aside")
    assert _rows(spark.read.parquet(f"{tmp_path}/aside").select("export_id", "reason")) == [
        (2, "missing columns: STATE OR PROVINCE, ZIP OR POSTAL CODE, PRICE"), (3, "status 503")]
    assert _rows(P.select_required(spark, root).select("export_id", "ok", "missing_count")) == [
        (1, True, 0), (2, False, 3), (4, True, 0)]


PAGES = [
    '1 A St 5" x,Alton,DC,1,5d\n2 B St,Alton,DC,2,7\n3 C St,Alton,DC,3,1e3\n4 D St 6" y,Alton,DC,4,9\n5 E St,Alton,DC,5,8',
    '5 Oak St 3" pipe B" end,Alton,DC,1,\n"6 ""Elm"" St, B",Alton,DC,2,+4.5\n7" a,"Al\nton",DC,3,4x',
    '8" ,Alton,DC,4,1\n"9 Yew" St,Alton,DC,5,2\n"",Alton,DC,6,3\n\n10 Ivy St,Al"ton,"D""C",7,0x10',
]


@pytest.mark.parametrize("body", PAGES)
def test_quotes_are_read_as_by_the_csv_module(spark, body):
    body = f"{HEADER}\n{body}\n"
    page = spark.createDataFrame([(1, 1, 1, NOON, 200, body)], T.LISTING_EXPORTS)
    found = [tuple(r)[1:5] for r in X.digest(page).orderBy("record_number").collect()]
    records = [r for r in csv.reader(io.StringIO(body, newline="")) if r][1:]
    assert found == [tuple(f or None for f in r[:4]) for r in records]
    prices = {"5d": None, "4x": None, "0x10": None, "": None}
    assert [r["price"] for r in X.digest(page).orderBy("record_number").collect()] == [
        prices[r[4]] if r[4] in prices else float(r[4]) for r in records]


def test_folder_of_export_files(spark, tmp_path):
    (tmp_path / "1.csv").write_text(f"{HEADER}\n1 Oak St,Alton,DC,02001,5\na,b,c,d,e,f\n2 Elm St,Alton,DC\n")
    (tmp_path / "2.csv").write_text("ADDRESS,CITY,PRICE\n1 Oak St,Alton,3\n")
    rows, aside = X.read_listing_files(spark, str(tmp_path))
    assert _rows(rows) == [("1.csv", 1, "1 Oak St", "Alton", "DC", "02001", 5.0, "1 Oak St, Alton DC"),
                           ("1.csv", 3, "2 Elm St", "Alton", "DC", None, None, "2 Elm St, Alton DC")]
    assert _rows(aside) == [("2.csv", ["STATE OR PROVINCE", "ZIP OR POSTAL CODE"])]


def test_damaged_json_fails_its_lookup(spark):
    """Invented bodies, each valid JSON followed by other text."""
    searches = spark.createDataFrame([
        ("search", 1, NOON, 200, _search("/a") + "<html>"), ("page", 2, NOON, 200, _search("/bad")),
        ("taxes", 3, NOON, 200, _search("/good")), ("fine", 4, NOON, 200, _search("/fine") + " \n")], T.MATCH_RESPONSES)
    ids = {"/bad": 1, "/good": 2, "/fine": 3}
    pages = spark.createDataFrame([
        (url, i, NOON, 200, json.dumps({"payload": {"responseCode": 200, "propertyId": i}}) + "<p>" * (url == "/bad"))
        for url, i in ids.items()], T.PROPERTY_RESPONSES)
    taxes = spark.createDataFrame([(2, 1, NOON, 200, _taxes(1, 1) + "{}"), (3, 2, NOON, 200, _taxes(1, 1))], T.TAX_RESPONSES)
    assert dict(L.lookup_trace(searches, pages, taxes).select("full_address", "reason").collect()) == {
        "search": "match_json", "page": "property_json", "taxes": "tax_json", "fine": "ok"}
    assert dict(L.parse_matches(searches).select("full_address", "parsed").collect())["search"] is False


@pytest.mark.parametrize("partitioned", [False, True])
def test_csv_history_keeps_odd_text(spark, tmp_path, partitioned):
    texts = ["", None, '""', '"', "a,b", 'in 5" x', " padded ", "two\nlines", "NULL"]
    rows = [(t, t, "DC", "02001", 1.5, None, DAY) for t in texts]
    df = spark.createDataFrame(rows, H.HISTORY_SCHEMA)
    if partitioned:
        H.write_history(df, f"{tmp_path}/h", fmt="csv")
        back = H.read_history(spark, f"{tmp_path}/h", fmt="csv")
    else:
        H.write_history_csv(df, f"{tmp_path}/h")
        back = H.read_history_csv(spark, f"{tmp_path}/h")
    assert _rows(back) == sorted(rows, key=str)


def test_csv_history_with_another_column_order_is_an_error(spark, tmp_path):
    df = spark.createDataFrame([("1 Oak St", "Alton", "DC", "02001", 1.5, 2.0, DAY)], H.HISTORY_SCHEMA)
    df.select("city", "address", *df.columns[2:]).write.option("header", True).csv(f"{tmp_path}/h")
    with pytest.raises(Exception, match="(?i)header"):
        H.read_history_csv(spark, f"{tmp_path}/h").collect()


def test_csv_columns_are_found_by_each_files_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f'{HEADER},tax_assessed_value,date\n"1 Oak, B",Alton,DC,02001,5,N/A,2025-03-01\n')
    (tmp_path / "b.csv").write_text(
        "date,NOTE,PRICE,ADDRESS,CITY,tax_assessed_value,ZIP OR POSTAL CODE,STATE OR PROVINCE\n"
        '2025-03-02,x,NaN,"2 ""Elm""\nSt", Alton ,7,02002,DC\n')
    assert _rows(H.read_foreign_csv(spark, str(tmp_path))) == [
        ("1 Oak, B", "Alton", "DC", "02001", 5.0, None, DAY), ('2 "Elm"\nSt', " Alton ", "DC", "02002", None, 7.0, NEXT)]
    (tmp_path / "b.csv").unlink()
    (tmp_path / "a.csv").write_text(f'{HEADER},tax_assessed_value,date\n"",Alton,"NA",02001,"5",6,2025-03-01\n2 Elm,Alton\n')
    assert _rows(H.read_foreign_csv(spark, str(tmp_path))) == [
        ("2 Elm", "Alton", None, None, None, None, None), (None, "Alton", None, "02001", 5.0, 6.0, DAY)]
    (tmp_path / "c.csv").write_text(f"{HEADER},date\n")
    with pytest.raises(ValueError, match="tax_assessed_value"):
        H.read_foreign_csv(spark, str(tmp_path))


def test_headers_are_found_batch_by_batch():
    """Lines of made-up files; grouping them by file would hold all lines at once."""
    lines = [("a", "h1"), ("a", "1"), ("b", "h2"), ("b", None), ("b", "2"), ("c", None), ("d", "h4")]
    for size in (1, 2, 3, 7):
        batches = [pa.RecordBatch.from_pylist([{"file": f, "header": v} for f, v in lines[i:i + size]],
                                              pa.schema({"file": pa.string(), "header": pa.string()}))
                   for i in range(0, len(lines), size)]
        found = [tuple(r.values()) for b in H.first_lines(iter(batches)) for r in b.to_pylist()]
        assert found == [("a", "h1"), ("b", "h2"), ("c", None), ("d", "h4")]

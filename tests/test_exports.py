from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql.utils import AnalysisException

from parcelwise.plans import exports as P
from parcelwise.sources import exports as X
from tests.conftest import assert_same_rows

REQUIRED = X.REQUIRED_COLUMNS
NULLS = set(X.NULL_TOKENS)


def brute_force_rows(root):
    """Expected listing rows, parsed page by page with Python's csv module."""
    table = pq.read_table(os.path.join(root, "listing_exports.parquet")).to_pylist()
    out, bad = [], []
    for page in table:
        if page["status_code"] != 200:
            bad.append(page["export_id"])
            continue
        recs = [r for r in csv.reader(io.StringIO(page["body"], newline="")) if r]
        header = recs[0] if recs else []
        if any(c not in header for c in REQUIRED):
            bad.append(page["export_id"])
            continue
        day = page["fetched_at"].astimezone(dt.timezone.utc).date()
        for n, rec in enumerate(recs[1:], start=1):
            if len(rec) > len(header):
                continue
            vals = []
            for c in REQUIRED:
                i = header.index(c)
                v = rec[i] if i < len(rec) else None
                vals.append(None if v is None or v in NULLS else v)
            address, city, state, postal, price = vals
            try:
                price = float(price) if price is not None else None
                if price != price:
                    price = None
            except ValueError:
                price = None
            key = None if None in (address, city, state) else f"{address}, {city} {state}"
            out.append((page["export_id"], n, day, address, city, state, postal, price, key))
    return out, bad


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_ingest_matches_csv_module(spark, request, which):
    root = request.getfixturevalue(which)
    expected, bad = brute_force_rows(root)
    got = P.ingest_listing_exports(spark, root)
    assert got.columns == ["export_id", "record_number", "fetched_date", "address", "city",
                           "state", "postal_code", "price", "full_address"]
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_edge_cases_by_hand(spark):
    body = ('EXTRA,ADDRESS,CITY,STATE OR PROVINCE,ZIP OR POSTAL CODE,PRICE\r\n'
            'x,1 Oak St,Alton,DC,02001,500000\r\n'
            'x,"2 Elm St, Unit ""B""",Alton,DC,20002,600000\n\n'
            'x,3 Ash St,Alton,DC\n'
            'x,4 Fir St,Alton,DC,20004,700000,surplus\n'
            'x,,Alton,DC,20005,450000\n'
            'x,6 Yew St,Alton,DC,20006,foo\n'
            'x,7 Bay St,N/A,DC,20007,300000\n')
    exports = spark.createDataFrame(
        [(1, 1, 1, dt.datetime(2024, 1, 1, 6), 200, body)],
        "export_id bigint, search_id int, page_number int, fetched_at timestamp, status_code int, body string")
    rows = {r["record_number"]: r for r in X.digest(exports).collect()}
    assert sorted(rows) == [1, 2, 3, 5, 6, 7]
    assert rows[1]["full_address"] == "1 Oak St, Alton DC" and rows[1]["postal_code"] == "02001"
    assert rows[2]["full_address"] == '2 Elm St, Unit "B", Alton DC' and rows[2]["price"] == 600000
    assert rows[3]["postal_code"] is None and rows[3]["price"] is None
    assert rows[3]["full_address"] == "3 Ash St, Alton DC"
    assert rows[5]["full_address"] is None and rows[5]["price"] == 450000
    assert rows[6]["price"] is None and rows[6]["full_address"] == "6 Yew St, Alton DC"
    assert rows[7]["full_address"] is None and rows[7]["city"] is None


def _one_page(spark, status, body):
    return spark.createDataFrame(
        [(9, 1, 1, dt.datetime(2024, 1, 1, 6), status, body)],
        "export_id bigint, search_id int, page_number int, fetched_at timestamp, status_code int, body string")


def test_failed_download_raises_with_body(spark):
    with pytest.raises(Exception) as err:
        X.digest(_one_page(spark, 500, "upstream exploded")).collect()
    assert "upstream exploded" in str(err.value)


def test_missing_columns_raise_with_names(spark):
    body = "ADDRESS,STATE OR PROVINCE,ZIP OR POSTAL CODE\n1 Oak St,DC,02001\n"
    with pytest.raises(Exception) as err:
        X.digest(_one_page(spark, 200, body)).collect()
    text = str(err.value)
    assert "lacks 2 required columns" in text and "CITY" in text and "PRICE" in text


def test_select_required_and_quality(spark, sf01):
    req = P.select_required(spark, sf01).collect()
    assert req and all(r["ok"] == (r["missing_count"] == 0) for r in req)
    quality = {r["export_id"]: r for r in P.export_quality_report(spark, sf01).collect()}
    expected, bad = brute_force_rows(sf01)
    for eid, r in quality.items():
        if eid in bad:
            assert not r["readable"] and r["records"] is None
        else:
            assert r["readable"]
            kept = [x for x in expected if x[0] == eid]
            assert r["records"] - r["too_wide"] == len(kept)
            assert r["null_key"] == sum(1 for x in kept if x[8] is None)
            assert r["null_price"] == sum(1 for x in kept if x[7] is None)


def test_fetch_monitor_counts_records(spark, odd):
    expected, _ = brute_force_rows(odd)
    got = P.export_fetch_monitor(spark, odd).collect()
    assert sum(r["records"] for r in got) == len(expected)
    assert sum(r["pages"] for r in got) == pq.read_metadata(os.path.join(odd, "listing_exports.parquet")).num_rows

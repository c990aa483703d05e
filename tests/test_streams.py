"""Streams over a few arrivals written by hand."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from parcelwise.operators import lookups as L
from parcelwise.sources import tables as T
from parcelwise.streaming import assessments_stream as A
from parcelwise.streaming import ingest_stream as I
from tests.test_snapshot_chain import HEADER, NOON, _search, _taxes

PAGE = '{"payload": {"responseCode": 200, "propertyId": %d}}'


def _add(spark, folder, schema, *rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_listing_waits_for_its_lookups(spark, tmp_path):
    """Invented pages: the lookups of 1 Oak St arrive after its page, those of 3 Ash St never."""
    names = {"m": T.MATCH_RESPONSES, "p": T.PROPERTY_RESPONSES, "t": T.TAX_RESPONSES}
    _add(spark, f"{tmp_path}/m", T.MATCH_RESPONSES, ("2 Elm St, Alton DC", 1, NOON, 200, _search("/elm")))
    _add(spark, f"{tmp_path}/p", T.PROPERTY_RESPONSES, ("/elm", 1, NOON, 200, PAGE % 2))
    _add(spark, f"{tmp_path}/t", T.TAX_RESPONSES, (2, 1, NOON, 200, _taxes(1, 2)))

    def arrive(export_id, lines):
        _add(spark, f"{tmp_path}/pages", T.LISTING_EXPORTS, (export_id, 1, 1, NOON, 200, f"{HEADER}\n{lines}\n"))
        I.snapshot_ingest_stream(
            spark, f"{tmp_path}/pages", lambda: tuple(spark.read.schema(s).parquet(f"{tmp_path}/{n}") for n, s in names.items()),
            f"{tmp_path}/history", f"{tmp_path}/aside", f"{tmp_path}/waiting", f"{tmp_path}/checkpoint").awaitTermination()
        return sorted((r["address"], r["tax_assessed_value"]) for r in I.ingested_history(spark, f"{tmp_path}/history").collect())

    assert arrive(1, "1 Oak St,Alton,DC,1,5\n2 Elm St,Alton,DC,1,5\n3 Ash St,Alton,DC,1,5") == [("2 Elm St", 3.0)]
    assert arrive(2, "2 Elm St,Alton,DC,1,6") == [("2 Elm St", 3.0)] * 2
    _add(spark, f"{tmp_path}/m", T.MATCH_RESPONSES, ("1 Oak St, Alton DC", 2, NOON, 200, _search("/oak")))
    _add(spark, f"{tmp_path}/p", T.PROPERTY_RESPONSES, ("/oak", 2, NOON, 200, PAGE % 1))
    _add(spark, f"{tmp_path}/t", T.TAX_RESPONSES, (1, 2, NOON, 200, _taxes(4, 5)))
    assert arrive(3, "") == [("1 Oak St", 9.0), ("2 Elm St", 3.0), ("2 Elm St", 3.0)]
    assert arrive(4, "") == [("1 Oak St", 9.0), ("2 Elm St", 3.0), ("2 Elm St", 3.0)]


def test_assessments_follow_every_kind_of_response(spark, tmp_path):
    def arrive(matches=(), pages=(), taxes=()):
        for name, schema, rows in (("m", T.MATCH_RESPONSES, matches), ("p", T.PROPERTY_RESPONSES, pages),
                                   ("t", T.TAX_RESPONSES, taxes)):
            _add(spark, f"{tmp_path}/{name}", schema, *rows)
        A.latest_assessments_stream(spark, *(f"{tmp_path}/{n}" for n in "mpt"), f"{tmp_path}/store", f"{tmp_path}/out",
                                    f"{tmp_path}/checkpoint").awaitTermination()
        stored = [spark.read.schema(s).parquet(f"{tmp_path}/{n}") for n, s in
                  (("m", T.MATCH_RESPONSES), ("p", T.PROPERTY_RESPONSES), ("t", T.TAX_RESPONSES))]
        now = dict(A.current_assessments(spark, f"{tmp_path}/out").collect())
        assert now == dict(L.resolve_assessments(*stored).collect())
        return now

    a, b = "1 Oak St, Alton DC", "2 Elm St, Alton DC"
    assert arrive([(a, 1, NOON, 200, _search("/x")), (b, 2, NOON, 200, _search("/x"))]) == {a: -1.0, b: -1.0}
    assert arrive(pages=[("/x", 3, NOON, 200, PAGE % 7)]) == {a: -1.0, b: -1.0}
    assert arrive(taxes=[(7, 4, NOON, 200, _taxes(1, 2))]) == {a: 3.0, b: 3.0}
    assert arrive([(b, 5, NOON, 503, "")]) == {a: 3.0, b: -1.0}
    assert arrive(taxes=[(7, 6, NOON, 200, _taxes(2, 2))]) == {a: 4.0, b: -1.0}


def test_responses_of_one_file_are_read_by_several_tasks(spark, tmp_path):
    """Invented bodies without tax records, each filled up with text that hardly compresses."""
    filler = F.concat(*[F.sha2(F.concat_ws("-", "id", F.lit(i)), 512) for i in range(20)])
    (spark.range(4000).select(F.col("id").alias("property_id"), F.col("id").alias("fetch_seq"), F.lit(NOON).alias("fetched_at"),
                              F.lit(200).alias("status_code"), F.concat(F.lit('{"text": "'), filler, F.lit('"}')).alias("body"))
     .coalesce(1).write.parquet(f"{tmp_path}/t"))
    _add(spark, f"{tmp_path}/m", T.MATCH_RESPONSES)
    _add(spark, f"{tmp_path}/p", T.PROPERTY_RESPONSES)
    A.latest_assessments_stream(spark, *(f"{tmp_path}/{n}" for n in "mpt"), f"{tmp_path}/store", f"{tmp_path}/out",
                                f"{tmp_path}/checkpoint").awaitTermination()
    stored = spark.read.parquet(f"{tmp_path}/store").groupBy(F.input_file_name()).count().collect()
    assert len(stored) > 1 and sum(r["count"] for r in stored) == 4000


class KeptState:
    """What a home's state holds between calls."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value

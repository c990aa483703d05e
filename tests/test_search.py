from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parcelwise.operators import search as Q
from parcelwise.plans import search as P
from tests.conftest import compare_with_sql

CASES = [
    (P.filter_ranges, P.FILTER_RANGES_SQL),
    (P.filter_categories, P.FILTER_CATEGORIES_SQL),
    (P.search_page, P.SEARCH_PAGE_SQL),
    (P.search_all_pages, P.SEARCH_ALL_PAGES_SQL),
    (P.search_saved, P.SEARCH_SAVED_SQL),
    (P.saved_search_match_counts, P.SAVED_SEARCH_MATCH_COUNTS_SQL),
    (P.price_per_sqft_by_region, P.PRICE_PER_SQFT_BY_REGION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    compare_with_sql(query(spark, root), sql, root)


def test_boundaries_are_inclusive_and_nulls_fail(spark):
    rows = [
        (1, 800000.0, 1700, 2, 2.0, 150.0),
        (2, 800001.0, 1700, 2, 2.0, None),
        (3, 500000.0, 3000, 4, 2.0, None),
        (4, 500000.0, 3001, 4, 2.0, None),
        (5, None, 2000, 3, 2.0, None),
        (6, 500000.0, 2000, 3, 1.5, None),
        (7, 500000.0, 2000, 3, 2.5, 150.01),
        (8, 500000.0, 2000, None, 2.5, 0.0),
    ]
    df = spark.createDataFrame(rows, "listing_id long, price double, sqft int, beds int, baths double, hoa double")
    got = sorted(r[0] for r in Q.filter_ranges(df).select("listing_id").collect())
    assert got == [1, 3]
    no_bounds = dict.fromkeys(Q.DEFAULT_RANGES)
    assert Q.filter_ranges(df, **no_bounds).count() == len(rows)


def test_paging_covers_every_result_once(spark):
    df = spark.range(0, 2000, 3).withColumnRenamed("id", "listing_id")
    pages = Q.all_pages(df, "listing_id", size=100)
    got = pages.orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, df.count() + 1))
    assert [r["listing_id"] for r in got] == sorted(r[0] for r in df.collect())
    assert all(r["page_number"] == (r["rank"] - 1) // 100 + 1 for r in got)
    third = Q.page(df, "listing_id", size=100, number=3).orderBy("rank").collect()
    assert [r["rank"] for r in third] == list(range(201, 301))
    assert [r["listing_id"] for r in third] == [r["listing_id"] for r in got[200:300]]


def test_empty_code_list_matches_nothing(spark):
    df = spark.createDataFrame([(1, 3)], "listing_id long, sale_type int")
    assert df.where(Q.code_condition(sale_types=())).count() == 0
    assert df.where(Q.code_condition(sale_types=(3,))).count() == 1
    assert df.where(F.lit(True)).count() == 1

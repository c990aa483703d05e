from __future__ import annotations

import math
import random
from datetime import datetime

from parcelwise.operators.search_index import EQUAL, searches_met
from parcelwise.sources.tables import LISTING_CATALOG, SAVED_SEARCHES
from parcelwise.streaming import alerts_stream as A

NOON = datetime(2025, 3, 1, 12)


def listing(i, rng):
    """An invented listing with few different values, so that bounds are often met exactly."""
    price = rng.choice([None, math.nan, math.inf, 0.0, -5.0, 0.5, 1.0, 1e5, 123_456.78, 2e5, 2e5 + 0.01, 3e12])
    return dict(dict.fromkeys(LISTING_CATALOG.names), listing_id=i, price=price, sqft=rng.choice([None, 900, 1000]),
                beds=rng.choice([None, 2, 3]), baths=rng.choice([None, math.nan, 1.5, 2.0]), hoa=rng.choice([None, math.nan, 0.0, 90.0]),
                market=rng.choice("ab"), region_id=rng.choice([1, 2]), region_type=5, status=rng.choice([1, 9]),
                sale_type=rng.choice([None, 1]), property_type=3, listed_at=NOON, address=f"{i} Oak St")


def search(i, rng):
    def maybe(*values):
        return rng.choice([None, *values])

    return dict(dict.fromkeys(SAVED_SEARCHES.names), search_id=i, market=maybe("a"), region_id=maybe(1, 2), region_type=maybe(5),
                status=maybe(1, 9), sale_types=rng.choice([None, None, [], [1, 2]]), property_types=maybe([3]),
                min_price=maybe(0.0, 0.7, 1e5, 2e5), max_price=maybe(1.0, 1e5, 2e5, 3e12, math.inf), min_sqft=maybe(1000),
                max_sqft=maybe(950), min_beds=maybe(3), max_beds=maybe(2), min_baths=maybe(2.0), max_hoa=maybe(50.0), page_size=1)


def meets(s, c):
    def within(low, value, high):
        if low is None and high is None:
            return True
        if value is None or value != value:
            return False
        return (low is None or value >= low) and (high is None or value <= high)

    return (all(s[k] is None or s[k] == c[k] for k in EQUAL)
            and (s["sale_types"] is None or c["sale_type"] in s["sale_types"])
            and (s["property_types"] is None or c["property_type"] in s["property_types"])
            and within(s["min_price"], c["price"], s["max_price"]) and within(s["min_sqft"], c["sqft"], s["max_sqft"])
            and within(s["min_beds"], c["beds"], s["max_beds"]) and within(s["min_baths"], c["baths"], None)
            and (s["max_hoa"] is None or c["hoa"] is None or c["hoa"] != c["hoa"] or c["hoa"] <= s["max_hoa"]))


def test_finds_what_comparing_all_pairs_finds(spark):
    rng = random.Random(4)
    homes, asked = [listing(i, rng) for i in range(300)], [search(i, rng) for i in range(200)]
    want = sorted((s["search_id"], c["listing_id"]) for s in asked for c in homes if meets(s, c))
    homes, asked = spark.createDataFrame(homes, LISTING_CATALOG), spark.createDataFrame(asked, SAVED_SEARCHES)
    found = sorted(map(tuple, searches_met(homes, asked).select("search_id", "listing_id").collect()))
    assert len(want) > 500 and found == want
    assert searches_met(homes, asked.limit(0)).collect() == searches_met(homes.limit(0), asked).collect() == []


def test_alerts_once_over_restarts(spark, tmp_path):
    rng = random.Random(5)
    homes = [dict(listing(i, rng), market="a", price=1e5) for i in range(6)]
    searches = [dict(dict.fromkeys(SAVED_SEARCHES.names), search_id=1, market="a", max_price=1e5)]

    def arrive(*rows):
        spark.createDataFrame(rows, LISTING_CATALOG).coalesce(1).write.mode("append").parquet(f"{tmp_path}/listings")
        A.search_alerts_stream(spark, f"{tmp_path}/listings", lambda: spark.createDataFrame(searches, SAVED_SEARCHES),
                               f"{tmp_path}/alerts", f"{tmp_path}/checkpoint").awaitTermination()
        return sorted((r["search_id"], r["listing_id"]) for r in A.read_alerts(spark, f"{tmp_path}/alerts").collect())

    assert arrive(*homes[:3]) == [(1, 0), (1, 1), (1, 2)]
    # A listing that comes again is not new; a new search hears only of later listings.
    searches.append(dict(searches[0], search_id=2, max_price=None))
    assert arrive(homes[2], homes[3]) == [(1, 0), (1, 1), (1, 2), (1, 3), (2, 3)]

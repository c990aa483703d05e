from __future__ import annotations

import collections
import math
import os

import pyarrow.parquet as pq
import pytest

from parcelwise.functions.text import normalize_address
from parcelwise.plans import history as H
from tests.conftest import compare_with_sql, duck

CASES = [
    (H.listing_lifespan, H.LISTING_LIFESPAN_SQL),
    (H.price_changes, H.PRICE_CHANGES_SQL),
    (H.late_arrivals_per_day, H.LATE_ARRIVALS_PER_DAY_SQL),
    (H.new_listings_daily, H.NEW_LISTINGS_DAILY_SQL),
    (H.missing_snapshot_days, H.MISSING_SNAPSHOT_DAYS_SQL),
    (H.repeated_addresses_daily, H.REPEATED_ADDRESSES_DAILY_SQL),
    (H.history_quality_report, H.HISTORY_QUALITY_REPORT_SQL),
    (H.dedupe_history, H.DEDUPE_HISTORY_SQL),
    (H.history_csv_round_trip, H.HISTORY_CSV_ROUND_TRIP_SQL),
    (H.listing_relists, H.LISTING_RELISTS_SQL),
    (H.days_on_market_by_city, H.DAYS_ON_MARKET_BY_CITY_SQL),
    (H.repair_history_assessments, H.REPAIR_HISTORY_ASSESSMENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    compare_with_sql(query(spark, root), sql, root)


def test_days_on_market_counts_homes_and_leaves_the_history(spark, tmp_path):
    """Spellings of a home count together; repeated rows and incomplete ones don't count."""
    rows = [("1 Elm St", "Troy", "NY", "2025-01-06"), ("1 Elm St", "Troy", "NY", "2025-01-06"),
            (" 1  elm st", "TROY", "ny", "2025-01-06"), (" 1  elm st", "TROY", "ny", "2025-01-08"),
            ("2 Elm St", "Troy", "NY", "2025-01-07"), ("2 Elm St", None, "NY", "2025-01-08"),
            ("3 Elm St", "Troy", "NY", None), ("4 Elm St", "Troy", "NY", "2025-01-14"), (None, "Troy", "NY", "2025-01-15")]
    path = str(tmp_path / "history")
    spark.createDataFrame(rows, "address string, city string, state string, date string").selectExpr(
        "address", "city", "state", "CAST(date AS DATE) AS date").write.parquet(path)
    report = H.days_on_market(spark.read.parquet(path))
    # The steps after the homes are known don't go back to the history.
    assert not [f for f in report.inputFiles() if path in f]
    assert sorted((r["state"], r["city"], str(r["week_start"]), r["homes"], r["median_days_listed"]) for r in report.collect()) == [
        ("NY", "TROY", "2025-01-06", 2, 1.5), ("NY", "TROY", "2025-01-13", 1, 1.0)]
    assert H.days_on_market(spark.read.parquet(path).limit(0)).collect() == []


def test_latest_snapshot_per_address(spark, odd):
    got = {r["full_address"]: r for r in H.latest_snapshot_per_address(spark, odd).collect()}
    con = duck(odd)
    want = con.execute(
        "SELECT address || ', ' || city || ' ' || state AS fa, max(date), "
        "count(*) FROM snapshots WHERE date IS NOT NULL "
        "AND address || ', ' || city || ' ' || state IS NOT NULL GROUP BY fa").fetchall()
    assert len(got) == len(want)
    best = dict(con.execute(
        "WITH h AS (SELECT address || ', ' || city || ' ' || state AS fa, date, loaded_at FROM snapshots "
        "WHERE date IS NOT NULL AND address || ', ' || city || ' ' || state IS NOT NULL) "
        "SELECT fa, max(loaded_at) FROM h WHERE (fa, date) IN (SELECT fa, max(date) FROM h GROUP BY fa) "
        "GROUP BY fa").fetchall())
    for fa, d, _ in want:
        assert got[fa]["date"] == d
        assert got[fa]["loaded_at"] == best[fa].replace(tzinfo=None)


def test_top_k_ranks(spark, odd):
    got = H.overpriced_top_k(spark, odd, k=3).collect()
    by_day = collections.defaultdict(list)
    for r in got:
        by_day[r["date"]].append(r)
    con = duck(odd)
    want = dict(con.execute(
        "SELECT date, list(gap ORDER BY gap DESC)[1:3] FROM (SELECT date, "
        "CASE WHEN isnan(price) THEN NULL ELSE price END - tax_assessed_value AS gap FROM snapshots "
        "WHERE tax_assessed_value > 0 AND NOT isnan(tax_assessed_value) AND date IS NOT NULL) x "
        "WHERE gap IS NOT NULL GROUP BY date").fetchall())
    assert set(by_day) == set(want)
    for day, rows in by_day.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert [r["overpriced"] for r in rows] == want[day]


def test_normalized_variants_against_python(spark, odd):
    table = pq.read_table(os.path.join(odd, "snapshots.parquet"), columns=["address", "city", "state"]).to_pylist()
    counts = collections.Counter()
    norm = {}
    for r in table:
        if None in (r["address"], r["city"], r["state"]):
            continue
        fa = f"{r['address']}, {r['city']} {r['state']}"
        counts[fa] += 1
        norm[fa] = normalize_address(r["address"], r["city"], r["state"])
    variants = collections.Counter(norm.values())
    got = {r["full_address"]: r for r in H.normalized_address_variants(spark, odd).collect()}
    assert set(got) == set(counts)
    for fa, r in got.items():
        assert r["row_count"] == counts[fa]
        assert r["normalized_address"] == norm[fa]
        assert r["variant_count"] == variants[norm[fa]]
    assert any(r["variant_count"] > 1 for r in got.values())


def test_normalization_laws():
    # Invented addresses for the test.
    a = normalize_address("  12 rue  d'Éclair ", "montréal", " qc")
    assert a == "12 RUE D'ÉCLAIR, MONTRÉAL QC"
    assert normalize_address("12 RUE D'ÉCLAIR", "MONTRÉAL", "QC") == a
    assert normalize_address("12 rue d'Éclair", "Montréal", "qc") == a
    parts = a.split(", ")
    assert normalize_address(parts[0], *parts[1].rsplit(" ", 1)) == a


def _rank_ok(values, v, target, n):
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    if hi == lo:
        return False
    slack = 0.01 * n + 1
    return any(abs(r - target) <= slack for r in (lo + 1, hi, min(max(round(target), lo + 1), hi)))


def test_relists_count_snapshot_days_not_calendar_days(spark):
    import datetime as dt
    d = [dt.date(2025, 1, day) for day in range(1, 21)]
    # Day 6 has no snapshot at all, so it never counts as a day away.
    days = spark.createDataFrame([(x,) for x in d if x.day != 6], "date DATE")
    seen = spark.createDataFrame([
        ("a", d[0], 100.0), ("a", d[8], 90.0),      # away days 2-8 without 6: six days
        ("b", d[0], 100.0), ("b", d[9], None),      # seven days away, no price on return
        ("c", d[1], 5.0), ("c", d[2], 5.0), ("c", d[19], 7.0),
        ("single", d[4], 1.0),
    ], "full_address STRING, date DATE, price DOUBLE")
    got = {(r.full_address, r.returned): r for r in H.relists_from(seen, days, 7).collect()}
    assert set(got) == {("b", d[9]), ("c", d[19])}
    b = got[("b", d[9])]
    assert (b.snapshot_days_away, b.calendar_days_away, b.price_before, b.price_after) == (7, 8, 100.0, None)
    c = got[("c", d[19])]
    assert (c.last_seen, c.snapshot_days_away, c.calendar_days_away) == (d[2], 15, 16)

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from parcelwise.operators import history_periods as H
from parcelwise.plans import exports, history, market
from parcelwise.sources.tables import HISTORY_COLUMNS, SNAPSHOTS, read_table
from tests.conftest import assert_same_rows, compare_with_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_periods_give_back_the_history(spark, request, which):
    root = request.getfixturevalue(which)
    rows = read_table(spark, root, "snapshots")
    periods = history.store_history_as_periods(spark, root)
    back = H.from_periods(periods, H.snapshot_days(rows))
    assert Counter(map(str, back.collect())) == Counter(map(str, rows.select(*HISTORY_COLUMNS).collect()))
    assert periods.count() < rows.count()


def test_periods_end_only_where_something_changes(spark):
    def on(day, price, copies=1):
        date = day and dt.date(2025, 1, day)
        return [("1 Oak St", None, "DC", None, price, float("nan"), date, dt.datetime(2025, 2, 1))] * copies

    # No snapshot exists for the 3rd; on the 5th only another home is listed.
    rows = on(1, 5.0) + on(2, 5.0) + on(4, 5.0) + on(5, 9.0) + on(6, 5.0) + on(7, 5.0, 2) + on(8, 5.0, 2) + on(None, 5.0, 3)
    found = H.to_periods(spark.createDataFrame(rows, SNAPSHOTS)).collect()
    assert sorted((r["price"], r["copies"], r["first_date"] and r["first_date"].day, r["last_date"] and r["last_date"].day)
                  for r in found if r["first_date"]) == [(5.0, 1, 1, 4), (5.0, 1, 6, 6), (5.0, 2, 7, 8), (9.0, 1, 5, 5)]
    assert [(r["copies"], r["last_date"]) for r in found if not r["first_date"]] == [(3, None)]
    assert H.to_periods(spark.createDataFrame([], SNAPSHOTS)).collect() == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_gap_changes_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert compare_with_sql(market.explain_gap_changes(spark, root), market.EXPLAIN_GAP_CHANGES_SQL, root)


def test_rebuilt_days_equal_their_own_runs(spark, sf001):
    """Each day is run anew with only the responses fetched until its end."""
    tables = [read_table(spark, sf001, t) for t in ("match_responses", "property_responses", "tax_responses")]
    pages = read_table(spark, sf001, "listing_exports")
    found = defaultdict(list)
    for row in exports.rebuild_history_as_known(spark, sf001).select(*HISTORY_COLUMNS).collect():
        found[row["date"]].append(tuple(row))
    days = sorted(r[0] for r in pages.selectExpr("to_date(fetched_at)").distinct().collect())
    assert set(found) <= set(days)
    for day in [*days[:2], days[len(days) // 2], days[-1]]:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        known = [t.where(t.fetched_at < end) for t in tables]
        assert_same_rows(found[day], [tuple(r) for r in exports.snapshot_rows(pages, *known, day)[0].collect()])

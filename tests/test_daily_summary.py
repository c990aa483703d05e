from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from parcelwise.operators import summary as S
from parcelwise.plans import daily
from tests.conftest import compare_with_sql

SUMMARY_CASES = [
    (daily.daily_summary_report, daily.DAILY_SUMMARY_SQL),
    (daily.state_daily_summary, daily.STATE_DAILY_SUMMARY_SQL),
    (daily.city_daily_summary, daily.CITY_DAILY_SUMMARY_SQL),
    (daily.assessment_gap_by_city_trend, daily.ASSESSMENT_GAP_BY_CITY_TREND_SQL),
    (daily.rolling_week_summary, daily.ROLLING_WEEK_SUMMARY_SQL),
    (daily.daily_listing_count, daily.DAILY_LISTING_COUNT_SQL),
    (daily.daily_value_means, daily.DAILY_VALUE_MEANS_SQL),
    (daily.daily_value_medians, daily.DAILY_VALUE_MEDIANS_SQL),
    (daily.daily_adjusted_mean, daily.DAILY_ADJUSTED_MEAN_SQL),
    (daily.daily_adjusted_median, daily.DAILY_ADJUSTED_MEDIAN_SQL),
    (daily.new_build_share_daily, daily.NEW_BUILD_SHARE_DAILY_SQL),
    (daily.keep_assessed_report, daily.KEEP_ASSESSED_SQL),
    (daily.overpriced_gap_report, daily.OVERPRICED_GAP_SQL),
    (daily.full_address_report, daily.FULL_ADDRESS_SQL),
    (daily.on_date_report, daily.ON_DATE_SQL),
]


@pytest.mark.parametrize("query,sql", SUMMARY_CASES, ids=[q.__name__ for q, _ in SUMMARY_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert compare_with_sql(query(spark, root), sql, root) > 0


def tiny_history(spark):
    rows = [
        ("a", 500000.0, 400000.0, "2024-01-01"),
        ("b", 600000.0, 400000.0, "2024-01-01"),
        ("c", 300000.0, 550000.0, "2024-01-01"),
        ("c", 430000.0, 400000.0, "2024-01-01"),
        ("d", 700000.0, -1.0, "2024-01-01"),
        ("e", 700000.0, 0.0, "2024-01-01"),
        ("f", 700000.0, None, "2024-01-01"),
        ("f", 700000.0, float("nan"), "2024-01-01"),
        ("g", 800000.0, 100000.0, "2024-01-02"),
        (None, 400000.0, 300000.0, "2024-01-03"),
        ("h", None, 500000.0, "2024-01-03"),
        ("h", float("nan"), 500000.0, "2024-01-03"),
        ("i", 500000.0, -1.0, "2024-01-04"),
        ("j", 500000.0, 400000.0, None),
    ]
    df = spark.createDataFrame(rows, "address string, price double, tax_assessed_value double, d string")
    return df.withColumn("date", F.to_date("d")).drop("d")


def test_hand_computed_summary(spark):
    got = {r["date"]: r for r in S.daily_summary(tiny_history(spark)).collect()}
    assert set(got) == {dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)}
    d1 = got[dt.date(2024, 1, 1)]
    assert d1.address_count == 4
    assert d1.price_mean == 457500 and d1.price_median == 465000
    assert d1.tax_assessed_value_mean == 437500 and d1.tax_assessed_value_median == 400000
    assert d1.overpriced_adjusted_mean == -40000 and d1.overpriced_adjusted_median == 30000
    d2 = got[dt.date(2024, 1, 2)]
    assert d2.overpriced_adjusted_mean is None and d2.overpriced_adjusted_median is None
    d3 = got[dt.date(2024, 1, 3)]
    assert d3.address_count == 2
    assert d3.price_mean == 400000 and d3.price_median == 400000
    assert d3.tax_assessed_value_mean == pytest.approx(1300000 / 3)
    assert d3.tax_assessed_value_median == 500000 and d3.overpriced_adjusted_median == 100000


def test_rolling_week_counts_window(spark):
    got = {r["date"]: r for r in S.rolling_summary(tiny_history(spark)).collect()}
    assert got[dt.date(2024, 1, 3)].address_count == 4 + 1 + 2
    assert got[dt.date(2024, 1, 2)].address_count == 5


def test_one_day_equals_rebuild(spark, sf001):
    history = daily.snapshots(spark, sf001)
    full = {r["date"]: r for r in S.daily_summary(history).collect()}
    day = sorted(full)[len(full) // 2]
    one = S.daily_summary(S.on_date(history, day)).collect()
    assert len(one) == 1 and tuple(one[0]) == tuple(full[day])


def test_summary_jobs_write_and_read_back(spark, sf001):
    rebuilt = daily.summarize_all_days(spark, sf001)
    con_rows = compare_with_sql(rebuilt, daily.DAILY_SUMMARY_SQL, sf001)
    overwritten = daily.overwrite_summary(spark, sf001)
    assert compare_with_sql(overwritten, daily.DAILY_SUMMARY_SQL, sf001) == con_rows
    dates = [r["date"] for r in overwritten.collect()]
    assert dates == sorted(dates)
    one = daily.summarize_one_day(spark, sf001)
    assert compare_with_sql(one, daily.SUMMARIZE_ONE_DAY_SQL, sf001) == 1


def test_daily_appends_match_rebuild(spark):
    from parcelwise.session import work_dir
    from parcelwise.sources import summary_store

    history = tiny_history(spark)
    out = work_dir(spark, "summary")
    daily.append_each_day(spark, history, out)
    appended = sorted(tuple(r) for r in summary_store.read_summary(spark, out).collect())
    assert appended == sorted(tuple(r) for r in S.daily_summary(history).collect())
    check = daily.consistency_check(spark, history).collect()
    assert len(check) == 3 and all(r["equal"] for r in check)


def test_daily_appends_summarize_days_at_the_same_time(spark, monkeypatch):
    from parcelwise.session import work_dir

    # No day ends before another one has begun.
    begun, two, summary = [], threading.Event(), S.single_day_summary

    def summarized(*args):
        begun.append(args)
        if len(begun) > 1:
            two.set()
        assert two.wait(30)
        return summary(*args)

    monkeypatch.setattr(S, "single_day_summary", summarized)
    daily.append_each_day(spark, tiny_history(spark), work_dir(spark, "summary"))


def test_one_day_rerun_appends_again(spark, sf001):
    from parcelwise.session import work_dir
    from parcelwise.sources import summary_store

    history = daily.snapshots(spark, sf001)
    day = daily.latest_day(history)
    out = work_dir(spark, "summary")
    daily.summarize_day(history, out, day)
    daily.summarize_day(history, out, day)
    rows = summary_store.read_summary(spark, out).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert len(daily.summarize_one_day(spark, sf001).collect()) == 1

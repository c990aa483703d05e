"""Daily summary jobs and their building blocks, as runnable reports.

Each ``*_report`` / job function takes ``(spark, root)`` where ``root`` holds
the tables, and returns a DataFrame.  Jobs that write (rebuild, one-day
append) write under the session's work folder and return what they wrote,
read back.  The ``*_SQL`` constants state the same results in plain SQL over
the tables; the tests run them on DuckDB to check the Spark plans.
"""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise.functions.columns import NEW_BUILD_THRESHOLD, nan_to_null
from parcelwise.operators import summary as S
from parcelwise.operators.medians import exact_medians
from parcelwise.session import work_dir
from parcelwise.sources import summary_store
from parcelwise.sources.history import read_history, write_history
from parcelwise.sources.tables import SNAPSHOTS, read_table


# One-day summaries that are computed at a time; a single day has too few rows to keep a cluster busy.
DAYS_AT_ONCE = 8


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshots")


# Assessed rows as the summary sees them, in SQL.
_ASSESSED_SQL = """
  SELECT address, city, state,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         tax_assessed_value AS tav, date
  FROM snapshots
  WHERE tax_assessed_value > 0 AND NOT isnan(tax_assessed_value) AND date IS NOT NULL
"""

_MEASURES_SQL = """
  count(address) AS address_count,
  avg(price) AS price_mean, median(price) AS price_median,
  avg(tav) AS tax_assessed_value_mean, median(tav) AS tax_assessed_value_median,
  avg(CASE WHEN price - tav < 200000 THEN price - tav END) AS overpriced_adjusted_mean,
  median(CASE WHEN price - tav < 200000 THEN price - tav END) AS overpriced_adjusted_median
"""

DAILY_SUMMARY_SQL = f"SELECT date, {_MEASURES_SQL} FROM ({_ASSESSED_SQL}) a GROUP BY date"

STATE_DAILY_SUMMARY_SQL = (f"SELECT state, date, {_MEASURES_SQL} FROM ({_ASSESSED_SQL}) a "
                           "GROUP BY state, date")

CITY_DAILY_SUMMARY_SQL = (f"SELECT state, city, date, {_MEASURES_SQL} FROM ({_ASSESSED_SQL}) a "
                          "GROUP BY state, city, date")

ASSESSMENT_GAP_BY_CITY_TREND_SQL = f"""
WITH g AS (SELECT state, city, CAST(date_trunc('week', date) AS DATE) AS week, price - tav AS gap
           FROM ({_ASSESSED_SQL}) a WHERE price - tav < 200000),
s AS (SELECT state, city, week, count(*) AS listings, median(gap) AS gap_median
      FROM g GROUP BY state, city, week)
SELECT state, city, week, listings, gap_median, lag(week) OVER w AS previous_week,
       lag(gap_median) OVER w AS previous_gap_median, gap_median - lag(gap_median) OVER w AS change
FROM s WINDOW w AS (PARTITION BY state, city ORDER BY week)
"""

ROLLING_WEEK_SUMMARY_SQL = f"""
SELECT d.date, {_MEASURES_SQL}
FROM (SELECT DISTINCT date FROM ({_ASSESSED_SQL}) x) d
JOIN ({_ASSESSED_SQL}) a ON a.date BETWEEN d.date - INTERVAL 6 DAY AND d.date
GROUP BY d.date
"""

DAILY_LISTING_COUNT_SQL = f"SELECT date, count(address) AS address_count FROM ({_ASSESSED_SQL}) a GROUP BY date"

DAILY_VALUE_MEANS_SQL = (f"SELECT date, avg(price) AS price_mean, avg(tav) AS tax_assessed_value_mean "
                         f"FROM ({_ASSESSED_SQL}) a GROUP BY date")

DAILY_VALUE_MEDIANS_SQL = (f"SELECT date, median(price) AS price_median, median(tav) AS tax_assessed_value_median "
                           f"FROM ({_ASSESSED_SQL}) a GROUP BY date")

DAILY_ADJUSTED_MEAN_SQL = (f"SELECT date, avg(CASE WHEN price - tav < 200000 THEN price - tav END) "
                           f"AS overpriced_adjusted_mean FROM ({_ASSESSED_SQL}) a GROUP BY date")

DAILY_ADJUSTED_MEDIAN_SQL = (f"SELECT date, median(CASE WHEN price - tav < 200000 THEN price - tav END) "
                             f"AS overpriced_adjusted_median FROM ({_ASSESSED_SQL}) a GROUP BY date")

NEW_BUILD_SHARE_DAILY_SQL = f"""
SELECT date, count(price) AS priced_rows,
       count(CASE WHEN price - tav >= 200000 THEN 1 END) AS new_build_rows,
       CASE WHEN count(price) = 0 THEN NULL
            ELSE count(CASE WHEN price - tav >= 200000 THEN 1 END) / count(price) END AS new_build_share
FROM ({_ASSESSED_SQL}) a GROUP BY date
"""

KEEP_ASSESSED_SQL = """
SELECT * FROM snapshots WHERE tax_assessed_value > 0 AND NOT isnan(tax_assessed_value)
"""

OVERPRICED_GAP_SQL = """
SELECT address, city, state, postal_code, price, tax_assessed_value, date,
       CASE WHEN isnan(price) THEN NULL ELSE price END - tax_assessed_value AS overpriced
FROM snapshots WHERE tax_assessed_value > 0 AND NOT isnan(tax_assessed_value)
"""

FULL_ADDRESS_SQL = """
SELECT address, city, state, address || ', ' || city || ' ' || state AS full_address FROM snapshots
"""

# The default day of the one-day jobs: the latest snapshot day in the history.
ON_DATE_SQL = "SELECT * FROM snapshots WHERE date = (SELECT max(date) FROM snapshots)"

SUMMARIZE_ONE_DAY_SQL = (f"SELECT date, {_MEASURES_SQL} FROM ({_ASSESSED_SQL}) a "
                         "WHERE date = (SELECT max(date) FROM snapshots) GROUP BY date")


# --- building blocks -------------------------------------------------------

def keep_assessed_report(spark: SparkSession, root: str) -> DataFrame:
    """History rows with a positive assessment, unchanged, repeats kept."""
    return S.keep_assessed(snapshots(spark, root))


def latest_day(history: DataFrame) -> dt.date | None:
    """The latest non-NULL snapshot day: the default ``as_of`` of one-day jobs."""
    return history.agg(F.max("date")).first()[0]


def on_date_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """History rows of one day (default: the latest day), unchanged."""
    history = snapshots(spark, root)
    as_of = as_of if as_of is not None else latest_day(history)
    return S.on_date(history, as_of)


def overpriced_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Assessed rows with ``overpriced = price - tax_assessed_value``."""
    rows = S.keep_assessed(snapshots(spark, root))
    return S.with_overpriced(rows).drop("loaded_at")


def full_address_report(spark: SparkSession, root: str) -> DataFrame:
    """The lookup key of every history row."""
    from parcelwise.functions.columns import full_address
    return snapshots(spark, root).select("address", "city", "state",
                                         full_address().alias("full_address"))


def daily_listing_count(spark: SparkSession, root: str) -> DataFrame:
    """Per day, assessed rows that carry an address (repeats count)."""
    return S.assessed_rows(snapshots(spark, root)).groupBy("date").agg(F.count("address").alias("address_count"))


def daily_value_means(spark: SparkSession, root: str) -> DataFrame:
    """Per day, mean asking price and mean assessment over assessed rows."""
    return S.assessed_rows(snapshots(spark, root)).groupBy("date").agg(
        F.avg(nan_to_null("price")).alias("price_mean"),
        F.avg("tax_assessed_value").alias("tax_assessed_value_mean"))


def daily_value_medians(spark: SparkSession, root: str) -> DataFrame:
    """Per day, exact median asking price and assessment over assessed rows."""
    return S.daily_summary(snapshots(spark, root)).select(
        "date", "price_median", "tax_assessed_value_median")


def daily_adjusted_mean(spark: SparkSession, root: str) -> DataFrame:
    """Per day, mean gap of price over assessment below the new-build threshold."""
    rows = S.assessed_rows(snapshots(spark, root))
    return rows.groupBy("date").agg(
        F.avg(S.summary_inputs(rows)["overpriced_adjusted"]).alias("overpriced_adjusted_mean"))


def daily_adjusted_median(spark: SparkSession, root: str) -> DataFrame:
    """Per day, exact median gap of price over assessment below the threshold."""
    return S.daily_summary(snapshots(spark, root)).select("date", "overpriced_adjusted_median")


def daily_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """The full daily summary, computed without writing anything."""
    return S.daily_summary(snapshots(spark, root))


def state_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary per state."""
    return S.summarize(snapshots(spark, root), ["state", "date"])


def city_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary per city and state; a NULL city is its own group."""
    return S.summarize(snapshots(spark, root), ["state", "city", "date"])


def assessment_gap_by_city_trend(spark: SparkSession, root: str,
                                 threshold: float = NEW_BUILD_THRESHOLD) -> DataFrame:
    """Per city and week, the exact median gap of price over assessment and its change.

    Weeks start on Monday.  Like the daily summary it uses assessed rows and
    leaves out gaps of ``threshold`` or more (likely new builds); a city's
    week appears when it has at least one such gap.  ``change`` is the
    difference from the city's previous week that appears.  The medians
    split hot groups over tasks; the trend window holds one row per week.
    """
    rows = S.assessed_rows(snapshots(spark, root)).withColumn(
        "week", F.date_trunc("week", F.col("date")).cast("date"))
    gap = nan_to_null("price") - F.col("tax_assessed_value")
    stats = exact_medians(rows, ["state", "city", "week"], {"gap": F.when(gap < threshold, gap)})
    w = Window.partitionBy("state", "city").orderBy("week")
    previous = F.lag("gap_median").over(w)
    return stats.select(
        "state", "city", "week", F.col("gap_rows").alias("listings"), "gap_median",
        F.lag("week").over(w).alias("previous_week"), previous.alias("previous_gap_median"),
        (F.col("gap_median") - previous).alias("change"))


def rolling_week_summary(spark: SparkSession, root: str) -> DataFrame:
    """For each day with assessed rows, the summary over it and the six days before."""
    return S.rolling_summary(snapshots(spark, root), days=7)


def new_build_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many priced assessed rows sit 200000 or more above assessment."""
    rows = S.assessed_rows(snapshots(spark, root))
    price = nan_to_null("price")
    gap = price - F.col("tax_assessed_value")
    out = rows.groupBy("date").agg(
        F.count(price).alias("priced_rows"),
        F.count(F.when(gap >= F.lit(200_000.0), F.lit(1))).alias("new_build_rows"),
    )
    return out.withColumn(
        "new_build_share",
        F.when(F.col("priced_rows") > 0, F.col("new_build_rows") / F.col("priced_rows")))


# --- jobs that write the summary output ------------------------------------

def rebuild_summary(history: DataFrame, out: str) -> None:
    """Replace the summary at ``out`` with every day's row, in date order."""
    summary_store.overwrite_summary(S.daily_summary(history), out)


def summarize_day(history: DataFrame, out: str, as_of) -> None:
    """Append ``as_of``'s summary row to ``out`` (nothing when the day has no assessed rows).

    A rerun appends the day again, as the daily job always has.
    """
    summary_store.append_summary(S.single_day_summary(history, as_of), out)


def stage_history(spark: SparkSession, history: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Copy the history into a date-partitioned table so one-day reads prune."""
    path = work_dir(spark, name)
    write_history(history, path, mode="append")
    return read_history(spark, path, schema=SNAPSHOTS), path


def summarize_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the summary output over the whole history and read it back."""
    out = work_dir(spark, "summary")
    rebuild_summary(snapshots(spark, root), out)
    return summary_store.read_summary(spark, out)


def summarize_one_day(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Append one day's summary row (default: the latest day) and read the output back."""
    history = snapshots(spark, root)
    as_of = as_of if as_of is not None else latest_day(history)
    out = work_dir(spark, "summary")
    summarize_day(history, out, as_of)
    return summary_store.read_summary(spark, out)


def append_each_day(spark: SparkSession, history: DataFrame, out: str) -> None:
    """Run the daily append once per day of ``history``, in ascending order.

    Each day is summarized by a job of its own.  Several of them run at a time,
    and their rows, one per day, are appended one after the other.
    """
    staged, _ = stage_history(spark, history, "history")
    days = [r[0] for r in staged.select("date").where(F.col("date").isNotNull())
            .distinct().orderBy("date").collect()]

    def summarized(day: dt.date) -> list:
        return S.single_day_summary(staged, day).collect()

    with ThreadPool(DAYS_AT_ONCE) as pool:
        for rows in pool.imap(inheritable_thread_target(spark)(summarized), days):
            summary_store.append_summary(spark.createDataFrame(rows, S.SUMMARY_DDL), out)


def append_summary(spark: SparkSession, root: str) -> DataFrame:
    """Build the summary by daily appends, one run per day, and read it back."""
    out = work_dir(spark, "summary")
    append_each_day(spark, snapshots(spark, root), out)
    return summary_store.read_summary(spark, out)


def overwrite_summary(spark: SparkSession, root: str) -> DataFrame:
    """Replace a summary output that already holds repeated appends with a rebuild."""
    history = snapshots(spark, root)
    out = work_dir(spark, "summary")
    day = latest_day(history)
    if day is not None:
        summarize_day(history, out, day)
        summarize_day(history, out, day)
    rebuild_summary(history, out)
    return summary_store.read_summary(spark, out)


def consistency_check(spark: SparkSession, history: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Per day, whether the one-day appends agree with the full rebuild of ``history``."""
    appended_at = work_dir(spark, "summary")
    append_each_day(spark, history, appended_at)
    rebuilt_at = work_dir(spark, "summary")
    rebuild_summary(history, rebuilt_at)
    a = summary_store.read_summary(spark, appended_at).alias("a")
    b = summary_store.read_summary(spark, rebuilt_at).alias("b")
    joined = a.join(b, F.col("a.date") == F.col("b.date"), "full_outer")
    same = F.col("a.date").isNotNull() & F.col("b.date").isNotNull()
    for m in S.SUMMARY_MEASURES:
        x, y = F.col(f"a.{m}"), F.col(f"b.{m}")
        close = F.abs(x - y) <= F.lit(rel_tol) * F.greatest(F.abs(x), F.abs(y))
        same = same & (x.eqNullSafe(y) | F.coalesce(close, F.lit(False)))
    return joined.select(F.coalesce(F.col("a.date"), F.col("b.date")).alias("date"),
                         same.alias("equal"))


def summary_consistency_check(spark: SparkSession, root: str, rel_tol: float = 1e-9) -> DataFrame:
    """Per day, whether summarizing each day on its own matches the full rebuild."""
    return consistency_check(spark, snapshots(spark, root), rel_tol)

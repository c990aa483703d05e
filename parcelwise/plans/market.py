"""How the market moves: how long homes stay listed, and when a city's price gap changes level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise.functions.columns import NEW_BUILD_THRESHOLD, full_address, is_assessed
from parcelwise.functions.text import normalized_part
from parcelwise.operators.history_periods import snapshot_days
from parcelwise.operators.medians import exact_medians
from parcelwise.operators.price_index import same_home_index
from parcelwise.plans.history import day_prices
from parcelwise.session import saved
from parcelwise.sources.tables import read_table


def listed_days_survival(spark: SparkSession, root: str) -> DataFrame:
    """Per state, the share of homes still listed after each number of days (Kaplan-Meier).

    Homes that have not left yet count as at risk for the days seen so far.
    Homes there from the first day are left out, since their start is unknown.
    """
    history = read_table(spark, root, "snapshots").where(F.col("date").isNotNull())
    first, last = history.agg(F.min("date"), F.max("date")).first()
    # Rows of a home collapse to one a day before its days are counted.
    days = (history.where(F.col("address").isNotNull() & F.col("city").isNotNull() & F.col("state").isNotNull())
            .select("address", "city", "state", "date").distinct()
            .select(*[normalized_part(F.col(c)).alias(c) for c in ("address", "city", "state")], "date").distinct())
    homes = (days.groupBy("state", "city", "address")
             .agg(F.count(F.lit(1)).alias("days_listed"), F.min("date").alias("since"), F.max("date").alias("until"))
             .where(F.col("since") > F.lit(first)))
    lengths = homes.groupBy("state", "days_listed").agg(F.count(F.lit(1)).alias("homes"),
                                                        F.count_if(F.col("until") < F.lit(last)).alias("left_homes"))
    # One row for each number of days, however many homes there are.
    by_length = Window.partitionBy("state")
    left = lengths.withColumn("at_risk", F.sum("homes").over(by_length.orderBy(F.desc("days_listed")))).where("left_homes > 0")
    stay = 1 - F.col("left_homes") / F.col("at_risk")
    return left.select("state", "days_listed", "at_risk", "left_homes",
                       F.product(stay).over(by_length.orderBy("days_listed")).alias("share_still_listed"))


def level_segments(values: np.ndarray) -> np.ndarray:
    """Where the segments of the cheapest split of ``values`` start.

    A split costs the squared differences from each segment's mean, and for
    each segment three times the variance of all values times the logarithm of
    their number.  Of equally good splits one with the fewest segments counts.
    """
    n = len(values)
    values = values - values.mean()
    price = 3 * np.log(n) * np.mean(values**2)
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (values, values**2))
    equal = 1e-9 * squares[-1]
    cost, count, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        begin = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - begin)
        total = cost[:end] + np.maximum(spread, 0) + price
        good = np.flatnonzero(total <= total.min() + equal)
        start[end] = best = good[np.argmin(count[good])]
        cost[end], count[end] = total[best], count[best] + 1
    starts = [int(start[n])]
    while starts[-1]:
        starts.append(int(start[starts[-1]]))
    return np.array(starts[::-1])


def _segments(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("date", ignore_index=True)
    starts = level_segments(series["gap"].to_numpy())
    ends = np.append(starts[1:], len(series))
    return pd.DataFrame({
        "state": series["state"].iloc[0], "city": series["city"].iloc[0],
        "first_date": series["date"].iloc[starts].to_numpy(), "last_date": series["date"].iloc[ends - 1].to_numpy(),
        "days": ends - starts, "gap_level": [series["gap"].iloc[a:b].mean() for a, b in zip(starts, ends)]})


def gap_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Per city, the stretches of days between which its usual gap of price over assessment moved.

    The series is the exact median gap of each day, new builds left out.  A
    task gets one number for each day of a city, not the city's rows.
    """
    gap = F.col("price") - F.col("tax_assessed_value")
    rows = (read_table(spark, root, "snapshots")
            .where(F.col("date").isNotNull() & F.col("city").isNotNull() & is_assessed() & (gap < NEW_BUILD_THRESHOLD))
            .select("date", "state", "city", gap.alias("gap")))
    names = rows.select("state", "city").distinct().select(
        "state", "city", normalized_part(F.col("state")).alias("_state"), normalized_part(F.col("city")).alias("_city"))
    named = rows.join(names, ["state", "city"]).select(F.col("_state").alias("state"), F.col("_city").alias("city"), "date", "gap")
    series = exact_medians(named, ["state", "city", "date"], {"gap": F.col("gap")})
    return (series.select("state", "city", "date", F.col("gap_median").alias("gap")).groupBy("state", "city")
            .applyInPandas(_segments, "state string, city string, first_date date, last_date date, days long, gap_level double"))


def same_home_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the level of asking prices for the same homes, 100 on the first day."""
    price = F.col("price")
    return same_home_index(day_prices(read_table(spark, root, "snapshots").where((price > 0) & (price < float("inf")))))


def explain_gap_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each day's change in the mean gap of price over assessment, by homes that left, changed or are new.

    From one mean to the next, only one thing changes: first the homes that
    left go, then those that stayed take their new values, then new ones come.
    """
    gap = F.col("price") - F.col("tax_assessed_value")
    used = (read_table(spark, root, "snapshots").where(F.col("date").isNotNull() & is_assessed() & (gap < NEW_BUILD_THRESHOLD))
            .groupBy(full_address().alias("home"), "date").agg(F.count(F.lit(1)).alias("n"), F.sum(gap).alias("gap")))
    used = saved(used, "home-days")
    days = snapshot_days(used)
    # A home has one row a day here, and all rows without an address together have one.
    by_day = Window.partitionBy("home").orderBy("day")
    known = F.col("home").isNotNull()
    marked = used.join(days, "date").select(
        "day", "n", "gap", F.coalesce(known & (F.lag("day").over(by_day) == F.col("day") - 1), F.lit(False)).alias("was"),
        F.coalesce(known & (F.lead("day").over(by_day) == F.col("day") + 1), F.lit(False)).alias("stays"))

    def mean(cond) -> Column:
        return F.sum(F.when(cond, F.col("gap"))) / F.sum(F.when(cond, F.col("n")))

    def rows(cond) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0))

    was, stays = F.col("was"), F.col("stays")
    # One row for each day from here on.
    daily = marked.groupBy("day").agg(mean(F.lit(True)).alias("mean"), mean(was).alias("after"), mean(stays).alias("before"),
                                      rows(~was).alias("new"), rows(~stays).alias("left")).join(days, "day")
    last = Window.orderBy("day")
    return daily.select(
        "date", F.lag("date").over(last).alias("previous_date"), F.lag("mean").over(last).alias("previous_gap_mean"),
        F.lag("before").over(last).alias("previous_stayed_gap_mean"), F.col("after").alias("stayed_gap_mean"),
        F.col("mean").alias("gap_mean"), F.lag("left").over(last).alias("left_rows"), F.col("new").alias("new_rows"),
    ).where("previous_date IS NOT NULL")


_PART_SQL = "nfc_normalize(upper(trim(regexp_replace({}, '\\s+', ' ', 'g'))))"

LISTED_DAYS_SURVIVAL_SQL = f"""
WITH h AS (SELECT {_PART_SQL.format('state')} AS state, {_PART_SQL.format('city')} AS city,
                  {_PART_SQL.format('address')} AS address, count(DISTINCT date) AS days, max(date) AS until
           FROM snapshots WHERE date IS NOT NULL AND address IS NOT NULL AND city IS NOT NULL
           GROUP BY 1, 2, 3 HAVING min(date) > (SELECT min(date) FROM snapshots)),
d AS (SELECT state, days, count(*) AS homes, count(*) FILTER (until < (SELECT max(date) FROM snapshots)) AS gone
      FROM h GROUP BY 1, 2),
r AS (SELECT *, sum(homes) OVER (PARTITION BY state ORDER BY days DESC) AS at_risk FROM d)
SELECT state, days AS days_listed, CAST(at_risk AS BIGINT) AS at_risk, gone AS left_homes,
       product(1 - gone / at_risk) OVER (PARTITION BY state ORDER BY days) AS share_still_listed
FROM r WHERE gone > 0
"""

EXPLAIN_GAP_CHANGES_SQL = """
WITH u AS (SELECT date, address || ', ' || city || ' ' || state AS home, price - tax_assessed_value AS gap FROM snapshots
           WHERE date IS NOT NULL AND tax_assessed_value > 0 AND NOT isnan(tax_assessed_value) AND NOT isnan(price)
             AND price - tax_assessed_value < 200000),
d AS (SELECT date, lag(date) OVER (ORDER BY date) AS before FROM (SELECT DISTINCT date FROM u)),
h AS (SELECT DISTINCT date, home FROM u WHERE home IS NOT NULL),
new AS (SELECT d.date, avg(gap) AS mean, avg(gap) FILTER (h.home IS NOT NULL) AS stayed, count(*) FILTER (h.home IS NULL) AS n
        FROM d JOIN u ON u.date = d.date LEFT JOIN h ON h.date = d.before AND h.home = u.home GROUP BY 1),
old AS (SELECT d.date, avg(gap) AS mean, avg(gap) FILTER (h.home IS NOT NULL) AS stayed, count(*) FILTER (h.home IS NULL) AS n
        FROM d JOIN u ON u.date = d.before LEFT JOIN h ON h.date = d.date AND h.home = u.home GROUP BY 1)
SELECT date, before AS previous_date, old.mean AS previous_gap_mean, old.stayed AS previous_stayed_gap_mean,
       new.stayed AS stayed_gap_mean, new.mean AS gap_mean, old.n AS left_rows, new.n AS new_rows
FROM d JOIN old USING (date) JOIN new USING (date)
"""

"""Reports over the snapshot history: per-home timelines, dirt, gaps, copies.

Homes are identified by the exact ``full_address``.  Per-home work first
collapses rows to one per ``(home, day)`` so that a tower address holding a
tenth of all rows becomes at most one row per day before any window runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise.functions.columns import full_address, is_assessed, nan_to_null, utc_date
from parcelwise.functions.text import normalized_address, normalized_part
from parcelwise.operators.history_periods import to_periods
from parcelwise.operators.medians import exact_medians
from parcelwise.operators.snapshot import repair_assessments
from parcelwise.plans.lookups import RESOLVE_ASSESSMENTS_SQL
from parcelwise.session import saved, work_dir
from parcelwise.sources.history import (read_history, read_history_csv, write_history,
                                        write_history_csv)
from parcelwise.sources.tables import SNAPSHOTS, read_table


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshots")


def home_rows(history: DataFrame) -> DataFrame:
    """Rows with a date and a non-NULL ``full_address`` column added."""
    return (history.where(F.col("date").isNotNull())
            .withColumn("full_address", full_address())
            .where(F.col("full_address").isNotNull()))


def listing_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """Per home: first and last day seen, distinct days and rows."""
    return home_rows(_history(spark, root)).groupBy("full_address").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.countDistinct("date").alias("days_seen"), F.count(F.lit(1)).alias("rows"))


def day_prices(history: DataFrame) -> DataFrame:
    """Per ``(home, day)`` the lowest usable price of that day."""
    rows = home_rows(history).withColumn("price", nan_to_null("price")).where(F.col("price").isNotNull())
    return rows.groupBy("full_address", "date").agg(F.min("price").alias("price"))


def price_changes_from(days: DataFrame) -> DataFrame:
    """Days whose price differs from the home's previous day with a price."""
    w = Window.partitionBy("full_address").orderBy("date")
    prev = days.select("full_address", "date", "price",
                       F.lag("date").over(w).alias("previous_date"),
                       F.lag("price").over(w).alias("previous_price"))
    return (prev.where(F.col("previous_date").isNotNull() & (F.col("price") != F.col("previous_price")))
            .select("full_address", "date", "previous_date", "previous_price", "price",
                    (F.col("price") - F.col("previous_price")).alias("change")))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every day a home's price differs from its previous day seen."""
    return price_changes_from(day_prices(_history(spark, root)))


def latest_snapshot_per_address(spark: SparkSession, root: str) -> DataFrame:
    """The latest row of each home: greatest date, then greatest load time."""
    rows = home_rows(_history(spark, root))
    latest = F.max(F.struct("date", "loaded_at", "price", "tax_assessed_value", "postal_code"))
    return (rows.groupBy("full_address").agg(latest.alias("r"))
            .select("full_address", "r.date", "r.loaded_at", "r.price", "r.tax_assessed_value",
                    "r.postal_code"))


VALUE_COLUMNS = ["address", "city", "state", "postal_code", "price", "tax_assessed_value", "date"]


def dedupe(history: DataFrame) -> DataFrame:
    """One row per distinct value combination, keeping the earliest load time.

    NULLs group together and NaN equals NaN.  Partial aggregation collapses
    copies before the shuffle.
    """
    return history.groupBy(*VALUE_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"))


def dedupe_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the de-duplicated history as a new date-partitioned table; read it back."""
    out = work_dir(spark, "deduped-history")
    write_history(dedupe(_history(spark, root)), out)
    return read_history(spark, out, schema=SNAPSHOTS)


def store_history_as_periods(spark: SparkSession, root: str) -> DataFrame:
    """Write the history as periods in which a listing stayed unchanged; read them back."""
    return saved(to_periods(_history(spark, root)), "history-periods")


def history_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day (NULL day included): counts of the kinds of dirt in the history."""
    history = _history(spark, root)
    distinct = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("n"))
    v, p, n = F.col("tax_assessed_value"), F.col("price"), F.col("n")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    return distinct.groupBy("date").agg(
        F.sum(n).cast("bigint").alias("rows"),
        rows_where(v == -1).alias("failed_lookup"),
        rows_where(v == 0).alias("zero_value"),
        rows_where(v.isNull() | F.isnan(v)).alias("null_value"),
        rows_where(F.col("address").isNull()).alias("null_address"),
        rows_where(p.isNull() | F.isnan(p)).alias("null_price"),
        F.sum(n - 1).cast("bigint").alias("exact_repeats"),
        rows_where(utc_date("loaded_at") > F.col("date")).alias("late_rows"),
    )


def late_arrivals_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: rows, rows loaded on a later UTC day, and the largest lag in days."""
    rows = _history(spark, root).where(F.col("date").isNotNull())
    lag = F.datediff(utc_date("loaded_at"), F.col("date"))
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag > 0, 1)).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"))


def new_listings_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, homes seen for the first time."""
    first = home_rows(_history(spark, root)).groupBy("full_address").agg(F.min("date").alias("date"))
    return first.groupBy("date").agg(F.count(F.lit(1)).alias("new_addresses"))


def missing_snapshot_days(spark: SparkSession, root: str) -> DataFrame:
    """Days inside the history's span without any row, and the gap since the last day with rows.

    The span is a calendar range, so the day list stays small however many
    rows each day holds.
    """
    days = _history(spark, root).where(F.col("date").isNotNull()).select("date").distinct()
    span = days.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where(F.col("lo").isNotNull())
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    marked = calendar.join(days.withColumn("present", F.lit(True)), "date", "left")
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.when(F.col("present"), F.col("date")), ignorenulls=True).over(w)
    return (marked.withColumn("previous", prev).where(F.col("present").isNull())
            .select("date", F.datediff("date", "previous").alias("days_since_previous")))


def repeated_addresses_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, homes on two or more rows, with their count of distinct prices."""
    rows = home_rows(_history(spark, root))
    return (rows.groupBy("date", "full_address").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(nan_to_null("price")).alias("distinct_prices"))
        .where(F.col("rows") >= 2))


def overpriced_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per day, the ``k`` assessed listings priced furthest above their assessment.

    A ``row_number() <= k`` filter lets Spark keep a per-task top-k before
    the shuffle, so a busy day ships at most ``k`` rows per task.
    """
    rows = (_history(spark, root)
            .where(F.col("date").isNotNull() & is_assessed("tax_assessed_value"))
            .withColumn("price", nan_to_null("price"))
            .where(F.col("price").isNotNull())
            .select("date", "price", (F.col("price") - F.col("tax_assessed_value")).alias("overpriced"),
                    full_address().alias("full_address")))
    w = Window.partitionBy("date").orderBy(F.col("overpriced").desc(), F.col("full_address").asc_nulls_last())
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
            .select("date", "rank", "overpriced", "full_address", "price"))


def normalized_address_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct full address with its normalized form and how many variants share it."""
    rows = _history(spark, root).withColumn("full_address", full_address()).where(
        F.col("full_address").isNotNull())
    homes = rows.groupBy("full_address").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(F.struct("address", "city", "state")).alias("parts"))
    normed = homes.select("full_address", "row_count",
                          normalized_address("parts.address", "parts.city", "parts.state")
                          .alias("normalized_address"))
    variants = normed.groupBy("normalized_address").agg(F.count(F.lit(1)).alias("variant_count"))
    return normed.join(variants, "normalized_address").select(
        "full_address", "normalized_address", "variant_count", "row_count")


# Snapshot days a home must be absent before its return counts as a relisting.
RELIST_MIN_DAYS_AWAY = 7


def relists_from(seen: DataFrame, days: DataFrame, min_days_away: int = RELIST_MIN_DAYS_AWAY) -> DataFrame:
    """Returns of homes after ``min_days_away`` or more snapshot days without them.

    ``seen`` has one row per ``(full_address, date)`` with that day's
    ``price``; ``days`` lists the distinct snapshot days.  The day list is
    one row per calendar day at most, so numbering it in one window is cheap;
    the per-home window then holds one row per day the home was seen.
    """
    numbered = days.select("date", F.row_number().over(Window.orderBy("date")).alias("day_index"))
    w = Window.partitionBy("full_address").orderBy("date")
    steps = seen.join(numbered, "date").select(
        "full_address", "date", "price", "day_index",
        F.lag("date").over(w).alias("last_seen"),
        F.lag("day_index").over(w).alias("_last_index"),
        F.lag("price").over(w).alias("price_before"))
    away = F.col("day_index") - F.col("_last_index") - 1
    return (steps.where(F.col("last_seen").isNotNull() & (away >= F.lit(min_days_away)))
            .select("full_address", "last_seen", F.col("date").alias("returned"),
                    away.cast("int").alias("snapshot_days_away"),
                    (F.datediff("date", "last_seen") - 1).alias("calendar_days_away"),
                    "price_before", F.col("price").alias("price_after")))


def listing_relists(spark: SparkSession, root: str,
                    min_days_away: int = RELIST_MIN_DAYS_AWAY) -> DataFrame:
    """Homes that leave the history for ``min_days_away`` snapshot days or more and come back.

    Days away count the days that have snapshot rows but not this home, so a
    day no run wrote does not make a home look delisted.  Prices are the
    lowest usable price of the last day before and the day of the return
    (NULL when that day has none).
    """
    history = _history(spark, root)
    seen = home_rows(history).groupBy("full_address", "date").agg(
        F.min(nan_to_null("price")).alias("price"))
    days = history.where(F.col("date").isNotNull()).select("date").distinct()
    return relists_from(seen, days, min_days_away)


def days_on_market(history: DataFrame) -> DataFrame:
    """Per city and week of leaving, how many homes left and the median of their days listed.

    A home has left when the history's last day does not hold it.  Spellings
    that differ only in case and white space are one home.
    """
    parts = ["address", "city", "state"]
    # One row per spelling carries all its days, so its texts travel once and are normalized once.
    spellings = history.select(*parts, "date").dropna().groupBy(*parts).agg(F.collect_set("date").alias("dates"))
    homes = spellings.select(*[normalized_part(p).alias(f"home_{p}") for p in parts], "dates")
    listed = (homes.select("home_address", "home_city", "home_state", F.explode("dates").alias("date"))
              .groupBy("home_address", "home_city", "home_state")
              .agg(F.max("date").alias("last"), F.size(F.collect_set("date")).alias("days")))
    end = history.agg(F.max("date").alias("end"))
    left = listed.join(F.broadcast(end), F.col("last") < F.col("end")).select(
        F.col("home_state").alias("state"), F.col("home_city").alias("city"),
        F.date_trunc("week", "last").cast("date").alias("week_start"), "days")
    # The medians read their input several times.
    left = saved(left, "left-homes")
    stats = exact_medians(left, ["state", "city", "week_start"], {"days": F.col("days")})
    return stats.select("state", "city", "week_start", F.col("days_rows").alias("homes"),
                        F.col("days_median").alias("median_days_listed"))


def days_on_market_by_city(spark: SparkSession, root: str) -> DataFrame:
    """How long homes were listed before they left the history, per city and week."""
    return days_on_market(_history(spark, root))


_PART_SQL = "nfc_normalize(upper(trim(regexp_replace({}, '\\s+', ' ', 'g'))))"

DAYS_ON_MARKET_BY_CITY_SQL = f"""
WITH h AS (SELECT DISTINCT {_PART_SQL.format('address')} AS address, {_PART_SQL.format('city')} AS city,
                  {_PART_SQL.format('state')} AS state, date
           FROM snapshots WHERE date IS NOT NULL AND address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL),
l AS (SELECT state, city, address, max(date) AS last, count(*) AS days FROM h GROUP BY ALL)
SELECT state, city, CAST(date_trunc('week', last) AS DATE) AS week_start, count(*) AS homes,
       median(days) AS median_days_listed
FROM l WHERE last < (SELECT max(date) FROM snapshots) GROUP BY ALL
"""


def history_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the history as gzip CSV with headers and read it back with a fixed schema."""
    out = work_dir(spark, "history-csv")
    write_history_csv(_history(spark, root), out)
    return read_history_csv(spark, out)


# --- statements of the same results in SQL --------------------------------

def repair_history_assessments(spark: SparkSession, root: str) -> DataFrame:
    """The history with failed assessments filled in from the stored responses, as a new table."""
    responses = [read_table(spark, root, t) for t in ("match_responses", "property_responses", "tax_responses")]
    repaired = repair_assessments(_history(spark, root), *responses)
    path = f"{work_dir(spark, 'repaired')}/history"
    write_history(repaired, path)
    return read_history(spark, path, schema=repaired.schema)


REPAIR_HISTORY_ASSESSMENTS_SQL = f"""
WITH r AS (SELECT full_address, tax_assessed_value AS found FROM ({RESOLVE_ASSESSMENTS_SQL}) x
           WHERE tax_assessed_value > 0),
h AS (SELECT s.*, r.found, coalesce(s.tax_assessed_value > 0 AND NOT isnan(s.tax_assessed_value), false) AS usable
      FROM snapshots s LEFT JOIN r ON s.address || ', ' || s.city || ' ' || s.state = r.full_address)
SELECT address, city, state, postal_code, price,
       CASE WHEN NOT usable AND found IS NOT NULL THEN found ELSE tax_assessed_value END AS tax_assessed_value,
       date, loaded_at, NOT usable AND found IS NOT NULL AS repaired
FROM h
"""


_HOMES_SQL = """
SELECT *, address || ', ' || city || ' ' || state AS full_address FROM snapshots
WHERE date IS NOT NULL AND address || ', ' || city || ' ' || state IS NOT NULL
"""

LISTING_LIFESPAN_SQL = f"""
SELECT full_address, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS days_seen, count(*) AS rows
FROM ({_HOMES_SQL}) h GROUP BY full_address
"""

PRICE_CHANGES_SQL = f"""
WITH d AS (SELECT full_address, date, min(price) AS price FROM ({_HOMES_SQL}) h
           WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY full_address, date),
l AS (SELECT *, lag(date) OVER (PARTITION BY full_address ORDER BY date) AS previous_date,
             lag(price) OVER (PARTITION BY full_address ORDER BY date) AS previous_price FROM d)
SELECT full_address, date, previous_date, previous_price, price, price - previous_price AS change
FROM l WHERE previous_date IS NOT NULL AND price <> previous_price
"""

LATE_ARRIVALS_PER_DAY_SQL = """
SELECT date, count(*) AS rows,
       count(CASE WHEN CAST(timezone('UTC', loaded_at) AS DATE) > date THEN 1 END) AS late_rows,
       CAST(max(date_diff('day', date, CAST(timezone('UTC', loaded_at) AS DATE))) AS INTEGER) AS max_lag_days
FROM snapshots WHERE date IS NOT NULL GROUP BY date
"""

NEW_LISTINGS_DAILY_SQL = f"""
SELECT first_date AS date, count(*) AS new_addresses
FROM (SELECT full_address, min(date) AS first_date FROM ({_HOMES_SQL}) h GROUP BY full_address) f
GROUP BY first_date
"""

MISSING_SNAPSHOT_DAYS_SQL = """
WITH d AS (SELECT DISTINCT date FROM snapshots WHERE date IS NOT NULL),
c AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d)
SELECT c.date, CAST(date_diff('day', (SELECT max(d.date) FROM d WHERE d.date < c.date), c.date) AS INTEGER)
       AS days_since_previous
FROM c WHERE c.date NOT IN (SELECT date FROM d)
"""

REPEATED_ADDRESSES_DAILY_SQL = f"""
SELECT date, full_address, count(*) AS rows,
       count(DISTINCT CASE WHEN isnan(price) THEN NULL ELSE price END) AS distinct_prices
FROM ({_HOMES_SQL}) h GROUP BY date, full_address HAVING count(*) >= 2
"""

HISTORY_QUALITY_REPORT_SQL = """
WITH g AS (SELECT address, city, state, postal_code, price, tax_assessed_value, date, loaded_at, count(*) AS n
           FROM snapshots GROUP BY ALL)
SELECT date, sum(n) AS rows,
       coalesce(sum(CASE WHEN tax_assessed_value = -1 THEN n END), 0) AS failed_lookup,
       coalesce(sum(CASE WHEN tax_assessed_value = 0 THEN n END), 0) AS zero_value,
       coalesce(sum(CASE WHEN tax_assessed_value IS NULL OR isnan(tax_assessed_value) THEN n END), 0) AS null_value,
       coalesce(sum(CASE WHEN address IS NULL THEN n END), 0) AS null_address,
       coalesce(sum(CASE WHEN price IS NULL OR isnan(price) THEN n END), 0) AS null_price,
       sum(n - 1) AS exact_repeats,
       coalesce(sum(CASE WHEN CAST(timezone('UTC', loaded_at) AS DATE) > date THEN n END), 0) AS late_rows
FROM g GROUP BY date
"""

DEDUPE_HISTORY_SQL = """
SELECT address, city, state, postal_code, price, tax_assessed_value, date, min(loaded_at) AS loaded_at
FROM snapshots GROUP BY address, city, state, postal_code, price, tax_assessed_value, date
"""

LISTING_RELISTS_SQL = f"""
WITH s AS (SELECT full_address, date, min(CASE WHEN isnan(price) THEN NULL ELSE price END) AS price
           FROM ({_HOMES_SQL}) h GROUP BY full_address, date),
d AS (SELECT date, row_number() OVER (ORDER BY date) AS day_index
      FROM (SELECT DISTINCT date FROM snapshots WHERE date IS NOT NULL) x),
l AS (SELECT s.full_address, s.date, s.price, d.day_index,
             lag(s.date) OVER w AS last_seen, lag(d.day_index) OVER w AS last_index,
             lag(s.price) OVER w AS price_before
      FROM s JOIN d ON s.date = d.date WINDOW w AS (PARTITION BY s.full_address ORDER BY s.date))
SELECT full_address, last_seen, date AS returned, CAST(day_index - last_index - 1 AS INTEGER) AS snapshot_days_away,
       CAST(date_diff('day', last_seen, date) - 1 AS INTEGER) AS calendar_days_away,
       price_before, price AS price_after
FROM l WHERE last_seen IS NOT NULL AND day_index - last_index - 1 >= {RELIST_MIN_DAYS_AWAY}
"""

HISTORY_CSV_ROUND_TRIP_SQL = """
SELECT address, city, state, postal_code, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       tax_assessed_value, date FROM snapshots
"""


def estimate_failed_assessments(spark: SparkSession, root: str) -> DataFrame:
    """Estimated assessments for history addresses whose lookups never succeeded."""
    from parcelwise.operators.estimate import estimate_assessments
    return estimate_assessments(_history(spark, root))

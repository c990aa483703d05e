"""Summaries of any range of days from a small table with one entry a day.

A day's entry holds its number of rows, a sketch of its distinct addresses and
sketches of its prices and of how far these sit above the assessments.  Sketches
of several days merge into that of the whole range, so a home listed on many
days counts once, and the history is not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise.functions.columns import NEW_BUILD_THRESHOLD, full_address, nan_to_null
from parcelwise.operators.summary import assessed_rows
from parcelwise.streaming.store import exists

# Size of the sketches: about 0.8% standard error for addresses, and 0.3% of the rows for ranks.
ADDRESS_BITS = 14
RANK_SIZE = 1000
ENTRY_DDL = "rows long, fingerprint long, addresses binary, prices binary, gaps binary, date date"


def _measures(history: DataFrame) -> DataFrame:
    price = nan_to_null("price")
    gap = price - F.col("tax_assessed_value")
    return assessed_rows(history).select("date", full_address().alias("address"), price.alias("price"),
                                         F.when(gap < NEW_BUILD_THRESHOLD, gap).alias("gap"))


def refresh_entries(history: DataFrame, store: str) -> list:
    """Brings the entries at ``store`` up to date and returns the dates whose rows had changed.

    Rows are compared by their number and a checksum for each date; only the
    changed dates are summarized and replaced.  A date whose rows are all gone
    keeps an entry of 0 rows.
    """
    spark = history.sparkSession
    rows = _measures(history)
    checksum = F.sum(F.pmod(F.xxhash64("address", "price", "gap"), F.lit(1 << 31)))
    now = {r[0]: (r[1], r[2]) for r in rows.groupBy("date").agg(F.count(F.lit(1)), checksum).collect()}
    before = {r["date"]: (r["rows"], r["fingerprint"]) for r in
              read_entries(spark, store).select("date", "rows", "fingerprint").collect()}
    changed = sorted(d for d in now.keys() | before.keys() if now.get(d, (0, 0)) != before.get(d, (0, 0)))
    if not changed:
        return []
    dates = spark.createDataFrame([(d,) for d in changed], "date date")
    entries = rows.where(F.col("date").isin(changed)).groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), checksum.alias("fingerprint"),
        F.hll_sketch_agg("address", ADDRESS_BITS).alias("addresses"),
        F.kll_sketch_agg_double("price", RANK_SIZE).alias("prices"), F.kll_sketch_agg_double("gap", RANK_SIZE).alias("gaps"))
    (dates.join(entries, "date", "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("rows", "fingerprint")})
     .repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(store))
    return changed


def read_entries(spark: SparkSession, store: str) -> DataFrame:
    """The stored entries, one row per date."""
    return spark.read.schema(ENTRY_DDL).parquet(store) if exists(spark, store) else spark.createDataFrame([], ENTRY_DDL)


def _median(sketch: str) -> Column:
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)))


def _merged() -> dict[str, Column]:
    return {"rows": F.sum("rows"), "addresses": F.hll_union_agg("addresses"),
            "prices": F.kll_merge_agg_double("prices"), "gaps": F.kll_merge_agg_double("gaps")}


def merge_entries(entries: DataFrame, *group: str | Column) -> DataFrame:
    """One entry for each group of entries."""
    return entries.where("rows > 0").groupBy(*group).agg(*[merged.alias(name) for name, merged in _merged().items()])


def read_out(entries: DataFrame, *columns: str) -> DataFrame:
    """The summary that each entry stands for, after its ``columns``.

    Medians are approximate and null without values.
    """
    return entries.select(*columns, "rows", F.hll_sketch_estimate("addresses").cast("double").alias("distinct_addresses_estimate"),
                          _median("prices").alias("price_median_approx"), _median("gaps").alias("overpriced_median_approx"))


def month_ranges(entries: DataFrame) -> DataFrame:
    """The summary of every range of whole months that starts and ends with a month that has rows."""
    months = merge_entries(entries, F.trunc("date", "month").alias("month"))
    # One row for each month; a range grows out of the one that ends a month earlier.
    first = months.agg(F.min("month")).first()[0]
    start = F.explode(F.sequence(F.lit(first).cast("date"), F.col("month"), F.expr("interval 1 month")))
    known = months.select(F.col("month").alias("from_date"))
    grown = (months.withColumn("from_date", start).join(known, "from_date", "left_semi"))
    ranges = merge_running(grown, "from_date", "month")
    return read_out(ranges.withColumn("to_date", F.last_day("month")), "from_date", "to_date")


def merge_running(entries: DataFrame, group: str, order: str) -> DataFrame:
    """Each entry merged with those before it in its group."""
    upto = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return entries.select(group, order, *[merged.over(upto).alias(name) for name, merged in _merged().items()])

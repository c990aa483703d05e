"""The history as periods in which a listing stayed unchanged, and back.

Most listings are the same from day to day, so a row per period takes far less
room than a row per day.  Nothing but the load time is lost: repeated rows are
counted, and days on which no snapshot exists do not end a period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.sources.tables import HISTORY_COLUMNS

STATE = [c for c in HISTORY_COLUMNS if c != "date"]


def snapshot_days(history: DataFrame) -> DataFrame:
    """The dates that have rows, numbered from 1 in order; one row per date."""
    return (history.select("date").where("date IS NOT NULL").distinct()
            .withColumn("day", F.row_number().over(Window.orderBy("date"))))


def to_periods(history: DataFrame) -> DataFrame:
    """One row per listing state and run of snapshot days on each of which it occurs ``copies`` times.

    Values are compared exactly; nulls equal nulls.  Rows without a date give
    one row per state without ``first_date`` and ``last_date``.
    """
    # Repeated rows are counted first, so a state has one row a day in the window, however hot its address.
    counted = history.groupBy(*STATE, "date").agg(F.count(F.lit(1)).alias("copies"))
    numbered = counted.join(snapshot_days(history), "date", "left")
    run = F.col("day") - F.row_number().over(Window.partitionBy(*STATE, "copies").orderBy("date"))
    dated = (numbered.where("date IS NOT NULL").withColumn("_run", run).groupBy(*STATE, "copies", "_run")
             .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    undated = counted.where("date IS NULL").select(
        *STATE, F.col("date").alias("first_date"), F.col("date").alias("last_date"), "copies")
    return dated.select(undated.columns).unionByName(undated)


def from_periods(periods: DataFrame, days: DataFrame) -> DataFrame:
    """The rows that ``periods`` were made from; ``days`` has the ``date`` of every snapshot day."""
    every = F.sequence("first_date", "last_date")
    dates = F.explode(F.when(F.col("first_date").isNull(), F.array(F.col("first_date"))).otherwise(every))
    rows = periods.withColumn("date", dates)
    kept = rows.where("date IS NULL").unionByName(rows.join(days.select("date"), "date", "left_semi").select(rows.columns))
    return kept.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*HISTORY_COLUMNS)

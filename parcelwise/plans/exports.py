"""Reports and jobs over downloaded search exports.

Each function takes ``(spark, root)``; jobs that write do so under the
session's work folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions.columns import is_assessed, utc_date
from parcelwise.operators import lookups as L
from parcelwise.operators import snapshot as SN
from parcelwise.operators.previous import RANGES
from parcelwise.operators.ranges import cut_points
from parcelwise.operators.timelines import values_at
from parcelwise.session import saved, work_dir
from parcelwise.sources import exports as X
from parcelwise.sources.history import read_history, write_history
from parcelwise.sources.tables import HISTORY_COLUMNS, SNAPSHOTS, read_table


def _exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_exports")


def _responses(spark: SparkSession, root: str):
    return (read_table(spark, root, "match_responses"), read_table(spark, root, "property_responses"),
            read_table(spark, root, "tax_responses"))


def select_required(spark: SparkSession, root: str) -> DataFrame:
    """Per downloaded page: which of the five required columns its header lacks."""
    pages = X.with_pages(_exports(spark, root).where(F.col("status_code") == 200))
    return pages.select(
        "export_id",
        (F.size("missing_columns") == 0).alias("ok"),
        F.size("missing_columns").alias("missing_count"),
        "missing_columns",
    )


def digest_listing_export(spark: SparkSession, root: str, export_id: int | None = None) -> DataFrame:
    """Listing rows of one page (default: the lowest export id), failing like the original job."""
    exports = _exports(spark, root)
    if export_id is None:
        export_id = exports.agg(F.min("export_id")).first()[0]
    return X.digest(exports.where(F.col("export_id") == F.lit(export_id)))


def ingest_exports(exports: DataFrame, rows_path: str, quarantine_path: str) -> None:
    """Parse every page into listing rows and set unreadable pages aside, as tables."""
    rows, quarantine = X.ingest(exports)
    rows.write.mode("append").parquet(rows_path)
    quarantine.write.mode("append").parquet(quarantine_path)


def ingest_listing_exports(spark: SparkSession, root: str) -> DataFrame:
    """Parse all stored pages, write rows and quarantine, and read the rows back."""
    base = work_dir(spark, "ingest")
    ingest_exports(_exports(spark, root), f"{base}/rows", f"{base}/quarantine")
    return spark.read.schema(X.LISTING_DDL).parquet(f"{base}/rows")


def export_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per page: readable, and counts of records, dropped, padded, keyless and unpriced."""
    pages = X.with_pages(_exports(spark, root)).withColumn("_facts", X.record_facts())
    width = F.size("_header")

    def count(cond) -> Column:
        return F.size(F.filter("_facts", cond))

    return pages.select(
        "export_id", "readable", F.size(F.col("_facts")).alias("records"),
        count(lambda r: r["n_fields"] > width).alias("too_wide"),
        count(lambda r: r["n_fields"] < width).alias("too_short"),
        count(lambda r: (r["n_fields"] <= width) & r["no_key"]).alias("null_key"),
        count(lambda r: (r["n_fields"] <= width) & r["no_price"]).alias("null_price"),
    )


def export_fetch_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Per saved search and fetch day: pages, failed, unreadable, records, last page."""
    pages = X.with_pages(_exports(spark, root))
    pages = pages.withColumn("_kept", X.kept_record_count(pages))
    return pages.groupBy("search_id", utc_date("fetched_at").alias("fetched_date")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("status_code") != 200, 1)).alias("failed_pages"),
        F.count(F.when((F.col("status_code") == 200) & ~F.col("readable"), 1)).alias("unreadable_pages"),
        F.coalesce(F.sum("_kept"), F.lit(0)).cast("bigint").alias("records"),
        F.max("page_number").alias("max_page_number"),
    )


def listings_without_assessment(spark: SparkSession, root: str) -> DataFrame:
    """Parsed listings whose address was never searched for."""
    rows, _ = X.ingest(_exports(spark, root))
    searched = read_table(spark, root, "match_responses").select("full_address")
    return (rows.where(F.col("full_address").isNotNull())
            .join(searched, "full_address", "left_anti")
            .select("export_id", "record_number", "full_address"))


def attach_assessments(spark: SparkSession, root: str) -> DataFrame:
    """Parsed listings joined to their resolved assessments by full address."""
    rows = saved(X.ingest(_exports(spark, root))[0], "listings")
    assessments = SN.resolve_for(rows, *_responses(spark, root))
    return (SN.attach_assessments(rows, assessments)
            .select("export_id", "record_number", "full_address", "price", "tax_assessed_value"))


def latest_fetch_day(exports: DataFrame) -> dt.date | None:
    """The latest UTC fetch day among the exports: the default run date."""
    return exports.agg(F.max(utc_date("fetched_at"))).first()[0]


def select_snapshot(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Enriched listings as the seven history columns, stamped with ``as_of``."""
    exports = _exports(spark, root)
    as_of = as_of or latest_fetch_day(exports)
    rows = saved(X.ingest(exports)[0], "listings")
    assessments = SN.resolve_for(rows, *_responses(spark, root))
    return SN.select_snapshot(SN.attach_assessments(rows, assessments), as_of)


def snapshot_rows(exports: DataFrame, matches: DataFrame, properties: DataFrame,
                  taxes: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """The day's positively assessed history rows, and its quarantined pages."""
    rows, quarantine = X.ingest(SN.fetched_on(exports, as_of))
    rows = saved(rows, "listings")
    assessments = SN.resolve_for(rows, matches, properties, taxes)
    return SN.build_snapshot(rows, assessments, as_of), quarantine


def take_snapshot_job(exports: DataFrame, matches: DataFrame, properties: DataFrame,
                      taxes: DataFrame, as_of: dt.date, history_path: str,
                      quarantine_path: str, replace: bool = False) -> None:
    """Append (or, with ``replace``, substitute) ``as_of``'s rows in the history."""
    snap, quarantine = snapshot_rows(exports, matches, properties, taxes, as_of)
    stamped = snap.withColumn("loaded_at", F.current_timestamp())
    write_history(stamped, history_path, mode="replace_days" if replace else "append")
    quarantine.write.mode("append").parquet(quarantine_path)


def take_snapshot(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Snapshot one fetch day (default: the latest) into a new history and read it back."""
    exports = _exports(spark, root)
    as_of = as_of or latest_fetch_day(exports)
    base = work_dir(spark, "snapshot")
    take_snapshot_job(exports, *_responses(spark, root), as_of, f"{base}/history", f"{base}/quarantine")
    if not _has_files(spark, f"{base}/history"):
        return spark.createDataFrame([], read_history_schema())
    return read_history(spark, f"{base}/history")


def replace_snapshot_day(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Rerun ``as_of``'s snapshot over a copy of the history, replacing only that day."""
    exports = _exports(spark, root)
    as_of = as_of or latest_fetch_day(exports)
    base = work_dir(spark, "replace")
    write_history(read_table(spark, root, "snapshots"), f"{base}/history")
    take_snapshot_job(exports, *_responses(spark, root), as_of, f"{base}/history",
                      f"{base}/quarantine", replace=True)
    return read_history(spark, f"{base}/history", schema=SNAPSHOTS).drop("loaded_at")


def history_as_known(listings: DataFrame, matches: DataFrame, properties: DataFrame, taxes: DataFrame) -> DataFrame:
    """History rows of ``listings`` with the assessments known at the end of each one's ``fetched_date`` (UTC).

    These are the rows that each day's own run would have written: what was
    fetched later changes no earlier day.  Listings whose address had no positive
    assessment by then are left out; repeated listings stay.
    """
    end_of_day = F.unix_date(F.col("fetched_date")).cast("long") * 86_400_000_000 + 86_399_999_999
    keyed = listings.where("full_address IS NOT NULL").withColumn("at", end_of_day)
    moments = saved(keyed.select(F.col("full_address").alias("key"), "at").distinct(), "listed-days")
    searches = matches.join(moments.select(F.col("key").alias("full_address")).distinct(), "full_address", "left_semi")
    periods = saved(L.assessment_history(searches, properties, taxes), "assessment-periods")
    changes = periods.select(F.col("full_address").alias("key"), F.unix_micros("valid_from").alias("at"),
                             F.col("tax_assessed_value").alias("value"))
    cuts = cut_points(moments.select("at").unionByName(changes.select("at")), "at", RANGES)
    known = saved(values_at(moments, changes, cuts).where(is_assessed("value")), "known-values")
    return (keyed.join(known.withColumnRenamed("key", "full_address"), ["full_address", "at"])
            .withColumnsRenamed({"value": "tax_assessed_value", "fetched_date": "date"}).select(*HISTORY_COLUMNS))


def rebuild_history_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the history of all search pages, each day with what was known on it, as a table partitioned by date."""
    listings = saved(X.ingest(_exports(spark, root))[0], "listings")
    out = work_dir(spark, "history-as-known")
    write_history(history_as_known(listings, *_responses(spark, root)), out)
    if not _has_files(spark, out):
        return spark.createDataFrame([], read_history_schema())
    return read_history(spark, out)


def read_history_schema():
    from parcelwise.sources.history import HISTORY_SCHEMA
    return HISTORY_SCHEMA


def _has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)

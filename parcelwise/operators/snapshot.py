"""Building a day's snapshot: parsed listings enriched with assessments.

The chain is: listing rows with a lookup key -> inner join to the resolved
assessments -> stamp the run date -> keep the seven history columns -> keep
positive assessments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.columns import full_address, is_assessed
from parcelwise.operators import lookups as L
from parcelwise.operators.summary import keep_assessed
from parcelwise.session import saved
from parcelwise.sources.tables import HISTORY_COLUMNS


def select_required(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep ``columns``; raise when any is absent, giving how many and which."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise RuntimeError(f"the listings lack {len(missing)} required columns: {', '.join(missing)}")
    return df.select(*columns)


def attach_assessments(listings: DataFrame, assessments: DataFrame) -> DataFrame:
    """Inner join on the exact ``full_address``; NULL keys never match.

    Listings without an assessment drop out, repeated listings stay repeated
    and every value, -1 included, passes through.
    """
    keyed = listings.where(F.col("full_address").isNotNull())
    return keyed.join(assessments, "full_address", "inner")


def resolve_for(listings: DataFrame, matches: DataFrame, properties: DataFrame,
                taxes: DataFrame) -> DataFrame:
    """Resolve assessments only for the distinct addresses among ``listings``.

    Each lookup narrows the next: only pages of urls that the wanted searches
    found are parsed, and only public records of the properties on those.
    """
    wanted = listings.select("full_address").where(F.col("full_address").isNotNull()).distinct()
    searches = saved(matches.join(wanted, "full_address", "left_semi"), "wanted-searches")
    urls = L.parse_matches(searches).select(F.col("match_url").alias("url")).distinct()
    pages = saved(properties.join(urls, "url", "left_semi"), "wanted-pages")
    ids = L.parse_properties(pages).select("property_id").distinct()
    return L.resolve_assessments(searches, pages, taxes.join(ids, "property_id", "left_semi"))


def select_snapshot(enriched: DataFrame, as_of: dt.date) -> DataFrame:
    """The seven history columns, stamped with the run date ``as_of``."""
    return (enriched.withColumn("date", F.lit(as_of).cast("date"))
            .select(*HISTORY_COLUMNS))


def build_snapshot(listings: DataFrame, assessments: DataFrame, as_of: dt.date) -> DataFrame:
    """A day's enriched listings that carry a positive assessment."""
    return keep_assessed(select_snapshot(attach_assessments(listings, assessments), as_of))


def repair_assessments(history: DataFrame, matches: DataFrame, properties: DataFrame,
                       taxes: DataFrame) -> DataFrame:
    """``history`` with failed assessments filled in where the responses now give one.

    Adds ``repaired``.  A NULL, NaN, zero or negative assessment is replaced by
    the resolved value of the row's address when that is positive; every other
    row stays as it is.  Only the rows with a failed assessment are joined.
    """
    usable = F.coalesce(is_assessed(), F.lit(False))
    broken = history.where(~usable).withColumn("_address", full_address())
    found = (resolve_for(broken.select(F.col("_address").alias("full_address")), matches, properties, taxes)
             .where(is_assessed())
             .select(F.col("full_address").alias("_address"), F.col("tax_assessed_value").alias("_found")))
    mended = L.left_join_present(broken, found, "_address", F.xxhash64(*history.columns)).select(
        *[F.coalesce("_found", c).alias(c) if c == "tax_assessed_value" else c for c in history.columns],
        F.col("_found").isNotNull().alias("repaired"))
    return history.where(usable).withColumn("repaired", F.lit(False)).unionByName(mended)


def day_bounds(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """The UTC instants that start ``as_of`` and the day after it."""
    start = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def fetched_on(exports: DataFrame, as_of: dt.date) -> DataFrame:
    """Exports fetched on ``as_of`` (UTC), as a range the scan can push down."""
    start, end = day_bounds(as_of)
    return exports.where((F.col("fetched_at") >= F.lit(start)) & (F.col("fetched_at") < F.lit(end)))

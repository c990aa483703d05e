"""Search reports over the listing catalog and the saved searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.operators import search as Q
from parcelwise.operators.comparables import similar_medians
from parcelwise.operators.medians import exact_medians
from parcelwise.sources.tables import read_table


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_catalog")


def filter_ranges(spark: SparkSession, root: str, **bounds) -> DataFrame:
    """Catalog listings within the default (or given) range bounds."""
    return (Q.filter_ranges(_catalog(spark, root), **bounds)
            .select("listing_id", "price", "sqft", "beds", "baths", "hoa"))


def filter_categories(spark: SparkSession, root: str, **codes) -> DataFrame:
    """Catalog listings matching the default (or given) codes."""
    return (Q.filter_categories(_catalog(spark, root), **codes)
            .select("listing_id", "market", "region_id", "region_type", "status",
                    "sale_type", "property_type"))


def search_page(spark: SparkSession, root: str, page_size: int = Q.DEFAULT_PAGE_SIZE,
                page_number: int = 1) -> DataFrame:
    """One page of the default search in listing-id order."""
    results = Q.default_search(_catalog(spark, root)).select(
        "listing_id", "price", "address", "city", "state")
    return Q.page(results, "listing_id", page_size, page_number).select(
        "rank", "listing_id", "price", "address", "city", "state")


def search_all_pages(spark: SparkSession, root: str, page_size: int = Q.DEFAULT_PAGE_SIZE) -> DataFrame:
    """Every default-search result with its page number and overall rank."""
    results = Q.default_search(_catalog(spark, root)).select("listing_id")
    return Q.all_pages(results, "listing_id", page_size).select("rank", "page_number", "listing_id")


def search_saved(spark: SparkSession, root: str) -> DataFrame:
    """The first page of every saved search."""
    searches = read_table(spark, root, "saved_searches")
    max_size = searches.agg(F.max("page_size")).first()[0] or 0
    matches = Q.saved_search_matches(_catalog(spark, root), searches)
    return Q.first_pages(matches, max_size).select("search_id", "rank", "listing_id")


def saved_search_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per saved search: how many catalog listings match, pages, median price."""
    return Q.match_counts(_catalog(spark, root), read_table(spark, root, "saved_searches"))


def price_per_sqft_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Mean and exact median asking price per square foot by region and type."""
    listings = _catalog(spark, root).where(F.col("price").isNotNull() & (F.col("sqft") > 0))
    stats = exact_medians(listings, ["region_id", "property_type"],
                          {"ppsf": F.col("price") / F.col("sqft")})
    return stats.select("region_id", "property_type", F.col("ppsf_rows").alias("listings"),
                        F.col("ppsf_mean").alias("mean_ppsf"), F.col("ppsf_median").alias("median_ppsf"))


def comparable_price_gap(spark: SparkSession, root: str) -> DataFrame:
    """How far each listing's price per square foot is above or below that of similar ones nearby."""
    priced = _catalog(spark, root).where((F.col("price") > 0) & ~F.isnan("price") & (F.col("sqft") > 0))
    homes = priced.select("listing_id", "city", "state", "property_type", "sqft",
                          (F.col("price") / F.col("sqft")).alias("price_per_sqft"))
    return similar_medians(homes, ["city", "state", "property_type"], "sqft", "price_per_sqft").select(
        "listing_id", "price_per_sqft", "comparables", F.col("median").alias("median_price_per_sqft"),
        (F.col("price_per_sqft") / F.col("median") - 1).alias("gap"))


_DEFAULT_WHERE = """
  price <= 800000 AND sqft BETWEEN 1700 AND 3000 AND beds BETWEEN 2 AND 4 AND baths >= 2
  AND (hoa IS NULL OR hoa <= 150)
  AND market = 'dc' AND region_id = 2965 AND region_type = 5 AND status = 9
  AND sale_type IN (1, 2, 3, 5, 6, 7) AND property_type IN (1, 2, 3, 4, 5, 6, 7, 8)
"""

FILTER_RANGES_SQL = """
SELECT listing_id, price, sqft, beds, baths, hoa FROM listing_catalog
WHERE price <= 800000 AND sqft BETWEEN 1700 AND 3000 AND beds BETWEEN 2 AND 4 AND baths >= 2
  AND (hoa IS NULL OR hoa <= 150)
"""

FILTER_CATEGORIES_SQL = """
SELECT listing_id, market, region_id, region_type, status, sale_type, property_type FROM listing_catalog
WHERE market = 'dc' AND region_id = 2965 AND region_type = 5 AND status = 9
  AND sale_type IN (1, 2, 3, 5, 6, 7) AND property_type IN (1, 2, 3, 4, 5, 6, 7, 8)
"""

SEARCH_PAGE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY listing_id) AS rank FROM listing_catalog WHERE {_DEFAULT_WHERE})
SELECT rank, listing_id, price, address, city, state FROM r WHERE rank <= 450
"""

SEARCH_ALL_PAGES_SQL = f"""
WITH r AS (SELECT listing_id, row_number() OVER (ORDER BY listing_id) AS rank FROM listing_catalog WHERE {_DEFAULT_WHERE})
SELECT rank, CAST((rank - 1) // 450 + 1 AS INTEGER) AS page_number, listing_id FROM r
"""

_SAVED_MATCHES_SQL = """
SELECT s.search_id, s.page_size, c.listing_id, c.price
FROM saved_searches s JOIN listing_catalog c
  ON c.region_id = s.region_id AND c.region_type = s.region_type
 AND (s.market IS NULL OR coalesce(c.market = s.market, false))
 AND (s.status IS NULL OR coalesce(c.status = s.status, false))
 AND (s.sale_types IS NULL OR coalesce(list_contains(s.sale_types, c.sale_type), false))
 AND (s.property_types IS NULL OR coalesce(list_contains(s.property_types, c.property_type), false))
 AND (s.min_price IS NULL OR coalesce(c.price >= s.min_price, false))
 AND (s.max_price IS NULL OR coalesce(c.price <= s.max_price, false))
 AND (s.min_sqft IS NULL OR coalesce(c.sqft >= s.min_sqft, false))
 AND (s.max_sqft IS NULL OR coalesce(c.sqft <= s.max_sqft, false))
 AND (s.min_beds IS NULL OR coalesce(c.beds >= s.min_beds, false))
 AND (s.max_beds IS NULL OR coalesce(c.beds <= s.max_beds, false))
 AND (s.min_baths IS NULL OR coalesce(c.baths >= s.min_baths, false))
 AND (s.max_hoa IS NULL OR c.hoa IS NULL OR c.hoa <= s.max_hoa)
"""

SEARCH_SAVED_SQL = f"""
WITH r AS (SELECT search_id, page_size, listing_id,
                  row_number() OVER (PARTITION BY search_id ORDER BY listing_id) AS rank
           FROM ({_SAVED_MATCHES_SQL}) m)
SELECT search_id, rank, listing_id FROM r WHERE rank <= page_size
"""

SAVED_SEARCH_MATCH_COUNTS_SQL = f"""
WITH m AS ({_SAVED_MATCHES_SQL}),
c AS (SELECT search_id, count(*) AS matches, median(price) AS median_price FROM m GROUP BY search_id)
SELECT s.search_id, coalesce(c.matches, 0) AS matches,
       CAST(CASE WHEN coalesce(c.matches, 0) = 0 THEN 0 ELSE ceil(c.matches / s.page_size) END AS BIGINT) AS pages,
       c.median_price
FROM saved_searches s LEFT JOIN c ON s.search_id = c.search_id
"""

PRICE_PER_SQFT_BY_REGION_SQL = """
SELECT region_id, property_type, count(*) AS listings, avg(price / sqft) AS mean_ppsf,
       median(price / sqft) AS median_ppsf
FROM listing_catalog WHERE price IS NOT NULL AND sqft > 0
GROUP BY region_id, property_type
"""

COMPARABLE_PRICE_GAP_SQL = """
WITH h AS (SELECT listing_id, city, state, property_type, CAST(sqft AS BIGINT) AS sqft, price / sqft AS ppsf
           FROM listing_catalog WHERE price > 0 AND NOT isnan(price) AND sqft > 0),
c AS (SELECT a.listing_id, any_value(a.ppsf) AS ppsf, count(b.listing_id) AS comparables, median(b.ppsf) AS middle
      FROM h a LEFT JOIN h b ON a.city = b.city AND a.state = b.state AND a.property_type = b.property_type
                            AND 10 * abs(a.sqft - b.sqft) <= a.sqft AND a.listing_id <> b.listing_id
      GROUP BY a.listing_id)
SELECT listing_id, ppsf AS price_per_sqft, comparables, middle AS median_price_per_sqft, ppsf / middle - 1 AS gap FROM c
"""

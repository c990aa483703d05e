"""Listing search over the catalog: range and code filters, paging, saved searches.

Conditions follow one rule: a bound or code given as ``None`` is no
condition, all bounds are inclusive, and a listing whose value is NULL fails
any condition on it, except the association fee, where NULL means no fee.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.operators.medians import exact_medians
from parcelwise.session import saved

# The default search: the original job's query parameters, read as filters.
DEFAULT_RANGES = dict(max_price=800_000.0, min_sqft=1700, max_sqft=3000,
                      min_beds=2, max_beds=4, min_baths=2.0, max_hoa=150.0)
DEFAULT_CODES = dict(market="dc", region_id=2965, region_type=5, status=9,
                     sale_types=(1, 2, 3, 5, 6, 7),
                     property_types=(1, 2, 3, 4, 5, 6, 7, 8))
DEFAULT_PAGE_SIZE = 450


def _and(conds: Sequence[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def range_condition(min_price=None, max_price=None, min_sqft=None, max_sqft=None,
                    min_beds=None, max_beds=None, min_baths=None, max_hoa=None) -> Column:
    conds = []
    for name, lo, hi in [("price", min_price, max_price), ("sqft", min_sqft, max_sqft),
                         ("beds", min_beds, max_beds), ("baths", min_baths, None)]:
        if lo is not None:
            conds.append(F.col(name) >= F.lit(lo))
        if hi is not None:
            conds.append(F.col(name) <= F.lit(hi))
    if max_hoa is not None:
        conds.append(F.col("hoa").isNull() | (F.col("hoa") <= F.lit(max_hoa)))
    return F.coalesce(_and(conds), F.lit(False))


def code_condition(market=None, region_id=None, region_type=None, status=None,
                   sale_types=None, property_types=None) -> Column:
    conds = []
    for name, value in [("market", market), ("region_id", region_id),
                        ("region_type", region_type), ("status", status)]:
        if value is not None:
            conds.append(F.col(name) == F.lit(value))
    for name, values in [("sale_type", sale_types), ("property_type", property_types)]:
        if values is not None:
            conds.append(F.col(name).isin(list(values)) if values else F.lit(False))
    return F.coalesce(_and(conds), F.lit(False))


def filter_ranges(catalog: DataFrame, **bounds) -> DataFrame:
    """Listings within the range bounds (defaults: the original search)."""
    params = {**DEFAULT_RANGES, **bounds}
    return catalog.where(range_condition(**params))


def filter_categories(catalog: DataFrame, **codes) -> DataFrame:
    """Listings matching the market, region, status and type codes."""
    params = {**DEFAULT_CODES, **codes}
    return catalog.where(code_condition(**params))


def default_search(catalog: DataFrame) -> DataFrame:
    return filter_categories(filter_ranges(catalog))


def page(results: DataFrame, order_by: str = "listing_id", size: int = DEFAULT_PAGE_SIZE,
         number: int = 1) -> DataFrame:
    """One page of results in ``order_by`` order, with its 1-based overall ``rank``.

    Sort, offset and limit plan as a per-task top-k, so a page costs
    ``number * size`` rows per task, not a full sort.
    """
    offset = (number - 1) * size
    rows = results.orderBy(order_by).offset(offset).limit(size)
    w = Window.orderBy(order_by)
    return rows.withColumn("rank", (F.row_number().over(w) + F.lit(offset)).cast("bigint"))


def rank_by_unique_key(df: DataFrame, key: str, buckets: int = 1024,
                       accuracy: int = 10_000) -> DataFrame:
    """Adds ``rank``: the 1-based position of each row in ascending ``key`` order.

    ``key`` must be unique.  Rows go to about ``buckets`` value ranges cut at
    approximate quantiles; per-range counts give each range's offset, and a
    row number inside its range finishes the rank.  No task holds more than
    one range, and only ``buckets`` numbers travel through the driver.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(F.col(key), fractions, accuracy)).first()[0] or []
    cuts = sorted(set(cuts))
    cut_col = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast(f"array<{df.schema[key].dataType.simpleString()}>")
    bucketed = df.withColumn("_bucket", F.size(F.filter(cut_col, lambda c: c < F.col(key))))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(key)
    ranked = (bucketed.join(F.broadcast(offsets), "_bucket")
              .withColumn("rank", (F.coalesce(F.col("_offset"), F.lit(0)) + F.row_number().over(within))
                          .cast("bigint")))
    return ranked.drop("_bucket", "_offset")


def all_pages(results: DataFrame, order_by: str = "listing_id",
              size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Every result with its ``rank`` and ``page_number``, as paging to the end gives."""
    ranked = rank_by_unique_key(results, order_by)
    return ranked.withColumn("page_number", (F.floor((F.col("rank") - 1) / size) + 1).cast("int"))


def search_match(s: str, c: str) -> Column:
    """Condition tying a saved search (alias ``s``) to a listing (alias ``c``)."""
    def S(name: str) -> Column:
        return F.col(f"{s}.{name}")

    def C(name: str) -> Column:
        return F.col(f"{c}.{name}")

    def opt(bound: Column, cond: Column) -> Column:
        return bound.isNull() | F.coalesce(cond, F.lit(False))

    conds = [
        opt(S("market"), C("market") == S("market")),
        opt(S("status"), C("status") == S("status")),
        opt(S("sale_types"), F.array_contains(S("sale_types"), C("sale_type"))),
        opt(S("property_types"), F.array_contains(S("property_types"), C("property_type"))),
        opt(S("min_price"), C("price") >= S("min_price")),
        opt(S("max_price"), C("price") <= S("max_price")),
        opt(S("min_sqft"), C("sqft") >= S("min_sqft")),
        opt(S("max_sqft"), C("sqft") <= S("max_sqft")),
        opt(S("min_beds"), C("beds") >= S("min_beds")),
        opt(S("max_beds"), C("beds") <= S("max_beds")),
        opt(S("min_baths"), C("baths") >= S("min_baths")),
        S("max_hoa").isNull() | C("hoa").isNull() | F.coalesce(C("hoa") <= S("max_hoa"), F.lit(False)),
    ]
    return _and(conds)


def saved_search_matches(catalog: DataFrame, searches: DataFrame) -> DataFrame:
    """Pairs ``(search_id, page_size, listing columns...)`` of every match.

    Saved searches always name a region, so the join is an equi-join on
    ``(region_id, region_type)`` with the other conditions as its residual.
    Spark broadcasts the searches when their size in bytes allows it.
    """
    s, c = searches.alias("s"), catalog.alias("c")
    on = ((F.col("s.region_id") == F.col("c.region_id"))
          & (F.col("s.region_type") == F.col("c.region_type"))
          & search_match("s", "c"))
    return c.join(s, on, "inner").select("s.search_id", "s.page_size", "c.*")


def first_pages(matches: DataFrame, max_page_size: int) -> DataFrame:
    """The first ``page_size`` matches of each search by ``listing_id``.

    The literal ``max_page_size`` bound lets Spark keep a per-task top-k
    before the shuffle; the exact per-search size is applied after it.
    """
    w = Window.partitionBy("search_id").orderBy("listing_id")
    ranked = matches.withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= F.lit(max_page_size))
            .where(F.col("rank") <= F.col("page_size"))
            .withColumn("rank", F.col("rank").cast("bigint")))


def match_counts(catalog: DataFrame, searches: DataFrame) -> DataFrame:
    """Per saved search: all matches, pages needed and the exact median price."""
    matches = saved(saved_search_matches(catalog, searches).select("search_id", "price"), "search-matches")
    stats = exact_medians(matches, ["search_id"], {"price": F.col("price")})
    counts = matches.groupBy("search_id").agg(F.count(F.lit(1)).alias("matches"))
    out = (searches.select("search_id", "page_size")
           .join(counts, "search_id", "left")
           .join(stats.select("search_id", "price_median"), "search_id", "left"))
    n = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    return out.select(
        "search_id",
        n.alias("matches"),
        F.when(n > 0, F.ceil(n / F.col("page_size"))).otherwise(F.lit(0)).cast("bigint").alias("pages"),
        F.col("price_median").alias("median_price"),
    )

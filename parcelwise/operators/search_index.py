"""An index over saved searches that tells which of them a new listing may meet.

Comparing every listing with every search would not last as both grow.  Here a
search is filed under the market, region and status it asks for and under
the price range it covers; a listing looks only at the places that hold
searches for it.

Prices fall into cells of about two percent, and cells into blocks of two,
four, eight and so on.  A price range is the union of a few such blocks, and a
listing's price lies in one block of each size, so a search and a listing meet
in one place at most and no pair is found twice.  All conditions are then
checked on the values themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.columns import nan_to_null
from parcelwise.operators.search import search_match

# Conditions that ask for one value; a search may leave out any of them.
EQUAL = ("market", "region_id", "region_type", "status")
CELLS_PER_DOUBLING = 32
# There are 2 ** LEVELS price cells; the last one holds all higher prices.
LEVELS = 10
_CELLS = 1 << LEVELS


def _cell(price: Column) -> Column:
    """Number of a price's cell, which never falls as the price grows."""
    doublings = F.log2(F.greatest(F.least(price, F.lit(2.0 ** 40)), F.lit(1.0)))
    # least() and greatest() pass over nulls, which must stay null.
    return F.when(price.isNotNull(), F.least(F.floor(doublings * CELLS_PER_DOUBLING), F.lit(_CELLS - 1)).cast("int"))


def _blocks_of_range(low: Column, high: Column) -> Column:
    """The fewest blocks that make up the cells from ``low`` to ``high``; block 0 stands for any price at all."""
    first, end = F.coalesce(_cell(low), F.lit(0)), F.coalesce(_cell(high), F.lit(_CELLS - 1)) + 1
    blocks = []
    for level in range(LEVELS + 1):
        size, number = 1 << level, _CELLS >> level
        start, stop = F.ceil(first / size), F.floor(end / size)
        blocks += [F.when((start < stop) & (start % 2 == 1), start + number),
                   F.when((start < stop) & (stop % 2 == 1), stop - 1 + number)]
    return F.when(low.isNull() & high.isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.array_compact(F.array(*blocks)))


def _blocks_of_price(price: Column) -> Column:
    """Every block that a price lies in; a listing without a price is only in block 0."""
    return F.array_compact(F.array(F.lit(0).cast("long"), *[
        F.floor((_cell(price) + _CELLS) / (1 << level)) for level in range(LEVELS + 1)]))


def _place(shape: Column | int, block: str) -> Column:
    """Where searches are filed that ask for the values of the columns in ``shape``, a bit for each of ``EQUAL``."""
    shape = F.lit(shape) if isinstance(shape, int) else shape
    return F.xxhash64(shape, block, *[F.when(shape.bitwiseAND(1 << i) != 0, F.col(c)) for i, c in enumerate(EQUAL)])


def searches_met(listings: DataFrame, searches: DataFrame) -> DataFrame:
    """Pairs of a search's ``search_id`` and a listing that meets all its conditions.

    A condition left null is none.  Bounds are included.  A null or NaN value
    fails a condition on it, but for the association fee, which then passes.
    """
    shape = sum((F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(EQUAL)), F.lit(0))
    shaped = searches.withColumn("_shape", shape)
    filed = (shaped.withColumn("_block", F.explode(_blocks_of_range(F.col("min_price"), F.col("max_price"))))
             .withColumn("_place", _place(F.col("_shape"), "_block")))
    # At most one number for each combination of the four columns.
    shapes = sorted(r[0] for r in shaped.select("_shape").distinct().collect())
    looked_up = (listings.withColumn("_listing", F.struct(*listings.columns))
                 .withColumns({c: nan_to_null(c) for c in ("price", "baths", "hoa")})
                 .withColumn("_block", F.explode(_blocks_of_price(F.col("price"))))
                 .withColumn("_place", F.explode(F.array(*[_place(s, "_block") for s in shapes]).cast("array<bigint>"))))
    s, c = filed.alias("s"), looked_up.alias("c")
    on = (F.col("s._place") == F.col("c._place")) & search_match("s", "c")
    for name in ("region_id", "region_type"):
        on = on & (F.col(f"s.{name}").isNull() | F.coalesce(F.col(f"s.{name}") == F.col(f"c.{name}"), F.lit(False)))
    return c.join(s, on).select("s.search_id", "c._listing.*")

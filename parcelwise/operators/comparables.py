"""Exact medians over the listings of similar size, without pairing listings.

Sizes are whole numbers, so all listings of one size in a market have the same
comparables but for themselves.  The median is therefore looked up once for
each market and size, as the values at the middle ranks among all listings in
the size range; leaving out the listing itself moves a rank by one at most.

Values at a rank come from an index of each market: listings in order of size,
with a wavelet matrix over their values that finds the n-th smallest of any
stretch in a number of steps that grows with the logarithm of the market.  A
market too large for one task is cut at quantiles of the values; counts per
size and piece then tell which piece holds each wanted rank.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.operators.previous import RANGES
from parcelwise.operators.ranges import cut_points, range_index
from parcelwise.session import saved

# Listings of a market that one task indexes; larger markets are cut into pieces.
MARKET = 65_536
# A size is similar when it differs by at most this part of the listing's own.
PART = 10


def nth_smallest(values: np.ndarray, start: np.ndarray, end: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """For each query the ``nth`` smallest (from 0) of ``values[start:end]``, by a wavelet matrix."""
    ordered = np.sort(values)
    level = np.searchsorted(ordered, values)
    start, end, nth, found = start.copy(), end.copy(), nth.copy(), np.zeros(len(nth), np.int64)
    for bit in range(len(values).bit_length() - 1, -1, -1):
        low = (level >> bit) & 1 == 0
        lows = np.concatenate([[0], np.cumsum(low)])
        first, last = lows[start], lows[end]
        is_low = nth < last - first
        found |= np.where(is_low, 0, 1 << bit)
        nth -= np.where(is_low, 0, last - first)
        start = np.where(is_low, first, lows[-1] + start - first)
        end = np.where(is_low, last, lows[-1] + end - last)
        level = np.concatenate([level[low], level[~low]])
    return ordered[found]


def _stretch(sizes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sizes similar to each of ``wanted`` start and end in the sorted ``sizes``."""
    slack = wanted // PART
    return np.searchsorted(sizes, wanted - slack), np.searchsorted(sizes, wanted + slack, side="right")


def _middle_ranks(counts: pd.DataFrame) -> pd.DataFrame:
    """For each size of a market: how many listings are similar, and where their three middle ranks are.

    ``counts`` has ``n`` listings per ``size`` and ``piece``.
    """
    sizes, row = np.unique(counts["size"].to_numpy(), return_inverse=True)
    pieces, column = np.unique(counts["piece"].to_numpy(), return_inverse=True)
    start, end = _stretch(sizes, sizes)
    upto = np.zeros((len(sizes) + 1, len(pieces)), np.int64)
    upto[row + 1, column] = counts["n"]
    upto = np.cumsum(upto, axis=0)
    upto = np.cumsum(upto[end] - upto[start], axis=1)
    similar = upto[:, -1]
    out = []
    for nth in range(3):
        # The middle of the others is at the first two of these ranks, or one further once the listing is gone.
        rank = (similar // 2 - 1 + nth).clip(0, similar - 1)
        place = (upto <= rank[:, None]).sum(axis=1)
        below = np.where(place > 0, upto[np.arange(len(sizes)), place - 1], 0)
        out.append(pd.DataFrame({"size": sizes, "similar": similar, "nth": nth, "piece": pieces[place], "rank": rank - below}))
    return pd.concat(out)


def _values_at_ranks(homes: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
    homes = homes.sort_values("size")
    start, end = _stretch(homes["size"].to_numpy(), wanted["size"].to_numpy())
    value = nth_smallest(homes["value"].to_numpy(), start, end, wanted["rank"].to_numpy()) if len(wanted) else []
    return wanted.assign(value=value)


def similar_medians(homes: DataFrame, market: Sequence[str], size: str, value: str) -> DataFrame:
    """Adds ``comparables`` and ``median`` to each row of ``homes``.

    Comparables are all other rows of the same ``market`` columns whose
    ``size`` (a whole number) differs by at most a tenth of the row's own.
    ``median`` is the exact median of their ``value``, the mean of the middle
    two for an even count, and null without comparables.  Market columns,
    ``size`` and ``value`` must not be null or NaN.
    """
    key = [f"_m{i}" for i in range(len(market))]
    keyed = saved(homes.select(F.struct(*homes.columns).alias("_row"), *[F.col(c).alias(k) for c, k in zip(market, key)],
                               F.col(size).cast("long").alias("size"), F.col(value).cast("double").alias("value")), "homes")
    large = saved(keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > MARKET), "large-markets")
    cut = (range_index(keyed, "value", cut_points(keyed, "value", RANGES)).join(large, key, "left")
           .withColumn("piece", F.when(F.col("_n").isNull(), F.lit(0)).otherwise(F.col("_range"))))

    columns = ", ".join(f"{c} {keyed.schema[c].dataType.simpleString()}" for c in key)

    def find_ranks(group: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        return _middle_ranks(counts).assign(**dict(zip(key, group)))

    def find_values(group: tuple, homes: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        return _values_at_ranks(homes, wanted)[["size", "similar", "nth", "value"]].assign(**dict(zip(key, group)))

    wanted = (cut.groupBy(*key, "size", "piece").agg(F.count(F.lit(1)).alias("n")).groupBy(*key)
              .applyInPandas(find_ranks, f"{columns}, size long, similar long, nth int, piece int, rank long"))
    middle = saved(
        cut.select(*key, "piece", "size", "value").groupBy(*key, "piece")
        .cogroup(wanted.groupBy(*key, "piece"))
        .applyInPandas(find_values, f"{columns}, size long, similar long, nth int, value double")
        .groupBy(*key, "size").agg(F.max("similar").alias("similar"),
                                   *[F.max(F.when(F.col("nth") == i, F.col("value"))).alias(f"_v{i}") for i in range(3)]),
        "middle-values")

    def at(rank: int):
        # The value at this rank once the row itself is gone.
        return F.when(F.col("value") > F.col(f"_v{rank}"), F.col(f"_v{rank}")).otherwise(F.col(f"_v{rank + 1}"))

    others = F.col("similar") - 1
    return (keyed.join(middle, [*key, "size"])
            .select("_row.*", others.alias("comparables"),
                    F.when(others % 2 == 1, at(0)).when(others > 0, (at(0) + at(1)) / 2).alias("median")))

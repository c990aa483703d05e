"""A price index over the same homes: what each day adds to every home's price.

Each home and each day has a level, and a home's logarithmic price on a day is
about the sum of the two.  The levels with the least squared error solve a linear
system.  A home's own level is the mean of what its days leave over, which takes
homes out of the system and leaves one equation for each day.

Tasks add up their homes' share of the equations as products of small
matrices, so that no pairs of a home's days are ever written out.  What
reaches the driver is one number for each two days on which some home was
listed; it grows with the calendar and not with the homes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX_DDL = "date date, base_date date, homes long, price_index double"
# Homes added up together, and days whose equations are made at a time.
HOMES = 1024
DAYS = 512


def _equations(homes: list[list[dict]], days: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The share that some homes have in the equations, in batches of ``DAYS`` equations."""
    row = np.repeat(np.arange(len(homes)), [len(h) for h in homes])
    day = np.searchsorted(days, [p["day"] for h in homes for p in h])
    price = np.array([p["price"] for h in homes for p in h])
    seen, column = np.unique(day, return_inverse=True)
    number = np.bincount(row)
    left = price - (np.bincount(row, price) / number)[row]
    listed = np.zeros((len(homes), len(seen)))
    listed[row, column] = 1
    shares = listed / number[:, None]
    total, count = np.bincount(column, left), np.bincount(column)
    for at in range(0, len(seen), DAYS):
        weights = listed[:, at:at + DAYS].T @ shares
        i, j = np.nonzero(weights)
        own = i + at == j
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen[i + at], pa.int32()), pa.array(seen[j], pa.int32()), pa.array(weights[i, j]),
             pa.array(np.where(own, total[j], 0.0)), pa.array(np.where(own, count[j], 0), pa.int64())],
            names=["day", "other", "weight", "left", "homes"])


def day_levels(weights: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each day's level and the first day linked to it, whose level is 0."""
    base = np.full(len(left), -1)
    level = np.zeros(len(left))
    for first in range(len(left)):
        if base[first] >= 0:
            continue
        linked = np.zeros(len(left), bool)
        new = linked.copy()
        new[first] = True
        while new.any():
            linked |= new
            new = (weights[new] > 0).any(axis=0) & ~linked
        base[linked] = first
        others = np.flatnonzero(linked)[1:]
        if len(others):
            system = -weights[np.ix_(others, others)]
            # A day's weights add up to its homes; without its own they are exact also for days with few links.
            np.fill_diagonal(system, weights[others].sum(axis=1) - weights[others, others])
            level[others] = np.linalg.solve(system, left[others])
    return level, base


def same_home_index(prices: DataFrame) -> DataFrame:
    """Per date, ``price_index`` against its ``base_date``, where it is 100, and the number of ``homes``.

    ``prices`` has one positive ``price`` for each ``full_address`` and
    ``date``.  Dates are linked when a home has a price on both, or through
    further dates, and the first of the dates linked to each other is their base.
    """
    spark = prices.sparkSession
    dates = [r[0] for r in prices.select(F.unix_date("date")).distinct().orderBy(F.unix_date("date")).collect()]
    if not dates:
        return spark.createDataFrame([], INDEX_DDL)
    days = np.array(dates)

    def add_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, len(part), HOMES):
                yield from _equations(part.column("prices").slice(at, HOMES).to_pylist(), days)

    # A home has one price a day at most.  Those first listed at about the same time share most of their days.
    homes = (prices.groupBy("full_address").agg(
        F.min("date").alias("first"), F.collect_list(F.struct(F.unix_date("date").alias("day"), F.log("price").alias("price"))).alias("prices"))
        .repartitionByRange("first", "full_address").sortWithinPartitions("first").select("prices"))
    found = (homes.mapInArrow(add_up, "day int, other int, weight double, left double, homes long")
             .groupBy("day", "other").agg(*[F.sum(c).alias(c) for c in ("weight", "left", "homes")]).toArrow())
    day, other = found["day"].to_numpy(), found["other"].to_numpy()
    weights = np.zeros((len(days), len(days)))
    weights[day, other] = found["weight"].to_numpy()
    own = day == other
    left, count = np.zeros(len(days)), np.zeros(len(days), np.int64)
    left[day[own]], count[day[own]] = found["left"].to_numpy()[own], found["homes"].to_numpy()[own]
    level, base = day_levels(weights, left)
    calendar = pd.to_datetime(days, unit="D").date
    return spark.createDataFrame(
        [(calendar[i], calendar[base[i]], int(count[i]), float(100 * np.exp(level[i]))) for i in range(len(days))], INDEX_DDL)

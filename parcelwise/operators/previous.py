"""The previous row of each key in a given order, without one task per key.

A window partitioned by the key alone sends every row of a key to one task,
so a key holding a third of all rows makes one task a third of the job.
Here the order column is cut into ``RANGES`` ranges at approximate quantiles
of the whole column.  Whatever the key distribution, a ``(key, range)``
group then holds about ``1 / RANGES`` of all rows at most.

The window runs per ``(key, range)``.  The first row of a range takes its
previous row from the last row of the key's previous non-empty range; those
last rows form a table of one row per ``(key, range)``, and a key spans at
most ``RANGES`` of them.  The cuts only decide how evenly the work splits;
the result is exact whatever the sketch returns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.operators.ranges import cut_points, join_on_keys, range_index

# Ranges the order column is cut into.
RANGES = 512


def with_previous(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str],
                  ranges: int = RANGES, cuts: list[float] | None = None) -> DataFrame:
    """Adds ``previous_<c>`` for each of ``columns`` and ``has_previous``.

    The previous row is the one just before in ``order`` among the rows of
    the same ``keys`` (NULL keys form one key, as in grouping).  ``order``
    must be unique within a key and never NULL.  ``has_previous`` is false
    only for a key's first row; the previous values themselves may be NULL.
    ``cuts``, when known, are the points between ranges.
    """
    keys = list(keys)
    cuts = cut_points(df, order, ranges) if cuts is None else cuts
    row = F.struct(*[F.col(c) for c in columns])
    ranged = range_index(df, order, cuts)
    within = Window.partitionBy(*keys, "_range").orderBy(order)
    stepped = ranged.withColumn("_prev", F.lag(row).over(within))

    # The last row of every (key, range), then the last row of the range before it.
    lasts = stepped.groupBy(*keys, "_range").agg(
        F.max(F.struct(F.col(order), *[F.col(c) for c in columns])).alias("_last"))
    over_ranges = Window.partitionBy(*keys).orderBy("_range")
    carry = lasts.select(*keys, "_range", F.lag("_last").over(over_ranges).alias("_carry"))

    inner = stepped.where(F.col("_prev").isNotNull())
    firsts = join_on_keys(stepped.where(F.col("_prev").isNull()).drop("_prev"),
                          carry, [*keys, "_range"])
    firsts = firsts.withColumn(
        "_prev", F.when(F.col("_carry").isNotNull(),
                        F.struct(*[F.col(f"_carry.{c}").alias(c) for c in columns]))
    ).drop("_carry")
    return inner.unionByName(firsts).select(
        *df.columns,
        *[F.col(f"_prev.{c}").alias(f"previous_{c}") for c in columns],
        F.col("_prev").isNotNull().alias("has_previous"),
    )

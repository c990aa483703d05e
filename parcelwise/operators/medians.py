"""Exact medians that stay bounded when one group is huge.

Spark's ``median`` keeps every distinct value of a group in one in-memory
buffer, and a window ordered within the group sorts all of them in one task.
Here neither happens:

1. values are counted per ``(group, value)``, which combines map-side, so a
   group ships only its distinct values, spread over tasks by value;
2. the values are cut into ``BUCKETS`` ranges at approximate quantiles of all
   values (one small sketch), so no group's share of a range is large;
3. per-range counts, a few rows per group, give every range the exact number
   of values below it, which tells which range holds each middle rank;
4. only those ranges are ranked, each in its own window partition.

The sketch only decides how evenly the ranges split; the median is exact
whatever it returns.  The input of :func:`medians_from_counts` is a "long"
table with one row per ``(keys..., measure, value)`` and its multiplicity
``n``, so several measures share each shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.operators.ranges import cut_points, join_on_keys, range_index

# Value ranges the counts are split into.
BUCKETS = 256


def long_values(df: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Stack ``measures`` into rows ``(keys..., measure, value)``, dropping NULLs."""
    entries = [F.struct(F.lit(name).alias("measure"), expr.cast("double").alias("value"))
               for name, expr in measures.items()]
    return (
        df.select(*keys, F.explode(F.array(*entries)).alias("_m"))
        .select(*keys, "_m.measure", "_m.value")
        .where(F.col("value").isNotNull())
    )


def count_values(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Multiplicity ``n`` of every ``(keys..., measure, value)``."""
    return long_df.groupBy(*keys, "measure", "value").agg(F.count(F.lit(1)).alias("n"))


def _medians_in_ranges(bucketed: DataFrame, group: Sequence[str], lower: Column,
                       upper: Column) -> DataFrame:
    """Running counts over only the value ranges that hold a middle rank."""
    per_bucket = bucketed.groupBy(*group, "_bucket").agg(
        F.sum("n").alias("_bn"), F.sum(F.col("value") * F.col("n")).alias("_bt"))
    whole = Window.partitionBy(*group)
    upto_bucket = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = per_bucket.select(
        *group, "_bucket", "_bn",
        (F.sum("_bn").over(upto_bucket) - F.col("_bn")).alias("_before"),
        F.sum("_bn").over(whole).alias("_rows"),
        F.sum("_bt").over(whole).alias("_total"),
    )

    def range_holds(rank: Column) -> Column:
        return (F.col("_before") < rank) & (F.col("_before") + F.col("_bn") >= rank)

    # At most two ranges per group hold a middle rank; only their values are ranked.
    targets = ranges.where(range_holds(lower) | range_holds(upper)).select(
        *group, "_bucket", "_before", "_rows", "_total")
    within = Window.partitionBy(*group, "_bucket").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return join_on_keys(bucketed, targets, [*group, "_bucket"]).select(
        *group, "value", "n", "_rows", "_total",
        (F.col("_before") + F.sum("n").over(within)).alias("_upto"),
    )


def medians_from_counts(counts: DataFrame, keys: Sequence[str],
                        values: DataFrame | None = None) -> DataFrame:
    """Per ``(keys..., measure)``: ``rows``, ``total`` and the exact ``median``.

    ``rows`` is the number of values, ``total`` their sum, and ``median`` the
    middle value, or the mean of the two middle values for an even count.
    ``values``, the long table behind ``counts``, is used to place the range
    cuts when given.
    """
    group = [*keys, "measure"]
    cuts = cut_points(counts if values is None else values, "value", BUCKETS)
    lower = F.floor((F.col("_rows") + 1) / 2)
    upper = F.floor(F.col("_rows") / 2) + 1
    ranked = _medians_in_ranges(range_index(counts, "value", cuts, "_bucket"), group, lower, upper)
    first_rank = F.col("_upto") - F.col("n") + 1
    holds_lower = (first_rank <= lower) & (F.col("_upto") >= lower)
    holds_upper = (first_rank <= upper) & (F.col("_upto") >= upper)
    return ranked.groupBy(*group).agg(
        F.max("_rows").alias("rows"),
        F.max("_total").alias("total"),
        ((F.max(F.when(holds_lower, F.col("value")))
          + F.max(F.when(holds_upper, F.col("value")))) / 2).alias("median"),
    )


def exact_medians(df: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Wide table: ``keys`` plus ``<name>_rows``, ``<name>_mean``, ``<name>_median``.

    Groups whose measure has no non-NULL value get NULL mean and median and 0
    rows; groups absent from ``df`` are absent from the result.
    """
    values = long_values(df, keys, measures)
    stats = medians_from_counts(count_values(values, keys), keys, values)
    return pivot_measures(stats, keys, list(measures))


def pivot_measures(stats: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Turn ``(keys..., measure, rows, total, median)`` into one row per key."""
    aggs = []
    for name in names:
        this = F.col("measure") == F.lit(name)
        rows = F.max(F.when(this, F.col("rows")))
        aggs += [
            F.coalesce(rows, F.lit(0)).cast("bigint").alias(f"{name}_rows"),
            (F.max(F.when(this, F.col("total"))) / rows).alias(f"{name}_mean"),
            F.max(F.when(this, F.col("median"))).alias(f"{name}_median"),
        ]
    return stats.groupBy(*keys).agg(*aggs)

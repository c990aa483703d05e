"""Value ranges cut at approximate quantiles, for splitting hot groups.

Grouping or windowing by a key sends all of a key's rows to one task.  When
one key may hold a large share of all rows, its rows are further split by the
range of an ordered column they fall in.  The cuts are approximate quantiles
of that column over all rows, so every range holds about ``1 / ranges`` of
all rows and a ``(key, range)`` pair never holds more, whatever the key
distribution.  The cuts only decide how evenly the work splits; operators
built on them are exact whatever the sketch returns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy placing the cuts.
CUT_ACCURACY = 10_000


def cut_points(df: DataFrame, column: str, ranges: int,
               accuracy: int = CUT_ACCURACY) -> list[float]:
    """Approximate quantile cuts of ``column`` for ``ranges`` ranges.

    One small aggregate: a partial sketch per task, and at most ``ranges - 1``
    numbers at the driver.
    """
    if ranges < 2:
        return []
    fractions = [i / ranges for i in range(1, ranges)]
    return sorted({float(c) for c in df.agg(F.percentile_approx(F.col(column), fractions, accuracy)).first()[0] or []})


def range_index(df: DataFrame, column: str, cuts: list[float], out: str = "_range") -> DataFrame:
    """Adds ``out``: the number of ``cuts`` below the value, by binary search on the executors.

    The index never decreases as the value grows; NULL and NaN values get an
    index of their own.
    """
    if not cuts:
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf"), *cuts, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=column, outputCol=out,
                          handleInvalid="keep").transform(df)
    return bucketed.withColumn(out, F.col(out).cast("int"))


def with_ranges(df: DataFrame, column: str, ranges: int, out: str = "_range",
                accuracy: int = CUT_ACCURACY, cuts_from: DataFrame | None = None) -> DataFrame:
    """Adds ``out``: the index of the range of ``column`` holding each row.

    ``cuts_from``, when given, is a cheaper frame with the same ``column``
    values (say, before an aggregate) to place the cuts on.
    """
    cuts = cut_points(df if cuts_from is None else cuts_from, column, ranges, accuracy)
    return range_index(df, column, cuts, out)


def busy_keys(df: DataFrame, key: str, ranges: int) -> list[int]:
    """Hashes of the keys that hold many of all rows; few tables have any.

    With the rows in order of their keys' hashes, only such a key reaches from one
    quantile to the next.  Any other key holds less than ``2 / ranges`` of the rows.
    """
    fractions = [i / ranges for i in range(ranges + 1)]
    hashes = df.agg(F.percentile_approx(F.hash(key), fractions, CUT_ACCURACY)).first()[0] or []
    return sorted({here for here, following in zip(hashes, hashes[1:]) if here == following})


def join_on_keys(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join on ``on`` where NULL keys match each other, as grouping treats them."""
    renamed = right.select(*[F.col(c).alias(f"_right_{c}") for c in on],
                           *[c for c in right.columns if c not in on])
    cond = [F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in on]
    return left.join(renamed, cond).drop(*[f"_right_{c}" for c in on])

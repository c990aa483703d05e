"""Daily summary of asking prices against assessments.

The summary keeps assessed rows (a positive assessment and a date), then per
group reports:

* ``address_count``: rows with a non-NULL address, repeats included;
* mean and exact median of the price and of the assessment;
* mean and exact median of ``price - assessment`` over gaps strictly below
  the new-build threshold, since new builds sell far above assessments that
  predate them.

Each measure ignores its own NULLs.  All seven come out of one pre-aggregated
pass (see :mod:`parcelwise.operators.medians`), so grouping by day, by city
or over a rolling week costs the same two shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.columns import (NEW_BUILD_THRESHOLD, is_assessed,
                                          nan_to_null)
from parcelwise.operators.medians import (count_values, long_values,
                                          medians_from_counts, pivot_measures)

SUMMARY_MEASURES = ["address_count", "price_mean", "price_median",
                    "tax_assessed_value_mean", "tax_assessed_value_median",
                    "overpriced_adjusted_mean", "overpriced_adjusted_median"]

SUMMARY_DDL = ("date DATE, address_count BIGINT, price_mean DOUBLE, price_median DOUBLE, "
               "tax_assessed_value_mean DOUBLE, tax_assessed_value_median DOUBLE, "
               "overpriced_adjusted_mean DOUBLE, overpriced_adjusted_median DOUBLE")


def keep_assessed(df: DataFrame) -> DataFrame:
    """Rows with a positive assessment; NULL, NaN, 0 and -1 are dropped."""
    return df.where(is_assessed("tax_assessed_value"))


def on_date(df: DataFrame, as_of) -> DataFrame:
    """Rows of one snapshot day; NULL dates never match."""
    return df.where(F.col("date") == F.lit(as_of).cast("date"))


def with_overpriced(df: DataFrame) -> DataFrame:
    """Adds ``overpriced = price - tax_assessed_value`` (NULL for NULL or NaN price)."""
    return df.withColumn("overpriced", nan_to_null("price") - F.col("tax_assessed_value"))


def summary_inputs(df: DataFrame, threshold: float = NEW_BUILD_THRESHOLD) -> dict[str, Column]:
    """The four value streams the summary measures are computed from."""
    price = nan_to_null("price")
    gap = price - F.col("tax_assessed_value")
    return {
        "address": F.when(F.col("address").isNotNull(), F.lit(0.0)),
        "price": price,
        "tax_assessed_value": F.col("tax_assessed_value"),
        "overpriced_adjusted": F.when(gap < F.lit(float(threshold)), gap),
    }


def assessed_rows(history: DataFrame) -> DataFrame:
    """Summary input: assessed rows with a non-NULL date."""
    return keep_assessed(history.where(F.col("date").isNotNull()))


def summary_values(history: DataFrame, keys: Sequence[str],
                   threshold: float = NEW_BUILD_THRESHOLD) -> DataFrame:
    """Long table ``(keys..., measure, value)`` of the assessed rows' measures."""
    rows = assessed_rows(history)
    return long_values(rows, keys, summary_inputs(rows, threshold))


def summary_counts(history: DataFrame, keys: Sequence[str],
                   threshold: float = NEW_BUILD_THRESHOLD) -> DataFrame:
    """Pre-aggregated value counts ``(keys..., measure, value, n)`` of assessed rows."""
    return count_values(summary_values(history, keys, threshold), keys)


def summary_from_counts(counts: DataFrame, keys: Sequence[str],
                        values: DataFrame | None = None) -> DataFrame:
    """The seven summary measures from value counts, one row per key.

    ``values``, the long table behind the counts, places the median ranges.
    """
    stats = medians_from_counts(counts, keys, values)
    wide = pivot_measures(stats, keys, ["address", "price", "tax_assessed_value",
                                        "overpriced_adjusted"])
    return wide.select(
        *keys,
        F.col("address_rows").alias("address_count"),
        F.col("price_mean"), F.col("price_median"),
        F.col("tax_assessed_value_mean"), F.col("tax_assessed_value_median"),
        F.col("overpriced_adjusted_mean"), F.col("overpriced_adjusted_median"),
    )


def summarize(history: DataFrame, keys: Sequence[str] = ("date",),
              threshold: float = NEW_BUILD_THRESHOLD) -> DataFrame:
    """Summary per group of ``keys`` over the assessed rows of ``history``."""
    keys = list(keys)
    values = summary_values(history, keys, threshold)
    return summary_from_counts(count_values(values, keys), keys, values)


def daily_summary(history: DataFrame, threshold: float = NEW_BUILD_THRESHOLD) -> DataFrame:
    """One summary row per day that has assessed rows."""
    return summarize(history, ["date"], threshold)


def rolling_summary(history: DataFrame, days: int = 7,
                    threshold: float = NEW_BUILD_THRESHOLD) -> DataFrame:
    """Summary of each day with assessed rows over that day and ``days - 1`` before it.

    Value counts are computed per day first and only then copied into the
    ``days`` windows they belong to, so the copy is of distinct values, not of
    raw rows.
    """
    values = summary_values(history, ["date"], threshold)
    daily = count_values(values, ["date"])
    spread = (
        daily.select(
            F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), days - 1))).alias("window_end"),
            "measure", "value", "n")
        .groupBy("window_end", "measure", "value").agg(F.sum("n").alias("n"))
        .withColumnRenamed("window_end", "date")
    )
    present = daily.select("date").distinct()
    return summary_from_counts(spread, ["date"], values).join(present, "date", "left_semi")


def single_day_summary(history: DataFrame, as_of, threshold: float = NEW_BUILD_THRESHOLD) -> DataFrame:
    """The summary row of one day (none when the day has no assessed rows).

    Partition pruning on ``date`` limits the scan to that day.  The day is a
    single group, so its medians go through the value-range selection of
    :mod:`parcelwise.operators.medians`, which splits that group over tasks.
    """
    return summarize(on_date(history, as_of), ["date"], threshold)

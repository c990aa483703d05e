"""Estimating assessments for homes whose lookups never succeeded.

Assessments track asking prices closely within a neighbourhood, so the model
is a ratio: an address's estimate is its median asking price times the
typical assessment-to-price ratio of where it stands.  The ratio is learned
as a mean log ratio per postal code, city and state, each level shrunk
towards the level above it in proportion to how few training rows it has:

    level = (sum of log ratios + STRENGTH * parent) / (rows + STRENGTH)

so a postal code with many rows speaks for itself and a sparse one falls
back on its city, state or the whole history.  Every statistic is a sum or
a count, so the model is one pre-aggregated pass per level, and the same
input gives the same estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.columns import full_address, is_assessed, nan_to_null
from parcelwise.operators.medians import exact_medians

# Pseudo-rows of the parent level mixed into each level's mean.
STRENGTH = 10.0


def _level(training: DataFrame, keys: list[str], prior: DataFrame | float, name: str) -> DataFrame:
    """Shrunk mean log ratio per ``keys``; ``prior`` is the parent level or a number."""
    stats = training.groupBy(*keys).agg(F.sum("log_ratio").alias("s"), F.count(F.lit(1)).alias("n"))
    if isinstance(prior, DataFrame):
        parent_keys = keys[:-1]
        stats = stats.join(prior, parent_keys, "left")
        prior_col = F.col(prior.columns[-1])
    else:
        prior_col = F.lit(float(prior))
    shrunk = (F.col("s") + F.lit(STRENGTH) * prior_col) / (F.col("n") + F.lit(STRENGTH))
    return stats.select(*keys, shrunk.alias(name))


def estimate_assessments(history: DataFrame) -> DataFrame:
    """Estimated assessments of addresses with prices but no positive assessment.

    Returns ``full_address``, ``estimated_value`` (whole dollars) and
    ``training_rows``, the number of assessed, priced rows the model used.
    """
    rows = (history.withColumn("full_address", full_address())
            .withColumn("price", nan_to_null("price")))
    training = (rows.where(is_assessed("tax_assessed_value") & F.col("price").isNotNull())
                .select("full_address", "postal_code", "city", "state", "price", "tax_assessed_value"))
    usable = training.where(F.col("price") > 0).withColumn(
        "log_ratio", F.log(F.col("tax_assessed_value") / F.col("price")))

    totals = usable.agg(F.sum("log_ratio"), F.count(F.lit(1))).first()
    r_all = totals[0] / totals[1] if totals[1] else 0.0
    states = _level(usable, ["state"], r_all, "r_state")
    cities = _level(usable, ["state", "city"], states, "r_city")
    postal = _level(usable, ["state", "city", "postal_code"], cities, "r_postal")

    assessed = rows.where(is_assessed("tax_assessed_value")).select("full_address").distinct()
    candidates = (rows.where(F.col("full_address").isNotNull() & F.col("price").isNotNull()
                             & (F.col("price") > 0))
                  .join(assessed, "full_address", "left_anti"))
    typical = exact_medians(candidates, ["full_address"], {"price": F.col("price")})
    place = (candidates.groupBy("full_address")
             .agg(F.min(F.struct("state", "city", "postal_code")).alias("p"))
             .select("full_address", "p.state", "p.city", "p.postal_code"))
    located = (place.join(postal, ["state", "city", "postal_code"], "left")
               .join(cities, ["state", "city"], "left")
               .join(states, ["state"], "left"))
    ratio = F.coalesce("r_postal", "r_city", "r_state", F.lit(r_all))
    return (located.join(typical, "full_address")
            .select("full_address",
                    F.round(F.col("price_median") * F.exp(ratio), 0).alias("estimated_value"),
                    F.lit(totals[1]).cast("bigint").alias("training_rows")))

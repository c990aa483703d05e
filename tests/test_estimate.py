from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from parcelwise.functions.columns import full_address, is_assessed
from parcelwise.operators.estimate import estimate_assessments
from parcelwise.plans import history as H


def _held_out_error(spark, root, seed):
    history = H._history(spark, root).withColumn("_fa", full_address())
    assessed = history.where(is_assessed("tax_assessed_value") & F.col("_fa").isNotNull())
    truth = (assessed.groupBy("_fa")
             .agg(F.max_by("tax_assessed_value", F.struct("date", "loaded_at")).alias("truth")))
    held = truth.select("_fa").where(F.rand(seed) < 0.2)
    masked = (history.join(held.withColumn("_held", F.lit(True)), "_fa", "left")
              .withColumn("tax_assessed_value",
                          F.when(F.col("_held"), F.lit(-1.0)).otherwise(F.col("tax_assessed_value")))
              .drop("_held", "_fa"))
    est = estimate_assessments(masked)
    rows = (est.join(truth.withColumnRenamed("_fa", "full_address"), "full_address")
            .join(held.withColumnRenamed("_fa", "full_address"), "full_address")
            .select((F.abs(F.col("estimated_value") - F.col("truth")) / F.col("truth")).alias("e"))
            .collect())
    return [r["e"] for r in rows], held.count()


def test_held_out_median_error(spark, sf001, odd):
    for root in (sf001, odd):
        errors, held = _held_out_error(spark, root, seed=7)
        assert held > 0 and len(errors) >= 0.9 * held
        assert statistics.median(errors) <= 0.2


def test_targets_and_determinism(spark, odd):
    first = {r["full_address"]: r for r in H.estimate_failed_assessments(spark, odd).collect()}
    second = {r["full_address"]: r for r in H.estimate_failed_assessments(spark, odd).collect()}
    assert first == second and first
    assert all(r["estimated_value"] > 0 for r in first.values())
    history = H._history(spark, odd).withColumn("fa", full_address())
    good = {r[0] for r in history.where(is_assessed("tax_assessed_value")).select("fa").collect()}
    assert not (set(first) & good)
    n = history.where(is_assessed("tax_assessed_value") & F.col("price").isNotNull()
                      & ~F.isnan("price")).count()
    assert {r["training_rows"] for r in first.values()} == {n}

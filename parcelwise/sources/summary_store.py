"""Summary output as headed CSV folders.

The daily job appends one row per run; the rebuild replaces the whole output
with one file in date order.  Both read back through one fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.operators.summary import SUMMARY_DDL

CSV_OPTIONS = {"header": "true", "escape": '"', "dateFormat": "yyyy-MM-dd"}


def append_summary(summary: DataFrame, path: str) -> None:
    """Append summary rows; the first write creates the folder and its header."""
    summary.coalesce(1).write.mode("append").options(**CSV_OPTIONS).csv(path)


def overwrite_summary(summary: DataFrame, path: str) -> None:
    """Replace the whole summary with ``summary`` in ascending date order.

    A summary holds one row per day, so a single sorted file is small.
    """
    (summary.repartition(1).sortWithinPartitions("date")
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a summary folder written by either function above."""
    return spark.read.schema(SUMMARY_DDL).options(**CSV_OPTIONS).csv(path)

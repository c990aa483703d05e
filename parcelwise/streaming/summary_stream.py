"""Keeping the daily summary current as history files arrive.

Medians cannot be merged from earlier summary rows, so each micro-batch
recomputes the days it touched from the stored history, partition-pruned to
those days, and overwrites only those days in the output.  A late row
therefore changes its own day's row and no other.  The batch's rows are
stored before the summary is rebuilt, and both writes are idempotent, so a
replayed batch after a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelwise.operators.summary import SUMMARY_DDL, daily_summary
from parcelwise.sources.tables import SNAPSHOTS
from parcelwise.streaming.store import exists, read_store, write_batch


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def daily_summary_stream(spark: SparkSession, source: str, store: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         interval: str = "1 minute") -> StreamingQuery:
    """Start the stream from history files in ``source`` to a summary at ``out``.

    ``store`` keeps every row seen, partitioned by day; ``out`` holds one
    summary row per day, partitioned by ``date``.
    """
    reader = spark.readStream.schema(SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store, batch_id, ["date"])
        days = [r[0] for r in batch.where(F.col("date").isNotNull()).select("date").distinct().collect()]
        if not days:
            return
        history = read_store(spark, store, SNAPSHOTS).where(F.col("date").isin(days))
        (daily_summary(history).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(out))

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_stream_summary(spark: SparkSession, out: str) -> DataFrame:
    """The summary the stream has produced so far."""
    cols = [c.strip().split(" ")[0] for c in SUMMARY_DDL.split(",")]
    if not exists(spark, out):
        return spark.createDataFrame([], SUMMARY_DDL)
    return spark.read.schema(SUMMARY_DDL).parquet(out).select(*cols)

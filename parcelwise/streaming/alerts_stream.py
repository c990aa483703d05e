"""Alerts for saved searches as new listings arrive.

Each micro-batch looks its listings up in an index over the saved searches and
stores the pairs that meet.  A batch that is replayed after a failure replaces
its own alerts, and listings seen before are left out, so every search hears of
a listing once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parcelwise.operators.search_index import searches_met
from parcelwise.sources.tables import LISTING_CATALOG
from parcelwise.streaming.store import read_store, write_batch

ALERTS = T.StructType([T.StructField("search_id", T.IntegerType()),
                       *[LISTING_CATALOG[c] for c in ("listing_id", "listed_at", "address", "price")]])


def search_alerts_stream(spark: SparkSession, source: str, searches: Callable[[], DataFrame], alerts: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start the stream from listing files in ``source`` to alerts at ``alerts``.

    ``searches`` gives the saved searches and is called for each batch, so that new
    searches hear of listings from then on.  The ids of listings seen are kept
    as the stream's state.
    """
    reader = spark.readStream.schema(LISTING_CATALOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(searches_met(batch, searches()).select(*ALERTS.fieldNames()), alerts, batch_id)

    writer = (reader.parquet(source).dropDuplicates(["listing_id"]).writeStream
              .foreachBatch(apply).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts so far: ``search_id`` and the listing's id, time, address and price."""
    return read_store(spark, alerts, ALERTS)

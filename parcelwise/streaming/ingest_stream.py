"""Turning arriving search pages into enriched history rows.

Each micro-batch parses its pages, sets unreadable ones aside, joins the
listings to assessments resolved from the stored responses (only for the
batch's distinct addresses), keeps positive assessments and stamps each row
with the UTC day its page was fetched.  Rows and quarantined pages are
written per batch, so a replay after a restart rewrites the same files and
no page is lost or repeated.

Listings whose address has no stored search yet wait: every batch hands them
to the next one, which tries them again together with its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelwise.operators import snapshot as SN
from parcelwise.operators.summary import keep_assessed
from parcelwise.session import saved
from parcelwise.sources import exports as X
from parcelwise.sources.history import HISTORY_SCHEMA
from parcelwise.sources.tables import HISTORY_COLUMNS, LISTING_EXPORTS
from parcelwise.streaming.store import batch_path, exists, read_store, write_batch


def snapshot_ingest_stream(spark: SparkSession, exports: str,
                           responses: Callable[[], tuple[DataFrame, DataFrame, DataFrame]],
                           history: str, quarantine: str, waiting: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream over export files in ``exports``; rows go to ``history``.

    ``responses`` gives the stored address searches, property pages and public
    records.  Every batch calls it anew, so lookups that arrive after the
    stream has started count.  ``waiting`` is the folder for listings that no
    search was stored for yet.
    """
    reader = spark.readStream.schema(LISTING_EXPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(exports)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        listings, bad = X.ingest(batch)
        before = batch_path(waiting, batch_id - 1)
        if exists(spark, before):
            listings = listings.unionByName(spark.read.schema(X.LISTING_DDL).parquet(before))
        listings = listings.persist()
        # Written once, so that a lookup stored meanwhile cannot count for one of the two uses only.
        assessments = saved(SN.resolve_for(listings, *responses()), "batch-assessments")
        enriched = (SN.attach_assessments(listings, assessments)
                    .withColumn("date", F.col("fetched_date")).select(*HISTORY_COLUMNS))
        write_batch(keep_assessed(enriched), history, batch_id, ["date"])
        write_batch(listings.where(F.col("full_address").isNotNull())
                    .join(assessments, "full_address", "left_anti"), waiting, batch_id)
        write_batch(bad, quarantine, batch_id)
        listings.unpersist()
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_history(spark: SparkSession, history: str) -> DataFrame:
    """All history rows the stream has written so far."""
    return read_store(spark, history, HISTORY_SCHEMA)

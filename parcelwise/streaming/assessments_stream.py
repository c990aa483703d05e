"""Keeping every address's resolved assessment current as responses arrive.

The responses of the three streams are parsed once, as they arrive, and joined in
one stream.  Each micro-batch stores only what they say: the url an address search
found, the property id a page gave, the value of a public record.  It then works out
which addresses the new responses can affect and resolves just those, by joins
over the stored findings; no response body is read twice.

Results are a log: each batch adds the values of its affected addresses, and
the newest entry of an address is its current value.  A later response counts
even when it failed, and a replayed batch rewrites its own entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parcelwise.operators import lookups as L
from parcelwise.sources.tables import MATCH_RESPONSES, PROPERTY_RESPONSES, TAX_RESPONSES
from parcelwise.streaming.store import read_store, write_batch

# What a response says: the key it was fetched for, and the key of the next
# lookup or, for public records, the assessed value; and the batch it came in.
FINDINGS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("next_key", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("kind", T.StringType()),
    T.StructField("batch", T.LongType()),
])

OUTPUT = T.StructType([
    T.StructField("full_address", T.StringType()),
    T.StructField("tax_assessed_value", T.DoubleType()),
    T.StructField("batch", T.LongType()),
])


def _read(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """The responses arriving in ``path``, dealt out evenly.

    A file may be readable by one task only, and reading bodies is most of the work.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path).select(schema[0].name, "fetch_seq", "status_code", "body").repartition("fetch_seq")


def findings(matches: DataFrame, properties: DataFrame, taxes: DataFrame) -> DataFrame:
    """What each response says (see :data:`FINDINGS`)."""
    def of(parsed: DataFrame, key: str, kind: str, next_key: Column, value: Column) -> DataFrame:
        return parsed.select(F.col(key).cast("string").alias("key"), "fetch_seq", next_key.cast("string").alias("next_key"),
                             value.cast("double").alias("value"), F.lit(kind).alias("kind"))

    nothing = F.lit(None)
    return (of(L.parse_matches(matches), "full_address", "match", F.col("match_url"), nothing)
            .unionByName(of(L.parse_properties(properties), "url", "property", F.col("property_id"), nothing))
            .unionByName(of(L.tax_values(taxes), "property_id", "tax", nothing, F.col("value"))))


def resolve_affected(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Current values of the addresses that the ``new`` findings can affect.

    ``stored`` holds all findings, the new ones included.  An address is
    affected when it, a url found for it, or a property id behind such a url
    has a new response.
    """
    def of(df: DataFrame, kind: str) -> DataFrame:
        return df.where(F.col("kind") == kind).drop("kind")

    def leading_to(kind: str, keys: DataFrame) -> DataFrame:
        return of(stored, kind).join(keys.select(F.col("key").alias("next_key")), "next_key", "left_semi").select("key")

    def latest(kind: str, keys: DataFrame) -> DataFrame:
        return L.latest_per_key(of(stored, kind).join(keys, "key", "left_semi"), "key")

    def next_keys(df: DataFrame) -> DataFrame:
        return df.where(F.col("next_key").isNotNull()).select(F.col("next_key").alias("key"))

    urls = of(new, "property").select("key").unionByName(leading_to("property", of(new, "tax")))
    addresses = of(new, "match").select("key").unionByName(leading_to("match", urls))
    matches = latest("match", addresses)
    pages = latest("property", next_keys(matches))
    taxes = latest("tax", next_keys(pages))
    hops = L.left_join_present(
        matches.select(F.col("key").alias("full_address"), F.col("next_key").alias("url")),
        pages.select(F.col("key").alias("url"), F.col("next_key").alias("property_id")), "url", "full_address")
    hops = L.left_join_present(
        hops, taxes.select(F.col("key").alias("property_id"), "value", F.lit(True).alias("found")),
        "property_id", "full_address")
    return hops.select("full_address",
                       F.when(F.col("found"), F.col("value")).otherwise(F.lit(-1.0)).alias("tax_assessed_value"))


def latest_assessments_stream(spark: SparkSession, matches: str, properties: str, taxes: str,
                              store: str, out: str, checkpoint: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Start the stream over three folders of stored responses; results go to ``out``."""
    stream = findings(_read(spark, matches, MATCH_RESPONSES, max_files_per_trigger),
                      _read(spark, properties, PROPERTY_RESPONSES, max_files_per_trigger),
                      _read(spark, taxes, TAX_RESPONSES, max_files_per_trigger))

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store, batch_id, ["kind"])
        stored = read_store(spark, store, FINDINGS)
        new = stored.where(F.col("batch") == batch_id)
        write_batch(resolve_affected(stored.drop("batch"), new.drop("batch")), out, batch_id)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_assessments(spark: SparkSession, out: str) -> DataFrame:
    """The newest value of every address that the stream has resolved so far."""
    return L.latest_per_key(read_store(spark, out, OUTPUT), "full_address", "batch").drop("batch")

"""Running the three lookups through a caller-supplied client, on the executors.

The client is any object with three methods, each returning
``(status_code, body)``:

* ``search(full_address, attempt)`` -- the address search;
* ``property_page(url, attempt)``   -- the property page of a match url;
* ``tax_record(property_id, attempt)`` -- the public record of a property.

``client_factory`` builds one client per task (sessions and connection
pools are reused across the keys of a partition).  A call that raises is
stored as a failed response with status 0 and the error text, so one bad key
never fails the job.  Keys are de-duplicated before fetching, and every hop
is written out before the next reads it: retries of a task then re-fetch
only that task's keys, and downstream joins never re-run the fetches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions.columns import keep_rows
from parcelwise.operators import lookups as L
from parcelwise.sources.tables import MATCH_RESPONSES, PROPERTY_RESPONSES, TAX_RESPONSES

FETCHED = "key string, attempt int, fetched_at timestamp, status_code int, body string, error string"


def _fetcher(client_factory: Callable[[], object], method: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        call = getattr(client, method)
        for pdf in batches:
            out = []
            for key, attempt in zip(pdf["key"], pdf["attempt"]):
                try:
                    status, body = call(key, int(attempt))
                    out.append((key, attempt, dt.datetime.now(dt.timezone.utc), int(status), body or "", None))
                except Exception as exc:
                    out.append((key, attempt, dt.datetime.now(dt.timezone.utc), 0, "", repr(exc)))
            yield pd.DataFrame(out, columns=["key", "attempt", "fetched_at", "status_code", "body", "error"])
    return run


def fetch(keys: DataFrame, client_factory: Callable[[], object], method: str,
          partitions: int | None = None) -> DataFrame:
    """Responses for the distinct non-NULL ``key`` values (with their ``attempt``).

    ``partitions`` caps how many tasks call the service at once.
    """
    distinct = keys.where(F.col("key").isNotNull()).select("key", "attempt").distinct()
    n = partitions or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return distinct.repartition(n, "key").mapInPandas(_fetcher(client_factory, method), FETCHED)


def _store(spark: SparkSession, df: DataFrame, path: str, first_seq: int) -> DataFrame:
    """Append ``df`` to ``path`` and read back the rows just written."""
    df.write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("fetch_seq") > F.lit(first_seq))


def lookup_addresses(addresses: DataFrame, client_factory: Callable[[], object], out: str,
                     attempt: int = 0, first_seq: int = 0, partitions: int | None = None) -> dict[str, str]:
    """Fetch the three responses for every distinct address and store them.

    Appends to ``match_responses``, ``property_responses`` and
    ``tax_responses`` tables under ``out`` in the stored-response layout; new
    rows get ``fetch_seq`` values above ``first_seq``.  Returns the paths.
    """
    spark = addresses.sparkSession
    paths = response_paths(out)
    # Unique within each stored table and above every earlier fetch; fixed
    # once written, since every hop is stored before it is read.
    seq = F.lit(first_seq) + F.monotonically_increasing_id() + F.lit(1)

    keys = addresses.select(F.col("full_address").alias("key"), F.lit(attempt).alias("attempt"))
    got = fetch(keys, client_factory, "search", partitions)
    matches = _store(spark, got.select(F.col("key").alias("full_address"), seq.alias("fetch_seq"),
                                       "fetched_at", "status_code", "body"), paths["match_responses"], first_seq)
    urls = (keep_rows(L.parse_matches(matches), F.col("match_url").isNotNull())
            .select(F.col("match_url").alias("key"), F.lit(attempt).alias("attempt")))
    got = fetch(urls, client_factory, "property_page", partitions)
    props = _store(spark, got.select(F.col("key").alias("url"), seq.alias("fetch_seq"),
                                     "fetched_at", "status_code", "body"), paths["property_responses"], first_seq)
    pids = (keep_rows(L.parse_properties(props), F.col("property_id").isNotNull())
            .select(F.col("property_id").cast("string").alias("key"), F.lit(attempt).alias("attempt")))
    got = fetch(pids, client_factory, "tax_record", partitions)
    _store(spark, got.select(F.col("key").cast("long").alias("property_id"), seq.alias("fetch_seq"),
                             "fetched_at", "status_code", "body"), paths["tax_responses"], first_seq)
    return paths


def response_paths(out: str) -> dict[str, str]:
    return {n: f"{out}/{n}" for n in ("match_responses", "property_responses", "tax_responses")}


def read_responses(spark: SparkSession, paths: dict[str, str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three stored response tables; missing ones read as empty."""
    from parcelwise.streaming.store import exists

    def one(name, schema):
        if not exists(spark, paths[name]):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(paths[name])

    return (one("match_responses", MATCH_RESPONSES), one("property_responses", PROPERTY_RESPONSES),
            one("tax_responses", TAX_RESPONSES))


# Reasons a later lookup can fix; a missing value is an answer, not a failure.
RETRYABLE = [r for r in L.REASONS if r not in ("ok", "value_missing")]


def _max_seq(*frames: DataFrame) -> int:
    return max((df.agg(F.max("fetch_seq")).first()[0] or 0) for df in frames)


def retry_failed_lookups(matches: DataFrame, properties: DataFrame, taxes: DataFrame,
                         client_factory: Callable[[], object], out: str, max_rounds: int = 3,
                         partitions: int | None = None) -> DataFrame:
    """Re-run the lookups of addresses whose latest responses fail, round after round.

    The stored responses stay where they are; each round fetches only the
    failing addresses, appends their new responses (with larger
    ``fetch_seq``) under ``out``, and resolves again over old and new
    responses together.  Stops when no address fails or after ``max_rounds``
    rounds.  Returns every address with its final value, reason and the
    number of rounds in which it was retried.
    """
    spark = matches.sparkSession
    paths = response_paths(out)

    def current():
        m, p, t = read_responses(spark, paths)
        return (matches.unionByName(m), properties.unionByName(p), taxes.unionByName(t))

    retried = 0
    for round_no in range(1, max_rounds + 1):
        m, p, t = current()
        failing_at = f"{out}/rounds/round={round_no}"
        (L.lookup_trace(m, p, t).where(F.col("reason").isin(RETRYABLE))
         .select("full_address").write.mode("overwrite").parquet(failing_at))
        failing = spark.read.parquet(failing_at)
        if failing.limit(1).count() == 0:
            break
        lookup_addresses(failing, client_factory, out, attempt=round_no,
                         first_seq=_max_seq(m, p, t), partitions=partitions)
        retried = round_no
    m, p, t = current()
    trace = L.lookup_trace(m, p, t)
    if retried == 0:
        return trace.select("full_address", "tax_assessed_value", "reason", F.lit(0).alias("retries"))
    rounds = (spark.read.parquet(f"{out}/rounds").where(F.col("round") <= retried)
              .groupBy("full_address").agg(F.count(F.lit(1)).alias("retries")))
    return (trace.join(rounds, "full_address", "left")
            .select("full_address", "tax_assessed_value", "reason",
                    F.coalesce("retries", F.lit(0)).cast("int").alias("retries")))

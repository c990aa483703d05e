"""Resolving tax-assessed values from stored lookup responses.

Each address goes through three lookups: an address search (giving a
property page url), the property page (giving a property id) and the public
record (giving yearly tax records).  Responses are stored as rows; repeated
fetches of one key are collapsed to the latest (highest ``fetch_seq``), even
when that one failed.  The hops are then left joins on the url and on the
property id.

Rows that failed at an earlier hop have no key for the next one.  They join
on a salted stand-in key that matches nothing, because all of them would
otherwise share the NULL key and land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.functions import responses as R
from parcelwise.functions.columns import keep_rows, salted_key
from parcelwise.operators import timelines
from parcelwise.operators.previous import RANGES
from parcelwise.operators.ranges import cut_points
from parcelwise.session import saved


def latest_per_key(df: DataFrame, key: str, order_by: str = "fetch_seq") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by``.

    ``max_by`` aggregates partially before the shuffle, so a key holding a
    large share of the rows costs one buffer per task, not one task.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*others), F.col(order_by)).alias("_latest"))
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in others])
    )


def left_join_present(left: DataFrame, right: DataFrame, key: str, salt: str) -> DataFrame:
    """Left join on ``key`` in which NULL keys match nothing and spread by ``salt``.

    Rows that failed an earlier hop carry a NULL key; salting keeps them
    from all hashing to one task, and no filter splits the input (a filter
    on a parsed key would re-run the parse).
    """
    right_keyed = right.withColumn("_jk", F.col(key).cast("string")).drop(key)
    left_keyed = left.withColumn("_jk", salted_key(key, salt))
    return left_keyed.join(right_keyed, "_jk", "left").drop("_jk")


def parse_matches(matches: DataFrame) -> DataFrame:
    """Address-search responses with ``parsed``, ``error_message`` and ``match_url``."""
    parsed = matches.withColumn("_v", R.parse_body("body", R.MATCH_PREFIX_CHARS))
    ok = R.readable("status_code", "_v")
    return parsed.select(
        "fetch_seq", "full_address",
        ok.alias("parsed"),
        F.when(ok, R.match_error_message("_v")).alias("error_message"),
        F.when(ok, R.match_url("_v")).alias("match_url"),
    )


def parse_properties(properties: DataFrame) -> DataFrame:
    """Property-page responses with ``parsed``, ``response_code`` and the ids."""
    parsed = properties.withColumn("_v", R.parse_body("body"))
    ok = R.readable("status_code", "_v")
    code = F.when(ok, R.response_code("_v"))
    good = F.coalesce(code == 200, F.lit(False))
    return parsed.select(
        "fetch_seq", "url",
        ok.alias("parsed"),
        code.alias("response_code"),
        F.when(good, R.property_id("_v")).alias("property_id"),
        F.when(good, R.listing_id("_v")).alias("listing_id"),
    )


def tax_record_rows(taxes: DataFrame) -> DataFrame:
    """One row per yearly record of every readable public-record response."""
    parsed = taxes.withColumn("_v", R.parse_body("body"))
    records = F.when(R.readable("status_code", "_v"), R.tax_records("_v"))
    return (
        parsed.select("fetch_seq", "property_id", F.posexplode(records).alias("position", "r"))
        .select("fetch_seq", F.col("position").cast("int").alias("position"), "property_id",
                F.col("r.rollYear").alias("roll_year"),
                F.col("r.taxableLandValue").alias("land_value"),
                F.col("r.taxableImprovementValue").alias("improvement_value"))
    )


def tax_record_counts(taxes: DataFrame) -> DataFrame:
    """Per response: readability, number of records and records with a year."""
    parsed = taxes.withColumn("_v", R.parse_body("body"))
    recs = R.tax_records("_v")
    ok = R.readable("status_code", "_v") & recs.isNotNull()
    return parsed.select(
        "fetch_seq", "property_id",
        F.coalesce(ok, F.lit(False)).alias("readable"),
        F.when(ok, F.size(recs)).alias("record_count"),
        F.when(ok, F.size(F.filter(recs, lambda r: r["rollYear"].isNotNull()))).alias("years_with_value"),
    )


def tax_values(taxes: DataFrame) -> DataFrame:
    """Every response's own assessed value (``-1`` on failure, NULL if unknown)."""
    parsed = taxes.withColumn("_v", R.parse_body("body"))
    return parsed.select("property_id", "fetch_seq",
                         R.tax_value_or_failure("status_code", "_v").alias("value"))


def _match_hop(matches: DataFrame) -> DataFrame:
    latest = latest_per_key(matches.select("full_address", "fetch_seq", "status_code", "body"),
                            "full_address")
    v = R.parse_body("body", R.MATCH_PREFIX_CHARS)
    return latest.withColumn("_v", v).select(
        "full_address",
        F.col("status_code").alias("m_status"),
        F.col("_v").isNotNull().alias("m_json"),
        R.match_error_message("_v").alias("m_error"),
        R.match_url("_v").alias("m_url"),
    ).withColumn(
        "url", F.when((F.col("m_status") == 200) & F.col("m_json"), F.col("m_url")))


def _property_hop(properties: DataFrame) -> DataFrame:
    latest = latest_per_key(properties.select("url", "fetch_seq", "status_code", "body"), "url")
    return latest.withColumn("_v", R.parse_body("body")).select(
        "url",
        F.lit(True).alias("p_found"),
        F.col("status_code").alias("p_status"),
        F.col("_v").isNotNull().alias("p_json"),
        R.response_code("_v").alias("p_code"),
        R.property_id("_v").alias("p_id"),
    ).withColumn(
        "property_id",
        F.when((F.col("p_status") == 200) & F.col("p_json") & (F.col("p_code") == 200), F.col("p_id")))


def _tax_hop(taxes: DataFrame) -> DataFrame:
    latest = latest_per_key(taxes.select("property_id", "fetch_seq", "status_code", "body"),
                            "property_id")
    recs = F.col("_r")
    return latest.withColumn("_v", R.parse_body("body")).withColumn("_r", R.tax_records("_v")).select(
        "property_id",
        F.lit(True).alias("t_found"),
        F.col("status_code").alias("t_status"),
        F.col("_v").isNotNull().alias("t_json"),
        F.coalesce(F.size(recs) > 0, F.lit(False)).alias("t_has_records"),
        F.coalesce(F.exists(recs, lambda r: r["rollYear"].isNotNull()), F.lit(False)).alias("t_has_year"),
        R.assessed_value(recs).alias("t_value"),
    )


REASONS = ["match_status", "match_json", "match_not_success", "no_exact_match",
           "no_property_response", "property_status", "property_json", "property_code",
           "no_tax_response", "tax_status", "tax_json", "no_tax_records", "no_roll_year",
           "value_missing", "ok"]


def lookup_trace(matches: DataFrame, properties: DataFrame, taxes: DataFrame) -> DataFrame:
    """Per searched address: the first failing check and the resolved value.

    ``reason`` is one of :data:`REASONS`; ``tax_assessed_value`` is the value
    for ``ok``, NULL for ``value_missing`` and -1 for every other reason.
    """
    hops = left_join_present(_match_hop(matches), _property_hop(properties), "url", "full_address")
    hops = left_join_present(hops, _tax_hop(taxes), "property_id", "full_address")
    c = F.col
    reason = (
        F.when(c("m_status") != 200, "match_status")
        .when(~c("m_json"), "match_json")
        .when(~F.coalesce(c("m_error") == "Success", F.lit(False)), "match_not_success")
        .when(c("m_url").isNull(), "no_exact_match")
        .when(c("p_found").isNull(), "no_property_response")
        .when(c("p_status") != 200, "property_status")
        .when(~c("p_json"), "property_json")
        .when(~F.coalesce(c("p_code") == 200, F.lit(False)) | c("p_id").isNull(), "property_code")
        .when(c("t_found").isNull(), "no_tax_response")
        .when(c("t_status") != 200, "tax_status")
        .when(~c("t_json"), "tax_json")
        .when(~c("t_has_records"), "no_tax_records")
        .when(~c("t_has_year"), "no_roll_year")
        .when(c("t_value").isNull(), "value_missing")
        .otherwise("ok")
    )
    return hops.select(
        "full_address",
        reason.alias("reason"),
        F.when(reason.isin("ok", "value_missing"), c("t_value")).otherwise(F.lit(-1.0))
        .alias("tax_assessed_value"),
    )


def resolve_assessments(matches: DataFrame, properties: DataFrame, taxes: DataFrame) -> DataFrame:
    """Every searched address with its latest tax-assessed value (-1 on failure)."""
    return lookup_trace(matches, properties, taxes).select("full_address", "tax_assessed_value")


def assessment_history(matches: DataFrame, properties: DataFrame, taxes: DataFrame) -> DataFrame:
    """The periods during which each searched address had each resolved value.

    At any moment an address has the value that :func:`resolve_assessments`
    gives for the responses fetched until then.  Periods have ``full_address``,
    ``valid_from``, ``valid_to`` (null for the last) and
    ``tax_assessed_value``, which differs between neighbours.
    """
    def fetched(responses: DataFrame, key: str, skip_chars: int, value: Column, name: str) -> DataFrame:
        parsed = responses.withColumn("_v", R.parse_body("body", skip_chars))
        return saved(parsed.select(key, "fetch_seq", F.unix_micros("fetched_at").alias("at"), value.alias("value")), name)

    ok = R.readable("status_code", "_v")
    found = fetched(matches, "full_address", R.MATCH_PREFIX_CHARS, F.when(ok, R.match_url("_v")), "searches")
    pages = fetched(properties, "url", 0, F.when(ok & (R.response_code("_v") == 200), R.property_id("_v")), "pages")
    # In a struct, an unknown value differs from a property without any public record.
    records = fetched(taxes, "property_id", 0, F.struct(R.tax_value_or_failure("status_code", "_v").alias("value")), "records")

    cuts = cut_points(found.select("at").unionByName(pages.select("at")).unionByName(records.select("at")), "at", RANGES)
    urls, ids, values = (saved(timelines.latest_known(table, key, "fetch_seq", "value", cuts), f"{key}-timeline")
                         for table, key in ((found, "full_address"), (pages, "url"), (records, "property_id")))
    resolved = timelines.follow(saved(timelines.follow(urls, ids, cuts), "ids-timeline"), values, cuts)
    known = resolved.select("key", "at", F.when(F.col("value").isNull(), F.lit(-1.0)).otherwise(F.col("value.value")).alias("value"))
    return (timelines.periods(saved(known, "values-timeline"), cuts)
            .select(F.col("key").alias("full_address"), "valid_from", "valid_to", F.col("value").alias("tax_assessed_value")))


def flatten_results(results: DataFrame, map_col: str = "result", order_by: str = "fetch_seq") -> DataFrame:
    """Explode address-to-value maps and keep each address's last result.

    The highest ``order_by`` wins even when its value is -1 or NULL.
    """
    rows = results.select(order_by, F.explode(F.col(map_col)).alias("full_address", "tax_assessed_value"))
    return latest_per_key(rows, "full_address", order_by).select("full_address", "tax_assessed_value")

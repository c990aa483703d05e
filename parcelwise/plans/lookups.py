"""Reports over the stored lookup responses.

Each function takes ``(spark, root)`` and returns a DataFrame; the ``*_SQL``
constants state the same results over the tables in plain SQL (DuckDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions import responses as R
from parcelwise.functions.columns import full_address
from parcelwise.operators import lookups as L
from parcelwise.operators.address_match import closest_addresses
from parcelwise.operators.graph import connected_components
from parcelwise.operators.previous import with_previous
from parcelwise.operators.snapshot import resolve_for
from parcelwise.session import saved
from parcelwise.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def latest_match_response(spark: SparkSession, root: str) -> DataFrame:
    """The most recent address-search fetch of every address, failed or not."""
    return L.latest_per_key(_t(spark, root, "match_responses"), "full_address")


def latest_property_response(spark: SparkSession, root: str) -> DataFrame:
    """The most recent property-page fetch of every url, failed or not."""
    return L.latest_per_key(_t(spark, root, "property_responses"), "url")


def latest_tax_response(spark: SparkSession, root: str) -> DataFrame:
    """The most recent public-record fetch of every property, failed or not."""
    return L.latest_per_key(_t(spark, root, "tax_responses"), "property_id")


def parse_match_responses(spark: SparkSession, root: str) -> DataFrame:
    """Whether each address search parsed, its error message and exact-match url."""
    return L.parse_matches(_t(spark, root, "match_responses"))


def parse_property_responses(spark: SparkSession, root: str) -> DataFrame:
    """Response code, property id and listing id of each property-page fetch."""
    return L.parse_properties(_t(spark, root, "property_responses"))


def tax_records_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Every yearly record of every readable public-record response."""
    return L.tax_record_rows(_t(spark, root, "tax_responses"))


def tax_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per public-record response: readable, record count, records with a year."""
    return L.tax_record_counts(_t(spark, root, "tax_responses"))


def _latest_taxes(spark: SparkSession, root: str) -> DataFrame:
    latest = L.latest_per_key(_t(spark, root, "tax_responses"), "property_id")
    return latest.withColumn("_v", R.parse_body("body"))


def latest_tax_record(spark: SparkSession, root: str) -> DataFrame:
    """Per property, the latest-year record of its latest response."""
    latest = _latest_taxes(spark, root)
    rec = F.when(R.readable("status_code", "_v"), R.latest_record(R.tax_records("_v")))
    return (
        latest.select("property_id", F.explode(F.array_compact(F.array(rec))).alias("r"))
        .select("property_id", F.col("r.rollYear").alias("roll_year"),
                F.col("r.taxableLandValue").alias("land_value"),
                F.col("r.taxableImprovementValue").alias("improvement_value"))
    )


def assessed_value_per_property(spark: SparkSession, root: str) -> DataFrame:
    """Per property, the assessed value of its latest response (-1 on failure)."""
    latest = _latest_taxes(spark, root)
    return latest.select("property_id",
                         R.tax_value_or_failure("status_code", "_v").alias("tax_assessed_value"))


def _responses(spark: SparkSession, root: str):
    return (_t(spark, root, "match_responses"), _t(spark, root, "property_responses"),
            _t(spark, root, "tax_responses"))


def resolve_assessments(spark: SparkSession, root: str) -> DataFrame:
    """Every searched address with its latest tax-assessed value (-1 on failure)."""
    return L.resolve_assessments(*_responses(spark, root))


def lookup_failure_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Per searched address, the first lookup check that failed, or ``ok``."""
    return L.lookup_trace(*_responses(spark, root)).select("full_address", "reason")


def assessment_changes_between_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Fetches whose assessed value differs from the property's previous fetch.

    Copies of a fetch are collapsed first (map-side, so a fetch stored many
    times ships once per task).  The previous fetch then comes from
    :func:`parcelwise.operators.previous.with_previous`, which splits a
    property with a very long fetch history over many tasks.
    """
    values = L.tax_values(_t(spark, root, "tax_responses")).dropDuplicates(["fetch_seq"])
    prev = with_previous(values, ["property_id"], "fetch_seq", ["value"])
    return (prev.where(F.col("has_previous") & ~F.col("value").eqNullSafe(F.col("previous_value")))
            .select("property_id", "fetch_seq", "previous_value", "value"))


def assessment_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of each property's assessed total (latest response)."""
    latest = _latest_taxes(spark, root)
    readable_records = F.when(R.readable("status_code", "_v"), R.tax_records("_v"))
    recs = (
        latest.select("property_id", F.posexplode(readable_records).alias("pos", "r"))
        .where(F.col("r.rollYear").isNotNull())
        .select("property_id", F.col("r.rollYear").alias("roll_year"), "pos",
                (F.coalesce(F.col("r.taxableLandValue"), F.lit(0.0))
                 + F.coalesce(F.col("r.taxableImprovementValue"), F.lit(0.0))).alias("total"))
    )
    per_year = recs.groupBy("property_id", "roll_year").agg(F.min_by("total", "pos").alias("total"))
    before = per_year.select("property_id", (F.col("roll_year") + 1).alias("roll_year"),
                             F.col("total").alias("previous_total"))
    out = per_year.join(before, ["property_id", "roll_year"])
    return out.select(
        "property_id", "roll_year", "total", "previous_total",
        F.when(F.col("previous_total") != 0, F.col("total") / F.col("previous_total") - 1).alias("growth"),
    )


def stale_assessments(spark: SparkSession, root: str, min_year: int = 2024) -> DataFrame:
    """Properties whose latest readable public record is older than ``min_year``."""
    parsed = _t(spark, root, "tax_responses").withColumn("_v", R.parse_body("body"))
    # Parse every response once: keep its readability and its list of years,
    # then pick the latest readable response per property.
    per_fetch = parsed.select(
        "property_id", "fetch_seq",
        F.coalesce(R.readable("status_code", "_v"), F.lit(False)).alias("ok"),
        F.transform(R.tax_records("_v"), lambda r: r["rollYear"]).alias("years"))
    latest = per_fetch.groupBy("property_id").agg(
        F.max_by(F.struct("ok", "years"), F.struct("ok", "fetch_seq")).alias("l"))
    return (latest.where(F.col("l.ok"))
            .select("property_id", F.array_max("l.years").alias("latest_roll_year"))
            .where(F.col("latest_roll_year") < F.lit(min_year)))


def lookup_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per day, distinct history addresses and how their stored lookups ended."""
    history = _t(spark, root, "snapshots").where(F.col("date").isNotNull())
    pairs = history.select("date", full_address().alias("full_address")).distinct()
    resolved = L.resolve_assessments(*_responses(spark, root)).withColumn("_known", F.lit(True))
    joined = L.left_join_present(pairs, resolved, "full_address", "date")
    v = F.col("tax_assessed_value")
    known = F.col("_known").isNotNull() & F.col("full_address").isNotNull()
    return joined.groupBy("date").agg(
        F.count("full_address").alias("distinct_addresses"),
        F.count(F.when(known & (v > 0), 1)).alias("resolved"),
        F.count(F.when(known & ~F.coalesce(v > 0, F.lit(False)), 1)).alias("failed"),
        F.count(F.when(F.col("full_address").isNotNull() & ~known, 1)).alias("unknown"),
    )


# --- statements of the same results in SQL --------------------------------

LATEST_MATCH_RESPONSE_SQL = """
SELECT full_address, fetch_seq, fetched_at, status_code, body FROM match_responses
QUALIFY row_number() OVER (PARTITION BY full_address ORDER BY fetch_seq DESC) = 1
"""

LATEST_PROPERTY_RESPONSE_SQL = """
SELECT url, fetch_seq, fetched_at, status_code, body FROM property_responses
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetch_seq DESC) = 1
"""

LATEST_TAX_RESPONSE_SQL = """
SELECT property_id, fetch_seq, fetched_at, status_code, body FROM tax_responses
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY fetch_seq DESC) = 1
"""

PARSE_MATCH_RESPONSES_SQL = """
WITH m AS (SELECT fetch_seq, full_address, status_code = 200 AND json_valid(substr(body, 5)) AS parsed,
                  substr(body, 5) AS j FROM match_responses)
SELECT fetch_seq, full_address, parsed,
       CASE WHEN parsed THEN json_extract_string(j, '$.errorMessage') END AS error_message,
       CASE WHEN parsed AND json_extract_string(j, '$.errorMessage') = 'Success'
            THEN json_extract_string(j, '$.payload.exactMatch.url') END AS match_url
FROM m
"""

PARSE_PROPERTY_RESPONSES_SQL = """
WITH p AS (SELECT fetch_seq, url, status_code = 200 AND json_valid(body) AS parsed, body FROM property_responses),
c AS (SELECT *, CASE WHEN parsed THEN TRY_CAST(json_extract(body, '$.payload.responseCode') AS INTEGER) END AS response_code FROM p)
SELECT fetch_seq, url, parsed, response_code,
       CASE WHEN response_code = 200 THEN TRY_CAST(json_extract(body, '$.payload.propertyId') AS BIGINT) END AS property_id,
       CASE WHEN response_code = 200 THEN TRY_CAST(json_extract(body, '$.payload.listingId') AS BIGINT) END AS listing_id
FROM c
"""

# Yearly records of readable public-record responses, as a list per response.
_TAX_LISTS_SQL = """
SELECT property_id, fetch_seq, status_code,
       CASE WHEN status_code = 200 AND json_valid(body)
                 AND json_type(body, '$.payload.publicRecordsInfo.allTaxInfo') = 'ARRAY'
            THEN from_json(json_extract(body, '$.payload.publicRecordsInfo.allTaxInfo'),
                 '[{"rollYear":"INTEGER","taxableLandValue":"DOUBLE","taxableImprovementValue":"DOUBLE"}]')
       END AS recs,
       status_code = 200 AND json_valid(body) AS ok
FROM tax_responses
"""

TAX_RECORDS_PER_YEAR_SQL = f"""
WITH t AS ({_TAX_LISTS_SQL}),
e AS (SELECT fetch_seq, property_id, recs, unnest(range(len(recs))) AS i FROM t WHERE recs IS NOT NULL)
SELECT fetch_seq, CAST(i AS INTEGER) AS position, property_id, recs[i + 1].rollYear AS roll_year,
       recs[i + 1].taxableLandValue AS land_value, recs[i + 1].taxableImprovementValue AS improvement_value
FROM e
"""

TAX_RECORD_COUNTS_SQL = f"""
WITH t AS ({_TAX_LISTS_SQL})
SELECT fetch_seq, property_id, recs IS NOT NULL AS readable,
       CAST(len(recs) AS INTEGER) AS record_count,
       CAST(len(list_filter(recs, lambda r: r.rollYear IS NOT NULL)) AS INTEGER) AS years_with_value
FROM t
"""

# Per response: the 1-based index of the latest-year record (first on ties).
_TAX_CHOICE_SQL = f"""
SELECT *, 99999 - list_max(list_transform(
            list_filter(range(1, len(recs) + 1), lambda i: recs[i].rollYear IS NOT NULL),
            lambda i: CAST(recs[i].rollYear AS BIGINT) * 100000 + (99999 - i))) % 100000 AS best
FROM ({_TAX_LISTS_SQL}) t
"""

_TAX_VALUE_SQL = f"""
SELECT property_id, fetch_seq, best, recs,
       CASE WHEN best IS NULL THEN -1.0
            ELSE (CASE WHEN len(list_filter(recs, lambda r: r.taxableLandValue IS NOT NULL)) > 0
                       THEN recs[best].taxableLandValue ELSE 0.0 END)
               + (CASE WHEN len(list_filter(recs, lambda r: r.taxableImprovementValue IS NOT NULL)) > 0
                       THEN recs[best].taxableImprovementValue ELSE 0.0 END)
       END AS value
FROM ({_TAX_CHOICE_SQL}) c
"""

ASSESSED_VALUE_PER_PROPERTY_SQL = f"""
SELECT property_id, value AS tax_assessed_value FROM ({_TAX_VALUE_SQL}) v
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY fetch_seq DESC) = 1
"""

LATEST_TAX_RECORD_SQL = f"""
WITH v AS (SELECT * FROM ({_TAX_CHOICE_SQL}) c
           QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY fetch_seq DESC) = 1)
SELECT property_id, recs[best].rollYear AS roll_year, recs[best].taxableLandValue AS land_value,
       recs[best].taxableImprovementValue AS improvement_value
FROM v WHERE best IS NOT NULL
"""

ASSESSMENT_CHANGES_BETWEEN_FETCHES_SQL = f"""
WITH v AS (SELECT DISTINCT property_id, fetch_seq, value FROM ({_TAX_VALUE_SQL}) x),
l AS (SELECT property_id, fetch_seq, value,
             lag(value) OVER (PARTITION BY property_id ORDER BY fetch_seq) AS previous_value,
             row_number() OVER (PARTITION BY property_id ORDER BY fetch_seq) AS n FROM v)
SELECT property_id, fetch_seq, previous_value, value FROM l
WHERE n > 1 AND value IS DISTINCT FROM previous_value
"""

RESOLVE_ASSESSMENTS_SQL = f"""
WITH m AS (SELECT full_address, status_code, substr(body, 5) AS j FROM match_responses
           QUALIFY row_number() OVER (PARTITION BY full_address ORDER BY fetch_seq DESC) = 1),
mu AS (SELECT full_address,
              CASE WHEN status_code = 200 AND json_valid(j) AND json_extract_string(j, '$.errorMessage') = 'Success'
                   THEN json_extract_string(j, '$.payload.exactMatch.url') END AS url FROM m),
p AS (SELECT url, status_code, body FROM property_responses
      QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetch_seq DESC) = 1),
pu AS (SELECT url, CASE WHEN status_code = 200 AND json_valid(body)
                          AND TRY_CAST(json_extract(body, '$.payload.responseCode') AS INTEGER) = 200
                        THEN TRY_CAST(json_extract(body, '$.payload.propertyId') AS BIGINT) END AS pid FROM p),
t AS (SELECT property_id, value FROM ({_TAX_VALUE_SQL}) v
      QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY fetch_seq DESC) = 1)
SELECT mu.full_address,
       CASE WHEN pu.pid IS NULL OR t.property_id IS NULL THEN -1.0 ELSE t.value END AS tax_assessed_value
FROM mu LEFT JOIN pu ON mu.url = pu.url LEFT JOIN t ON pu.pid = t.property_id
"""

STALE_ASSESSMENTS_SQL = f"""
WITH t AS (SELECT * FROM ({_TAX_LISTS_SQL}) x WHERE ok
           QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY fetch_seq DESC) = 1)
SELECT property_id, list_max(list_transform(recs, lambda r: r.rollYear)) AS latest_roll_year FROM t
WHERE list_max(list_transform(recs, lambda r: r.rollYear)) < 2024
"""

ASSESSMENT_GROWTH_SQL = f"""
WITH t AS (SELECT * FROM ({_TAX_LISTS_SQL}) x
           QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY fetch_seq DESC) = 1),
e AS (SELECT property_id, recs, unnest(range(1, len(recs) + 1)) AS i FROM t WHERE ok AND recs IS NOT NULL),
r AS (SELECT property_id, recs[i].rollYear AS roll_year, i,
             coalesce(recs[i].taxableLandValue, 0) + coalesce(recs[i].taxableImprovementValue, 0) AS total
      FROM e WHERE recs[i].rollYear IS NOT NULL),
y AS (SELECT property_id, roll_year, arg_min(total, i) AS total FROM r GROUP BY property_id, roll_year)
SELECT a.property_id, a.roll_year, a.total, b.total AS previous_total,
       CASE WHEN b.total <> 0 THEN a.total / b.total - 1 END AS growth
FROM y a JOIN y b ON a.property_id = b.property_id AND a.roll_year = b.roll_year + 1
"""

LOOKUP_COVERAGE_SQL = f"""
WITH r AS ({RESOLVE_ASSESSMENTS_SQL}),
h AS (SELECT DISTINCT date, address || ', ' || city || ' ' || state AS full_address
      FROM snapshots WHERE date IS NOT NULL)
SELECT h.date, count(h.full_address) AS distinct_addresses,
       count(CASE WHEN r.tax_assessed_value > 0 THEN 1 END) AS resolved,
       count(CASE WHEN r.full_address IS NOT NULL AND NOT coalesce(r.tax_assessed_value > 0, false) THEN 1 END) AS failed,
       count(CASE WHEN h.full_address IS NOT NULL AND r.full_address IS NULL THEN 1 END) AS unknown
FROM h LEFT JOIN r ON h.full_address = r.full_address
GROUP BY h.date
"""


def assessment_history(spark: SparkSession, root: str) -> DataFrame:
    """For each searched address, from when to when each assessed value was the known one."""
    return L.assessment_history(*(_t(spark, root, t) for t in ("match_responses", "property_responses", "tax_responses")))


def assess_typed_addresses(typed: DataFrame, matches: DataFrame, properties: DataFrame, taxes: DataFrame) -> DataFrame:
    """For each ``typed_address``, the searched address it means and that one's assessment (-1 where lookups failed)."""
    found = saved(closest_addresses(typed, matches), "matched-addresses")
    values = resolve_for(found.select(F.col("matched_address").alias("full_address")), matches, properties, taxes)
    return (found.join(values.withColumnRenamed("full_address", "matched_address"), "matched_address")
            .select("typed_address", "matched_address", "edits", "tax_assessed_value"))


def address_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """Searched addresses grouped when their lookups lead to the same url or property.

    Links join an address to the exact-match url of any successful search
    response, and a url to the property id of any good property page.  The
    group key is the smallest address of the connected group.
    """
    matches = L.parse_matches(_t(spark, root, "match_responses"))
    props = L.parse_properties(_t(spark, root, "property_responses"))
    to_url = matches.select(F.concat(F.lit("a:"), "full_address").alias("src"),
                            F.explode(F.array_compact(F.array(F.concat(F.lit("u:"), "match_url"))))
                            .alias("dst"))
    to_property = props.select(
        F.concat(F.lit("u:"), "url").alias("src"),
        F.explode(F.array_compact(F.array(F.concat(F.lit("p:"), F.col("property_id").cast("string")))))
        .alias("dst"))
    # An address sorts before urls and property ids, so it names its component.
    components = connected_components(to_url.unionByName(to_property))
    named = components.where(F.col("node").startswith("a:")).select(
        F.expr("substring(node, 3)").alias("full_address"), F.expr("substring(component, 3)").alias("group_key"))
    addresses = _t(spark, root, "match_responses").select("full_address").distinct()
    groups = addresses.join(named, "full_address", "left").select(
        "full_address", F.coalesce("group_key", "full_address").alias("group_key"))
    sizes = groups.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_key").select("full_address", "group_key", "group_size")

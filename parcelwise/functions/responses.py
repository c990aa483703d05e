"""Column functions over stored lookup responses.

Bodies are parsed once into a VARIANT with ``try_parse_json``: NULL means the
body is not valid JSON (empty, HTML, truncated).  Fields are then read with
``try_variant_get``, which yields NULL for an absent field, a JSON ``null``
or a value of another shape, so a missing optional field never fails a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwise.functions.columns import col

# Address-search bodies start with a four-character guard before the JSON.
MATCH_PREFIX_CHARS = 4

TAX_RECORDS_TYPE = ("array<struct<rollYear:int, taxableLandValue:double, "
                    "taxableImprovementValue:double>>")


def parse_body(body: str | Column = "body", skip_chars: int = 0) -> Column:
    """The body as VARIANT, or NULL when it is not valid JSON.

    The parser stops at the end of the first value.  So the body is parsed as
    the first element of a list whose second one is a number made from the
    body: text after the body breaks the list or hides that number.
    """
    b = col(body)
    if skip_chars:
        b = F.substring(b, skip_chars + 1, 1 << 30)
    mark = F.xxhash64(b).cast("string")
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), b, F.lit(","), mark, F.lit("]"))), "$", "array<variant>")
    whole = F.try_variant_get(F.try_element_at(pair, F.lit(2)), "$", "string") == mark
    return F.when((F.size(pair) == 2) & whole, F.try_element_at(pair, F.lit(1)))


def readable(status: str | Column, parsed: str | Column) -> Column:
    """HTTP 200 and a valid JSON body."""
    return (col(status) == 200) & col(parsed).isNotNull()


def field(parsed: str | Column, path: str, type_: str) -> Column:
    return F.try_variant_get(col(parsed), path, type_)


def match_error_message(parsed: str | Column) -> Column:
    return field(parsed, "$.errorMessage", "string")


def match_url(parsed: str | Column) -> Column:
    """The exact-match url, only when ``errorMessage`` is exactly ``Success``."""
    return F.when(match_error_message(parsed) == F.lit("Success"),
                  field(parsed, "$.payload.exactMatch.url", "string"))


def response_code(parsed: str | Column) -> Column:
    """The response code; NULL when it is no whole number."""
    given = field(parsed, "$.payload.responseCode", "variant")
    number = F.try_variant_get(given, "$", "double")
    whole = F.schema_of_variant(given).rlike("^(BIGINT|DECIMAL|DOUBLE)") & (number == F.floor(number))
    return F.when(whole, F.try_variant_get(given, "$", "int"))


def property_id(parsed: str | Column) -> Column:
    return field(parsed, "$.payload.propertyId", "bigint")


def listing_id(parsed: str | Column) -> Column:
    return field(parsed, "$.payload.listingId", "bigint")


def tax_records(parsed: str | Column) -> Column:
    """The yearly tax records, or NULL when the body holds no list there."""
    return field(parsed, "$.payload.publicRecordsInfo.allTaxInfo", TAX_RECORDS_TYPE)


def latest_record(records: str | Column) -> Column:
    """The record with the greatest ``rollYear``; the first in list order wins ties.

    Records without a year are never chosen; NULL when none has one.
    """
    keyed = F.transform(col(records), lambda r, i: F.struct(
        r["rollYear"].alias("year"), (-i).alias("neg_pos"), i.alias("pos")))
    dated = F.filter(keyed, lambda k: k["year"].isNotNull())
    best = F.array_max(dated)
    return F.try_element_at(col(records), best["pos"] + 1)


def _term(records: Column, chosen: Column, name: str) -> Column:
    # A field no record carries counts 0; one that only the chosen record
    # lacks leaves the value unknown (NULL).
    somewhere = F.exists(records, lambda r: r[name].isNotNull())
    return F.when(somewhere, chosen[name]).otherwise(F.lit(0.0))


def assessed_value(records: str | Column) -> Column:
    """Land plus improvement value of the latest record (see :func:`latest_record`)."""
    recs = col(records)
    chosen = latest_record(recs)
    return _term(recs, chosen, "taxableLandValue") + _term(recs, chosen, "taxableImprovementValue")


def tax_value_or_failure(status: str | Column, parsed: str | Column) -> Column:
    """The assessed value of one tax response, or -1 when it cannot be had.

    -1 for a non-200 status, an invalid body, an empty or absent list, or no
    record with a year.  NULL when the latest record lacks a field others have.
    """
    def value(recs: Column) -> Column:
        usable = (readable(status, parsed) & (F.size(recs) > 0)
                  & F.exists(recs, lambda r: r["rollYear"].isNotNull()))
        return F.when(F.coalesce(usable, F.lit(False)), assessed_value(recs)).otherwise(F.lit(-1.0))

    # As a lambda's argument the records are read from the body once, not at each use.
    return F.element_at(F.transform(F.array(tax_records(parsed)), value), 1)

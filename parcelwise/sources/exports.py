"""Parsing downloaded search exports: headed CSV text stored one page per row.

Pages are parsed with Column expressions, so the work stays in the JVM and
runs where the page row lives; there is no shuffle until a caller groups.

Tolerance rules, as the original job's CSV reader applied them:

* records are split on CR, LF or CRLF outside quotes; blank lines are skipped;
* a quote at the start of a field opens a quoted field, which may hold commas,
  line breaks and doubled quotes; anywhere else a quote is text;
* a record with more fields than the header is dropped, a shorter one is
  padded with NULLs;
* the usual null tokens (empty, ``NA``, ``N/A``, ``NaN``, ``null`` and the
  others below) become NULL;
* columns are found by exact header name, so reordered or extra columns are
  fine and a missing required column makes the page unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions.columns import full_address, keep_rows, nan_to_null, utc_date

# Columns every export must carry, and the names they take in listing rows.
REQUIRED_COLUMNS = ["ADDRESS", "CITY", "STATE OR PROVINCE", "ZIP OR POSTAL CODE", "PRICE"]
LISTING_NAMES = ["address", "city", "state", "postal_code", "price"]

# Field texts read as missing values: the default null tokens of the pandas
# CSV reader that the original job used.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
               "n/a", "nan", "null"]

# A quoted field: the quoted part, which a missing end quote stretches to the
# end of the page, and whatever follows it up to the next comma.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+(?:"|\z)'
_FIELD = rf'(?:{_QUOTED}[^,\r\n]*+|[^,\r\n]*+)'
RECORD_PATTERN = rf'(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+'
# A field after its leading comma.
FIELD_PATTERN = rf',({_QUOTED}[^,]*+|[^,]*+)'
UNQUOTE_PATTERN = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'
# Text that counts as a price.
NUMBER_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"

LISTING_DDL = ("export_id BIGINT, record_number INT, fetched_date DATE, address STRING, "
               "city STRING, state STRING, postal_code STRING, price DOUBLE, full_address STRING")


def split_records(body: str | Column) -> Column:
    """The CSV records of a page body, header first; blank lines yield none."""
    b = F.col(body) if isinstance(body, str) else body
    return F.regexp_extract_all(b, F.lit(RECORD_PATTERN), 0)


def _unquote(f: Column) -> Column:
    inner, rest = (F.regexp_extract(f, UNQUOTE_PATTERN, i) for i in (1, 2))
    return F.when(f.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(f)


def split_fields(record: Column) -> Column:
    """The fields of one record, unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def null_token(value: Column) -> Column:
    """NULL for a null token, else the text unchanged."""
    return F.when(~value.isin(*NULL_TOKENS), value)


def to_price(text: Column) -> Column:
    """The number in a price field, or NULL when it is not numeric."""
    return nan_to_null(F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")))


def with_pages(exports: DataFrame) -> DataFrame:
    """Page-level parse: records, header, missing required columns, readability.

    The header is read on its own, so a caller that uses no records does not
    split the page.
    """
    downloaded = F.col("status_code") == 200
    first = F.regexp_extract("body", RECORD_PATTERN, 0)
    pages = (exports.withColumn("_recs", F.when(downloaded, split_records("body")))
             .withColumn("_header", F.when(downloaded & (first != ""), split_fields(first))))
    missing = F.filter(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]),
                       lambda c: ~F.coalesce(F.array_contains(F.col("_header"), c), F.lit(False)))
    pages = pages.withColumn("missing_columns", F.when(F.col("status_code") == 200, missing))
    readable = (F.col("status_code") == 200) & (F.size("missing_columns") == 0)
    return pages.withColumn("readable", F.coalesce(readable, F.lit(False)))


def kept_record_count(pages: DataFrame) -> Column:
    """Data records of a readable page that are not wider than its header."""
    width = F.size("_header")
    kept = F.filter(F.col("_recs"), lambda r, i: (i > 0) & (F.size(split_fields(r)) <= width))
    return F.when(F.col("readable"), F.size(kept))


def _listing_value(fields: Column, name: str) -> Column:
    """Listing column ``name`` of a record of a page with ``_header``."""
    source = REQUIRED_COLUMNS[LISTING_NAMES.index(name)]
    text = null_token(F.try_element_at(fields, F.array_position(F.col("_header"), F.lit(source)).cast("int")))
    return to_price(text) if name == "price" else text


def record_facts() -> Column:
    """Of every data record of a readable page: ``n_fields``, and whether it lacks a key or a price."""
    records = F.when(F.col("readable"), F.filter("_recs", lambda _, i: i > 0))
    return F.transform(F.transform(records, split_fields), lambda fields: F.struct(
        F.size(fields).alias("n_fields"),
        full_address(*[_listing_value(fields, n) for n in ("address", "city", "state")]).isNull().alias("no_key"),
        _listing_value(fields, "price").isNull().alias("no_price")))


def record_rows(pages: DataFrame) -> DataFrame:
    """One row per data record of each readable page, dropped ones included.

    Adds ``record_number`` (1-based, after the header), ``n_fields``,
    ``header_width`` and the five listing columns, padded and null-mapped.
    """
    # A generator, not a filter, drops unreadable pages: a filter on
    # ``readable`` would be pushed below the record split and split twice.
    rows = (
        pages.select("*", F.posexplode(F.when(F.col("readable"), F.col("_recs"))).alias("_pos", "_record"))
        .where(F.col("_pos") > 0)
        .withColumn("_fields", split_fields(F.col("_record")))
    )
    cols = [_listing_value(F.col("_fields"), name).alias(name) for name in LISTING_NAMES]
    return rows.select(
        "export_id", "search_id", "page_number", "fetched_at", "status_code",
        F.col("_pos").cast("int").alias("record_number"),
        F.size("_fields").alias("n_fields"),
        F.size("_header").alias("header_width"),
        *cols,
    )


def listing_rows(records: DataFrame) -> DataFrame:
    """Records kept as listings (not too wide) with their lookup key."""
    return (
        keep_rows(records, F.col("n_fields") <= F.col("header_width"))
        .select("export_id", "record_number", utc_date("fetched_at").alias("fetched_date"),
                *LISTING_NAMES, full_address().alias("full_address"))
    )


def ingest(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Listing rows of every readable page, and the quarantined pages.

    The quarantine holds ``export_id``, ``status_code`` and a ``reason``.
    """
    pages = with_pages(exports)
    rows = listing_rows(record_rows(pages))
    reason = (F.when(F.col("status_code") != 200, F.format_string("status %d", F.col("status_code")))
              .otherwise(F.concat(F.lit("missing columns: "),
                                  F.array_join("missing_columns", ", "))))
    quarantine = keep_rows(pages, ~F.col("readable")).select(
        "export_id", "search_id", "fetched_at", "status_code", reason.alias("reason"))
    return rows, quarantine


def check_page(pages: DataFrame) -> DataFrame:
    """Fail the job on a page that holds no usable export.

    A status other than 200 fails with the body in the message; missing
    required columns fail with their count and names.
    """
    status_error = F.concat(F.lit("the search page was not downloaded; the site answered: "), F.col("body"))
    columns_error = F.format_string(
        "the search page lacks %d required columns: %s", F.size("missing_columns"),
        F.array_join("missing_columns", ", "))
    ok = (F.when(F.col("status_code") != 200, F.raise_error(status_error))
          .when(F.size("missing_columns") > 0, F.raise_error(columns_error))
          .otherwise(F.lit(True)))
    return pages.where(ok)


def digest(exports: DataFrame) -> DataFrame:
    """Listing rows of the given pages, failing on any unreadable one."""
    pages = check_page(with_pages(exports))
    return (listing_rows(record_rows(pages))
            .select("record_number", *LISTING_NAMES, "full_address"))


def read_listing_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Listing rows of a folder of exported CSV files, and the files set aside.

    Rows carry their ``file_name`` and ``record_number``.  A file that lacks a
    required column gives no rows and is listed with its ``missing_columns``.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("export_id"),
                     F.lit(None).cast("int").alias("search_id"),
                     F.lit(None).cast("int").alias("page_number"),
                     F.lit(None).cast("timestamp").alias("fetched_at"),
                     F.lit(200).alias("status_code"),
                     F.col("value").alias("body")))
    pages = with_pages(files)
    rows = listing_rows(record_rows(pages)).withColumnRenamed("export_id", "file_name").drop("fetched_date")
    aside = keep_rows(pages, ~F.col("readable")).select(F.col("export_id").alias("file_name"), "missing_columns")
    return rows, aside

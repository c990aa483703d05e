"""Table schemas and readers.

Every table is read with an explicit schema, so a file whose columns drift
fails at read time instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SNAPSHOTS = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("tax_assessed_value", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
])

LISTING_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("search_id", T.IntegerType()),
    T.StructField("page_number", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LISTING_CATALOG = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("property_id", T.LongType()),
    T.StructField("mls_number", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("sqft", T.IntegerType()),
    T.StructField("beds", T.IntegerType()),
    T.StructField("baths", T.DoubleType()),
    T.StructField("hoa", T.DoubleType()),
    T.StructField("market", T.StringType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("region_type", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("sale_type", T.IntegerType()),
    T.StructField("property_type", T.IntegerType()),
    T.StructField("year_built", T.IntegerType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
])

MATCH_RESPONSES = T.StructType([
    T.StructField("full_address", T.StringType()),
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

PROPERTY_RESPONSES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TAX_RESPONSES = T.StructType([
    T.StructField("property_id", T.LongType()),
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SAVED_SEARCHES = T.StructType([
    T.StructField("search_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("region_type", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("sale_types", T.ArrayType(T.IntegerType())),
    T.StructField("property_types", T.ArrayType(T.IntegerType())),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("min_sqft", T.IntegerType()),
    T.StructField("max_sqft", T.IntegerType()),
    T.StructField("min_beds", T.IntegerType()),
    T.StructField("max_beds", T.IntegerType()),
    T.StructField("min_baths", T.DoubleType()),
    T.StructField("max_hoa", T.DoubleType()),
    T.StructField("page_size", T.IntegerType()),
])

SCHEMAS = {
    "snapshots": SNAPSHOTS,
    "listing_exports": LISTING_EXPORTS,
    "listing_catalog": LISTING_CATALOG,
    "match_responses": MATCH_RESPONSES,
    "property_responses": PROPERTY_RESPONSES,
    "tax_responses": TAX_RESPONSES,
    "saved_searches": SAVED_SEARCHES,
}

# The seven columns a daily snapshot appends to the history.
HISTORY_COLUMNS = ["address", "city", "state", "postal_code", "price",
                   "tax_assessed_value", "date"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a Parquet file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))

"""The snapshot history: a table of dated listing rows, partitioned by day.

Partitioning by ``date`` lets a one-day job read one folder, and lets a rerun
of a day replace exactly that folder (dynamic partition overwrite).  Rows are
rebalanced by ``date`` before writing: Spark sizes the write tasks by bytes,
joins small days and splits one that holds a third of all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwise.sources.exports import LISTING_NAMES, REQUIRED_COLUMNS, null_token, split_fields, to_price
from parcelwise.sources.tables import HISTORY_COLUMNS, SNAPSHOTS

HISTORY_SCHEMA = T.StructType([f for f in SNAPSHOTS.fields if f.name in HISTORY_COLUMNS])

# CSV settings that keep text exactly: RFC 4180 doubled quotes, no trimming,
# unquoted empty field for NULL and a quoted one for the empty string.
HISTORY_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "mode": "FAILFAST",
}
# On reading, a quoted empty field gives this text first, since plain '' stands
# for NULL.  A header in another order than the schema is an error.
_EMPTY = "\x00empty"
_READ_CSV_OPTIONS = {**HISTORY_CSV_OPTIONS, "emptyValue": _EMPTY, "enforceSchema": "false"}


def _read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    rows = spark.read.schema(schema).options(**_READ_CSV_OPTIONS).csv(path)
    return rows.select(*[
        F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
        if f.dataType == T.StringType() else F.col(f.name) for f in schema])


def write_history(df: DataFrame, path: str, mode: str = "append", fmt: str = "parquet") -> None:
    """Write history rows partitioned by ``date``.

    ``mode="append"`` adds rows (a rerun repeats them); ``mode="replace_days"``
    overwrites only the days present in ``df`` and leaves the rest, so an
    empty ``df`` changes nothing.
    """
    writer = df.hint("rebalance", "date").write.partitionBy("date")
    if mode == "replace_days":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    if fmt == "csv":
        writer.options(**HISTORY_CSV_OPTIONS).option("compression", "gzip").csv(path)
    else:
        writer.parquet(path)


def read_history(spark: SparkSession, path: str, fmt: str = "parquet",
                 schema: T.StructType | None = None) -> DataFrame:
    """Read a history folder with an explicit schema (never inferred)."""
    schema = schema or HISTORY_SCHEMA
    df = _read_csv(spark, path, schema) if fmt == "csv" else spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())


def write_history_csv(df: DataFrame, path: str) -> None:
    """Write the seven history columns as gzip CSV, one header per file.

    NaN prices become NULL, since CSV has one empty token for both.
    """
    out = df.select(*HISTORY_COLUMNS).withColumn(
        "price", F.when(~F.isnan("price"), F.col("price")))
    out.write.mode("overwrite").options(**HISTORY_CSV_OPTIONS).option("compression", "gzip").csv(path)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read gzip CSV history written by :func:`write_history_csv`."""
    return _read_csv(spark, path, HISTORY_SCHEMA)


def first_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of each ``file``, where the rows of a file follow one another.

    This holds one batch at a time, while a grouping by file would sort all lines.
    """
    last = None
    for batch in batches:
        if batch.num_rows:
            file = batch["file"]
            before = pa.concat_arrays([pa.array([last], file.type), file[:-1]])
            yield batch.filter(pc.fill_null(pc.not_equal(file, before), True))
            last = file[-1].as_py()


def read_foreign_csv(spark: SparkSession, path: str) -> DataFrame:
    """History rows of a folder of CSV files whose columns differ in order and number.

    Each file's own header names its columns: the five of a search export,
    ``tax_assessed_value`` and ``date``; others are ignored, and a file that
    lacks one fails the job.  Null tokens count as in search exports, quoted
    ones too, and a line with too few fields is padded with NULLs.  Files with
    equal headers are read together.
    """
    lines = (spark.read.text(path).where(F.col("_metadata.file_block_start") == 0)
             .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("header")))
    first = lines.mapInArrow(first_lines, lines.schema)
    layouts = (first.groupBy("header").agg(F.collect_list("file").alias("files"))
               .select(split_fields(F.col("header")).alias("names"), "files").collect())
    wanted = dict(zip([*LISTING_NAMES, "tax_assessed_value", "date"],
                      [*REQUIRED_COLUMNS, "tax_assessed_value", "date"]))
    rows = spark.createDataFrame([], HISTORY_SCHEMA)
    for names, files in layouts:
        missing = [n for n in wanted.values() if n not in names]
        if missing:
            raise ValueError(f"{files[0]} lacks the columns {', '.join(missing)}")
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
        fields = {to: F.col(f"c{names.index(source)}") for to, source in wanted.items()}
        text = {to: F.when(field != _EMPTY, null_token(field)) for to, field in fields.items()}
        options = {**HISTORY_CSV_OPTIONS, "emptyValue": _EMPTY, "mode": "PERMISSIVE"}
        rows = rows.unionByName(spark.read.schema(schema).options(**options).csv(files).select(*[
            (to_price(t) if to in ("price", "tax_assessed_value") else t.cast(HISTORY_SCHEMA[to].dataType)).alias(to)
            for to, t in text.items()]))
    return rows

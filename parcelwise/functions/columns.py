"""Column expressions shared by the jobs: keys, null handling and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Asking prices this far or further above the assessment are treated as
# likely new builds and left out of the adjusted measures.
NEW_BUILD_THRESHOLD = 200_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_address(address: str | Column = "address", city: str | Column = "city",
                 state: str | Column = "state") -> Column:
    """Lookup key ``address, city state``; NULL when any part is NULL.

    The text is used exactly as stored: no trimming and no case change.
    """
    return F.concat(col(address), F.lit(", "), col(city), F.lit(" "), col(state))


def nan_to_null(c: str | Column) -> Column:
    """NULL for NaN, so that NaN neither passes ``> 0`` nor enters a mean."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_assessed(value: str | Column = "tax_assessed_value") -> Column:
    """True for a usable, positive assessment (NULL, NaN, 0 and -1 fail)."""
    v = col(value)
    return (v > 0) & ~F.isnan(v)


def overpriced(price: str | Column = "price",
               value: str | Column = "tax_assessed_value") -> Column:
    """How far the asking price sits above the assessment; may be negative."""
    return nan_to_null(price) - col(value)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def keep_rows(df, cond: Column):
    """Rows where ``cond`` holds, without evaluating its inputs twice.

    A plain ``where`` on a column derived from an expensive expression (a
    JSON or CSV parse) is pushed below the projection that computes it, so
    the parse runs once for the filter and once for the output.  A generator
    is not pushed through, so the parse runs once per row.
    """
    keep = F.explode(F.array_compact(F.array(F.when(cond, F.lit(True))))).alias("_keep")
    return df.select("*", keep).drop("_keep")


def salted_key(key: str | Column, salt: str | Column) -> Column:
    """``key`` as text, or a unique value that matches nothing when ``key`` is NULL.

    Used as a left-join key so rows without a key spread across tasks by
    ``salt`` instead of all hashing to the NULL key's task.
    """
    return F.coalesce(col(key).cast("string"), F.concat(F.lit("\u0000"), col(salt).cast("string")))

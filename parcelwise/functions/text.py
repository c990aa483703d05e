"""Text normalization of address parts.

Spark has no Unicode normalization function, so this one step runs as a
vectorized pandas UDF.  It is applied to distinct addresses, not to rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_part(text: str) -> str:
    """Trim, collapse inner white space to one space."""
    return " ".join(text.split())


def normalize_address(address: str, city: str, state: str) -> str:
    """``ADDRESS, CITY STATE`` with each part trimmed and collapsed, upper-cased, in NFC."""
    joined = f"{normalize_part(address)}, {normalize_part(city)} {normalize_part(state)}"
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", joined).upper())


@F.pandas_udf(T.StringType())
def _normalized(address: pd.Series, city: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([
        None if pd.isna(a) or pd.isna(c) or pd.isna(s) else normalize_address(a, c, s)
        for a, c, s in zip(address, city, state)
    ], dtype=object)


@F.pandas_udf(T.StringType())
def normalized_part(text: pd.Series) -> pd.Series:
    """One address part trimmed, with single spaces, in upper case and NFC; NULL stays NULL."""
    return pd.Series([None if pd.isna(t) else unicodedata.normalize("NFC", normalize_part(t).upper())
                      for t in text], dtype=object)


def normalized_address(address: str | Column = "address", city: str | Column = "city",
                       state: str | Column = "state") -> Column:
    """Column form of :func:`normalize_address`; NULL if any part is NULL."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    return _normalized(c(address), c(city), c(state))

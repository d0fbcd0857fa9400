"""Text folding used to compare names and tags: Unicode NFC, surrounding white
space stripped, full Unicode lower-casing.

Spark has no Unicode normalisation function, so folding runs as a vectorised
pandas UDF.  Jobs apply it to distinct values after a JVM-side aggregation,
so the Python step sees each spelling once, not each row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def fold(text: str | None, drop_trailing_slash: bool = False) -> str | None:
    """NFC, strip white space (Python's definition, which includes no-break
    spaces), lower-case; empty results become None."""
    if text is None:
        return None
    out = unicodedata.normalize("NFC", text).strip().lower()
    if drop_trailing_slash and out.endswith("/"):
        out = out[:-1]
    return out or None


@pandas_udf(StringType())
def fold_tag(s: pd.Series) -> pd.Series:
    return s.map(lambda v: fold(v) if isinstance(v, str) else None)


@pandas_udf(StringType())
def fold_name(s: pd.Series) -> pd.Series:
    return s.map(lambda v: fold(v, drop_trailing_slash=True) if isinstance(v, str) else None)


def same_service_uri(col: Column) -> Column:
    """URIs name the same service when equal after lower-casing and dropping
    one trailing '/'."""
    return F.regexp_replace(F.lower(col), "/\\z", "")

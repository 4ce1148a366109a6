"""Text helpers that Spark's built-in functions do not offer."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T


@F.pandas_udf(T.StringType())
def _fold(values: pd.Series) -> pd.Series:
    def one(value):
        if value is None:
            return None
        return unicodedata.normalize("NFC", value).strip().casefold()

    return values.map(one)


def fold_text(col: Column) -> Column:
    """Folded form of a name: Unicode NFC, outer white space removed, then
    full Unicode case folding (so ``ß`` matches ``SS``).

    Spark has no Unicode normalization, so this is an Arrow-batched pandas
    UDF.  Callers apply it after aggregating to one row per distinct name,
    which keeps Python off the per-record path.
    """
    return _fold(col)

"""String cleaning expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white-space characters a blank value may consist of:
# space, tab, line feed, carriage return, form feed, vertical tab.
ASCII_WHITESPACE = " \t\n\r\f\x0b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for '' or a string of ASCII white space only; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE)) == F.lit("")


def empty_to_null(c: str | Column) -> Column:
    """'' becomes NULL; every other value is kept."""
    col = _col(c)
    return F.nullif(col, F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    """Empty or white-space-only strings become NULL; others stay untrimmed."""
    col = _col(c)
    return F.when(~is_blank(col), col)


def _normalize_series(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: None if v is None else " ".join(unicodedata.normalize("NFC", v).casefold().split()))


_normalize_udf = None


def normalize_text(c: str | Column) -> Column:
    """Matching form of free text: Unicode NFC, full case folding, outer
    white space removed and inner white-space runs collapsed to one space.

    Spark has no built-in Unicode normalisation or full case folding, so this
    is an Arrow-batched pandas UDF; callers apply it to distinct values (the
    catalogue and distinct played titles), not to every event.
    """
    global _normalize_udf
    if _normalize_udf is None:
        _normalize_udf = F.pandas_udf(_normalize_series, "string")
    return _normalize_udf(_col(c))

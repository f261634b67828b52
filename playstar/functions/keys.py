"""Match keys and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_key(*cols: str | Column) -> Column:
    """The parts' text joined without a separator; NULL when any part is NULL.

    Numbers are rendered with Spark's cast to string.
    """
    return F.concat(*[_col(c).cast("string") for c in cols])


def surrogate_key(seq: str | Column, ts: str | Column) -> Column:
    """The digits of the row number followed by the digits of the event time,
    as a DECIMAL(38,0) so that long sequences never overflow."""
    return F.concat(_col(seq).cast("string"), _col(ts).cast("string")).cast("decimal(38,0)")

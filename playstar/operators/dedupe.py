"""Deduplication and newest-row-per-key operators.

All "pick one row" operators take a total order, so the chosen row never
depends on partitioning or arrival order.  Top-1 per key is written as a
``row_number() = 1`` filter: Spark plans it with a partial group limit before
the shuffle, so a key holding a large share of all rows sends at most one
row per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc(c: str) -> Column:
    """Ascending, NULLs last."""
    return F.col(c).asc_nulls_last()


def desc(c: str) -> Column:
    """Descending, NULLs last."""
    return F.col(c).desc_nulls_last()


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over a projection; NULLs compare equal."""
    return (df if cols is None else df.select(*cols)).distinct()


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def dedupe(df: DataFrame, keys: Sequence[str], prefer: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the smallest by ``prefer`` (default: every other
    column), ascending with NULLs last."""
    rest = [c for c in df.columns if c not in keys] if prefer is None else list(prefer)
    return first_per_key(df, keys, [asc(c) for c in rest])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str,
                   tiebreak: Sequence[Column] = ()) -> DataFrame:
    """The newest row per key: largest ``order``, then ``tiebreak``."""
    return first_per_key(df, keys, [desc(order), *tiebreak])

"""Top-k with ties, without moving every row into one task.

``rank() OVER (ORDER BY v DESC)`` with no partition runs in a single task.
Globally, the k-th largest value is found with a distributed top-k (each
partition keeps k rows, bounded), and only rows at or above it are ranked.
Per group, ``rank()`` is filtered with ``<= k`` so Spark inserts a partial
group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar.session import ensure_checkpoint_dir


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + number of rows with a larger ``value``) is at
    most ``k``; ties at the cut are all kept."""
    if k <= 0:
        return df.where(F.lit(False)).withColumn(rank_col, F.lit(0))
    # The grouped input is materialised once so the cut and the result do not
    # both recompute it from the (much larger) source.
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    cut = df.select(value).where(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(k)
    threshold = cut.agg(F.min(value)).first()[0]  # one scalar on the driver
    if threshold is None:
        return df.where(F.lit(False)).withColumn(rank_col, F.lit(0))
    # The kept rows are the output itself (k rows plus ties), so ranking them
    # in one window is bounded by the result size.
    kept = df.where(F.col(value) >= F.lit(threshold))
    return kept.withColumn(rank_col, F.rank().over(Window.orderBy(F.col(value).desc())))


def top_k_per_group(df: DataFrame, groups: Sequence[str], value: str, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Per group, rows with rank (1 + rows of the group with a larger value)
    at most ``k``, ties included."""
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)

"""Per-key ordered operators that stay parallel when one key is hot.

``lag`` or a running count over ``Window.partitionBy(key)`` puts every row
of a key in one task, so a listener with a third of all events becomes one
straggler.  These operators split each key into buckets (for event data, the
UTC day): the windows run per (key, bucket), and a small per-bucket summary
(one row per key and bucket, combined map-side) carries the previous
bucket's last row and the running count across bucket boundaries.

``bucket`` must be non-decreasing in ``order`` within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: Sequence[str], order: str, bucket: Column,
                  carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous
    row of the same key by ``order`` (NULL on a key's first row).

    ``order`` must be unique within a key.
    """
    b = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order)
    out = b.select("*", *[F.lag(c).over(in_bucket).alias(f"_in_{c}") for c in carry],
                   (F.row_number().over(in_bucket) == 1).alias("_first_in_bucket"))
    last = F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), F.col(order))
    summary = b.groupBy(*keys, "_bucket").agg(last.alias("_last"))
    prev_bucket = summary.select(
        *keys, "_bucket",
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_prev_last"))
    joined = out.join(prev_bucket, [*keys, "_bucket"], "left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("_first_in_bucket"), F.col("_prev_last").getField(c))
          .otherwise(F.col(f"_in_{c}")).alias(f"{prefix}{c}") for c in carry])


def with_position(df: DataFrame, keys: Sequence[str], order: str, bucket: Column,
                  name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row within its key by ``order``
    (``order`` unique within a key), plus ``<name>_total``, the key's row
    count."""
    b = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias(f"{name}_total"))
    ranked = b.withColumn("_rn", F.row_number().over(in_bucket))
    joined = ranked.join(offsets, [*keys, "_bucket"], "left")
    return joined.select(*df.columns, (F.col("_off") + F.col("_rn")).alias(name),
                         f"{name}_total")


def running_max(df: DataFrame, keys: Sequence[str], order: str, bucket: Column, col: str,
                name: str) -> DataFrame:
    """Add ``name``: the maximum of ``col`` over the key's rows up to and
    including the current one by ``order`` (NULLs ignored)."""
    b = df.withColumn("_bucket", bucket)
    upto = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = b.withColumn("_in", F.max(col).over(upto))
    summary = b.groupBy(*keys, "_bucket").agg(F.max(col).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = summary.select(*keys, "_bucket", F.max("_bmax").over(before).alias("_prev"))
    joined = out.join(carried, [*keys, "_bucket"], "left")
    return joined.select(*df.columns, F.greatest("_in", "_prev").alias(name))


def running_total(rows: DataFrame, keys: Sequence[str], part: str, at: str, change: str) -> DataFrame:
    """Add ``total``, the running sum of ``change`` by ``at`` within ``keys``.

    ``part`` numbers stretches of ``at`` in the same order.  Each stretch is summed on its
    own and gets the sum of those before it, so a hot key is spread over many tasks.
    """
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys, part).agg(F.sum(change).alias("_net")).select(
        *keys, part, F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, part).orderBy(at)
    return rows.withColumn("_here", F.sum(change).over(within)).join(carried, [*keys, part]).withColumn(
        "total", F.col("_before") + F.col("_here")).drop("_before", "_here")

"""Gapless global numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the sort key (Spark samples the
key, so a value holding a third of all rows is still split when the key is
unique), sorted inside each partition and checkpointed so that partition
contents are fixed.  Each partition's row count gives its offset; the offsets
table has one row per partition, a proven size bound, and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.session import ensure_checkpoint_dir


def global_sequence(df: DataFrame, order: Sequence[str | Column], start: int | Column = 1,
                    name: str = "n", num_partitions: int | None = None) -> DataFrame:
    """See :func:`numbered_rows`; returns only the numbered rows."""
    return numbered_rows(df, order, start, name, num_partitions)[0]


def numbered_rows(df: DataFrame, order: Sequence[str | Column], start: int | Column = 1,
                  name: str = "n", num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add column ``name`` numbering all rows ``start, start+1, ...`` by ``order``.

    Returns the numbered rows and their count.  ``order`` must be a total
    order over the rows for the result to be deterministic.  Rows are
    range-partitioned, sorted and checkpointed once; each partition then adds
    the number of rows before it.  Later actions see the same numbers.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    base = start if isinstance(start, Column) else F.lit(start)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *cols)
              .sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # One count per partition reaches the driver.
    counts = dict(ranged.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid in range(max(counts, default=0) + 1):
        offsets.append(total)
        total += counts.get(pid, 0)
    before = F.get(F.lit(offsets).cast("array<bigint>"), F.col("_pid"))
    number = base + before + F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return ranged.withColumn(name, number.cast("long")).drop("_pid", "_mid"), total

"""Mix sources to target weights by hash thresholds.

Every document has a pseudo-random 64-bit position.  A source that is to give
1.3 times its words gives all documents once and, again, those below the
threshold at which the running sum of words reaches the remaining 30%.  The
threshold comes from histograms: words are summed by source and leading bits
of the position, and only the bucket in which the budget ends is split by the
next bits, so nothing is sorted and a source of any size is summed before it
moves.  Raising a target only adds documents to those taken before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.llm.text import broadcast_small, word_count
from playstar.session import ensure_checkpoint_dir

LEVEL_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """Words wanted of each source, one row per source.

    Sources in code-point order (NULL last) weigh ``weights``, repeating, and
    share ``share`` times all words.  A source's target stops at ``most`` times
    its own size; what is over goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn(
        "place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int")))
    limit = F.lit(float(most)) * F.col("source_size")
    # Sources reach their limits in this order as the level per unit of weight rises.
    order = Window.orderBy(limit / F.col("weight"), "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = ranked.select(
        "source", "source_size", "weight", limit.alias("limit"),
        F.row_number().over(order).alias("turn"),
        ((F.lit(float(share)) * F.sum("source_size").over(every)
          - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
         / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
         ).alias("level"))
    fits = F.col("level") <= F.col("limit") / F.col("weight")
    return levels.select(
        "source", "source_size",
        F.least("limit", F.col("weight") * F.coalesce(
            F.min_by(F.when(fits, F.col("level")), F.when(fits, F.col("turn"))).over(every),
            F.lit(float("inf")))).alias("target"))


def _bucket(level: int) -> Column:
    """The position's 63 bits from the first down to those of this level."""
    return F.shiftright("position", max(0, 63 - LEVEL_BITS * (level + 1)))


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole copies of it, and the position below which one more is taken."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.select(
        "source", "source_size", "target", whole.cast("long").alias("copies"),
        (F.col("target") - whole * F.col("source_size")).alias("rest"),
        F.lit(0).cast("long").alias("threshold"), F.lit(True).alias("open")).checkpoint()
    level = 0
    while state.filter("open").take(1):
        bounds = broadcast_small(state.filter("open").select("source", "rest", "threshold"))
        inside = sizes.alias("d").join(
            bounds.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source"))
            & (F.lit(level == 0) | (_bucket(level - 1) == F.col("b.threshold"))))
        histogram = inside.groupBy("b.source", "rest", _bucket(level).alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("position").alias("low"),
            F.max("position").alias("high"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        ends = histogram.withColumn("upto", upto).filter("upto > rest").groupBy("source").agg(
            F.min_by(F.struct("bucket", "words", "upto", "low", "high"), "upto").alias("end"))
        left = F.col("rest") - (F.col("end.upto") - F.col("end.words"))
        single = F.col("end.low") == F.col("end.high")
        going = F.col("open") & F.col("end").isNotNull()
        # A bucket of one position holds one document, taken if most of it still fits.
        state = state.alias("s").join(
            ends.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source")), "left").select(
            "s.source", "source_size", "target", "copies",
            F.when(going, left).otherwise(F.col("rest")).alias("rest"),
            F.when(going & single, F.col("end.low") + F.when(left * 2 > F.col("end.words"), 1).otherwise(0))
            .when(going, F.col("end.bucket")).otherwise(F.col("threshold")).alias("threshold"),
            (going & ~single).alias("open")).checkpoint()
        level += 1
    return state


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """How often the mix takes each document: the input's rows and columns plus
    ``_size`` (words), ``_copies``, ``_source_size`` and ``_target`` of the source.

    NULL or empty texts have no words and may be taken any number of times up
    to ``most``.  Rows with the same ``doc_id`` are taken together.  Reruns give
    the same mix.  An empty table gives an empty one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # 63 bits, so positions compare as signed numbers do.
    position = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    sizes = docs.select("source", word_count(F.col("text")).alias("size"),
                        position.alias("position")).checkpoint()
    bounds = broadcast_small(_thresholds(sizes, source_targets(sizes, weights, share, most)).select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"),
        F.col("target").alias("_target"), F.col("copies").alias("_whole"),
        F.col("threshold").alias("_threshold")))
    extra = F.when(position < F.col("_threshold"), 1).otherwise(0)
    return docs.withColumn("_size", word_count(F.col("text"))).join(
        bounds, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_copies", (F.col("_whole") + extra).cast("long")).drop("_source", "_whole", "_threshold")

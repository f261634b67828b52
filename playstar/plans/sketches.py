"""Approximate and sampled views of the fact: distinct-listener estimates,
session-length quantiles, heavy hitters and a per-level uniform sample.

Estimates use mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), so each
partition builds its sketch and only sketches cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstar.plans.star import StarInputs
from playstar.session import ensure_checkpoint_dir

# Relative standard deviation of the per-song and per-day distinct-count
# sketches.  Per song, 2 % (4,096 registers, a few KB per song) keeps 95 % of
# estimates within 5 %; the few per-day groups afford 0.5 % for a 2 % bound.
SONG_LISTENERS_RSD = 0.02
DAILY_LISTENERS_RSD = 0.005
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000
# Share of matched plays a song needs to be reported as a heavy hitter.
HEAVY_HITTER_SHARE = 0.001

SAMPLE_SLICES = 64


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return StarInputs(spark, source_dir).fact()


def approx_listeners_per_song(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact plays and estimated distinct listeners per song."""
    fact = _fact(spark, source_dir).where(F.col("song_id").isNotNull())
    agg = fact.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.approx_count_distinct("user_id", SONG_LISTENERS_RSD).alias("_est"))
    return agg.select("song_id", "plays", F.least("_est", "plays").alias("listeners"))


def approx_daily_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact plays and estimated distinct listeners per day."""
    fact = _fact(spark, source_dir)
    agg = fact.groupBy(F.to_date("start_time").alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.approx_count_distinct("user_id", DAILY_LISTENERS_RSD).alias("_est"))
    return agg.select("play_date", "plays", F.least("_est", "plays").alias("listeners"))


def approx_session_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of plays per session,
    overall ('all') and per level of the session's first play."""
    fact = _fact(spark, source_dir)
    first_level = F.min_by("level", "start_time")
    sessions = fact.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("plays"), first_level.alias("level"))
    per_level = sessions.select("level", "plays").unionByName(
        sessions.select(F.lit("all").alias("level"), "plays"))
    q = per_level.groupBy("level").agg(
        F.percentile_approx("plays", list(QUANTILES), QUANTILE_ACCURACY).alias("_q"),
        F.count(F.lit(1)).alias("n_sessions"))
    return q.select("level", F.posexplode("_q").alias("_i", "plays"), "n_sessions").select(
        "level", F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("_i") + 1)
        .alias("quantile"), F.col("plays").cast("long"), "n_sessions")


def heavy_hitter_songs(spark: SparkSession, source_dir: str,
                       share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Songs with at least ``share`` of all matched plays, with their counts.

    Counts are exact (a partial hash aggregation per song), which is within
    any error bound the approximate counts allow.
    """
    ensure_checkpoint_dir(spark)
    counts = (_fact(spark, source_dir).where(F.col("song_id").isNotNull())
              .groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
              .checkpoint(eager=True))
    total = counts.agg(F.sum("plays")).first()[0] or 0  # one scalar on the driver
    return counts.where(F.col("plays") >= F.lit(share * total))


def sample_plays_by_level(spark: SparkSession, source_dir: str, n: int = 1000, seed: int = 7
                          ) -> DataFrame:
    """A uniform sample of ``min(n, rows)`` fact rows per level.

    Each row gets a pseudo-random priority from a hash of its key and the
    seed, so the sample does not depend on partitioning, and the ``n``
    smallest priorities per level are kept: first in each of many slices of a
    level, then among what the slices kept, so no task sorts a whole level
    whatever ``n`` is.
    """
    fact = StarInputs(spark, source_dir).numbered_fact()
    priority = F.xxhash64(F.lit(seed), "start_time", "user_id", "session_id")
    order = [priority, "start_time", "user_id", "session_id"]
    sliced = fact.withColumn("_slice", F.pmod(F.xxhash64("session_id", "start_time"), F.lit(SAMPLE_SLICES)))
    for keys in (["level", "_slice"], ["level"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        sliced = sliced.withColumn("_rn", rank).where(F.col("_rn") <= n).drop("_rn")
    return sliced.drop("_slice")

"""Listening sessions from gaps between plays, independent of app session ids.

A new session starts at a play more than 30 minutes after the user's
previous play.  The rule is applied to every play the fact stream has
stored, in event-time order, so late arrivals that fall between plays merge
sessions exactly as if they had arrived in order.  Per-user ordering runs
per (user, day) with day boundaries carried by small per-day summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.operators.ordered import running_max, with_previous

GAP_MS = 30 * 60 * 1000


def sessionize_by_gap(fact: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    rows = fact.select("user_id", "start_time", "session_id")
    day = F.to_date("start_time")
    prev = with_previous(rows, ["user_id"], "start_time", day, ["start_time"])
    gap = F.timestamp_diff("MILLISECOND", F.col("prev_start_time"), F.col("start_time"))
    marked = prev.withColumn(
        "_start", F.when(F.col("prev_start_time").isNull() | (gap > F.lit(gap_ms)),
                         F.col("start_time")))
    placed = running_max(marked, ["user_id"], "start_time", day, "_start", "session_start")
    return placed.groupBy("user_id", "session_start").agg(
        F.max("start_time").alias("session_end"), F.count(F.lit(1)).alias("plays"),
        F.countDistinct("session_id").alias("app_sessions"))

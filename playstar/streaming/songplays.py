"""Maintain the songplays fact from daily log files read as a stream, plus
the running aggregates derived from the fact's new rows.

Each micro-batch is one landed log file.  Its plays are cleaned, matched and
reduced to one row per unique key by the fact's tie order, then anti-joined
with the stored fact, which is the deduplication state: a late or replayed
play whose key is already stored is ignored.  New rows are numbered after
the stored rows and appended once per batch id.

From each batch's new fact rows the job also appends partial aggregates
(plays per 15-minute window and listener, per hour and song, per day and
listener).  Summing partials over all batches gives exact totals however
late a row arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.operators.ranking import top_k_per_group
from playstar.plans import star
from playstar.plans.load import StarLoader, new_batch
from playstar.plans.staging import clean_logs
from playstar.schemas import RAW_LOG_SCHEMA, SONGPLAYS, SPECS, TableSpec, _schema
from playstar.sources.warehouse import Warehouse
from playstar.streaming.common import batch_label, file_stream, run_to_end, write_once

WINDOW_MINUTES = 15
WINDOW_USERS = TableSpec("window_user_plays",
                         _schema("window_start TIMESTAMP_NTZ, user_id INT, plays BIGINT"))
HOUR_SONGS = TableSpec("hour_song_plays",
                       _schema("window_start TIMESTAMP_NTZ, song_id STRING, plays BIGINT"))
DAY_USERS = TableSpec("day_user_plays", _schema("play_date DATE, user_id INT, plays BIGINT"))
STREAM_SPECS = {**SPECS, **{s.name: s for s in (WINDOW_USERS, HOUR_SONGS, DAY_USERS)}}


def window_start(ts: str, minutes: int) -> F.Column:
    """Start of the aligned ``minutes`` window holding a zone-less timestamp."""
    return F.window(F.col(ts), f"{minutes} minutes").getField("start").cast("timestamp_ntz")


def partials(rows: DataFrame) -> dict[str, DataFrame]:
    """Partial aggregates of some new fact rows."""
    return {
        WINDOW_USERS.name: rows.groupBy(window_start("start_time", WINDOW_MINUTES)
                                        .alias("window_start"), "user_id")
        .agg(F.count(F.lit(1)).alias("plays")),
        HOUR_SONGS.name: rows.where(F.col("song_id").isNotNull())
        .groupBy(window_start("start_time", 60).alias("window_start"),
                 "song_id").agg(F.count(F.lit(1)).alias("plays")),
        DAY_USERS.name: rows.groupBy(F.to_date("start_time").alias("play_date"), "user_id")
        .agg(F.count(F.lit(1)).alias("plays")),
    }


def songplays_stream(spark: SparkSession, landing_dir: str, catalog: DataFrame, warehouse: str,
                     checkpoint: str, files_per_batch: int = 8) -> Warehouse:
    """Load songs and artists from ``catalog`` (cleaned), then run the fact
    stream over every landed log file.  Returns the warehouse.

    A micro-batch may hold several files: plays are ordered by source file
    before the tie order, so the result equals one file per batch.
    """
    wh = Warehouse(spark, warehouse, STREAM_SPECS)
    loader = StarLoader(wh)
    batch = new_batch()
    loader.load_songs(catalog, batch)
    loader.load_artists(catalog, batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        if not wh.has_write(SONGPLAYS.name, label):
            loader.load_songplays(clean_logs(batch), label, arrival=("src_file",))
        new_rows = wh.read_write(SONGPLAYS.name, label)
        for table, df in partials(new_rows).items():
            write_once(wh, table, df, batch_id)

    run_to_end(file_stream(spark, landing_dir, RAW_LOG_SCHEMA, files_per_batch), checkpoint, handle)
    return wh


def plays_per_window(wh: Warehouse) -> DataFrame:
    """Plays and distinct listeners per aligned 15-minute window."""
    agg = wh.read_or_empty(WINDOW_USERS.name).groupBy("window_start").agg(
        F.sum("plays").alias("plays"), F.countDistinct("user_id").alias("listeners"))
    return agg.select("window_start",
                      F.timestamp_add("MINUTE", F.lit(WINDOW_MINUTES), "window_start")
                      .alias("window_end"), "plays", "listeners")


def top_songs_hourly(wh: Warehouse, k: int = 10) -> DataFrame:
    """Top ``k`` songs per clock hour with ties."""
    counts = wh.read_or_empty(HOUR_SONGS.name).groupBy("window_start", "song_id").agg(
        F.sum("plays").alias("plays"))
    return top_k_per_group(counts, ["window_start"], "plays", k).select(
        "window_start", "song_id", "plays", F.col("rank").cast("int"))


def daily_active_users(wh: Warehouse) -> DataFrame:
    """Exact distinct listeners and plays per date."""
    return wh.read_or_empty(DAY_USERS.name).groupBy("play_date").agg(
        F.countDistinct("user_id").alias("listeners"), F.sum("plays").alias("plays"))


__all__ = ["daily_active_users", "plays_per_window", "songplays_stream", "star",
           "top_songs_hourly"]

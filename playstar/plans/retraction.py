"""Taking a wrongly delivered log file out of a loaded warehouse again.

A play that other files hold too stays, with the values of the next file.  Each table
changes at once for its readers, and the file can be loaded again later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstar.functions.timecols import from_epoch_ms
from playstar.operators.checks import guard_rules, run_guarded
from playstar.operators.dedupe import desc, latest_per_key
from playstar.plans import star
from playstar.plans.load import (
    StarLoader, _warehouse, daily_load, file_batch, file_batch_of, in_bounds, source_files, time_bounds,
)
from playstar.plans.staging import clean_page
from playstar.plans.totals import store_days
from playstar.schemas import (
    ARTISTS, DAILY_SONG_TOTALS, LISTENER_STATE, PLAY_PAGE, SONGPLAYS, SONGS, STAGING_LOGS, TIME, UNMATCHED_PLAYS,
    USERS,
)
from playstar.session import ensure_checkpoint_dir
from playstar.sources.inputs import read_input
from playstar.sources.warehouse import Warehouse

KEY = list(star.FACT_KEY)


def replayed_users(rows: DataFrame) -> DataFrame:
    """Users and their state after loading ``rows`` one ``src_file`` after the other.

    Gives the same as one users load per file: names and gender stay as first loaded, and
    the level follows the newest row whenever that agrees with them.  Rows are first reduced
    to one per user and file.  Returns the users columns and the newest row as ``newest``.
    """
    per_file = latest_per_key(rows, ["user_id", "src_file"], "start_time", star.newest_order())
    newest_first = Window.partitionBy("user_id").orderBy(desc("start_time"), *star.newest_order())
    by_file = Window.partitionBy("user_id").orderBy("src_file")
    known = per_file.withColumn("_rank", F.row_number().over(newest_first)).withColumn(
        "newest", F.min(F.struct("_rank", *star.STATE_COLUMNS)).over(by_file)).withColumn(
        "first", F.first("newest").over(by_file))
    agrees = F.col("newest.level").isNotNull() & F.col("first.level").isNotNull()
    for name in ("first_name", "last_name", "gender"):
        agrees = agrees & (F.col(f"newest.{name}") == F.col(f"first.{name}"))
    users = known.groupBy("user_id").agg(
        F.min("first").alias("first"), F.min("newest").alias("newest"),
        F.max_by("newest.level", F.when(agrees, F.col("src_file"))).alias("level"))
    return users.select("user_id", "first.first_name", "first.last_name", "first.gender",
                        F.coalesce("level", "first.level").alias("level"), "newest")


def stored_from(wh: Warehouse, plays: DataFrame, src_file: str, files: list[str]) -> DataFrame:
    """Plays of the fact that were stored from ``src_file``.

    Where segments were merged, a play belongs to the first of their files that holds it.
    """
    label = file_batch(src_file)
    labels = [name for s in wh.live_segments(SONGPLAYS.name) if label in s.labels for name in s.labels]
    stored = wh.read_write(SONGPLAYS.name, label)
    if set(labels) <= {label}:
        return stored
    earlier = set(labels[:labels.index(label)])
    keys = plays.select(from_epoch_ms("ts").alias("start_time"), F.col("userId").alias("user_id"),
                        F.col("sessionId").alias("session_id"), "src_file")
    before = keys.where(F.col("src_file").isin([name for name in files if file_batch(name) in earlier]))
    return stored.join(keys.where(F.col("src_file") == F.lit(src_file)), KEY, "left_semi").join(
        before, KEY, "left_anti")


def without(wh: Warehouse, name: str, label: str, gone: DataFrame, keys: list[str]) -> list:
    """Changes that take rows with the keys of ``gone`` out of the segments that hold the write ``label``
    together with others."""
    shared = [s for s in wh.live_segments(name) if label in s.labels and len(s.labels) > 1]
    return [([s], wh.read_segments(name, [s]).join(gone.select(*keys), keys, "left_anti")) for s in shared]


def retract(loader: StarLoader, src_file: str, raw_logs: DataFrame, state: DataFrame) -> DataFrame:
    """Make the stored tables as if the log had never held ``src_file``.

    ``raw_logs`` is the whole log, ``state`` the listener state before the first load.  Files
    count in name order.  Returns the plays that were stored from the file, with the file that
    each is stored from now, or NULL if it is gone.  Numbers of plays stay, songs and artists
    too.  A second run changes nothing; after a stop, it changes what is left to change.  No
    other batch may be half loaded.
    """
    wh, label = loader.wh, file_batch(src_file)
    ensure_checkpoint_dir(wh.spark)
    files = source_files(raw_logs)
    not_loaded = [name for name in files if not wh.has_write(SONGPLAYS.name, file_batch(name))]
    plays = loader.known(clean_page(raw_logs, PLAY_PAGE), "userId")
    own = plays.where(F.col("src_file") == F.lit(src_file))
    others = plays.where(~F.col("src_file").isin([src_file, *not_loaded]))
    own_times = own.select(from_epoch_ms("ts").alias("start_time"))

    lost = stored_from(wh, plays, src_file, files).select("songplay_id", *KEY).checkpoint()
    low, high = own.agg(F.min("ts"), F.max("ts")).first()
    same_key = ((from_epoch_ms("ts") == F.col("start_time")) & (F.col("userId") == F.col("user_id"))
                & (F.col("sessionId") == F.col("session_id")))
    held = others.where(F.col("ts").between(low, high)).join(lost, same_key, "left_semi")
    rows = star.fact_rows(held, wh.read(SONGS.name), wh.read(ARTISTS.name), arrival=["src_file"],
                          also=["src_file", *star.SOUGHT])
    checked = guard_rules(rows, SONGPLAYS.required, SONGPLAYS.max_lengths)
    again = run_guarded(lambda: checked.join(lost, KEY).withColumn(
        "_batch", file_batch_of(F.col("src_file"))).checkpoint(), "songplays load")

    if wh.has_write(UNMATCHED_PLAYS.name, label):
        sought = again.where("song_id IS NULL").dropna(subset=list(star.SOUGHT))
        wh.withdraw(UNMATCHED_PLAYS.name, label, without(wh, UNMATCHED_PLAYS.name, label, lost, KEY), sought)
    if wh.has_write(SONGPLAYS.name, label):
        wh.withdraw(SONGPLAYS.name, label, without(wh, SONGPLAYS.name, label, lost, KEY), again,
                    removed=lost.count() - again.count())
    if wh.has_write(TIME.name, label):
        fact = in_bounds(wh.read(SONGPLAYS.name), "start_time", time_bounds(own_times, "start_time"))
        gone = own_times.distinct().join(fact, "start_time", "left_anti").checkpoint()
        folder = F.regexp_extract("_metadata.file_path", r"([^/]+)/[^/]+$", 1)
        hit = {r[0] for r in wh.read(TIME.name).select("start_time", folder.alias("folder")).join(
            gone, "start_time", "left_semi").select("folder").distinct().collect()}
        wh.withdraw(TIME.name, label, [
            ([s], wh.read_segments(TIME.name, [s]).join(gone, "start_time", "left_anti"))
            for s in wh.live_segments(TIME.name) if label in s.labels or s.path.rsplit("/", 1)[1] in hit])
    if wh.has_write(DAILY_SONG_TOTALS.name, label):
        store_days(wh, own_times, undone=label)
    if wh.has_write(USERS.name, label) or wh.has_write(LISTENER_STATE.name, label):
        listeners = own.select(F.col("userId").alias("user_id")).distinct()
        loaded = others.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                               F.col("lastName").alias("last_name"), "gender", "level",
                               F.col("ts").alias("start_time"), "src_file")
        before = loader.known(state.select(*star.STATE_COLUMNS)).withColumn("src_file", F.lit(""))
        users = replayed_users(before.unionByName(loaded).join(listeners, "user_id", "left_semi")).checkpoint()
        for spec, new in ((LISTENER_STATE, users.select("newest.*")), (USERS, users)):
            if wh.has_write(spec.name, label):
                rest = wh.read(spec.name).join(listeners, "user_id", "left_anti")
                wh.withdraw(spec.name, label, [(wh.current_segments(spec.name), rest.unionByName(
                    new.select(*spec.columns)))])
    if wh.has_write(STAGING_LOGS.name, label):
        wh.withdraw(STAGING_LOGS.name, label)
    return lost.join(again.select(*KEY, F.col("src_file").alias("other_file")), KEY, "left").select(*KEY, "other_file")


def retract_log_file(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                     src_file: str | None = None) -> DataFrame:
    """Run the daily load, then take one file out again, by default the one with the most rows."""
    wh = _warehouse(spark, "retract_log_file", warehouse)
    raw = read_input(spark, source_dir, "log_events")
    daily_load(StarLoader(wh), spark, source_dir)
    if src_file is None:
        src_file = raw.groupBy("src_file").count().orderBy(F.desc("count"), "src_file").first()[0]
    return retract(StarLoader(wh), src_file, raw, read_input(spark, source_dir, "listener_state"))

"""Feed-quality and catalogue-quality reports, constraint checks and audits.

They answer the questions a data team asks before and after a load: how
dirty is the feed, which catalogue keys conflict, which plays do not match,
which rules would stop the load, and is the loaded star consistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.functions.keys import concat_key
from playstar.functions.text import is_blank, normalize_text
from playstar.functions.timecols import from_epoch_ms, utc_date_of_ms
from playstar.operators.checks import (
    audit_report, check_constraints, count_duplicate_keys, count_orphans,
)
from playstar.operators.joins import changed_rows, lookup
from playstar.plans import star
from playstar.plans.load import StarLoader, _warehouse, full_load
from playstar.plans.staging import clean_logs, clean_page, clean_songs
from playstar.plans.star import StarInputs
from playstar.schemas import LISTENER_STATE, PLAY_PAGE
from playstar.sources.inputs import read_input

# ------------------------------------------------------------ raw feed

def profile_log_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per log column: NULLs, blank strings, distinct values and the
    length range of text values.

    The columns are stacked into (column, value) pairs and aggregated in one
    pass; distinct counts are two-phase aggregations, so no column is
    gathered in one task.
    """
    raw = read_input(spark, source_dir, "log_events")
    fields = raw.schema.fields
    n_rows = F.count(F.lit(1))
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"),
                 F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
                 F.col(f.name).cast("string").alias("value"))
        for i, f in enumerate(fields)])).alias("c")).select("c.*")
    text = F.col("is_text")
    out = stacked.groupBy("pos", "column_name", "is_text").agg(
        n_rows.alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_if(text & is_blank("value")).alias("n_blank"),
        F.countDistinct("value").alias("n_distinct"),
        F.min(F.char_length("value")).alias("_min"),
        F.max(F.char_length("value")).alias("_max"))
    return out.select(
        "column_name", "n_rows", "n_null", "n_blank", "n_distinct",
        F.when(text, F.col("_min")).cast("int").alias("min_len"),
        F.when(text, F.col("_max")).cast("int").alias("max_len"))


def _event_columns(raw: DataFrame) -> list[str]:
    return [c for c in raw.columns if c != "src_file"]


def dedupe_raw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct event (all columns but the source file) with the
    number of copies and the first and last file it arrived in."""
    raw = read_input(spark, source_dir, "log_events")
    cols = _event_columns(raw)
    return raw.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("src_file").alias("first_file"),
        F.max("src_file").alias("last_file"))


def late_and_replayed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per daily log file: rows, in-file copies, replays of rows from earlier
    files, rows older than the file's date and rows cleaning removes.

    Copies are first collapsed per (event, file), so a group of identical
    rows becomes at most one row per file before the window that finds the
    earliest file of each event.
    """
    raw = read_input(spark, source_dir, "log_events")
    cols = _event_columns(raw)
    per_file = raw.groupBy(*cols, "src_file").agg(F.count(F.lit(1)).alias("_c"))
    first_file = F.min("src_file").over(Window.partitionBy(*cols))
    file_date = F.to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})-events", 1))
    null_key = (F.col("userId").isNull() | is_blank("userId")
                | F.col("sessionId").isNull() | F.col("ts").isNull())
    marked = per_file.select(
        "src_file", "_c", file_date.alias("file_date"),
        (first_file < F.col("src_file")).alias("_replay"),
        (F.col("ts").isNotNull() & (utc_date_of_ms("ts") < file_date)).alias("_late"),
        F.coalesce(null_key, F.lit(False)).alias("_null_key"))
    return marked.groupBy("src_file", "file_date").agg(
        F.sum("_c").alias("n_rows"),
        F.sum(F.col("_c") - 1).alias("n_copies"),
        F.sum(F.when(F.col("_replay"), F.col("_c")).otherwise(0)).alias("n_replays"),
        F.sum(F.when(F.col("_late"), F.col("_c")).otherwise(0)).alias("n_late"),
        F.sum(F.when(F.col("_null_key"), F.col("_c")).otherwise(0)).alias("n_null_key"))


# ------------------------------------------------------------ catalogue

def catalog_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song ids delivered more than once, with how many versions disagree and
    the title the songs load keeps."""
    catalog = clean_songs(read_input(spark, source_dir, "song_records"))
    version = F.struct("title", "artist_id", "year", "duration")
    repeated = catalog.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(version).alias("n_versions"))
    kept = star.songs_frame(catalog).select("song_id", F.col("title").alias("kept_title"))
    return repeated.where("n_rows >= 2").join(kept, "song_id", "left")


def artist_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artists whose catalogue rows disagree on name, location or coordinates."""
    catalog = clean_songs(read_input(spark, source_dir, "song_records"))
    version = F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude")
    return (catalog.groupBy("artist_id").agg(
        F.countDistinct(version).alias("n_versions"),
        F.array_sort(F.collect_set("artist_name")).alias("names"),
        F.array_sort(F.collect_set("artist_location")).alias("locations"))
        .where("n_versions >= 2"))


# ------------------------------------------------------------ matching

def _plays(inputs: StarInputs) -> DataFrame:
    return inputs.plays()


def ambiguous_song_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match keys (title, artist name, duration) shared by several songs and
    the number of plays each receives."""
    inputs = StarInputs(spark, source_dir)
    cands = star.match_candidates(inputs.songs, inputs.artists).where(
        F.col("title").isNotNull() & F.col("name").isNotNull() & F.col("duration").isNotNull())
    keys = cands.groupBy("title", "name", "duration").agg(
        F.countDistinct("song_id").alias("n_songs"),
        F.min(F.struct("song_id", "artist_id")).getField("song_id").alias("chosen_song_id"))
    ambiguous = keys.where("n_songs >= 2")
    plays = (_plays(inputs).groupBy("song", "artist", "length")
             .agg(F.count(F.lit(1)).alias("plays")))
    joined = ambiguous.join(
        plays, (ambiguous.title == plays.song) & (ambiguous.name == plays.artist)
        & (ambiguous.duration == plays.length), "left")
    return joined.select("title", F.col("name").alias("artist_name"), "duration", "n_songs",
                         "chosen_song_id", F.coalesce("plays", F.lit(0)).cast("long").alias("plays"))


def unmatched_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Played (song, artist, length) combinations the exact lookup misses."""
    inputs = StarInputs(spark, source_dir)
    plays = _plays(inputs).select("song", "artist", "length", "userId", "ts")
    matched = star.match_songs(plays, inputs.songs, inputs.artists)
    return (matched.where(F.col("song_id").isNull())
            .groupBy("song", "artist", "length").agg(
                F.count(F.lit(1)).alias("plays"),
                F.countDistinct("userId").alias("listeners"),
                from_epoch_ms(F.min("ts")).alias("first_seen"),
                from_epoch_ms(F.max("ts")).alias("last_seen")))


# Largest difference between a played length and a catalogue duration that
# still counts as the same recording (lengths rounded to two decimals).
LENGTH_TOLERANCE = 0.005


def normalized_song_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match plays tolerating case, white space, Unicode form and rounded
    lengths, and flag which matches the exact rule also finds."""
    inputs = StarInputs(spark, source_dir)
    plays = (_plays(inputs).where(F.col("song").isNotNull() & F.col("artist").isNotNull()
                                  & F.col("length").isNotNull())
             .groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays")))
    cands = star.match_candidates(inputs.songs, inputs.artists).select(
        normalize_text("title").alias("_nt"), normalize_text("name").alias("_nn"),
        "duration", "song_id", "artist_id")
    keyed = plays.select("*", normalize_text("song").alias("_ns"),
                         normalize_text("artist").alias("_na"))
    pairs = keyed.join(cands, (keyed._ns == cands._nt) & (keyed._na == cands._nn)
                       & (F.abs(cands.duration - keyed.length) <= F.lit(LENGTH_TOLERANCE)), "left")
    best = pairs.groupBy("song", "artist", "length", "plays").agg(
        F.min(F.when(F.col("song_id").isNotNull(), F.struct("song_id", "artist_id"))).alias("_b"))
    exact = star.match_songs(best.select("song", "artist", "length"), inputs.songs,
                             inputs.artists).select(
        "song", "artist", "length", F.col("song_id").isNotNull().alias("exact"))
    return best.join(exact, ["song", "artist", "length"], "left").select(
        "song", "artist", "length", F.col("_b.song_id").alias("song_id"),
        F.col("_b.artist_id").alias("artist_id"), "exact", "plays")


def match_by_concatenated_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact as the separator-less lookup would build it: plays matched to
    songs on song || artist || length text, so 'ab'+'c' equals 'a'+'bc'.
    Among songs sharing a key the smallest (song_id, artist_id) wins."""
    inputs = StarInputs(spark, source_dir)
    plays = inputs.plays().withColumn("_key", concat_key("song", "artist", "length"))
    cands = star.match_candidates(inputs.songs, inputs.artists).select(
        concat_key("title", "name", "duration").alias("_ckey"), "song_id", "artist_id")
    matched = lookup(plays, cands, on={"_key": "_ckey"}, take=["song_id", "artist_id"])
    rows = matched.select(
        from_epoch_ms("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
        "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), "song", "artist", "length", "ts")
    kept = star.dedupe(rows, list(star.FACT_KEY), star.FACT_PREFER)
    return star.number_fact(kept.select(*[c for c in star.FACT_COLUMNS if c != "songplay_id"],
                                        "ts"))


# ------------------------------------------------------------ listeners and state

def new_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who play in the log but have no row in the kept state."""
    logs = clean_logs(read_input(spark, source_dir, "log_events"))
    state = read_input(spark, source_dir, "listener_state").select("user_id").distinct()
    rows = star.user_rows(logs).join(state, "user_id", "left_anti")
    totals = rows.groupBy("user_id").agg(F.min("start_time").alias("first_play"),
                                         F.count(F.lit(1)).alias("plays"))
    newest = star.compact_state(rows).select("user_id", "first_name", "last_name", "gender",
                                             "level")
    return totals.join(newest, "user_id")


def compact_listener_state(spark: SparkSession, source_dir: str,
                           warehouse: str | None = None) -> DataFrame:
    """Compact the kept user state to its newest row per user, stored as a
    new snapshot."""
    wh = _warehouse(spark, "compact_listener_state", warehouse)
    state = read_input(spark, source_dir, "listener_state")
    wh.write(LISTENER_STATE.name, star.compact_state(state), "compacted")
    return wh.read(LISTENER_STATE.name)


def detect_level_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known users whose stored level the users load will change."""
    logs = clean_page(read_input(spark, source_dir, "log_events"), PLAY_PAGE)
    state = read_input(spark, source_dir, "listener_state")
    before = star.compact_state(state)
    newest = star.merge_latest(state, star.user_rows(logs), ["user_id"], "start_time",
                               star.newest_order())
    changes = changed_rows(before, newest, ["user_id"], ["first_name", "last_name", "gender"],
                           "level")
    return changes.join(newest.select("user_id", F.col("start_time").alias("changed_at")),
                        "user_id")


# ------------------------------------------------------------ constraints and audit

def check_play_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays that break the fact's and users' required-column and length
    rules, counted before any write: eight (column, rule) rows."""
    plays = clean_page(read_input(spark, source_dir, "log_events"), PLAY_PAGE)
    return check_constraints(plays, ["ts", "userId", "sessionId", "level", "location",
                                     "userAgent"], {"level": 4, "gender": 1})


def audit_star_keys(spark: SparkSession, source_dir: str, warehouse: str | None = None
                    ) -> DataFrame:
    """Load the star, then count duplicate keys and fact keys without a
    dimension row: ten checks, all zero after a correct load."""
    loader = StarLoader(_warehouse(spark, "audit_star_keys", warehouse))
    full_load(loader, spark, source_dir)
    wh = loader.wh
    fact, users, songs = wh.read("songplays"), wh.read("users"), wh.read("songs")
    artists, time = wh.read("artists"), wh.read("time")
    return audit_report(spark, {
        "songplays_id": count_duplicate_keys(fact, ["songplay_id"]),
        "songplays_unique": count_duplicate_keys(fact, ["start_time", "user_id", "session_id"]),
        "users_pk": count_duplicate_keys(users, ["user_id"]),
        "songs_pk": count_duplicate_keys(songs, ["song_id"]),
        "artists_pk": count_duplicate_keys(artists, ["artist_id"]),
        "time_pk": count_duplicate_keys(time, ["start_time"]),
        "fk_user_id": count_orphans(fact, users, {"user_id": "user_id"}),
        "fk_song_id": count_orphans(fact, songs, {"song_id": "song_id"}),
        "fk_artist_id": count_orphans(fact, artists, {"artist_id": "artist_id"}),
        "fk_start_time": count_orphans(fact, time, {"start_time": "start_time"}),
    })


__all__ = [
    "PLAY_PAGE", "ambiguous_song_matches", "artist_attribute_conflicts", "audit_star_keys",
    "catalog_key_conflicts", "check_play_constraints", "compact_listener_state",
    "dedupe_raw_events", "detect_level_changes", "late_and_replayed_rows",
    "match_by_concatenated_key", "new_listeners", "normalized_song_match",
    "profile_log_columns", "unmatched_plays",
]

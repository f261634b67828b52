"""Star-schema builders: songs, artists, the songplays fact, users and time.

These are pure DataFrame functions.  ``plans.load`` calls them against the
stored tables of a warehouse; the reports call them directly on the inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.functions.keys import surrogate_key
from playstar.functions.timecols import calendar_parts, from_epoch_ms
from playstar.operators.checks import guard_rules, run_guarded
from playstar.operators.cleaning import filter_events, project
from playstar.operators.dedupe import asc, dedupe, distinct_rows, latest_per_key
from playstar.operators.joins import lookup, lookup_unique, new_rows, one_per_key, song_lookup
from playstar.operators.loads import insert_new, merge_latest, upsert
from playstar.operators.sequence import numbered_rows
from playstar.plans.staging import clean_logs, clean_page, clean_songs
from playstar.schemas import PLAY_PAGE, SONGPLAYS, USERS
from playstar.sources.inputs import read_input

FACT_KEY = ("start_time", "user_id", "session_id")
# Tie order among plays sharing the fact's unique key.
FACT_PREFER = ("level", "song_id", "artist_id", "location", "user_agent", "song", "artist", "length")
FACT_COLUMNS = SONGPLAYS.columns
# What a play's song is looked up by.
SOUGHT = ("song", "artist", "length")
USER_COLUMNS = USERS.columns
STATE_COLUMNS = USER_COLUMNS + ["start_time"]


# ---------------------------------------------------------------- songs, artists

def songs_frame(clean_catalog: DataFrame) -> DataFrame:
    """One row per song_id: the row smallest by (title, artist_id, year,
    duration), ascending in code-point order with NULLs last."""
    rows = clean_catalog.select("song_id", "title", "artist_id", "year", "duration")
    return dedupe(rows, ["song_id"], ["title", "artist_id", "year", "duration"])


def artists_frame(clean_catalog: DataFrame) -> DataFrame:
    """One row per artist_id with the ``artist_`` prefix dropped: the row
    smallest by (name, location, latitude, longitude)."""
    rows = project(clean_catalog, {
        "artist_id": "artist_id", "name": "artist_name", "location": "artist_location",
        "latitude": "artist_latitude", "longitude": "artist_longitude",
    })
    return dedupe(rows, ["artist_id"], ["name", "location", "latitude", "longitude"])


def insert_new_songs(stored: DataFrame, clean_catalog: DataFrame,
                     one_per_key: bool = True) -> DataFrame:
    """Song rows to append: one per id not yet stored.

    ``one_per_key=False`` keeps every distinct row of a new id instead, so
    conflicting catalogue rows insert the id more than once.
    """
    rows = clean_catalog.select("song_id", "title", "artist_id", "year", "duration")
    if not one_per_key:
        return new_rows(distinct_rows(rows), stored, ["song_id"])
    return insert_new(stored, rows, ["song_id"], ["title", "artist_id", "year", "duration"])


def insert_new_artists(stored: DataFrame, clean_catalog: DataFrame,
                       one_per_key: bool = True) -> DataFrame:
    """Artist rows to append: one per id not yet stored (``one_per_key=False``
    keeps every distinct attribute combination, as :func:`insert_new_songs`)."""
    if not one_per_key:
        rows = project(clean_catalog, {
            "artist_id": "artist_id", "name": "artist_name", "location": "artist_location",
            "latitude": "artist_latitude", "longitude": "artist_longitude"})
        return new_rows(distinct_rows(rows), stored, ["artist_id"])
    return new_rows(artists_frame(clean_catalog), stored, ["artist_id"])


# ---------------------------------------------------------------- plays and fact

def play_events(clean_log: DataFrame, page: str | None = PLAY_PAGE) -> DataFrame:
    """Clean log rows of one page (``None`` keeps every page)."""
    return filter_events(clean_log, page)


def match_candidates(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(title, name, duration) → (song_id, artist_id) of the loaded dimensions."""
    return song_lookup(songs.select("song_id", "title", "artist_id", "duration"),
                       artists.select("artist_id", "name"))


def sought_songs(candidates: DataFrame) -> DataFrame:
    """The song that :func:`match_songs` finds for each title, artist name and duration."""
    return one_per_key(candidates, ["title", "name", "duration"], ["song_id", "artist_id"])


def match_songs(plays: DataFrame, songs: DataFrame, artists: DataFrame,
                default: Column | None = None) -> DataFrame:
    """Add song_id and artist_id where song, artist and length equal a song's
    title, its artist's name and its duration exactly.  NULL never matches;
    among several matches the smallest (song_id, artist_id) wins."""
    return lookup(plays, match_candidates(songs, artists),
                  on={"song": "title", "artist": "name", "length": "duration"},
                  take=["song_id", "artist_id"], default=default)


def fact_candidates(clean_log: DataFrame, songs: DataFrame, artists: DataFrame,
                    page: str | None = PLAY_PAGE, carry: Sequence[str] = ()) -> DataFrame:
    """Matched plays renamed to fact columns, still holding copies."""
    return as_candidates(clean_log, lambda plays: match_songs(plays, songs, artists), page, carry)


def as_candidates(clean_log: DataFrame, match: Callable[[DataFrame], DataFrame], page: str | None,
                  carry: Sequence[str]) -> DataFrame:
    """:func:`fact_candidates` with any way to find the songs of plays."""
    plays = play_events(clean_log, page).select(
        "ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist", "length",
        *carry)
    return match(plays).select(
        from_epoch_ms("ts").alias("start_time"),
        F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), "song", "artist", "length", "ts", *carry)


def fact_rows(clean_log: DataFrame, songs: DataFrame, artists: DataFrame,
              page: str | None = PLAY_PAGE, arrival: Sequence[str] = (),
              keys: Sequence[str] = FACT_KEY, also: Sequence[str] = ()) -> DataFrame:
    """One row per (start_time, user_id, session_id), the smallest by the
    fact tie order; without songplay_id.  Keeps ``ts`` for numbering.

    ``arrival`` columns (such as the source file name) order the candidates
    before the tie order, so rows from an earlier file win: several files
    processed together give the same rows as one file at a time.  ``keys``
    may name another set of columns to deduplicate on (for example all play
    columns but the session, which merges sessions and can break the unique
    key); the default is the fact's unique key.  ``also`` keeps more columns of
    the play, such as those its song is looked up by.
    """
    return one_per_play(fact_candidates(clean_log, songs, artists, page, arrival), arrival, keys, also)


def fact_rows_from(clean_log: DataFrame, sought: DataFrame, page: str | None = PLAY_PAGE,
                   arrival: Sequence[str] = (), also: Sequence[str] = ()) -> DataFrame:
    """:func:`fact_rows` with the songs as :func:`sought_songs` gives them."""
    match = lambda plays: lookup_unique(plays, sought, on={"song": "title", "artist": "name", "length": "duration"},
                                        take=["song_id", "artist_id"])
    return one_per_play(as_candidates(clean_log, match, page, arrival), arrival, also=also)


def one_per_play(cands: DataFrame, arrival: Sequence[str] = (), keys: Sequence[str] = FACT_KEY,
                 also: Sequence[str] = ()) -> DataFrame:
    """The candidates that :func:`fact_rows` keeps."""
    prefer = [c for c in (*arrival, *FACT_PREFER) if c not in keys]
    kept = dedupe(cands, list(keys), prefer)
    return kept.select(*[c for c in FACT_COLUMNS if c != "songplay_id"], "ts", *also)


def number_fact(rows: DataFrame, start: int = 1, as_long: bool = False) -> DataFrame:
    """:func:`numbered_fact_rows` without the row count."""
    return numbered_fact_rows(rows, start, as_long)[0]


def numbered_fact_rows(rows: DataFrame, start: int = 1, as_long: bool = False,
                       num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number rows n = start, start+1, ... by the unique key and build
    songplay_id from the digits of n followed by the digits of ts.

    ``as_long`` casts the id to BIGINT, which overflows (fails under ANSI
    mode) once n has more than about six digits with 13-digit event times.
    Columns that the fact doesn't have are kept behind its own.
    """
    numbered, total = numbered_rows(rows, list(FACT_KEY), start=start, name="_n", num_partitions=num_partitions)
    key = surrogate_key("_n", "ts")
    return numbered.select((key.cast("long") if as_long else key).alias("songplay_id"),
                           *[c for c in FACT_COLUMNS if c != "songplay_id"],
                           *[c for c in rows.columns if c not in (*FACT_COLUMNS, "ts")]), total


def new_fact_rows(rows: DataFrame, stored_fact: DataFrame | None) -> DataFrame:
    """Plays whose unique key is not stored yet."""
    return rows if stored_fact is None else new_rows(rows, stored_fact, list(FACT_KEY))


# ---------------------------------------------------------------- users

def newest_order() -> list[Column]:
    """Tie order for "newest" user rows after the largest start_time."""
    return [F.col("level").desc_nulls_last(), asc("first_name"), asc("last_name"), asc("gender")]


def user_rows(clean_log: DataFrame, page: str | None = PLAY_PAGE) -> DataFrame:
    """Batch user rows from play events, in the state's columns."""
    return project(play_events(clean_log, page), {
        "user_id": "userId", "first_name": "firstName", "last_name": "lastName",
        "gender": "gender", "level": "level", "start_time": "ts",
    })


def compact_state(state: DataFrame) -> DataFrame:
    """Newest row per user: largest start_time, then level descending, then
    names and gender ascending with NULLs last."""
    return latest_per_key(state.select(*STATE_COLUMNS), ["user_id"], "start_time", newest_order())


def merge_users(users_before: DataFrame, state: DataFrame, batch_rows: DataFrame
                ) -> tuple[DataFrame, DataFrame]:
    """Return (users after the load, new state).

    The new state is the newest row per user over state and batch.  Known
    users keep every value except level, which takes the newest level when
    first name, last name and gender are non-NULL and equal and both levels
    are non-NULL and differ.  New users get their newest row.
    """
    new_state = newer_state(state, batch_rows)
    return updated_users(users_before, new_state), new_state


def newer_state(state: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """The new state of :func:`merge_users`."""
    return merge_latest(state.select(*STATE_COLUMNS), batch_rows, ["user_id"], "start_time", newest_order())


def updated_users(users_before: DataFrame, new_state: DataFrame) -> DataFrame:
    """The users of :func:`merge_users`, given the new state."""
    return upsert(users_before.select(*USER_COLUMNS), new_state.select(*USER_COLUMNS),
                  ["user_id"], "level", ["first_name", "last_name", "gender"])


# ---------------------------------------------------------------- time

def time_rows(fact: DataFrame) -> DataFrame:
    """One row per distinct start_time with its calendar parts."""
    return fact.select("start_time").distinct().select("start_time", *calendar_parts("start_time"))


def insert_new_times(stored_time: DataFrame | None, fact: DataFrame) -> DataFrame:
    rows = time_rows(fact)
    return rows if stored_time is None else new_rows(rows, stored_time, ["start_time"])


# ---------------------------------------------------------------- from inputs

class StarInputs:
    """Cleaned inputs and the dimension frames derived from them, built once
    per job from a source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.raw_logs = read_input(spark, source_dir, "log_events")
        self.raw_songs = read_input(spark, source_dir, "song_records")
        self.logs = clean_logs(self.raw_logs)
        self.catalog = clean_songs(self.raw_songs)
        self.songs = songs_frame(self.catalog)
        self.artists = artists_frame(self.catalog)

    def state(self) -> DataFrame:
        return read_input(self.spark, self.source_dir, "listener_state")

    def plays(self, page: str | None = PLAY_PAGE) -> DataFrame:
        """Cleaned rows of one page (all pages for ``None``)."""
        return self.logs if page is None else clean_page(self.raw_logs, page)

    def fact(self, page: str | None = PLAY_PAGE) -> DataFrame:
        """The fact rows without songplay_id (plus ts)."""
        return fact_rows(self.plays(page), self.songs, self.artists, page)

    def numbered_fact(self, page: str | None = PLAY_PAGE) -> DataFrame:
        """The numbered fact; a play that breaks a rule of the table fails the
        same pass that computes the rows."""
        rows = guard_rules(self.fact(page), SONGPLAYS.required, SONGPLAYS.max_lengths)
        return run_guarded(lambda: number_fact(rows), "songplays load")

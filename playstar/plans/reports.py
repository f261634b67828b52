"""Listening reports over the songplays fact.

Each job builds the fact from the inputs exactly as the songplays load does
(without numbering, which the reports do not need) and aggregates it.  All
aggregations are hash aggregations with a map-side partial step, so a hot
user, song or location is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstar.functions.timecols import calendar_parts, day_of_week_sunday0, iso_week_monday
from playstar.operators.ordered import with_previous
from playstar.operators.ranking import top_k_per_group, top_k_with_ties
from playstar.plans import star
from playstar.plans.star import StarInputs


def _fact(spark: SparkSession, source_dir: str) -> tuple[StarInputs, DataFrame]:
    inputs = StarInputs(spark, source_dir)
    return inputs, inputs.fact()


def _paid(c: str = "level"):
    return F.col(c) == F.lit("paid")


# ------------------------------------------------------------ per listener / session

def user_listening_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listener: plays, sessions, distinct songs, paid plays, first and last play."""
    _, fact = _fact(spark, source_dir)
    return fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("session_id").alias("sessions"),
        F.countDistinct("song_id").alias("songs"),
        F.count_if(_paid()).alias("paid_plays"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"))


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (user, app session): start, end, span, plays, matched plays, songs."""
    _, fact = _fact(spark, source_dir)
    agg = fact.groupBy("user_id", "session_id").agg(
        F.min("start_time").alias("session_start"),
        F.max("start_time").alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
        F.count("song_id").alias("matched"),
        F.countDistinct("song_id").alias("songs"))
    return agg.select("user_id", "session_id", "session_start", "session_end",
                      F.timestamp_diff("MILLISECOND", "session_start", "session_end")
                      .alias("span_ms"), "plays", "matched", "songs")


def repeat_listens(spark: SparkSession, source_dir: str) -> DataFrame:
    """User and song pairs played more than once, with first and last play."""
    _, fact = _fact(spark, source_dir)
    return (fact.where(F.col("song_id").isNotNull())
            .groupBy("user_id", "song_id").agg(
                F.count(F.lit(1)).alias("plays"),
                F.countDistinct("session_id").alias("sessions"),
                F.min("start_time").alias("first_play"),
                F.max("start_time").alias("last_play"))
            .where("plays >= 2"))


# ------------------------------------------------------------ time of day / calendar

def plays_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays, listeners and paid plays by hour of day."""
    _, fact = _fact(spark, source_dir)
    return fact.groupBy(F.hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.count_if(_paid()).alias("paid_plays"))


def plays_by_weekday_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and listeners by day of week (Sunday = 0) and level."""
    _, fact = _fact(spark, source_dir)
    return fact.groupBy(day_of_week_sunday0("start_time").alias("weekday"), "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"))


def daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily plays, listeners, sessions and paid share."""
    _, fact = _fact(spark, source_dir)
    return fact.groupBy(F.to_date("start_time").alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("user_id", "session_id").alias("sessions"),
        (F.count_if(_paid()) / F.count(F.lit(1))).cast("double").alias("paid_share"))


def match_rate_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily share of plays the exact catalogue lookup resolves."""
    _, fact = _fact(spark, source_dir)
    return fact.groupBy(F.to_date("start_time").alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count("song_id").alias("matched"),
        (F.count("song_id") / F.count(F.lit(1))).cast("double").alias("match_rate"))


def _first_dates(fact: DataFrame) -> DataFrame:
    return fact.groupBy("user_id").agg(F.min("start_time").alias("_first"))


def new_vs_returning_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date, listeners playing for the first time and listeners returning."""
    _, fact = _fact(spark, source_dir)
    active = fact.select("user_id", F.to_date("start_time").alias("play_date")).distinct()
    first = _first_dates(fact).select("user_id", F.to_date("_first").alias("first_date"))
    return (active.join(first, "user_id")
            .groupBy("play_date").agg(
                F.count_if(F.col("play_date") == F.col("first_date")).alias("new_users"),
                F.count_if(F.col("play_date") > F.col("first_date")).alias("returning_users")))


def weekly_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the listeners who first played in a week, how many play in each later week."""
    _, fact = _fact(spark, source_dir)
    weeks = fact.select("user_id", iso_week_monday("start_time").alias("week")).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (weeks.join(cohorts, "user_id")
              .select("cohort_week",
                      (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
                      "user_id"))
    counts = active.groupBy("cohort_week", "week_offset").agg(
        F.count(F.lit(1)).alias("active_users"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "active_users")


# ------------------------------------------------------------ where and how

def plays_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays, listeners and paying listeners per reported location."""
    _, fact = _fact(spark, source_dir)
    return fact.groupBy("location").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct(F.when(_paid(), F.col("user_id"))).alias("paid_listeners"))


def plays_by_user_agent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays, listeners and sessions per client user-agent string."""
    _, fact = _fact(spark, source_dir)
    return fact.groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("user_id", "session_id").alias("sessions"))


def listening_time_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listening hours (catalogue durations of matched plays) and plays by level."""
    inputs, fact = _fact(spark, source_dir)
    durations = inputs.songs.select("song_id", F.col("duration").alias("_dur"))
    joined = fact.join(durations, "song_id", "left")
    return joined.groupBy("level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count("song_id").alias("matched_plays"),
        (F.coalesce(F.sum(F.when(F.col("song_id").isNotNull(), F.col("_dur"))), F.lit(0.0))
         / F.lit(3600.0)).cast("double").alias("listened_hours"),
        F.countDistinct("user_id").alias("listeners"))


def plays_by_release_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays of catalogue songs by release decade; year 0 or NULL is unknown."""
    inputs, fact = _fact(spark, source_dir)
    years = inputs.songs.select("song_id", "year")
    joined = fact.where(F.col("song_id").isNotNull()).join(years, "song_id", "left")
    decade = F.when(F.col("year").isNull() | (F.col("year") == 0), F.lit(None).cast("int")) \
        .otherwise((F.floor(F.col("year") / 10) * 10).cast("int"))
    return joined.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("song_id").alias("songs"),
        F.countDistinct("user_id").alias("listeners"))


# ------------------------------------------------------------ charts

def top_songs(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """Songs ranked by plays, top ``k`` with every song tied at the cut."""
    inputs, fact = _fact(spark, source_dir)
    counts = (fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")))
    ranked = top_k_with_ties(counts, "plays", k)
    names = (inputs.songs.select("song_id", "title", "artist_id")
             .join(inputs.artists.select("artist_id", F.col("name").alias("artist_name")),
                   "artist_id", "left"))
    return ranked.join(names, "song_id", "left").select(
        "song_id", "title", "artist_name", "plays", "listeners", F.col("rank").cast("int"))


def top_artists(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """Artists ranked by plays with listeners and songs, top ``k`` with ties."""
    inputs, fact = _fact(spark, source_dir)
    counts = (fact.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("song_id").alias("songs")))
    ranked = top_k_with_ties(counts, "plays", k)
    return ranked.join(inputs.artists.select("artist_id", "name"), "artist_id", "left").select(
        "artist_id", "name", "plays", "listeners", "songs", F.col("rank").cast("int"))


def top_songs_per_location(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most played songs per location, ties included."""
    _, fact = _fact(spark, source_dir)
    counts = (fact.where(F.col("song_id").isNotNull()).groupBy("location", "song_id")
              .agg(F.count(F.lit(1)).alias("plays")))
    return top_k_per_group(counts, ["location"], "plays", k).select(
        "location", "song_id", "plays", F.col("rank").cast("int"))


def song_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often one song directly follows another within a session."""
    _, fact = _fact(spark, source_dir)
    # start_time is unique within a (user, session) because it is part of
    # the fact's unique key, so it orders a session's plays totally.  The
    # previous play is found per (user, session, day) with day boundaries
    # carried by per-day summaries, so one huge session is not one task.
    rows = fact.select("user_id", "session_id", "start_time", "song_id")
    prev = with_previous(rows, ["user_id", "session_id"], "start_time",
                         F.to_date("start_time"), ["song_id"])
    pairs = prev.select("user_id", F.col("prev_song_id").alias("from_song_id"),
                        F.col("song_id").alias("to_song_id"))
    return (pairs.where(F.col("from_song_id").isNotNull() & F.col("to_song_id").isNotNull())
            .groupBy("from_song_id", "to_song_id").agg(
                F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("listeners")))


def skip_rate_by_song(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per matched song: plays, plays followed by another play in the same
    session, and skips, the followed plays whose next play started before
    the song's catalogue duration had elapsed; skip_rate = skips / followed."""
    inputs, fact = _fact(spark, source_dir)
    rows = fact.select("user_id", "session_id", "start_time", "song_id")
    prev = with_previous(rows, ["user_id", "session_id"], "start_time",
                         F.to_date("start_time"), ["song_id", "start_time"])
    # Each play with a predecessor in its session is the "next play" of that
    # predecessor; the outcome is credited to the predecessor's song.
    durations = inputs.songs.select(F.col("song_id").alias("prev_song_id"),
                                    F.col("duration").alias("_dur"))
    followed = (prev.where(F.col("prev_song_id").isNotNull())
                .join(durations, "prev_song_id", "left")
                .select(F.col("prev_song_id").alias("song_id"),
                        (F.timestamp_diff("MILLISECOND", F.col("prev_start_time"),
                                          F.col("start_time")) < F.col("_dur") * 1000)
                        .alias("_skip")))
    outcome = followed.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("followed"), F.count_if(F.col("_skip")).alias("skips"))
    plays = (rows.where(F.col("song_id").isNotNull()).groupBy("song_id")
             .agg(F.count(F.lit(1)).alias("plays")))
    agg = plays.join(outcome, "song_id", "left").na.fill(0, ["followed", "skips"])
    return agg.select("song_id", "plays", "followed", "skips",
                      F.when(F.col("followed") > 0, F.col("skips") / F.col("followed"))
                      .cast("double").alias("skip_rate"))


# ------------------------------------------------------------ denormalised fact

def star_join_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each play with its song, artist, user and time attributes."""
    from playstar.operators.joins import star_join

    inputs = StarInputs(spark, source_dir)
    fact = inputs.numbered_fact()
    state = inputs.state()
    users, _ = star.merge_users(star.compact_state(state).select(*star.USER_COLUMNS), state,
                                star.user_rows(inputs.logs))
    # The time dimension holds every start time of the fact, and its parts
    # are functions of start_time, so they are computed in place instead of
    # joining the fact to a table as large as itself.
    return star_join(fact, [
        (inputs.songs, "song_id", {"title": "song_title", "year": "song_year",
                                   "duration": "song_duration"}),
        (inputs.artists, "artist_id", {"name": "artist_name", "location": "artist_location",
                                       "latitude": "artist_latitude",
                                       "longitude": "artist_longitude"}),
        (users, "user_id", {"first_name": "user_first_name", "last_name": "user_last_name",
                            "gender": "user_gender", "level": "user_level"}),
    ]).select("*", *calendar_parts("start_time"))

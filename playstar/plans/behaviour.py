"""Listener behaviour from the cleaned event log: page usage, request
outcomes, level history and conversions, cancellations, upgrade funnel and
advert exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstar.functions.timecols import from_epoch_ms, utc_date_of_ms
from playstar.operators.ordered import with_position, with_previous
from playstar.plans.staging import clean_logs, clean_page
from playstar.schemas import PLAY_PAGE
from playstar.sources.inputs import read_input

CANCEL_PAGE = "Cancellation Confirmation"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"
ADVERT_PAGE = "Roll Advert"
LOGGED_IN = "Logged In"
WEEK_MS = 7 * 24 * 3600 * 1000


def _logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_logs(read_input(spark, source_dir, "log_events"))


def page_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events, users and sessions per (page, level) of signed-in usage."""
    logs = _logs(spark, source_dir)
    return logs.groupBy("page", "level").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("userId").alias("users"),
        F.countDistinct("userId", "sessionId").alias("sessions"))


def http_status_by_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per (page, method, status) of the raw log, logged-out included."""
    raw = read_input(spark, source_dir, "log_events")
    return raw.groupBy("page", "method", "status").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~F.col("auth").eqNullSafe(F.lit(LOGGED_IN))).alias("logged_out"))


def _page(spark: SparkSession, source_dir: str, page: str) -> DataFrame:
    """Cleaned rows of one page; the page test reaches the Parquet scan."""
    return clean_page(read_input(spark, source_dir, "log_events"), page)


def _first_event(rows: DataFrame, ts_name: str, level_name: str) -> DataFrame:
    """Per user: the smallest ts and the level of that row, 'paid' over 'free'
    (greatest level) when tied rows disagree."""
    return rows.groupBy("userId", "ts").agg(F.max("level").alias("level")).groupBy("userId").agg(
        F.min("ts").alias(ts_name), F.min_by("level", "ts").alias(level_name))


def churned_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listeners who cancelled: when, their level then, and their plays before."""
    churn = _first_event(_page(spark, source_dir, CANCEL_PAGE), "churned_at", "level")
    plays = _page(spark, source_dir, PLAY_PAGE).select("userId", "ts", "sessionId")
    before = (plays.join(churn.select("userId", "churned_at"), "userId")
              .where(F.col("ts") < F.col("churned_at"))
              .groupBy("userId").agg(
                  F.countDistinct("ts", "sessionId").alias("plays"),
                  F.countDistinct(utc_date_of_ms("ts")).alias("active_days")))
    return churn.join(before, "userId", "left").select(
        F.col("userId").alias("user_id"), "churned_at", "level",
        F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"))


def upgrade_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """For listeners who viewed the upgrade page: did they submit an upgrade
    within seven days of their first view."""
    views = _first_event(_page(spark, source_dir, UPGRADE_PAGE), "first_view", "level_at_view")
    submits = _page(spark, source_dir, SUBMIT_UPGRADE_PAGE).select("userId", "ts")
    within = (submits.join(views.select("userId", "first_view"), "userId")
              .where((F.col("ts") >= F.col("first_view"))
                     & (F.col("ts") <= F.col("first_view") + F.lit(WEEK_MS)))
              .groupBy("userId").agg(F.min("ts").alias("first_submit")))
    return views.join(within, "userId", "left").select(
        F.col("userId").alias("user_id"), "first_view", "first_submit",
        F.col("first_submit").isNotNull().alias("converted"), "level_at_view")


def advert_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per free listener and day: adverts shown against songs played."""
    logs = _logs(spark, source_dir)
    rows = logs.where((F.col("level") == F.lit("free"))
                      & F.col("page").isin(ADVERT_PAGE, PLAY_PAGE))
    return rows.groupBy(F.col("userId").alias("user_id"), utc_date_of_ms("ts").alias("day")).agg(
        F.count_if(F.col("page") == F.lit(ADVERT_PAGE)).alias("adverts"),
        F.count_if(F.col("page") == F.lit(PLAY_PAGE)).alias("plays"))


def level_history(logs: DataFrame) -> DataFrame:
    """Free and paid periods per user rebuilt from play events.

    Each (user, ts) counts once with its greatest level.  A period is a
    maximal run of consecutive plays with the same level; valid_to is the
    first play of the next period.  Runs are found per (user, day) with the
    day boundary carried by a per-day summary, so a very active listener is
    spread over many tasks.
    """
    points = (logs.where((F.col("page") == F.lit(PLAY_PAGE)) & F.col("level").isNotNull())
              .groupBy(F.col("userId").alias("user_id"), "ts")
              .agg(F.max("level").alias("level")))
    day = utc_date_of_ms("ts")
    prev = with_previous(points, ["user_id"], "ts", day, ["level"])
    placed = with_position(prev, ["user_id"], "ts", day, "pos")
    starts = placed.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
    w = Window.partitionBy("user_id").orderBy("ts")
    return starts.select(
        "user_id", "level", F.col("ts").alias("valid_from"),
        F.lead("ts").over(w).alias("valid_to"),
        (F.coalesce(F.lead("pos").over(w), F.col("pos_total") + 1) - F.col("pos"))
        .cast("long").alias("plays"))


def user_level_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listener's free and paid periods, which the users table does not keep."""
    return level_history(_page(spark, source_dir, PLAY_PAGE))


def level_conversions_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily number of free-to-paid, paid-to-free and other level changes."""
    periods = level_history(_page(spark, source_dir, PLAY_PAGE))
    w = Window.partitionBy("user_id").orderBy("valid_from")
    changes = (periods.select("valid_from", "level", F.lag("level").over(w).alias("from_level"))
               .where(F.col("from_level").isNotNull()))
    up = (F.col("from_level") == "free") & (F.col("level") == "paid")
    down = (F.col("from_level") == "paid") & (F.col("level") == "free")
    return changes.groupBy(utc_date_of_ms("valid_from").alias("change_date")).agg(
        F.count_if(up).alias("upgrades"), F.count_if(down).alias("downgrades"),
        F.count_if(~up & ~down).alias("other"))


def user_level_scd(spark: SparkSession, source_dir: str) -> DataFrame:
    """The users dimension with history: one row per level period of each
    listener who played, with the listener's stored names and gender and
    the period's validity range (``valid_to`` NULL and ``is_current`` true
    for the open period).  Joins a play to the level its user had then,
    which the users table, keeping only the current level, cannot."""
    from playstar.plans import star

    logs = _page(spark, source_dir, PLAY_PAGE)
    state = read_input(spark, source_dir, "listener_state")
    users, _ = star.merge_users(star.compact_state(state).select(*star.USER_COLUMNS), state,
                                star.user_rows(logs))
    periods = level_history(logs)
    return periods.join(users.select("user_id", "first_name", "last_name", "gender"), "user_id",
                        "left").select(
        "user_id", "first_name", "last_name", "gender", "level",
        from_epoch_ms("valid_from").alias("valid_from"),
        from_epoch_ms("valid_to").alias("valid_to"),
        F.col("valid_to").isNull().alias("is_current"))


# Pages of a visit that make up its path.
PATH_LENGTH = 5


def session_page_paths(spark: SparkSession, source_dir: str, length: int = PATH_LENGTH
                       ) -> DataFrame:
    """The most common ways a visit starts: per app session the first
    ``length`` pages in event order joined with ' > ', counted over sessions
    and listeners.  Only the first pages of each session are kept before
    the shuffle, so a very long session costs no more than a short one.  A
    page that was delivered again counts once."""
    logs = _logs(spark, source_dir).select("userId", "sessionId", "ts", "itemInSession", "page").distinct()
    order = [F.col("ts"), F.col("itemInSession").try_cast("int").asc_nulls_last(),
             F.col("page").asc_nulls_last()]
    w = Window.partitionBy("userId", "sessionId").orderBy(*order)
    first = (logs.withColumn("_step", F.row_number().over(w))
             .where(F.col("_step") <= length))
    paths = first.groupBy("userId", "sessionId").agg(
        F.sort_array(F.collect_list(F.struct("_step", F.coalesce("page", F.lit("?"))
                                             .alias("page")))).alias("_steps"))
    joined = paths.select("userId", F.array_join(F.col("_steps.page"), " > ").alias("path"),
                          F.size("_steps").alias("steps"))
    return joined.groupBy("path", "steps").agg(
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("userId").alias("listeners"))

"""What the feeds deliver: catalogue growth, JSON keys, and load on the service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstar.functions.timecols import from_epoch_ms
from playstar.operators.cleaning import blank_to_null, drop_null_keys
from playstar.operators.ordered import running_total, with_previous
from playstar.plans.ingest import LOG_PREFIX, SONG_PREFIX
from playstar.plans.staging import SONG_KEYS, clean_page
from playstar.schemas import PLAY_PAGE, STAGING_LOGS, STAGING_SONGS
from playstar.sources.inputs import read_input
from playstar.sources.json_ingest import parse_objects

DAY_MS = 24 * 3600 * 1000
SLICE_MS = 60 * 1000
BLOCK_ITEMS = 1000


def artist_catalog_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Songs and artists delivered for the first time, per date of the catalogue files.

    A date whose files bring nothing new has zeros.
    """
    dated = read_input(spark, source_dir, "song_deliveries").select(
        *SONG_KEYS, F.to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})-songs", 1)).alias("file_date"))
    ids = drop_null_keys(blank_to_null(dated), SONG_KEYS).select("file_date", F.explode(F.array(*[
        F.struct(F.lit(key).alias("kind"), F.col(key).alias("id")) for key in SONG_KEYS])).alias("found"))
    first = ids.groupBy("found").agg(F.min("file_date").alias("file_date")).groupBy("file_date").agg(
        F.count_if(F.col("found.kind") == "song_id").alias("new_songs"),
        F.count_if(F.col("found.kind") == "artist_id").alias("new_artists"))
    return dated.select("file_date").distinct().join(first, "file_date", "left").na.fill(0)


def _staging_column(feed: Column, key: Column) -> Column:
    """The staging column that a JSON key is meant for, whatever its case."""
    def of(columns: list[str]) -> Column:
        return F.create_map(*[F.lit(x) for c in columns for x in (c.lower(), c)])[F.lower(key)]
    return F.when(feed == "log", of(STAGING_LOGS.columns)).otherwise(of(STAGING_SONGS.columns))


def json_key_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level keys and value types of the raw lines, and whether staging loads them.

    Shows a key that the app renamed or retyped before its column turns NULL.
    """
    feed = F.when(F.col("path").startswith(LOG_PREFIX), "log").when(F.col("path").startswith(SONG_PREFIX), "song")
    lines = read_input(spark, source_dir, "json_lines").select("path", "body", feed.alias("feed")).where(
        F.col("feed").isNotNull())
    parsed, is_object = parse_objects(lines)
    pairs = parsed.where(is_object).select("feed", "path", F.variant_get("_v", "$[0]", "variant").alias("_line")) \
        .lateralJoin(spark.tvf.variant_explode(F.col("_line").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    value_type = (F.when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind))
                  .otherwise("number"))
    counted = pairs.groupBy("feed", F.col("key").alias("key_name"), value_type.alias("value_type")).agg(
        F.count("*").alias("n_lines"), F.min("path").alias("first_path"), F.max("path").alias("last_path"))
    return counted.withColumn("column_name", _staging_column(F.col("feed"), F.col("key_name"))).withColumn(
        "loads", F.coalesce(F.col("column_name") == F.col("key_name"), F.lit(False)))


def play_stretches(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each play runs, in epoch milliseconds, cut at midnight so that days can be searched apart."""
    logs = clean_page(read_input(spark, source_dir, "log_events").select(
        "ts", "userId", "sessionId", "length", "page"), PLAY_PAGE)
    plays = logs.groupBy("ts", "userId", "sessionId").agg(F.max("length").alias("length")).where("length > 0")
    midnight = lambda ms: ms - F.pmod(ms, F.lit(DAY_MS))
    until = F.col("ts") + F.ceil("length") * 1000
    days = plays.withColumn("until", until).withColumn(
        "day", F.explode(F.sequence(midnight(F.col("ts")), midnight(F.col("until") - 1), F.lit(DAY_MS).cast("long"))))
    return days.select("userId", "sessionId", "day", F.greatest("ts", "day").alias("start"),
                       F.least(F.col("until"), F.col("day") + DAY_MS).alias("end"))


def _changes(stretches: DataFrame, *keys: str) -> DataFrame:
    """By how much the number of running stretches changes at each moment."""
    return stretches.select(*keys, F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("c")).select(*keys, "c.*").groupBy(
        *keys, "at").agg(F.sum("change").alias("change"))


def peak_concurrent_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the most songs playing at one moment, and the first such moment.

    The running total is kept per minute, so a busy day is spread over many tasks.
    """
    moments = _changes(play_stretches(spark, source_dir), "day").withColumn(
        "minute", F.floor((F.col("at") - F.col("day")) / SLICE_MS))
    playing = running_total(moments, ["day"], "minute", "at", "change")
    best = playing.groupBy("day").agg(F.max(F.struct(
        F.col("total").alias("peak"), (-F.col("at")).alias("back"))).alias("top"))
    return best.select(F.to_date(from_epoch_ms("day")).alias("play_date"), F.col("top.peak").alias("peak"),
                       from_epoch_ms(-F.col("top.back")).alias("peak_at"))


def shared_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listeners with several sessions playing at once, which hints at a shared login.

    Overlapping plays of one session are merged first, so that they count once.
    """
    session = ["userId", "sessionId", "day"]
    in_order = Window.partitionBy(*session).orderBy("start", "end")
    until_now = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = play_stretches(spark, source_dir).withColumn(
        "fresh", F.when(F.col("start") <= until_now, 0).otherwise(1))
    merged = fresh.withColumn("part", F.sum("fresh").over(in_order)).groupBy(*session, "part").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    by_time = Window.partitionBy("userId", "day").orderBy("at")
    playing = _changes(merged, "userId", "day").select(
        "userId", "at", F.sum("change").over(by_time).alias("sessions"), F.lead("at").over(by_time).alias("next"))
    found = playing.where("sessions >= 2").groupBy("userId").agg(
        F.max(F.struct("sessions", (-F.col("at")).alias("back"))).alias("top"),
        F.sum(F.col("next") - F.col("at")).alias("overlap_ms"))
    return found.select(F.col("userId").alias("user_id"), F.col("top.sessions").alias("max_sessions"),
                        from_epoch_ms(-F.col("top.back")).alias("max_at"), "overlap_ms")


def find_lost_log_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps in the numbers that each session gives its events: events that the feed lost.

    Neighbours are looked for within blocks of numbers, so a very long session is spread
    over many tasks.
    """
    items = read_input(spark, source_dir, "log_events").select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").try_cast("bigint").alias("item"), "ts").where(
        "session_id IS NOT NULL AND item >= 0").groupBy("session_id", "item").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    paired = with_previous(items, ["session_id"], "item", F.floor(F.col("item") / BLOCK_ITEMS), ["item", "last_ts"])
    first_lost = F.coalesce(F.col("prev_item") + 1, F.lit(0)).cast("long")
    return paired.withColumn("first_item", first_lost).where("item > first_item").select(
        "session_id", "first_item", (F.col("item") - 1).alias("last_item"),
        (F.col("item") - F.col("first_item")).alias("n_lost"),
        from_epoch_ms("prev_last_ts").alias("lost_after"), from_epoch_ms("first_ts").alias("lost_before"))

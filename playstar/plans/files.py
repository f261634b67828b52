"""The star schema from raw JSON files: log and song lines through staging.

A line that cannot load never stops the others.  It goes to the quarantine
table with its path, line number and reason, and is loaded nowhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.operators.cleaning import drop_null_keys
from playstar.plans.ingest import LOG_PREFIX, SONG_PREFIX, line_reason
from playstar.plans.load import StarLoader, _dimensions, _warehouse, new_batch
from playstar.plans.staging import LOG_KEYS, SONG_KEYS
from playstar.schemas import (
    BAD_LINES, PLAY_PAGE, SONGPLAYS, STAGING_LOGS, STAGING_SONGS,
)
from playstar.sources.inputs import read_input
from playstar.sources.json_ingest import parse_lines

MISSING_VALUE = "missing_value"
PLAY_COLUMNS = ("level", "location", "userAgent")


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every JSON file under ``folder``/log_data and ``folder``/song_data.

    Files are split between tasks, so lines carry no number.
    """
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
            .text([f"{folder}/{prefix}" for prefix in (LOG_PREFIX, SONG_PREFIX)])
            .select(F.regexp_extract("_metadata.file_path", f"((?:{LOG_PREFIX}|{SONG_PREFIX}).*)$", 1).alias("path"),
                    F.lit(None).cast("int").alias("line_no"), F.col("value").alias("body")))


def judged_events(lines: DataFrame) -> DataFrame:
    """Log lines in the staging columns; ``_reason`` tells why a line cannot load."""
    parsed = parse_lines(lines.where(F.col("path").startswith(LOG_PREFIX)), STAGING_LOGS.schema)
    has_keys, incomplete = F.lit(True), F.lit(False)
    for key in LOG_KEYS:
        has_keys = has_keys & F.col(key).isNotNull()
    for name in PLAY_COLUMNS:
        incomplete = incomplete | F.col(name).isNull()
    no_play = has_keys & F.col("page").eqNullSafe(F.lit(PLAY_PAGE)) & incomplete
    return parsed.withColumn("_reason", F.coalesce(line_reason(), F.when(no_play, F.lit(MISSING_VALUE))))


def load_lines(loader: StarLoader, lines: DataFrame, batch: str) -> None:
    """Load raw lines (``path``, ``line_no``, ``body``) on top of what is stored.

    Staging and quarantine hold this batch only.  New songs and artists are
    stored before the plays that may name them.
    """
    events = judged_events(lines)
    songs = parse_lines(lines.where(F.col("path").startswith(SONG_PREFIX)), STAGING_SONGS.schema)
    bad = [rows.where(F.col("_reason").isNotNull()).select("path", "line_no", F.col("_reason").alias("reason"))
           for rows in (events, songs)]
    good = [drop_null_keys(rows.where(F.col("_reason").isNull()), keys)
            for rows, keys in ((events, LOG_KEYS), (songs, SONG_KEYS))]
    loader.write_once(BAD_LINES.name, bad[0].unionByName(bad[1]), batch)
    loader.write_once(STAGING_LOGS.name, good[0], batch)
    loader.write_once(STAGING_SONGS.name, good[1], batch)

    logs, catalog = (loader.wh.read_write(spec.name, batch) for spec in (STAGING_LOGS, STAGING_SONGS))
    loader.load_songs(catalog, batch)
    loader.load_artists(catalog, batch)
    loader.load_users(logs, batch)
    loader.load_songplays(logs, batch)
    loader.load_time(batch)


def load_star_from_folder(spark: SparkSession, folder: str, warehouse: str,
                          batch: str | None = None) -> DataFrame:
    """Load the JSON files of ``folder`` into the star schema stored in ``warehouse``."""
    loader = StarLoader(_warehouse(spark, "load_star_from_folder", warehouse))
    loader.init_state(loader.wh.read_or_empty("listener_state"))
    load_lines(loader, file_lines(spark, folder), batch or new_batch())
    return loader.wh.read(SONGPLAYS.name)


def load_star_from_files(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                         batch: str | None = None) -> DataFrame:
    """Load all ``json_lines`` into the star schema, on top of the catalogue and
    the listener state that earlier loads left; returns the fact."""
    loader = StarLoader(_warehouse(spark, "load_star_from_files", warehouse))
    batch = batch or new_batch()
    _dimensions(loader, spark, source_dir, f"{batch}-catalog")
    loader.init_state(read_input(spark, source_dir, "listener_state"))
    load_lines(loader, read_input(spark, source_dir, "json_lines"), batch)
    return loader.wh.read(SONGPLAYS.name)

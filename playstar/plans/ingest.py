"""Raw-file jobs: source inventory, staging of the JSON log and song files,
and the quarantine report of log lines that would stop the load.

The raw files arrive as ``json_lines`` rows (path, line number, text).  A
path prefix selects the files; the prefix filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.operators.cleaning import drop_null_keys
from playstar.plans.load import INITIAL, _warehouse, new_batch
from playstar.plans.staging import LOG_KEYS, SONG_KEYS
from playstar.schemas import BAD_LINES, STAGING_LOGS, STAGING_SONGS
from playstar.sources.inputs import read_input
from playstar.sources.json_ingest import TOO_LONG, fail_on_bad_lines, parse_lines

LOG_PREFIX = "log_data/"
SONG_PREFIX = "song_data/"
# Character limits checked later by the users and songplays loads.
LOG_LENGTH_LIMITS = {"level": 4, "gender": 1}


def _lines(spark: SparkSession, source_dir: str, prefix: str) -> DataFrame:
    lines = read_input(spark, source_dir, "json_lines")
    return lines.where(F.col("path").startswith(prefix)) if prefix else lines


def list_source_files(spark: SparkSession, source_dir: str, prefix: str = "") -> DataFrame:
    """One row per raw file under ``prefix`` with its feed, line and byte counts."""
    lines = _lines(spark, source_dir, prefix)
    feed = (F.when(F.col("path").startswith(LOG_PREFIX), F.lit("log"))
            .when(F.col("path").startswith(SONG_PREFIX), F.lit("song"))
            .otherwise(F.lit("other")))
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("body") + 1).cast("long").alias("n_bytes")
    ).select("path", feed.alias("feed"), "n_lines", "n_bytes")


def parsed_log_lines(spark: SparkSession, source_dir: str, prefix: str = LOG_PREFIX) -> DataFrame:
    """Non-empty log lines parsed into the staging columns, with ``_reason``."""
    return parse_lines(_lines(spark, source_dir, prefix), STAGING_LOGS.schema)


def _stage(spark: SparkSession, source_dir: str, prefix: str, spec, keys, label: str,
           warehouse: str | None) -> DataFrame:
    parsed = parse_lines(_lines(spark, source_dir, prefix), spec.schema)
    rows = drop_null_keys(fail_on_bad_lines(parsed, f"{spec.name} load", keys[0]), keys)
    wh = _warehouse(spark, label, warehouse)
    wh.write(spec.name, rows.select(*spec.columns), INITIAL)
    return wh.read(spec.name)


def stage_event_logs(spark: SparkSession, source_dir: str, prefix: str = LOG_PREFIX,
                     warehouse: str | None = None, strict: bool = False) -> DataFrame:
    """Load the raw daily log files into the typed staging log.

    A malformed line, or one with a value that does not convert, goes to the
    quarantine table with its path, number and reason, and all others load.  With
    ``strict`` one such line fails the whole load, and nothing is written.
    """
    if strict:
        return _stage(spark, source_dir, prefix, STAGING_LOGS, LOG_KEYS, "stage_event_logs", warehouse)
    parsed = parsed_log_lines(spark, source_dir, prefix)
    wh = _warehouse(spark, "stage_event_logs", warehouse)
    wh.write(BAD_LINES.name, parsed.where("_reason IS NOT NULL").withColumn("reason", F.col("_reason")), new_batch())
    wh.write(STAGING_LOGS.name, drop_null_keys(parsed.where("_reason IS NULL"), LOG_KEYS), new_batch())
    return wh.read(STAGING_LOGS.name)


def stage_song_catalog(spark: SparkSession, source_dir: str, prefix: str = SONG_PREFIX,
                       warehouse: str | None = None) -> DataFrame:
    """Load the raw song files into the typed staging catalogue."""
    return _stage(spark, source_dir, prefix, STAGING_SONGS, SONG_KEYS, "stage_song_catalog",
                  warehouse)


def line_reason() -> Column:
    """Why a parsed log line would fail staging or a later length check, else NULL."""
    too_long = F.lit(False)
    for c, limit in LOG_LENGTH_LIMITS.items():
        too_long = too_long | F.coalesce(F.char_length(c) > F.lit(limit), F.lit(False))
    return F.coalesce(F.col("_reason"), F.when(too_long, F.lit(TOO_LONG)))


def bad_log_lines(parsed: DataFrame) -> DataFrame:
    """(path, line_no, reason) of every line that has a reason not to load."""
    return parsed.select("path", "line_no", line_reason().alias("reason")).where(
        F.col("reason").isNotNull())


def find_bad_log_lines(spark: SparkSession, source_dir: str, warehouse: str | None = None
                       ) -> DataFrame:
    """Quarantine report of raw log lines with the reason each is bad,
    written to a quarantine table."""
    bad = bad_log_lines(parsed_log_lines(spark, source_dir))
    wh = _warehouse(spark, "find_bad_log_lines", warehouse)
    path = f"{wh.root}/quarantine"
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

"""Staging: clean the typed event log and song catalogue.

Blank strings become NULL (values are otherwise kept untrimmed), the user id
is parsed as an integer, and rows without the keys the star schema needs are
removed.  One narrow stage per input: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.operators.cleaning import blank_to_null, drop_null_keys, strict_cast
from playstar.schemas import STAGING_LOGS, STAGING_SONGS
from playstar.sources.inputs import read_input

LOG_KEYS = ("userId", "sessionId", "ts")
SONG_KEYS = ("song_id", "artist_id")
CLEAN_LOG_COLUMNS = STAGING_LOGS.columns + ["src_file"]


def clean_logs(raw: DataFrame) -> DataFrame:
    """Blank strings to NULL, userId as integer, rows without user, session
    or time removed.  Extra columns such as ``src_file`` are carried through."""
    blanked = blank_to_null(raw)
    typed = blanked.withColumn("userId", strict_cast(F.col("userId"), "int", "userId"))
    keep = [c for c in CLEAN_LOG_COLUMNS if c in typed.columns]
    keep += [c for c in typed.columns if c not in keep]
    return drop_null_keys(typed.select(*keep), LOG_KEYS)


def validate_user_ids(raw: DataFrame) -> None:
    """Fail when any non-blank userId of the log is not an integer.

    One aggregation over the single column, so the check costs a narrow scan;
    loads that only read one page call it to keep the rule for every row.
    """
    ids = blank_to_null(raw.select("userId"))
    ids.select(strict_cast(F.col("userId"), "int", "userId").alias("_id")).agg(F.max("_id")).collect()


def clean_page(raw: DataFrame, page: str) -> DataFrame:
    """Cleaned log rows of one page.

    The page test runs on the raw column, where Parquet can skip row groups
    with it; cleaning never changes a non-blank page value, so the rows are
    the same as filtering after cleaning.
    """
    return clean_logs(raw.where(F.col("page") == F.lit(page)))


def clean_songs(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Blank strings to NULL; rows without song id or artist id removed.  ``also`` keeps more columns."""
    return drop_null_keys(blank_to_null(raw).select(*STAGING_SONGS.columns, *also), SONG_KEYS)


def clean_log_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned event log, one row per surviving ``log_events`` row."""
    return clean_logs(read_input(spark, source_dir, "log_events"))


def clean_song_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned catalogue, one row per surviving ``song_records`` row."""
    return clean_songs(read_input(spark, source_dir, "song_records"))

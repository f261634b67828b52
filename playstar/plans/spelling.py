"""Catalogue songs that a misspelt title or artist name may have meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.plans.star import match_candidates


def _near_keys(title: str, name: str) -> Column:
    """Hashes of which two rows share one if both their texts are at most one edit apart.

    Titles: equal after each loses at most one character.  Names: the longer one's length
    halved gives a number of characters that agree at the start or at the end, as one edit
    can't touch both.  Each name stands for its own length and for one more.
    """
    halves = ", ".join(
        f"concat(length({name}) + {more}, '{side}', {side}({name}, (length({name}) + {more}) div 2))"
        for more in (0, 1) for side in ("left", "right"))
    return F.expr(
        f"array_distinct(flatten(transform(sequence(0, length({title})), i -> transform(array({halves}), "
        f"half -> xxhash64(concat(left({title}, i - 1), substr({title}, i + 1)), half)))))")


def match_misspelt(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Per distinct played (song, artist): the closest catalogue song, and how many match.

    Title and artist name may each differ by one character put in, left out or replaced.
    The fewest edits win, then the smallest song id.  Plays without a song or an artist are
    left out.  Equal texts are collapsed first, so a title that half of the catalogue or of
    the plays share is compared once.
    """
    played = plays.where("song IS NOT NULL AND artist IS NOT NULL").groupBy("song", "artist").agg(
        F.count("*").alias("plays"))
    known = match_candidates(songs, artists).where("title IS NOT NULL AND name IS NOT NULL").groupBy(
        "title", "name").agg(F.min(F.struct("song_id", "artist_id")).alias("ids"), F.count("*").alias("n"))
    edits = {pair: F.levenshtein(*pair, threshold=1) for pair in (("song", "title"), ("artist", "name"))}
    # Each text has dozens of keys, so a small catalogue is still too large to send everywhere.
    near = played.select("song", "artist", F.explode(_near_keys("song", "artist")).alias("key")).join(
        known.select("*", F.explode(_near_keys("title", "name")).alias("key")).hint("merge"), "key")
    for distance in edits.values():  # -1 stands for more than one edit
        near = near.where(distance >= 0)
    best = near.dropDuplicates(["song", "artist", "title", "name"]).groupBy("song", "artist").agg(
        F.min(F.struct(sum(edits.values()).alias("edits"), "ids")).alias("best"), F.sum("n").alias("matches"))
    return played.join(best, ["song", "artist"], "left").select(
        "song", "artist", "best.ids.song_id", "best.ids.artist_id", "best.edits",
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"), "plays")

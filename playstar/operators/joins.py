"""Join operators: key lookup, anti-join by key, guarded change detection and
the star join.

No join here forces a broadcast of a side whose size grows with the data.
Adaptive execution measures each shuffled side at runtime and switches to a
broadcast join only when the measured size is under the session threshold,
and splits skewed partitions of a hot key on the large side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def new_rows(src: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``src`` whose key is not in ``target`` (a left anti-join; a
    key held by several target rows still removes the source row once)."""
    return src.join(target.select(*keys), list(keys), "left_anti")


def song_lookup(songs: DataFrame, artists: DataFrame, on: str = "artist_id") -> DataFrame:
    """Inner equi-join of songs to their artists; songs without artist drop out."""
    return songs.join(artists, on, "inner")


def lookup(df: DataFrame, dim: DataFrame, on: Mapping[str, str], take: Sequence[str],
           default: Column | None = None) -> DataFrame:
    """Fill ``take`` columns from ``dim`` where every ``on`` pair is equal.

    ``on`` maps a column of ``df`` to a column of ``dim``.  NULL never
    matches.  When several dimension rows share a key, the smallest ``take``
    tuple wins (ascending, NULLs last), so the lookup never adds rows.
    Unmatched rows keep NULL, or ``default`` when given.
    """
    return lookup_unique(df, one_per_key(dim, list(on.values()), take), on, take, default)


def one_per_key(dim: DataFrame, keys: Sequence[str], take: Sequence[str]) -> DataFrame:
    """``keys`` and ``take`` of the row that :func:`lookup` finds for each key."""
    pick = F.min(F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(f"f{i}")
                            for i, c in enumerate(take)])).alias("_best")
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    return dim.where(has_key).groupBy(*keys).agg(pick).select(
        *keys, *[F.col("_best").getField(f"f{i}").getField("v").alias(t) for i, t in enumerate(take)])


def lookup_unique(df: DataFrame, dim: DataFrame, on: Mapping[str, str], take: Sequence[str],
                  default: Column | None = None) -> DataFrame:
    """:func:`lookup` in a dimension that has one row per key."""
    reduced = dim.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(on.values())], *take)
    left = df.drop(*[t for t in take if t in df.columns])
    joined = _left_join(left, reduced, {src: f"_k{i}" for i, src in enumerate(on)})
    if default is not None:
        for t in take:
            joined = joined.withColumn(t, F.coalesce(F.col(t), default))
    return joined


def _left_join(left: DataFrame, right: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Left join that drops the keys of ``right`` and spreads rows without a key.

    A row with a NULL key matches nothing, but all such rows would meet in one task.
    They are dealt out by a hash of the whole row instead.
    """
    types = right.select(*on.values()).schema
    same = F.xxhash64(*[F.col(src).cast(field.dataType) for src, field in zip(on, types)])
    missing = reduce(or_, [F.col(src).isNull() for src in on])
    dealt = left.withColumn("_deal", F.when(missing, F.xxhash64(*left.columns)).otherwise(same))
    known = right.withColumn("_dealt", F.xxhash64(*on.values()))
    cond = [dealt[src] == known[key] for src, key in on.items()]
    # The hash comes first, since sorting by it rarely needs to compare texts.
    return dealt.join(known, [dealt["_deal"] == known["_dealt"], *cond], "left").drop(*on.values(), "_deal", "_dealt")


def changed_rows(target: DataFrame, src: DataFrame, keys: Sequence[str],
                 guard: Sequence[str], tracked: str) -> DataFrame:
    """Target rows whose ``tracked`` value differs from ``src`` while every
    ``guard`` column is equal (three-valued: any NULL blocks the change).

    Returns the key, the old and the new tracked value.
    """
    t, s = target.alias("t"), src.alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    cond += [F.col(f"t.{g}") == F.col(f"s.{g}") for g in guard]
    cond.append(F.col(f"t.{tracked}") != F.col(f"s.{tracked}"))
    return t.join(s, cond, "inner").select(
        *[F.col(f"t.{k}").alias(k) for k in keys],
        F.col(f"t.{tracked}").alias(f"old_{tracked}"),
        F.col(f"s.{tracked}").alias(f"new_{tracked}"),
    )


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, Mapping[str, str]]]) -> DataFrame:
    """Left-join each dimension on its key, renaming its attributes.

    ``dims`` holds ``(dimension, key, {dimension column: output name})``.
    Every fact row is kept exactly once because each dimension has one row
    per key (callers pass deduplicated dimensions).  Adaptive execution
    broadcasts a dimension when its measured size allows.
    """
    out = fact
    for i, (dim, key, attrs) in enumerate(dims):
        right = dim.select(F.col(key).alias(f"_dk{i}"),
                           *[F.col(c).alias(name) for c, name in attrs.items()])
        out = _left_join(out, right, {key: f"_dk{i}"})
    return out

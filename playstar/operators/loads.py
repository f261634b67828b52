"""Incremental-load operators: insert new keys, merge newest rows, guarded
upsert of a tracked column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.operators.dedupe import dedupe, latest_per_key
from playstar.operators.joins import new_rows


def insert_new(target: DataFrame, src: DataFrame, keys: Sequence[str],
               prefer: Sequence[str] | None = None) -> DataFrame:
    """Rows to append: one per new key of ``src`` (smallest by ``prefer``);
    keys already in ``target`` are never touched."""
    return new_rows(dedupe(src, keys, prefer), target, keys)


def merge_latest(state: DataFrame, batch: DataFrame, keys: Sequence[str], order: str,
                 tiebreak: Sequence[Column] = ()) -> DataFrame:
    """Newest row per key over the state and a batch together, so a late
    event can never replace a newer one."""
    both = state.unionByName(batch.select(*state.columns))
    return latest_per_key(both, keys, order, tiebreak)


def upsert(target: DataFrame, newest: DataFrame, keys: Sequence[str], tracked: str,
           guard: Sequence[str]) -> DataFrame:
    """Insert new keys from ``newest``; for known keys overwrite only
    ``tracked``, and only when every ``guard`` column and both tracked values
    are non-NULL and the guards are equal.  No history is kept."""
    n = newest.alias("n")
    # A target row exists when the join found one; mark it explicitly.
    marked_t = target.withColumn("_in_target", F.lit(True)).alias("t")
    joined = marked_t.join(n, list(keys), "full")
    in_target = F.col("_in_target").isNotNull()
    change = F.lit(True)
    for g in guard:
        change = change & (F.col(f"t.{g}") == F.col(f"n.{g}"))
    change = change & (F.col(f"t.{tracked}") != F.col(f"n.{tracked}"))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c == tracked:
            out.append(F.when(~in_target, F.col(f"n.{c}"))
                       .when(F.coalesce(change, F.lit(False)), F.col(f"n.{c}"))
                       .otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(in_target, F.col(f"t.{c}")).otherwise(F.col(f"n.{c}")).alias(c))
    return joined.select(*out)

"""Find windows of a fixed length that occur earlier in a corpus.

The two substring deduplications share this flow.  In every window one place,
the anchor, is chosen by the window's own content, so equal windows choose
equal anchors.  Consecutive windows with the same anchor form a run; a run is
named by the content around its anchor (``key``) and by all its content
(``full``).  Runs meet by key:

* a run whose whole content occurred before repeats all its windows;
* the first runs with one key but different content share some windows at most.
  Only those, found at the edges of repeats, are compared window by window.

A run is a few dozen windows, so far fewer rows move than the corpus has
positions, and the copies of a passage that lie in one chunk are combined before
they move.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.llm.text import MIX, Rolling, mixed, tidy

RUNS = "key long, full long, doc long, lo long, shape long"
# The shape holds a run's state, number of windows and distance to its anchor.
FIELD = 20
# States of a run: not judged yet, a repeat as a whole, or to be compared by window,
# with few others or with a crowd of more than ``CROWD`` different ones.
OPEN, REPEAT, COMPARE, CROWDED = 0, 1, 2, 3
CROWD = 1000
NO_ID = -2 ** 63
# Rows may share an id.  Each row's positions then start at a place of its own: the
# upper 24 bits are from a hash of the text, the next 8 tell apart texts that agree
# in them, and the lower 31 hold any position in a text.
PLACE, GROUP = 31, 39


def with_places(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Every row's text with its ``doc`` (never NULL), ``part`` and ``begin``.

    Documents are ordered by ``doc``, then by ``begin``, where the row's positions
    start.  Rows that also have the same text as one before are marked as ``copy``.
    This follows from the rows' content alone, so it is the same whenever it is
    computed, and all uses of the texts share one exchange.  ``carried`` columns come
    along in a struct.
    """
    texts = docs.select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"),
        F.xxhash64("text").bitwiseAND(F.lit((1 << 63 - GROUP) - 1)).alias("part"), "text",
        *[F.struct(*carried).alias("carried")][:len(carried)])
    same = Window.partitionBy("doc", "part").orderBy("text")
    return texts.withColumns({
        "begin": F.shiftleft("part", GROUP) + F.shiftleft(F.dense_rank().over(same).cast("long") - 1, PLACE),
        "copy": F.row_number().over(same) > F.rank().over(same)})


def make_runs(values: Rolling, anchors: np.ndarray, valid: np.ndarray, keys: Callable[[np.ndarray], np.ndarray],
              width: int, doc: np.ndarray, begin: np.ndarray, within: bool) -> pa.RecordBatch:
    """Runs of the windows at ``valid`` starts.

    ``anchors`` gives each start's anchor, ``doc`` and ``begin`` each start's
    document and what to take from a position to get its place in that document.
    ``within``: repeats inside one document count.
    """
    chosen = anchors[valid]
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]])[:len(chosen)])
    lo, anchor = valid[first], chosen[first]
    n = np.diff(np.append(first, len(chosen)))
    key = keys(anchor)
    full = values.spans(lo, lo + n + width - 1) ^ ((anchor - lo).astype(np.uint64) * MIX)
    owner, start = doc[lo], lo - begin[lo]
    state = np.zeros(len(lo), np.int64)
    order = np.lexsort((start, owner, full, key))
    repeat, _ = _repeats(key[order], full[order], owner[order], start[order], within)
    state[order[repeat]] = REPEAT
    # Runs already judged need not meet others; another key spreads them.
    key = np.where(state == REPEAT, mixed(owner.astype(np.uint64) + start.astype(np.uint64) * MIX), key)
    shape = ((anchor - lo) << 2 * FIELD) | (n << FIELD) | state
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(full.view(np.int64)), pa.array(owner), pa.array(start),
         pa.array(shape)], ["key", "full", "doc", "lo", "shape"])


def _repeats(key: np.ndarray, full: np.ndarray, doc: np.ndarray, lo: np.ndarray, within: bool
             ) -> tuple[np.ndarray, np.ndarray]:
    """For runs sorted by key, content and place: which repeat an earlier one, and
    where each group of equal runs begins."""
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (full[1:] != full[:-1])
    if within:
        return ~new, new
    first = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    return (doc != doc[first]) | (lo >> PLACE != lo[first] >> PLACE), new


def judge_runs(runs: DataFrame, within: bool) -> DataFrame:
    """Keep the runs that repeat an earlier one, and those to compare by window."""
    names = runs.columns

    @tidy
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[np.zeros(0, np.int64)] * len(names)]   # first runs of the key that is still coming in
        waiting = 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                waiting += batch.num_rows
                if waiting < len(held[0][0]):
                    continue            # a crowd is sorted again only when it has doubled
            first, done = _judge([np.concatenate(c) for c in zip(*held)], within, last=batch is None)
            held, waiting = [first], 0
            yield pa.RecordBatch.from_arrays(list(map(pa.array, done)), names)

    return runs.repartition("key").sortWithinPartitions("key", "doc", "lo").mapInArrow(judge, RUNS)


def _judge(columns: list[np.ndarray], within: bool, last: bool) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Judge all runs but the first ones of the last key, which are returned apart."""
    key, full, doc, lo = columns[:4]
    order = np.lexsort((lo, doc, full, key))
    columns = [c[order] for c in columns]
    key, full, doc, lo, shape = columns
    state = shape & (1 << FIELD) - 1
    repeat, new = _repeats(key, full, doc, lo, within)
    state[repeat & (state == OPEN)] = REPEAT
    waiting = (state == OPEN) & (key == key[-1]) & (not last) if len(key) else np.zeros(0, bool)
    # A key with several contents has several groups: they may share windows.
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    groups = np.add.reduceat(new.astype(int), starts) if len(key) else np.zeros(0, int)
    groups = np.repeat(groups, np.diff(np.append(starts, len(key))))
    judged = (state == OPEN) & (groups > 1) & ~waiting
    state[judged] = np.where(groups > CROWD, CROWDED, COMPARE)[judged]
    columns[4] = shape >> FIELD << FIELD | state
    out = state != OPEN
    return [c[waiting] for c in columns], [c[out] for c in columns]


def _part() -> Column:
    return F.shiftright("lo", GROUP).alias("part")


def by_document(judged: DataFrame) -> DataFrame:
    """Judged runs gathered by ``doc`` and ``part``, in ``found``.

    Both uses of the result share one exchange, so runs are judged once.
    """
    return judged.groupBy("doc", _part()).agg(F.collect_list(F.struct("lo", "shape")).alias("runs")).select(
        "doc", "part", F.transform("runs", lambda r: F.struct(
            r["lo"].alias("lo"), *[F.shiftright(r["shape"], at * FIELD).bitwiseAND((1 << FIELD) - 1).alias(name)
                                   for at, name in enumerate(("state", "n", "anchor"))])).alias("found"))


def to_compare(found: DataFrame) -> DataFrame:
    """Of the gathered runs those to compare by window."""
    return found.select("doc", "part", F.filter("found", lambda r: r["state"] >= COMPARE).alias("found")).filter(
        F.size("found") > 0)


def with_repeats(texts: DataFrame, found: DataFrame, windows: DataFrame) -> DataFrame:
    """Texts with their repeated runs (``found``) and single repeated windows (``windows``)."""
    runs = found.select("doc", "part", F.filter("found", lambda r: r["state"] == REPEAT).alias("found"))
    single = windows.groupBy("doc", _part()).agg(F.collect_list("lo").alias("windows"))
    return texts.join(runs, ["doc", "part"], "left").join(single, ["doc", "part"], "left")


def runs_of(batch: pa.RecordBatch, row: int) -> list[dict]:
    """The gathered runs that lie in this row's text, by position in it."""
    begin = batch.column("begin")[row].as_py()
    return [r | {"lo": r["lo"] - begin} for r in batch.column("found")[row].as_py() or []
            if r["lo"] >> PLACE == begin >> PLACE]


def covered(batch: pa.RecordBatch, row: int, width: int, size: int) -> np.ndarray | None:
    """Mask of a text's positions that lie in a repeated window; None if it has none."""
    if batch.column("copy")[row].as_py():
        return np.ones(size, bool) if size >= width else None
    begin = batch.column("begin")[row].as_py()
    runs = runs_of(batch, row)
    windows = [lo - begin for lo in batch.column("windows")[row].as_py() or [] if lo >> PLACE == begin >> PLACE]
    if not runs and not windows:
        return None
    start = np.array([r["lo"] for r in runs] + windows)
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + np.array([r["n"] for r in runs] + [1] * len(windows)) + width - 1, -1)
    return np.cumsum(change)[:-1] > 0


def sliding_choice(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in each stretch of ``width``, leftmost of equals."""
    size = len(values) - width + 1
    if size <= 0:
        return np.zeros(0, np.int64)
    best = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    if reach < width:
        best = np.minimum(best[:size], best[width - reach:width - reach + size])
    return (best[:size] & np.uint64(0xFFFFFFFF)).astype(np.int64)

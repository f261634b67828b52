"""Remove repeated byte strings with merged Burrows-Wheeler transforms.

Text that repeats as a whole is found by naming runs of windows (``repeats``).
What remains are the edges of repeats: pieces of text that share half a window
or more and then differ.  Pieces that can share a window meet in one task.  There
they are dealt into shards; each shard gets its suffix order and its
Burrows-Wheeler transform, and the transforms are merged by refining their
interleave: each pass sorts the merged order stably by the preceding
characters, which orders all suffixes by one character more.  The pass in which
two neighbours part gives their common prefix, so stretches never parted within
the window length are the repeated strings.  No suffixes are sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playstar.llm import repeats
from playstar.llm.text import BYTE_VALUES, Rolling, pieces, tidy, utf8

CHUNK_BYTES = 1_000_000
SHARD_BYTES = 32_768
MERGE_BYTES = 262_144


def suffix_order(text: np.ndarray, left: np.ndarray, depth: int) -> np.ndarray:
    """Positions by the suffix that starts there, up to ``depth`` characters.

    ``text`` holds strings that end in 0; ``left`` is each position's distance to
    that end.  Ranks by 2**i characters follow from those by half as many.
    """
    rank, reach, at = text.astype(np.int64), 1, np.arange(len(text))
    while reach < depth:
        after = np.where(reach <= left, rank[np.minimum(at + reach, len(text) - 1)] + 1, 0)
        _, rank = np.unique(rank * (len(text) + 258) + after, return_inverse=True)
        reach *= 2
    return np.argsort(rank, kind="stable")


def merge_transforms(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave of sorted suffixes of several shards, and the common prefixes in it.

    ``transforms`` holds each shard's preceding characters in suffix order (0
    before a string's start).  Returns each merged suffix's place among the
    shards' suffixes laid end to end, and the length of the prefix it shares with
    the one before, ``depth`` at most.
    """
    before = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint16), [len(t) for t in transforms])
    new = np.zeros(len(before), bool)
    new[:1] = True
    common = np.full(len(before), depth)
    common[:1] = 0
    for length in range(depth):
        letters = np.empty_like(before)
        letters[np.argsort(shard, kind="stable")] = before
        order = np.argsort(letters, kind="stable")
        letters, shard, bucket = letters[order], shard[order], np.cumsum(new)[order]
        # Strings that have ended stay together; others part by letter or by what follows.
        parted = np.ones(len(before), bool)
        parted[1:] = (letters[1:] != letters[:-1]) | ((bucket[1:] != bucket[:-1]) & (letters[1:] > 0))
        common[parted & ~new] = length
        if length and np.array_equal(parted, new):
            break                       # nothing parts any more
        new = parted
    place = np.argsort(shard, kind="stable")
    merged = np.empty(len(before), np.int64)
    merged[place] = np.arange(len(before))
    return merged, common


def repeated_starts(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``width`` bytes found twice or more: string, start in it, and group."""
    order, transforms, base, first = [], [], 0, 0
    sizes = np.array([len(s) + 1 for s in strings])
    ends = np.cumsum(sizes)
    string_of = np.repeat(np.arange(len(strings)), sizes)
    left = ends[string_of] - 1 - np.arange(ends[-1])
    while first < len(strings):
        last = max(first + 1, int(np.searchsorted(ends, base + SHARD_BYTES, "right")))
        text = np.frombuffer(b"\0".join(strings[first:last]) + b"\0", np.uint8).astype(np.uint16) + 1
        end = ends[last - 1]
        text[ends[first:last] - 1 - base] = 0
        suffixes = suffix_order(text, left[base:end], width)
        starts = np.concatenate([[0], ends[first:last - 1] - base])
        previous = text[suffixes - 1]
        previous[np.isin(suffixes, starts)] = 0
        transforms.append(previous)
        order.append(suffixes + base)
        first, base = last, end
    merged, common = merge_transforms(transforms, width)
    at = np.concatenate(order)[merged]
    group = np.cumsum(common < width)
    whole = left[at] >= width
    at, group = at[whole], group[whole]
    several = np.bincount(group, minlength=1)[group] > 1
    at, group = at[several], group[several]
    return string_of[at], at - (ends - sizes)[string_of[at]], group


def window_runs(docs: DataFrame, width: int) -> DataFrame:
    """Runs of windows of ``width`` bytes; the anchor is the half window with the least hash."""
    half = width // 2

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places = batch.column("doc").to_numpy(), batch.column("begin").to_numpy()
            data, at = utf8(batch.column("text"))
            for first, last in pieces(at, CHUNK_BYTES):
                # A long document is read in overlapping parts; runs may end anywhere.
                for begin in range(at[first], max(at[last] - width + 1, at[first] + 1), 4 * CHUNK_BYTES):
                    end = min(at[last], begin + 4 * CHUNK_BYTES + width - 1)
                    if end - begin < width:
                        continue
                    rolling = Rolling(BYTE_VALUES[data[begin:end]])
                    grams = rolling.grams(half)
                    anchors = repeats.sliding_choice(grams, width - half + 1)
                    bounds = np.clip(at[first:last + 1], begin, end) - begin
                    sizes = np.diff(bounds)
                    ends = np.repeat(bounds[1:], sizes)
                    valid = np.flatnonzero(np.arange(len(ends)) + width <= ends)
                    if len(valid):
                        yield repeats.make_runs(
                            rolling, anchors, valid, lambda a: grams[a], width,
                            np.repeat(ids[first:last], sizes),
                            np.repeat(at[first:last] - begin - places[first:last], sizes), within=True)

    return docs.mapInArrow(run, repeats.RUNS)


def compared_pieces(texts: DataFrame, found: DataFrame, width: int) -> DataFrame:
    """Pieces of text with the windows of the runs to compare, and the ``core`` by which they meet.

    A run's windows hold half a window around the anchor and, to its left or its
    right, a quarter more; the runs are divided by these three quarters.  Where a
    crowd of different runs has one anchor, the core grows to the whole window, so
    only equal windows meet.  They need no merge and have an empty piece.
    """
    half, quarter = width // 2, width // 4

    @tidy
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = utf8(batch.column("text"))
            rows = []
            for row in range(batch.num_rows):
                text = data[at[row]:at[row + 1]].tobytes()
                doc, begin = batch.column("doc")[row].as_py(), batch.column("begin")[row].as_py()
                for f in repeats.runs_of(batch, row):
                    anchor, stop = f["lo"] + f["anchor"], f["lo"] + f["n"]
                    if f["state"] == repeats.CROWDED:
                        rows += [(text[lo:lo + width], doc, begin + lo, b"") for lo in range(f["lo"], stop)]
                        continue
                    middle = min(stop, max(f["lo"], anchor - quarter))
                    for lo, hi, core in ((f["lo"], middle, (anchor - quarter, anchor + half)),
                                         (middle, stop, (anchor, anchor + half + quarter))):
                        if lo < hi:
                            rows.append((text[core[0]:core[1]], doc, begin + lo, text[lo:hi + width - 1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, (pa.binary(), pa.int64(), pa.int64(), pa.binary()))],
                ["core", "doc", "lo", "piece"])

    return texts.join(repeats.to_compare(found), ["doc", "part"]).mapInArrow(
        cut, "core binary, doc long, lo long, piece binary").withColumn("core", F.xxhash64("core"))


def compared_windows(pieces: DataFrame, width: int) -> DataFrame:
    """Windows of the compared pieces that occur earlier, by merged transforms."""
    @tidy
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            whole = pc.equal(pc.binary_length(rows.column("piece")), 0)
            equal, rows = rows.filter(whole), rows.filter(pc.invert(whole))
            if equal.num_rows:
                core = equal.column("core").to_numpy()
                yield from equal.select(["doc", "lo"]).filter(
                    pa.array(np.concatenate([[False], core[1:] == core[:-1]]))).to_batches()
            if not rows.num_rows:
                continue
            doc, lo = rows.column("doc").to_numpy(), rows.column("lo").to_numpy()
            string, start, group = repeated_starts(rows.column("piece").to_pylist(), width)
            doc, lo = doc[string], lo[string] + start
            by = np.lexsort((lo, doc, group))
            later = np.concatenate([[False], group[by][1:] == group[by][:-1]])[:len(by)]
            yield pa.RecordBatch.from_arrays([pa.array(doc[by][later]), pa.array(lo[by][later])], ["doc", "lo"])

    return pieces.repartition("core").sortWithinPartitions("core", "doc", "lo").mapInArrow(
        compare, "doc long, lo long")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by core in tables of about ``MERGE_BYTES`` that never divide a core.

    Cores of one row have nothing to be compared with and are left out.  Equal whole
    windows may be many; each table with some of them begins with the first.
    """
    held = None
    for batch in chain(batches, [None]):
        parts = [held] if held is not None else []
        parts += [pa.Table.from_batches([batch])] if batch is not None else []
        rows = pa.concat_tables(parts) if parts else None
        if rows is None or not rows.num_rows:
            continue
        core = rows.column("core").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], core[1:] != core[:-1]]))
        limit = starts[-1] if batch is not None else len(core)
        held = rows.slice(limit) if batch is not None else None
        if held is not None and held.num_rows > 1 and not held.column("piece")[0].as_py():
            yield held
            held = held.take([0])
        count = np.diff(np.append(starts, len(core)))
        keep = np.flatnonzero(np.repeat(count > 1, count)[:limit])
        if not len(keep):
            continue
        rows, core = rows.take(keep).combine_chunks(), core[keep]
        size = np.cumsum(np.array([len(p) for p in rows.column("piece").to_pylist()]))
        first = 0
        edges = np.append(np.flatnonzero(core[1:] != core[:-1]) + 1, len(core))
        while first < len(core):
            done = size[first - 1] if first else 0
            last = int(edges[min(np.searchsorted(size[edges - 1], done + MERGE_BYTES), len(edges) - 1)])
            yield rows.slice(first, last - first)
            first = last


def remove_repeated_bytes(docs: DataFrame, width: int = 100, whole_characters: bool = False,
                          carried: Sequence[str] = ()) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (removed
    stretches as start and end byte) and ``kept``, the remaining bytes.

    A byte is removed if it lies in a string of ``width`` bytes that also starts
    earlier, in a document with a smaller ``doc_id`` or before in the same one.
    Every row is a document; those with one ``doc_id``, or none, have a fixed order.
    Strings never cross documents.  NULL counts as empty text.  With
    ``whole_characters`` a character stays unless all its bytes go, so what is left
    is valid text.  The row's ``carried`` columns follow.
    """
    texts = repeats.with_places(docs, carried)
    first = texts.filter("NOT copy")
    found = repeats.by_document(repeats.judge_runs(window_runs(first, width), within=True))
    marked = repeats.with_repeats(texts, found, compared_windows(compared_pieces(first, found, width), width))
    schema = StructType.fromDDL(
        "doc_id long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary")
    if carried:
        schema = schema.add(texts.schema["carried"])

    @tidy
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = utf8(batch.column("text"))
            for part in range(0, batch.num_rows, 1000):
                sizes, removed, spans, kept = [], [], [], []
                for row in range(part, min(part + 1000, batch.num_rows)):
                    text = data[at[row]:at[row + 1]]
                    mask = repeats.covered(batch, row, width, len(text))
                    edges = np.zeros(0, int)
                    sizes.append(len(text))
                    if mask is not None:
                        if whole_characters:
                            starts = np.flatnonzero((text & 0xC0) != 0x80)
                            mask = np.repeat(np.logical_and.reduceat(mask, starts),
                                             np.diff(np.append(starts, len(text))))
                        edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
                        text = text[~mask]
                    removed.append(sizes[-1] - len(text))
                    spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                    kept.append(text.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(part, 1000), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(kept, pa.binary()), *[batch.column("carried").slice(part, 1000) for _ in carried[:1]]],
                    schema.names)

    return marked.mapInArrow(cut, schema).select(
        F.nullif("doc_id", F.lit(repeats.NO_ID)).alias("doc_id"), "n_bytes", "n_removed", "spans", "kept",
        *[F.col("carried")[name].alias(name) for name in carried])

"""Remove long passages that repeat across documents, by recompression.

Words are symbols.  In each round runs of one symbol, then pairs of neighbours,
become new symbols.  A symbol's name is a hash of what it holds and pairs are
chosen by the names' bits, so all tasks agree on names without a table, and
equal passages get equal symbols everywhere but near their ends.  The symbols
inside a window name the run of windows it belongs to; runs that share symbols
in several documents reveal the repeats, which are verified over whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm import repeats
from playstar.llm.text import MIX, Rolling, mixed, pieces, utf8, word_hashes

CHUNK_BYTES = 2_000_000
ROUNDS = 2
# After two rounds a symbol has up to four words, and its borders depend on the
# fifteen words around them at most.
LONGEST, REACH = 4, 15


def recompress(names: np.ndarray, new_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and name of the symbols after all rounds.

    ``new_doc`` marks each document's first word; symbols never span two.
    """
    start = np.arange(len(names))
    for level in range(1, ROUNDS + 1):
        limit = 2 ** level
        # Runs: equal neighbours become one symbol if they hold few words together.
        for runs in (True, False):
            if len(names) < 2:
                return start, names
            size = np.diff(np.append(start, len(new_doc)))
            free = ~new_doc[start[1:]]
            if runs:
                head = np.concatenate([[True], ~(free & (names[1:] == names[:-1]))])
                at = np.flatnonzero(head)
                count = np.diff(np.append(at, len(names)))
                short = np.repeat((count > 1) & (count * size[at] <= limit), count)
                keep = head | ~short
                name = np.where(short & head, mixed(names + np.repeat(count, count).astype(np.uint64) * MIX), names)
            else:
                # Pairs: a left symbol followed by a right one; the side is a bit of the name.
                right = (names >> np.uint64(17 + level)) & np.uint64(1) == 1
                pair = free & ~right[:-1] & right[1:] & (size[:-1] + size[1:] <= limit)
                keep = np.concatenate([[True], ~pair])
                name = names.copy()
                name[:-1][pair] = mixed(names[:-1][pair] * MIX + mixed(names[1:][pair]))
            start, names = start[keep], name[keep]
    return start, names


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For ranges of rows: the first row, the words' hashes, and each row's bounds in them."""
    data, at = utf8(column)
    for first, last in pieces(at, CHUNK_BYTES):
        # Rows touch in the buffer, so words are cut where a row begins.
        part = data[at[first]:at[last]]
        bounds = at[first:last + 1] - at[first]
        spaced = np.insert(part, bounds[1:-1], 32)
        hashes, start, _ = word_hashes(spaced)
        yield first, hashes, np.searchsorted(start, bounds + np.arange(len(bounds)))


def window_runs(docs: DataFrame, width: int) -> DataFrame:
    """Runs of windows of ``width`` words that share an anchor symbol."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places = batch.column("doc").to_numpy(), batch.column("begin").to_numpy()
            for first, hashes, at in _words(batch.column("text")):
                sizes = np.diff(at)
                if not len(hashes) or sizes.max() < width:
                    continue
                new_doc = np.zeros(len(hashes), bool)
                new_doc[at[:-1][sizes > 0]] = True
                start, names = recompress(hashes, new_doc)
                value = np.full(len(hashes), 0xFFFFFFFFFFFFFFFF, np.uint64)
                value[start] = mixed(names)
                # Symbols that start here lie in the window with all that decides them.
                inner = width - 2 * REACH - LONGEST + 1
                anchors = repeats.sliding_choice(value[REACH:], inner) + REACH
                begin = np.repeat(at[:-1] - places[first:first + len(sizes)], sizes)
                valid = np.flatnonzero(np.arange(len(hashes)) + width <= np.repeat(at[1:], sizes))
                rolling = Rolling(hashes)
                yield repeats.make_runs(
                    rolling, anchors, valid,
                    lambda a: rolling.spans(a - REACH, a + REACH + LONGEST), width,
                    np.repeat(ids[first:first + len(sizes)], sizes), begin, within=False)

    return docs.mapInArrow(run, repeats.RUNS)


def compared_windows(texts: DataFrame, found: DataFrame, width: int) -> DataFrame:
    """Windows of the runs to compare that also start in an earlier document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places = batch.column("doc").to_numpy(), batch.column("begin").to_numpy()
            wanted = [repeats.runs_of(batch, row) for row in range(batch.num_rows)]
            for first, hashes, at in _words(batch.column("text")):
                rolling = Rolling(hashes)
                start = [np.arange(f["lo"], f["lo"] + f["n"]) for row in range(len(at) - 1)
                         for f in wanted[first + row]]
                row = np.repeat(np.arange(len(at) - 1),
                                [sum(f["n"] for f in wanted[first + row]) for row in range(len(at) - 1)])
                start = np.concatenate([np.zeros(0, np.int64), *start])
                where = at[row] + start
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rolling.spans(where, where + width).view(np.int64)),
                     pa.array(ids[first + row]), pa.array(places[first + row] + start)], ["window", "doc", "lo"])

    windows = texts.join(repeats.to_compare(found), ["doc", "part"]).mapInArrow(
        run, "window long, doc long, lo long")
    document = F.struct("doc", F.shiftright("lo", repeats.PLACE).alias("place"))
    firsts = windows.groupBy("window").agg(F.min(document).alias("first"), F.max(document).alias("last")).filter(
        "first < last").select("window", "first")
    return windows.join(firsts, "window").filter(document > F.col("first")).select("doc", "lo")


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    text's remaining words joined by single spaces.

    A word is removed if it lies in a window of ``width`` words that also starts
    in a document with a smaller ``doc_id``.  Repeats within one document stay.
    Every row is a document; those with one ``doc_id``, or none, have a fixed order.
    NULL and empty texts have no words and give an empty text.
    """
    texts = repeats.with_places(docs)
    first = texts.filter("NOT copy")
    found = repeats.by_document(repeats.judge_runs(window_runs(first, width), within=False))
    marked = repeats.with_repeats(texts, found, compared_windows(first, found, width))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                total, removed, kept = [], [], []
                for row, text in enumerate(part.column("text")):
                    words = (text.as_py() or "").encode().split()
                    total.append(len(words))
                    gone = repeats.covered(part, row, width, len(words))
                    if gone is not None:
                        words = [w for w, out in zip(words, gone.tolist()) if not out]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return marked.mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string").withColumn(
        "doc_id", F.nullif("doc_id", F.lit(repeats.NO_ID)))

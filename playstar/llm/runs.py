"""Periodic runs of words in a text: stretches that repeat one phrase over and over.

A stretch of period q that nothing extends starts two suffixes q words apart which
agree for its length less q and follow different words: a maximal pair.  So runs are
read off the tree of intervals of longest common prefixes.  Its intervals are joined
from the bottom up; each holds its suffixes in lists by the word before them, and only
suffixes of different lists, not too far apart, make a pair.  The pair alone gives the
run's bounds.

Only suffixes that repeat soon after can start a pair, so texts without any such
repeat never reach the tree.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playstar.llm.text import BASE, Rolling, mixed, pieces, utf8, word_hashes

CHUNK_BYTES = 500_000
# A run repeats its phrase this often, and has this many words.
LEAST_TURNS, LEAST_WORDS = 4, 6
RESULT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept string"


def close_repeats(words: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of starts of equal spans, so close that a run may lie on them.

    ``end`` is the end of each word's text.  A pair that agrees for n words, 2**k <= n <
    2**(k+1), has the same span of 2**k words at both starts, and perhaps in between.
    """
    sums = Rolling(words)
    text = mixed(end.astype(np.uint64) * np.uint64(BASE))
    at, size, found = np.arange(len(words)), LEAST_TURNS, []
    while True:
        at = at[at + size <= end[at]]
        if not len(at):
            break
        name = sums.spans(at, at + size) ^ text[at]
        order = np.argsort(name, kind="stable")
        same = name[order[1:]] == name[order[:-1]]
        first, second = at[order[:-1][same]], at[order[1:][same]]
        close = (LEAST_TURNS - 1) * (second - first) < 2 * size
        found.append((first[close], second[close]))
        held = np.zeros(len(order), bool)
        held[order[:-1][same]] = held[order[1:][same]] = True
        at, size = at[held], 2 * size
    return tuple(np.concatenate(side) if found else np.zeros(0, int) for side in zip(*found)) or (at, at)


def suffix_ranks(words: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4 ... words: the rank of the span from each position, cut at its text's end."""
    _, name = np.unique(words, return_inverse=True)
    ranks, size = [name.astype(np.int32) + 1], 1
    count = int(ranks[0].max())
    place = np.arange(len(words))
    text = np.cumsum(np.concatenate([[0], end[1:] != end[:-1]]))
    while True:
        after = np.where(place + size < end, ranks[-1][np.minimum(place + size, len(words) - 1)], 0)
        order = np.lexsort((after, ranks[-1], text)) if size == 1 else np.lexsort((after, ranks[-1]))
        new = (after[order[1:]] != after[order[:-1]]) | (ranks[-1][order[1:]] != ranks[-1][order[:-1]])
        if size == 1:
            new |= text[order[1:]] != text[order[:-1]]
        rank = np.empty(len(words), np.int32)
        rank[order] = np.concatenate([[1], 1 + np.cumsum(new)])
        ranks.append(rank)
        size, before, count = 2 * size, count, int(rank.max())
        if count == len(words):
            return ranks


def common_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` of one text have in common."""
    common = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        last = len(end) - 1
        inside = np.maximum(a, b) + common + 2 ** level <= end[a]
        same = inside & (ranks[level][np.minimum(a + common, last)] == ranks[level][np.minimum(b + common, last)])
        common += same * 2 ** level
    return common


def maximal_pairs(place: list[int], common: list[int], before: list[int]) -> Iterator[tuple[int, int, int]]:
    """Start, length and period of every run, some with multiples of their period too.

    Suffixes come in sorted order, with the number of words in common with the next
    (0: none that matters) and the word before them.  Joining the smaller interval to
    the larger, each suffix meets its neighbours in every list of another word.
    """
    open_intervals: list[tuple[int, int, dict[int, list[int]]]] = []
    for at, shared, word in zip(place, common, before):
        size, lists = 1, {word: [at]}
        while open_intervals and open_intervals[-1][0] >= shared:
            agree, other_size, others = open_intervals.pop()
            if other_size < size:
                others, lists = lists, others
            size += other_size
            for word_x, starts in lists.items():
                for word_y, held in others.items():
                    if word_x != word_y:
                        for x in starts:
                            i = bisect(held, x)
                            for y in held[max(i - 1, 0):i + 1]:
                                period = abs(x - y)
                                if (LEAST_TURNS - 1) * period <= agree and agree + period >= LEAST_WORDS:
                                    yield min(x, y), agree + period, period
            for word_x, starts in lists.items():
                held = others.setdefault(word_x, [])
                for x in starts:
                    insort(held, x)
            lists = others
        if shared:
            open_intervals.append((shared, size, lists))


def find_runs(words: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``start``, ``length`` and ``period`` of all runs by start and period, one per line.

    ``words`` are the hashes of the words of some texts, ``end`` the end of each word's text.
    """
    first, second = close_repeats(words, end)
    nothing = np.zeros((0, 3), np.int64)
    if not len(first):
        return nothing
    # Only texts with close repeats go on, moved together.
    held = np.isin(end, end[first])
    moved = np.cumsum(held) - held
    origin = np.flatnonzero(held)
    words, end = words[held], moved[end[held] - 1] + 1
    first, second = moved[first], moved[second]
    ranks = suffix_ranks(words, end)
    # Repeats that overlap form a region; pairs lie within one.
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, second + 1, -1)
    inside = np.cumsum(cover)[:-1] > 0
    region = np.cumsum(inside & ~np.concatenate([[False], inside[:-1]]))
    place = np.unique(np.concatenate([first, second]))
    place = place[np.lexsort((ranks[-1][place], region[place]))]
    common = common_words(ranks, place[:-1], place[1:], end)
    enough = (region[place[:-1]] == region[place[1:]]) & (common >= LEAST_TURNS)
    start_of_text = np.concatenate([[True], end[1:] != end[:-1]])
    before = np.where(start_of_text, 0, np.concatenate([[0], ranks[0][:-1]]))
    pairs = maximal_pairs(place.tolist(), [*np.where(enough, common, 0).tolist(), 0], before[place].tolist())
    found = np.array(sorted(pairs), np.int64).reshape(-1, 3)
    if not len(found):
        return nothing
    # A run also shows with multiples of its period; the smallest comes first.
    found = found[np.concatenate([[True], (found[1:, :2] != found[:-1, :2]).any(axis=1)])]
    found[:, 0] = origin[found[:, 0]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, its ``runs`` and ``kept``, the words
    left, joined by one space, when each run keeps its phrase once.

    A run is a stretch of at least six words that says a phrase of ``period`` words four
    times or more and that no neighbouring word extends; ``start`` counts words from 0.
    A NULL, empty or blank text has no words and no runs.  Rows that share an id stay rows
    of their own; other columns are left out.  A text of any length is judged as a whole;
    a task holds one text, or several short ones, at a time.  No row moves between tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = utf8(batch.column("text"))
            for first, last in pieces(at, CHUNK_BYTES):
                bounds = at[first:last + 1] - at[first]
                words, start, _ = word_hashes(np.insert(data[at[first]:at[last]], bounds[1:-1], 32))
                word = np.searchsorted(start, bounds + np.arange(len(bounds)))
                word[-1] = len(words)
                count = np.diff(word)
                found = find_runs(words, np.repeat(word[1:], count))
                owner = np.searchsorted(word, found[:, 0], "right") - 1
                gone = np.zeros(len(words) + 1, np.int64)
                np.add.at(gone, found[:, 0] + found[:, 2], 1)
                np.add.at(gone, found[:, 0] + found[:, 1], -1)
                keep = np.cumsum(gone)[:-1] == 0
                kept = []
                for row in range(last - first):
                    said = data[at[first + row]:at[first + row + 1]].tobytes().split()
                    own = keep[word[row]:word[row + 1]]
                    kept.append(b" ".join(said if own.all() else [said[i] for i in np.flatnonzero(own)]))
                runs = pa.StructArray.from_arrays(
                    [pa.array(found[:, 0] - word[owner]), pa.array(found[:, 1]), pa.array(found[:, 2])],
                    ["start", "length", "period"])
                ends = np.searchsorted(owner, np.arange(last - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(count),
                     pa.ListArray.from_arrays(ends, runs), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "kept"])

    return docs.select("doc_id", "text").mapInArrow(run, RESULT)

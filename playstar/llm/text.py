"""Helpers shared by the text operators: words, Arrow text buffers, hashes."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than these six ASCII white-space ones.
WORD = r"[^ \t-\r]+"
GAP = r"[ \t-\r]+"
IS_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

# Odd 64-bit multipliers of the polynomial and finishing hashes.
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
# Longest sequence whose powers are kept, and bytes of a text that are hashed at once.
MOST_KEPT = 1 << 20
HASHED_BYTES = 1 << 18


def tidy(run: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Have a task on record batches give its memory back to the system when it ends.

    Python workers outlive their tasks, and the C library and Arrow keep what was freed; over
    many stages that adds up beside the executor's own memory.
    """
    @functools.wraps(run)
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)
    return tidied


def words_of(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def broadcast_small(side: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Ask for a broadcast of a stored side if it has few rows; else leave the join to Spark."""
    return F.broadcast(side) if len(side.select(F.lit(1)).take(most_rows + 1)) <= most_rows else side


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in one buffer, and the rows' bounds in it.

    NULL counts as empty text.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, bounds, data = column.buffers()
    at = np.frombuffer(bounds, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), at


def pieces(at: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Split rows with these bounds into ranges of about ``most`` bytes, one row at least."""
    first, rows = 0, len(at) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield first, last
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


class Rolling:
    """Polynomial hashes of any span of a sequence of 64-bit values.

    Equal spans have equal hashes wherever they lie; the powers are kept
    between sequences, but for those of a very long one.
    """

    kept = (np.ones(1, np.uint64),) * 2

    def __init__(self, values: np.ndarray):
        size = len(values) + 1
        powers = Rolling.kept
        if len(powers[0]) < size:
            steps = np.full((2, size), [[BASE], [pow(BASE, -1, 2 ** 64)]], np.uint64)
            steps[:, 0] = 1
            powers = tuple(np.cumprod(steps, axis=1))
            if size <= MOST_KEPT:
                Rolling.kept = powers
        power, self.inverse = powers
        self.sums = np.zeros(size, np.uint64)
        np.cumsum(values * power[:len(values)], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def grams(self, n: int) -> np.ndarray:
        """Hashes of all spans of ``n`` values, by start."""
        count = len(self.sums) - n
        return mixed((self.sums[n:] - self.sums[:count]) * self.inverse[:count])


# One random 64-bit value for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word in a buffer of UTF-8 bytes.

    A long buffer is hashed in parts that end between words, as eight times its size is needed.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(IS_GAP[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    hashes = np.empty(len(start), np.uint64)
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + HASHED_BYTES, "right")))
        low = start[first]
        part = Rolling(BYTE_VALUES[data[low:end[last - 1]]])
        hashes[first:last] = part.spans(start[first:last] - low, end[first:last] - low)
        first = last
    return hashes, start, end

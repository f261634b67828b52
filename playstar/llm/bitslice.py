"""Exact top-k search by inner product over a bit-sliced index.

Vectors are integers.  A block of rows stores, for every attribute and bit, one
bitmap over its rows.  A query adds the slices of the upper bits with bitmap
arithmetic (full adders over whole bitmaps), which gives every row's coarse
score as a stack of slices.  Reading these from the most significant slice
downward finds the k-th best coarse score; rows too close to it to be decided
are the boundary, and their exact scores are computed from the full integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def add_slices(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Add bitmaps: ``columns[i]`` holds those that count 2**i.  Returns the sum's slices."""
    total, at = [], 0
    while at < len(columns):
        stack = columns[at]
        while len(stack) > 1:
            if at + 1 == len(columns):
                columns.append([])
            a, b = stack.pop(), stack.pop()
            if stack:                               # full adder: three bitmaps to two
                c, both = stack.pop(), a ^ b
                columns[at + 1].append((a & b) | (both & c))
                stack.append(both ^ c)
            else:
                columns[at + 1].append(a & b)
                stack.append(a ^ b)
        total.append(stack[0] if stack else None)
        at += 1
    return total


class SliceIndex:
    """Bit slices of a block of integer vectors, with the vectors themselves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, keep_bits: int):
        # Of equal vectors only the first rows by id can be wanted; see ``top``.
        self.ids, self.vectors = ids, vectors.astype(np.int64)
        low, high = (int(vectors.min()), int(vectors.max())) if vectors.size else (0, 0)
        bits = max(1, (high - low).bit_length())
        self.low, self.drop = low, max(0, bits - keep_bits)
        coarse = (self.vectors - low) >> self.drop
        pad = -len(ids) % 64
        self.valid = self._pack(np.ones((1, len(ids)), bool), pad)[0]
        # slices[j][d]: bit j of attribute d, over all rows.
        self.slices = [self._pack(((coarse >> j) & 1).astype(bool).T, pad)
                       for j in range(bits - self.drop)]

    @staticmethod
    def _pack(bits: np.ndarray, pad: int) -> np.ndarray:
        padded = np.pad(bits, ((0, 0), (0, pad)))
        packed = np.packbits(padded, axis=1, bitorder="little")
        return np.ascontiguousarray(packed).view(np.uint64)

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that can be among the ``k`` best."""
        # A negative component adds the complement of its slices.
        columns: list[list[np.ndarray]] = [[] for _ in range(len(self.slices))]
        for d in np.flatnonzero(query):
            weight = abs(int(query[d]))
            for j, bitmaps in enumerate(self.slices):
                bitmap = ~bitmaps[d] if query[d] < 0 else bitmaps[d]
                for i in range(weight.bit_length()):
                    if weight >> i & 1:
                        while i + j >= len(columns):
                            columns.append([])
                        columns[i + j].append(bitmap)
        scores = add_slices(columns)
        # How far the bits that the slices lack can move one row past another.
        slack = (int(np.abs(query).sum()) * ((1 << self.drop) - 1) >> self.drop) + 1
        least = self._kth(scores, k) - slack
        return np.flatnonzero(np.unpackbits(
            self._at_least(scores, least).view(np.uint8), bitorder="little"))

    def _kth(self, scores: list[np.ndarray], k: int) -> int:
        """The k-th largest coarse score, bit by bit from the most significant slice."""
        tied, sure, value = self.valid, 0, 0
        for at in range(len(scores) - 1, -1, -1):
            if scores[at] is None:
                continue
            upper = tied & scores[at]
            count = int(np.bitwise_count(upper).sum())
            if sure + count >= k:
                tied, value = upper, value | 1 << at
            else:
                sure, tied = sure + count, tied & ~scores[at]
        return value

    def _at_least(self, scores: list[np.ndarray], value: int) -> np.ndarray:
        """Bitmap of the rows whose coarse score reaches ``value``."""
        if value <= 0:
            return self.valid
        above, equal = np.zeros_like(self.valid), self.valid
        for at in range(max(len(scores), value.bit_length()) - 1, -1, -1):
            bitmap = scores[at] if at < len(scores) and scores[at] is not None else np.zeros_like(equal)
            if value >> at & 1:
                equal = equal & bitmap
            else:
                above, equal = above | (equal & bitmap), equal & ~bitmap
        return above | equal

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows but the query's own, ties to smaller ids."""
        rows = self.candidates(query, k + 1)        # one more, for the query itself
        rows = rows[self.ids[rows] != query_id]
        score = self.vectors[rows] @ query
        best = np.lexsort((self.ids[rows], -score))[:k]
        return self.ids[rows][best], score[best]


def quantised(vector: Column, scale: int) -> Column:
    """Components as floor(scale * x); NULL if one is NULL, NaN or infinite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
          block_rows: int = 32_768, block_queries: int = 1_024, keep_bits: int = 7) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` of each query's ``k``
    best other rows of ``vectors`` (``vec_id``, ``embedding``).

    Fewer than ``k`` other rows: all of them.  Vectors that are NULL or hold a
    NULL or non-finite component take no part, nor do those of another length
    than the longest.  Rows meet queries in blocks: each block of rows is sent
    once for every block of queries and the reverse, and returns at most ``k``
    rows a query.
    """
    rows = vectors.select("vec_id", quantised(F.col("embedding"), scale).alias("v"), is_query.alias("q")).filter(
        F.col("v").isNotNull() & F.col("q").isNotNull())
    count = rows.agg(F.count("*").alias("n"), F.count_if("q").alias("q"), F.max(F.size("v")).alias("d")).first()
    row_blocks = -(-count.n // block_rows) or 1
    query_blocks = -(-count.q // block_queries) or 1
    rows = rows.filter(F.size("v") == F.lit(count.d or 0))
    side = lambda salt, n: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.select("vec_id", "v", F.lit(False).alias("asks"), side(1, row_blocks).alias("r"),
                       every(query_blocks).alias("c"))
    asked = rows.filter("q").select("vec_id", "v", F.lit(True).alias("asks"), every(row_blocks).alias("r"),
                                    side(2, query_blocks).alias("c"))

    def search(key: tuple, table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        values = table.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        asks = table.column("asks").to_numpy()
        order = np.argsort(ids[~asks], kind="stable")
        own, own_ids = values[~asks][order], ids[~asks][order]
        if len(own):                                # k + 1 copies of a vector are enough
            _, first, which = np.unique(own, axis=0, return_index=True, return_inverse=True)
            by = np.argsort(which.ravel(), kind="stable")
            start = np.searchsorted(which.ravel()[by], np.arange(len(first)))
            turn = np.arange(len(by)) - start[which.ravel()[by]]
            keep = np.sort(by[turn <= k])
            own, own_ids = own[keep], own_ids[keep]
        index = SliceIndex(own_ids, own, keep_bits)
        found = [(q, *index.top(q, v, k)) for q, v in zip(ids[asks], values[asks])] if len(own) else []
        return pa.table({
            "query_id": pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), pa.int64()),
            "vec_id": pa.array(np.concatenate([i for _, i, _ in found] or [[]]), pa.int64()),
            "score": pa.array(np.concatenate([s for _, _, s in found] or [[]]), pa.int64())})

    best = held.unionByName(asked).groupBy("r", "c").applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

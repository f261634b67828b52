"""Byte-level BPE encoding and decoding.

A text is cut by a split pattern; each piece is encoded alone.  Lookup has two
tiers: a minimal perfect hash over the vocabulary finds pieces that are tokens
themselves, and the others are merged pair by pair, lowest rank first, with a
heap over a linked list of their bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from playstar.llm.text import tidy

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Distinct pieces a task remembers between documents.
REMEMBERED, LONGEST = 200_000, 40


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Tokens by rank from a file of base64 token and rank per line."""
    if os.path.exists(path):
        with open(path, encoding="ascii") as lines:
            pairs = [line.split() for line in lines if line.strip()]
    else:
        pairs = [row.value.split() for row in spark.read.text(path).collect() if row.value.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Minimal perfect hash of a fixed list of byte strings: one slot each, no gaps.

    Keys fall into buckets; each bucket stores the seed that sends its keys to
    free slots, or for a single key the slot itself (as a negative number).
    """

    def __init__(self, keys: list[bytes]):
        size = self.size = max(1, len(keys))
        buckets: list[list[int]] = [[] for _ in range(size // 2 + 1)]
        for number, key in enumerate(keys):
            buckets[xxhash.xxh3_64_intdigest(key) % len(buckets)].append(number)
        self.seeds = [0] * len(buckets)
        self.numbers = [-1] * size
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        free = iter(range(size))
        for b in order:
            members = buckets[b]
            if len(members) == 1:
                slot = next(s for s in free if self.numbers[s] < 0)
                self.seeds[b] = -slot - 1
                self.numbers[slot] = members[0]
            elif members:
                seed = 1
                while True:
                    slots = {xxhash.xxh3_64_intdigest(keys[m], seed) % size for m in members}
                    if len(slots) == len(members) and all(self.numbers[s] < 0 for s in slots):
                        break
                    seed += 1
                self.seeds[b] = seed
                for m in members:
                    self.numbers[xxhash.xxh3_64_intdigest(keys[m], seed) % size] = m

    def slot(self, key: bytes) -> int:
        """The number of the only key that ``key`` can be equal to, or -1."""
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % len(self.seeds)]
        return self.numbers[-seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.size]


def merge_bytes(piece: bytes, rank_of: dict[bytes, int]) -> list[int]:
    """Merge a piece's bytes pair by pair, lowest rank (then leftmost) first."""
    size, rank = len(piece), rank_of.get
    end = list(range(1, size + 1))      # where the part that starts here ends; 0: merged away
    before = list(range(-1, size))      # where the part that ends here starts
    heap = [(r, at, at + 2) for at in range(size - 1) if (r := rank(piece[at:at + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if not 0 < middle < size or end[middle] != stop:
            continue                    # one of the two parts has changed since
        end[start], end[middle], before[stop] = stop, 0, start
        if stop < size and (r := rank(piece[start:end[stop]])) is not None:
            heapq.heappush(heap, (r, start, end[stop]))
        if start and (r := rank(piece[before[start]:stop])) is not None:
            heapq.heappush(heap, (r, before[start], stop))
    ids, start = [], 0
    while start < size:
        ids.append(rank_of[piece[start:end[start]]])
        start = end[start]
    return ids


class Encoder(dict):
    """Token ids of a piece as decimal text, worked out when first asked for."""

    def __init__(self, tokens: list[bytes]):
        super().__init__()
        self.tokens = tokens
        self.rank_of = {token: rank for rank, token in enumerate(tokens)}
        self.whole = PerfectHash(tokens)
        self.bytes_of = {str(rank): token for rank, token in enumerate(tokens)}
        self.cut = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, piece: str) -> str:
        data = piece.encode()
        number = self.whole.slot(data)
        if number >= 0 and self.tokens[number] == data:
            ids = str(number)
        else:
            ids = " ".join(map(str, merge_bytes(data, self.rank_of)))
        if len(piece) <= LONGEST:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> str:
        """Ids of a text, joined by spaces."""
        if len(self) > REMEMBERED:
            self.clear()
        return " ".join(map(self.__getitem__, self.cut(text)))

    def decode(self, ids: str) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.split(" "))) if ids else b""


def encode_documents(docs: DataFrame, tokens: list[bytes], with_ids: bool = True) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by spaces), ``decoded_sha256`` (of the bytes that the ids
    decode to) and, if asked for, the ids themselves in ``token_ids``.

    NULL and empty texts have no tokens.  ``tokens`` must hold all 256 bytes.
    """
    # Workers keep the broadcast encoder, with the pieces it remembers, between tasks.
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(tokens))
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                rows = []
                for text in part.column("text").to_pylist():
                    ids = encoder.encode(text or "")
                    row = (ids.count(" ") + 1 if ids else 0,
                           hashlib.sha256(ids.encode("ascii")).hexdigest(),
                           hashlib.sha256(encoder.decode(ids)).hexdigest())
                    rows.append(row + ([int(i) for i in ids.split()],) if with_ids else row)
                kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, zip(*rows), kinds)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"][:4 + with_ids])

    return docs.select("doc_id", "text").mapInArrow(
        run, schema + (", token_ids array<int>" if with_ids else ""))

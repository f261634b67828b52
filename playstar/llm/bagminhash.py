"""Near-duplicate documents by weighted similarity of their word shingles.

A document is a bag of five-word shingles; repeated shingles weigh more.  Its
signature is a BagMinHash: every shingle runs Poisson processes over the weight
levels [0,1), [1,2), [2,4), [4,8) ... that its weight reaches, each point falls
into a random slot, and a slot keeps its earliest point.  Two signatures agree
in a slot with a probability equal to the bags' weighted Jaccard similarity.  A
process stops at the first point later than every slot's, so most shingles cost
one point.  Documents that agree in a whole band of slots are candidates, and
their bags' true overlap decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm.text import BASE, MIX, Rolling, broadcast_small, mixed, pieces, tidy, utf8, word_hashes
from playstar.operators.graph import connected_components
from playstar.session import ensure_checkpoint_dir

CHUNK_BYTES = 1_000_000
# A pair of similarity 0.8 misses all 20 bands of 4 slots once in 37,000 times.
BANDS, BAND_SLOTS = 20, 4
SLOTS = BANDS * BAND_SLOTS
# Buckets up to this size are compared pair by pair at once.
SMALL_BUCKET = 6
# Members on either side of a block of comparisons.
BLOCK = 512


def shingle_bags(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For ranges of rows: their first and last, and each distinct shingle's row, hash and count.

    A text of fewer than ``size`` words is one shingle; one without words has none.
    """
    data, at = utf8(column)
    for first, last in pieces(at, CHUNK_BYTES):
        bounds = at[first:last + 1] - at[first]
        hashes, start, _ = word_hashes(np.insert(data[at[first]:at[last]], bounds[1:-1], 32))
        word = np.searchsorted(start, bounds + np.arange(len(bounds)))
        words = np.diff(word)
        shingles = np.where(words >= size, words - size + 1, np.minimum(words, 1))
        row = np.repeat(np.arange(len(words)), shingles)
        begin = np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + word[row]
        name = Rolling(hashes).spans(begin, np.minimum(begin + size, word[row + 1]))
        order = np.lexsort((name, row))
        row, name = row[order], name[order]
        new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (name[1:] != name[:-1])])[:len(row)])
        yield first, last, row[new], name[new], np.diff(np.append(new, len(row)))


def signatures(rows: int, row: np.ndarray, name: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Earliest point of each slot, one line per row; infinite for rows without shingles."""
    best = np.full(rows * SLOTS, np.inf)
    # One process for each level below the weight: level 0 is [0,1), level i is [2**(i-1), 2**i).
    levels = np.ceil(np.log2(weight)).astype(int) + 1
    owner = np.repeat(np.arange(len(row)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    doc, top = row[owner], weight[owner]
    state = mixed(name[owner] + level.astype(np.uint64) * np.uint64(BASE))
    time = np.zeros(len(owner))
    while len(doc):
        state = mixed(state + MIX)
        draw = mixed(state ^ np.uint64(BASE))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 1) * 2.0 ** -53) / width
        # A point lies somewhere in its level; it counts if the weight reaches that far.
        where = low + np.floor((state >> np.uint64(40)).astype(float) * 2.0 ** -24 * width)
        hit = where < top
        slot = doc * SLOTS + (state & np.uint64(0xFFFFFFFF)).astype(np.int64) % SLOTS
        np.minimum.at(best, slot[hit], time[hit])
        going = time < best.reshape(rows, SLOTS).max(axis=1)[doc]
        doc, top, low, width, state, time = (a[going] for a in (doc, top, low, width, state, time))
    return best.reshape(rows, SLOTS)


def band_table(docs: DataFrame, size: int) -> DataFrame:
    """``doc``, ``content`` (a hash of the text) and ``bands`` of every document with words."""
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc")
            for first, last, row, name, weight in shingle_bags(batch.column("text"), size):
                found = signatures(last - first, row, name, weight)
                some = np.flatnonzero(np.isfinite(found[:, 0]))
                bits = mixed(found[some].view(np.uint64)).reshape(len(some), BANDS, BAND_SLOTS)
                bands = mixed((bits * np.array([1, 3, 5, 7], np.uint64)).sum(axis=2)
                              + np.arange(BANDS, dtype=np.uint64) * MIX)
                texts = batch.column("text").slice(first, last - first).take(pa.array(some))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, last - first).take(pa.array(some)),
                     pa.array([xxhash.xxh3_128_digest(t) for t in texts.to_pylist()], pa.binary()),
                     pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * BANDS,
                                              pa.array(bands.ravel().view(np.int64)))], ["doc", "content", "bands"])

    return docs.mapInArrow(run, "doc long, content binary, bands array<long>")


def bag_table(docs: DataFrame, size: int) -> DataFrame:
    """``doc`` and its bag as a set: the i-th copy of a shingle is an item of its own."""
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, row, name, weight in shingle_bags(batch.column("text"), size):
                turn = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
                item = mixed(np.repeat(name, weight) + turn.astype(np.uint64) * MIX)
                ends = np.searchsorted(np.repeat(row, weight), np.arange(last - first + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(first, last - first),
                     pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(item.view(np.int64).astype(np.int32)))],
                    ["doc", "bag"])

    return docs.mapInArrow(run, "doc long, bag array<int>")


def similar_pairs(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """Pairs (``a``, ``b``) whose bags' weighted Jaccard similarity is ``least`` or more."""
    side = lambda n: bags.select(F.col("doc").alias(n), F.col("bag").alias(f"bag_{n}"))
    both = F.size(F.array_intersect("bag_a", "bag_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(
        both >= least * (F.size("bag_a") + F.size("bag_b") - both) - 1e-9).select("a", "b")


def linkable(members: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """``doc`` and ``places``, the large buckets it is in, of members that can be similar
    to another at all.

    Shingles that no other member has are never shared, so a text with more than
    ``1 - least`` of those has no link.  Edited copies of one text are mostly such.
    """
    # A text may be in all its bands' buckets; it is joined once with all of them.
    placed = members.groupBy("doc").agg(F.collect_list("band").alias("places"))
    held = bags.join(placed, "doc")
    own = held.select("doc", F.explode("bag").alias("item")).groupBy("item").agg(
        F.min("doc").alias("doc"), F.count("*").alias("n")).filter("n = 1").groupBy("doc").agg(
        F.count("*").alias("own"))
    return held.select("doc", "places", F.size("bag").alias("size")).join(own, "doc", "left").filter(
        F.col("size") - F.coalesce("own", F.lit(0)) >= least * F.col("size") - 1e-9).select("doc", "places")


def links_between(placed: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """Links between members (``band``, ``doc``, ``component``) of different classes in a bucket.

    Each member outside its bucket's largest class meets all the bucket, in blocks
    of bounded size; tasks return links, never the pairs they compare.
    """
    counts = placed.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        F.sum("n").alias("all"), F.max("n").alias("most")).filter("all > most")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    mixed_up = placed.join(counts.select("band", "main", blocks("all").alias("columns"), F.ceil(
        (F.col("all") - F.col("most")) / BLOCK).cast("int").alias("lines")), "band")
    # Each text fetches its bag once for all its buckets.
    held = mixed_up.groupBy("doc", "component").agg(F.collect_list(F.struct(
        "band", "main", "columns", "lines")).alias("places")).join(bags, "doc").select(
        "doc", "component", "bag", F.inline("places"))
    own = lambda n: F.pmod(F.xxhash64("doc"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    kept = ["band", "doc", "component", "bag"]
    cells = held.select(*kept, F.lit(False).alias("asks"), own("columns").alias("column"), every("lines").alias("line")).union(
        held.filter("component != main").select(
            *kept, F.lit(True).alias("asks"), every("columns").alias("column"), own("lines").alias("line")))

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        doc, component = table.column("doc").to_numpy(), table.column("component").to_numpy()
        bag = table.column("bag").combine_chunks()
        ends = bag.offsets.to_numpy()
        size, items = np.diff(ends), bag.flatten().to_numpy()
        others = np.flatnonzero(~asks)
        owner = np.repeat(np.arange(len(doc)), size)
        held = ~asks[owner]
        order = np.argsort(items[held], kind="stable")
        sorted_items, owner = items[held][order], owner[held][order]
        found = []
        for x in np.flatnonzero(asks):
            own = items[ends[x] - ends[0]:ends[x + 1] - ends[0]]
            low, high = (np.searchsorted(sorted_items, own, side) for side in ("left", "right"))
            many = high - low
            at = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
            both = np.bincount(owner[at], minlength=len(doc))[others]
            like = others[(both >= least * (size[x] + size[others] - both) - 1e-9) & (component[others] != component[x])]
            found += [(min(doc[x], y), max(doc[x], y)) for y in doc[like]]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return cells.groupBy("band", "column", "line").applyInArrow(compare, "a long, b long").distinct()


def with_keys(docs: DataFrame) -> DataFrame:
    """The input with ``_key``: the row's id, or a hash of id and text where rows share an id.

    It follows from the row alone, so it is the same whenever it is computed.
    """
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("_n")).filter("_n > 1").select(
        F.col("doc_id").alias("_id"), F.lit(True).alias("_shared"))
    key = F.when(F.col("_shared"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    return docs.join(broadcast_small(shared), F.col("doc_id").eqNullSafe(F.col("_id")), "left").withColumn(
        "_key", key).drop("_id", "_shared")


def near_duplicates(docs: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """One row per input row: ``doc_id`` and ``class_id``, the smallest id among the
    documents linked to it directly or through others.

    Rows that share an id, or have none, are documents of their own; the class of
    rows without any id has none either.  See :func:`key_classes`.
    """
    rows = with_keys(docs.select("doc_id", "text")).select("doc_id", "_key")
    classes = key_classes(with_keys(docs.select("doc_id", "text")), shingle, least)
    named = rows.join(classes, "_key", "left").withColumn("_class", F.coalesce("_class", "_key")).checkpoint()
    smallest = named.groupBy("_class").agg(F.min("doc_id").alias("class_id"))
    return named.join(smallest, "_class").select("doc_id", "class_id")


def key_classes(docs: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """``_key`` and ``_class``, the smallest key it is linked to, of every row of
    :func:`with_keys` that has words.

    Documents are linked if their bags of ``shingle``-word shingles have a
    weighted Jaccard similarity of ``least`` or more.  Texts without words (NULL,
    empty, blank) are linked to nothing.  Copies of a text share one signature and
    are compared once.  In a large bucket all members are first compared with one of
    them; only those left outside the largest class so far are then compared with
    the rest, so no link is lost and a group of like texts is not spread into pairs.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("_key").alias("doc"), "text")
    table = band_table(texts, shingle).checkpoint()
    distinct = table.groupBy("content").agg(F.min("doc").alias("first"), F.first("bands").alias("bands"))
    members = distinct.select(F.col("first").alias("doc"), F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = members.join(sizes, "band").checkpoint()
    bags = bag_table(texts.join(members.select("doc").distinct(), "doc"), shingle).checkpoint()

    small = members.filter(F.col("size") <= SMALL_BUCKET).groupBy("band").agg(
        F.array_sort(F.collect_set("doc")).alias("docs"))
    pairs = small.select(F.posexplode("docs").alias("at", "a"), "docs").select(
        "a", F.explode(F.slice("docs", F.col("at") + 2, SMALL_BUCKET)).alias("b"))
    large = linkable(members.filter(F.col("size") > SMALL_BUCKET).select("band", "doc"), bags, least)
    large = large.checkpoint()
    held = large.select(F.explode("places").alias("band"), "doc")
    pivots = held.groupBy("band").agg(F.min("doc").alias("pivot"))
    pairs = pairs.union(held.join(pivots, "band").filter("doc > pivot").select(
        F.col("pivot").alias("a"), F.col("doc").alias("b")))
    links = similar_pairs(pairs.distinct(), bags, least).checkpoint()
    nodes = members.select("doc").distinct()
    classes = connected_components(nodes, "doc", links, "a", "b").checkpoint()
    placed = large.join(classes, "doc").select(F.explode("places").alias("band"), "doc", "component").checkpoint()
    links = links.union(links_between(placed, bags, least))
    classes = connected_components(nodes, "doc", links, "a", "b")
    first_of = table.join(distinct.select("content", "first"), "content").select("doc", "first")
    return first_of.join(classes.withColumnRenamed("doc", "first"), "first", "left").select(
        F.col("doc").alias("_key"), F.coalesce("component", "first").alias("_class")).distinct()

"""Graph operators over bipartite (entity, item) edges, such as listeners and
the artists or songs they played.

* :func:`co_occurrence` counts, for item pairs, the entities linked to both.
  An entity's items are cut into chunks of ``chunk`` items and each item meets
  one chunk at a time, so a very active entity is spread over many bounded
  groups instead of one group holding all its pairs.
* :func:`most_similar` finds each item's best partners by shared entities and
  never stores or sends a pair that is not among them.
* :func:`bipartite_pagerank` runs PageRank on the item graph weighted by
  shared entities without building that graph: each step is two joins and
  two aggregations over the edge list.
* :func:`connected_components` labels each node with the smallest node id of
  its component by contracting links into stars.

Iterative operators checkpoint their small per-node state every step so the
lineage stays short and a lost executor recomputes one step only.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.operators.sequence import global_sequence, numbered_rows
from playstar.session import ensure_checkpoint_dir

# Pairs that one task counts, copies included.
PAIRS_PER_TASK = 1 << 22
# Items whose partners one task ranks.
ITEMS_PER_TASK = 1 << 13


def _chunked(edges: DataFrame, entity: str, item: str, chunk: int) -> DataFrame:
    """Distinct edges with (chunk id, number of chunks) of their entity."""
    distinct = edges.select(entity, item).where(
        F.col(entity).isNotNull() & F.col(item).isNotNull()).distinct()
    sizes = distinct.groupBy(entity).agg(F.count(F.lit(1)).alias("_k"))
    n_chunks = F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(chunk))).cast("int")
    return distinct.join(sizes, entity).select(
        entity, item, n_chunks.alias("_n"),
        F.pmod(F.xxhash64(F.col(item)), n_chunks).cast("int").alias("_c"))


def co_occurrence(edges: DataFrame, entity: str, item: str, chunk: int = 512,
                  min_count: int = 1) -> DataFrame:
    """(item_a, item_b, n): for item_a < item_b, the number of distinct
    entities linked to both, keeping pairs with ``n >= min_count``.

    Items are replaced by dense integer codes, the rarest item first, while
    pairs are formed and counted; the pairs are the bulk of the work and are
    smaller and hash faster as integers.
    """
    distinct = edges.select(entity, item).where(
        F.col(entity).isNotNull() & F.col(item).isNotNull()).distinct()
    # An item linked to fewer than min_count entities cannot reach min_count
    # with any partner, so it never enters the pair step.
    degree = distinct.groupBy(item).agg(F.count(F.lit(1)).alias("_deg"))
    items = degree.where(F.col("_deg") >= min_count)
    codes = global_sequence(items, ["_deg", item], start=0, name="_code").select(
        item, F.col("_code").cast("int").alias("_code"))
    coded = distinct.join(codes, item).select(entity, F.col("_code").alias("_item"))
    pairs = _co_occurrence_codes(coded, entity, "_item", chunk, min_count)
    names_a = codes.select(F.col("_code").alias("item_a"), F.col(item).alias("_name_a"))
    names_b = codes.select(F.col("_code").alias("item_b"), F.col(item).alias("_name_b"))
    return (pairs.join(names_a, "item_a").join(names_b, "item_b")
            .select(F.least("_name_a", "_name_b").alias("item_a"),
                    F.greatest("_name_a", "_name_b").alias("item_b"), "n"))


def _co_occurrence_codes(edges: DataFrame, entity: str, item: str, chunk: int,
                         min_count: int) -> DataFrame:
    e = _chunked(edges, entity, item, chunk)
    n_pairs = e.groupBy(entity).agg(F.count(F.lit(1)).alias("_k")).agg(
        F.sum(F.col("_k") * (F.col("_k") - 1) / 2)).first()[0] or 0
    chunks = e.groupBy(entity, "_c").agg(F.collect_list(item).alias("_items"))
    # Each edge meets every chunk of its entity and takes the larger codes of it, so a pair
    # crosses the network as one number, and the item it is counted at is the rarer one.
    met = e.select(entity, F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_c"),
                   F.col(item).alias("item_a")).join(chunks, [entity, "_c"])
    larger = met.select("item_a", F.filter("_items", lambda b: b > F.col("item_a")).alias("_items"))
    parts = max(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(n_pairs // PAIRS_PER_TASK))
    pairs = (larger.where(F.size("_items") > 0).repartition(parts, "item_a")
             .select("item_a", F.explode("_items").alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n")))
    return pairs.where(F.col("n") >= min_count) if min_count > 1 else pairs


def most_similar(edges: DataFrame, entity: str, item: str, k: int, min_count: int = 1) -> DataFrame:
    """(item, similar, common, similarity, rank): for each item the ``k`` others with the
    highest cosine similarity of their entity sets, ties to the smaller item, among those
    that share ``min_count`` entities or more.

    Items are dealt to tasks.  A task gets the whole item list of each entity that has one
    of its items, once however many those are, and counts the partners of one item at a
    time.  So the lists are sent, not the far more numerous pairs.
    """
    distinct = edges.select(entity, item).where(
        F.col(entity).isNotNull() & F.col(item).isNotNull()).distinct()
    degree = distinct.groupBy(item).agg(F.count(F.lit(1)).cast("int").alias("_size"))
    # Codes follow the items' order, so they settle ties as the items do.
    codes, items = numbered_rows(degree.where(F.col("_size") >= min_count), [item], start=0, name="_code")
    codes = codes.select(item, F.col("_code").cast("int").alias("_code"), "_size")
    blocks = max(edges.sparkSession.sparkContext.defaultParallelism, math.ceil(items / ITEMS_PER_TASK))
    lists = distinct.join(codes, item).groupBy(entity).agg(
        F.collect_list(F.struct("_code", "_size")).alias("_items")).select(
        F.col("_items._code").alias("codes"), F.col("_items._size").alias("sizes"))
    block_of = F.transform("codes", lambda c: c % blocks)
    dealt = lists.select(F.explode(F.array_distinct(block_of)).alias("block"), "codes", "sizes")

    def rank(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block = table.column("block")[0].as_py()
        lists = table.column("codes").combine_chunks()
        code, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        size = table.column("sizes").combine_chunks().flatten().to_numpy()
        own = np.flatnonzero(code % blocks == block)
        own = own[np.argsort(code[own], kind="stable")]
        holder = np.searchsorted(ends, own, "right") - 1
        first = np.flatnonzero(np.diff(code[own], prepend=-1))
        found = []
        for low, high in zip(first, np.append(first[1:], len(own))):
            this = code[own[low]]
            met = np.concatenate([np.arange(ends[h], ends[h + 1]) for h in holder[low:high]])
            # Code and size in one number, so that sorting keeps them together.
            partner, common = np.unique(code[met].astype(np.int64) << 32 | size[met], return_counts=True)
            other = partner >> 32
            fit = (common >= min_count) & (other != this)
            other, common, theirs = other[fit], common[fit], (partner[fit] & 0xFFFFFFFF).astype(float)
            alike = common / np.sqrt(float(size[own[low]]) * theirs)
            best = np.lexsort((other, -alike))[:k]
            found.append((np.full(len(best), this), other[best], common[best], alike[best], np.arange(1, len(best) + 1)))
        return pa.table(dict(zip(["a", "b", "common", "similarity", "rank"], map(np.concatenate, zip(*found)))),
                        schema=pa.schema([("a", pa.int32()), ("b", pa.int32()), ("common", pa.int64()),
                                          ("similarity", pa.float64()), ("rank", pa.int32())]))

    best = dealt.groupBy("block").applyInArrow(rank, "a int, b int, common long, similarity double, rank int")
    named = lambda code, name: codes.select(F.col("_code").alias(code), F.col(item).alias(name))
    return best.join(named("a", "item"), "a").join(named("b", "similar"), "b").select(
        "item", "similar", "common", "similarity", "rank")


def bipartite_pagerank(edges: DataFrame, entity: str, item: str, damping: float = 0.85,
                       tol: float = 1e-9, check_every: int = 5
                       ) -> DataFrame:
    """PageRank of items on the graph where w(a, b), a != b, is the number of
    entities linked to both; the walk from a picks b with probability
    w(a, b) / sum_x w(a, x), and an item without links jumps uniformly.

    Uses flow_in(b) = sum over entities u of b of S(u) - |L(b)| x(b), with
    x(a) = rank(a) / W(a), S(u) = sum of x over u's items and
    W(a) = sum over a's entities of (items of the entity - 1), so no item
    pair is ever formed.  Returns (item, rank); ranks sum to 1.  Each step
    shrinks the error by ``damping``, so the loop ends at any ``tol`` that
    doubles can express.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = (edges.select(entity, item).where(F.col(entity).isNotNull() & F.col(item).isNotNull())
         .distinct())
    degree = e.groupBy(entity).agg(F.count(F.lit(1)).alias("_k"))
    nodes = (e.join(degree, entity).groupBy(item)
             .agg(F.sum(F.col("_k") - 1).cast("double").alias("_w"),
                  F.count(F.lit(1)).cast("double").alias("_l"))
             .checkpoint(eager=True))
    e = e.checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select(item, F.lit(0.0).alias("rank"))
    rank = nodes.select(item, "_w", "_l", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    for step in count(1):
        dangling = rank.where(F.col("_w") == 0).agg(F.sum("rank")).first()[0] or 0.0
        x = rank.select(item, F.when(F.col("_w") > 0, F.col("rank") / F.col("_w"))
                        .otherwise(F.lit(0.0)).alias("_x"))
        s = e.join(x, item).groupBy(entity).agg(F.sum("_x").alias("_s"))
        flow = e.join(s, entity).groupBy(item).agg(F.sum("_s").alias("_in"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (rank.join(flow, item, "left").join(x, item)
               .select(item, "_w", "_l", "rank",
                       (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0))
                                                       - F.col("_l") * F.col("_x")))
                       .alias("_new")))
        new = new.checkpoint(eager=True)
        done = False
        if step % check_every == 0:
            change = new.agg(F.max(F.abs(F.col("_new") - F.col("rank")) / F.col("_new"))).first()[0]
            done = change is not None and change < tol
        rank = new.select(item, "_w", "_l", F.col("_new").alias("rank"))
        if done:
            break
    return rank.select(item, "rank")


def connected_components(nodes: DataFrame, node: str, links: DataFrame, src: str, dst: str
                         ) -> DataFrame:
    """(node, component) where component is the smallest node id reachable.

    Links are contracted into stars: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows.  Paths shorten by a
    factor each time, so a chain of thousands takes a few steps.  Ends only when
    nothing moves any more.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    high, low = F.greatest(src, dst).alias("_a"), F.least(src, dst).alias("_b")
    stars = links.select(high, low).where("_a != _b").distinct().checkpoint(eager=True)
    mark = None
    while True:
        both = stars.unionByName(stars.select(F.col("_b").alias("_a"), F.col("_a").alias("_b")))
        centre = both.groupBy("_a").agg(F.least(F.min("_b"), F.first("_a")).alias("_m"))
        large = both.join(centre, "_a").where("_b > _a").select(F.col("_b").alias("_a"), F.col("_m").alias("_b"))
        large = large.where("_a != _b").distinct()
        centre = large.groupBy("_a").agg(F.min("_b").alias("_m"))
        small = large.join(centre, "_a").where("_b != _m").select(F.col("_b").alias("_a"), F.col("_m").alias("_b"))
        stars = small.unionByName(centre.select("_a", F.col("_m").alias("_b"))).distinct().checkpoint(eager=True)
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("_a", "_b").cast("decimal(38,0)"))).first())
        if now == mark:
            break
        mark = now
    return nodes.select(F.col(node).alias("_a")).distinct().join(stars, "_a", "left").select(
        F.col("_a").alias(node), F.coalesce("_b", "_a").alias("component"))

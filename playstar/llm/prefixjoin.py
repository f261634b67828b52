"""Documents whose sets of word shingles are nearly equal, by a grouped prefix join.

Order all shingles from rare to frequent.  Two sets that share nine tenths of their
shingles then also share one within the first tenth, their prefixes.  Documents with
equal prefixes and sizes join as one group; pairs of groups that share a prefix
shingle are filtered by size and by how much can still follow it; only what is left
is expanded to members, whose sets are compared in full.

Most documents have too many shingles of their own to be near any other.  A fifth of
all shingles, the same fifth everywhere, proves that for most of them at little cost.
In a group of edited copies, all meet the one with the fewest shingles of its own
first; later pairs are formed only between documents that are not linked yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.llm.bagminhash import shingle_bags
from playstar.llm.text import broadcast_small
from playstar.operators.graph import connected_components
from playstar.session import ensure_checkpoint_dir

# Shingles whose hash lies below this, a fifth of all, show which documents may have links.
PROBE = np.uint64(2 ** 64 // 5)
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingle_sets(docs: DataFrame, shingle: int, probe: bool) -> DataFrame:
    """``doc_id``, ``content`` (names the set), ``size`` and ``items`` of every document's set.

    ``probe`` keeps only the items of the probed fifth.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, row, name, _ in shingle_bags(batch.column("text"), shingle):
                ends = np.searchsorted(row, np.arange(last - first + 1))
                content = [xxhash.xxh3_128_digest(name[a:b]) for a, b in zip(ends, ends[1:])]
                size = np.diff(ends)
                if probe:
                    held = name < PROBE
                    ends = np.concatenate([[0], np.cumsum(held)])[ends]
                    name = name[held]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(content, pa.binary()), pa.array(size),
                     pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(name.view(np.int64)))],
                    ["doc_id", "content", "size", "items"])

    return docs.select("doc_id", F.translate("text", CAPITALS, SMALL).alias("text")).mapInArrow(
        run, "doc_id long, content binary, size long, items array<long>")


def spare(size: Column, least: int) -> Column:
    """How many of its shingles a set of this size may have that a linked one lacks."""
    return F.floor(size * (100 - least) / 100)


def may_link(least: int) -> Column:
    """Whether sets ``a`` and ``b`` can share enough, given the places of a common shingle."""
    left = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    return (100 + least) * left >= least * (F.col("a.size") + F.col("b.size"))


def linked(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """Pairs (``a``, ``b``) of nodes whose sets are near, checked in full."""
    pairs = pairs.checkpoint()
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = sets.join(broadcast_small(asked), "node", "left_semi")
    side = lambda n: sets.select(F.col("node").alias(n), F.col("items").alias(f"items_{n}"))
    both = F.size(F.array_intersect("items_a", "items_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(
        100 * both >= least * (F.size("items_a") + F.size("items_b") - both)).select("a", "b")


def prefix_groups(sets: DataFrame, least: int) -> DataFrame:
    """Each node's ``group`` (a node that stands for it), ``size`` and ``prefix``.

    A prefix lists its shingles from rare to frequent with their places in that order,
    without those that no other set has.  Nodes without any such shingle have no links.
    """
    items = sets.select("node", "size", F.explode("items").alias("item"))
    common = items.groupBy("item").agg(F.count("*").alias("n")).filter("n > 1")
    shared = items.join(common, "item").groupBy("node", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "item"))).alias("shared"))
    own = F.col("size") - F.size("shared")
    prefix = F.transform(F.slice("shared", 1, F.greatest(spare(F.col("size"), least) + 1 - own, F.lit(0)).cast("int")),
                         lambda item, i: F.struct(item.item.alias("item"), (own + i).alias("at")))
    found = shared.select("node", "size", prefix.alias("prefix")).filter(F.size("prefix") > 0)
    leaders = found.groupBy("size", "prefix").agg(F.min("node").alias("group"), F.collect_list("node").alias("nodes"))
    return leaders.select("group", "size", "prefix", "nodes")


def near_set_classes(docs: DataFrame, shingle: int = 3, least: int = 90) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    among the documents linked to it directly or through others.

    Case of A-Z aside, a document is the set of its ``shingle``-word sequences; a shorter
    text is one sequence.  Documents are linked if ``least`` percent of the shingles that
    either has are in both.  Texts without words (NULL, empty, blank) are linked to nothing.
    Rows with equal sets take part as one, also if they share an id; a NULL id is a
    component's only if it has no other.  A text of any length counts whole.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    table = shingle_sets(docs, shingle, probe=True).withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    nodes = table.filter("size > 0").groupBy("content").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first"), F.first("size").alias("size")).checkpoint()

    # A shingle whose sets all have one name is that set's own.
    named = F.xxhash64("content")
    own = table.select(named.alias("named"), F.explode("items").alias("item")).groupBy("item").agg(
        F.min("named").alias("named"), F.max("named").alias("last")).filter("named = last").groupBy("named").agg(
        F.count("*").alias("own"))
    hopeful = nodes.withColumn("named", named).join(own, "named", "left").filter(
        F.coalesce("own", F.lit(0)) <= spare(F.col("size"), least)).select("content", "node", "first").checkpoint()
    texts = docs.join(broadcast_small(hopeful.select(F.col("first").alias("wanted")).distinct()),
                      F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    sets = shingle_sets(texts, shingle, probe=False).join(broadcast_small(hopeful), "content").dropDuplicates(["content"]).select(
        "node", "size", "items").checkpoint()

    groups = prefix_groups(sets, least).checkpoint()
    members = groups.select("group", F.explode("nodes").alias("node"))
    tokens = groups.select("group", "size", F.inline("prefix"))
    centres = tokens.groupBy("item").agg(
        F.min(F.struct("at", "group", "size")).alias("centre"), F.count("*").alias("n")).filter("n > 1").select(
        "item", "centre.*")
    met = centres.alias("a").join(tokens.alias("b"), "item").filter("a.group != b.group").filter(
        may_link(least)).select(F.col("a.group").alias("a"), F.col("b.group").alias("group")).distinct()
    pairs = met.join(members, "group").select("a", F.col("node").alias("b")).union(
        members.filter("node != group").select("group", "node"))
    links = linked(pairs, sets, least).checkpoint()
    known = sets.select("node")
    classes = connected_components(known, "node", links, "a", "b").checkpoint()

    # What is left: nodes of groups that share a shingle, but outside its largest class so far.
    placed = members.join(classes, "node")
    parts = placed.groupBy("group", "component").agg(F.count("*").alias("n"))
    tokens = tokens.join(parts, "group")
    counts = tokens.groupBy("item", "component").agg(F.sum("n").alias("n")).groupBy("item").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("classes")).filter(
        "classes > 1")
    open_tokens = tokens.join(counts, "item").select("item", "group", "component", "size", "at", "main")
    met = open_tokens.filter("component != main").alias("a").join(open_tokens.alias("b"), "item").filter(
        "a.component != b.component").filter(may_link(least)).select(
        F.struct("a.group", "a.component").alias("x"), F.struct("b.group", "b.component").alias("y")).select(
        F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()
    part = F.struct("group", "component")
    pairs = met.join(placed.select(part.alias("x"), F.col("node").alias("a")), "x").join(
        placed.select(part.alias("y"), F.col("node").alias("b")), "y").select("a", "b")
    links = links.union(linked(pairs, sets, least)).checkpoint()
    classes = connected_components(known, "node", links, "a", "b")

    joined = nodes.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    found = joined.join(smallest, "component").select("content", "component_id")
    return table.select("doc_id", "content", "size").join(found, "content", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))

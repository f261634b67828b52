"""Merkle manifest of a table of documents, with a proof for every row.

Every row is a leaf.  The leaves of a group (such as a language) form a tree in
key order, whose nodes digest up to eight children; the groups' roots form one
more tree.  The digests travel by time-forward processing: each node is labelled
with its level and place, and a priority queue ordered by label delivers a node's
digest to its parent.  Then a reversed sweep delivers to every node what its proof
has in common with its parent's, so the leaves end up with whole proofs.

A block of four levels, 4096 leaves at most, is swept at once with a queue in
memory.  Between blocks Spark's sorted shuffle is the queue, so a tree of any size
takes a few rounds and no task holds more than a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.llm.text import broadcast_small
from playstar.operators.sequence import numbered_rows

FAN = 8
LEVELS = 4
SPAN = FAN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and itself, NULL as a dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(
        F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def siblings_digest(proof: Column) -> Column:
    """Digest of all digests that a proof holds, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def height(nodes: int) -> int:
    """Levels above this many nodes of a tree within one block."""
    levels = 0
    while levels < LEVELS and FAN ** levels < nodes:
        levels += 1
    return levels


def send_up(digests: Sequence[str], levels: int) -> dict[tuple[int, int], str]:
    """Digests of all nodes of a block, by level and place."""
    nodes: dict[tuple[int, int], str] = {}
    queue = [((0, place), place, digest) for place, digest in enumerate(digests)]
    while queue:
        label, _, digest = heappop(queue)
        if label[0]:
            children = [digest]
            while queue and queue[0][0] == label:
                children.append(heappop(queue)[2])
            digest = hashlib.sha256("".join(children).encode()).hexdigest()
        nodes[label] = digest
        level, place = label
        if level < levels:
            heappush(queue, ((level + 1, place // FAN), place, digest))
    return nodes


def send_down(nodes: dict[tuple[int, int], str], levels: int, proof: list) -> list[list]:
    """Proofs of a block's leaves in order, given that of its top node."""
    proofs = []
    queue = [(-levels, 0, proof)]
    while queue:
        level, place, proof = heappop(queue)
        if level == 0:
            proofs.append(proof)
            continue
        places = range(place * FAN, (place + 1) * FAN)
        children = [nodes[-level - 1, p] for p in places if (-level - 1, p) in nodes]
        for i in range(len(children)):
            step = {"before": "".join(children[:i]), "after": "".join(children[i + 1:])}
            heappush(queue, (level + 1, places[i], [step, *proof]))
    return proofs


def _blocks(layer: DataFrame) -> DataFrame:
    return layer.withColumn("block", F.floor(F.col("at") / SPAN))


def tops(layer: DataFrame) -> DataFrame:
    """The top nodes of a layer's blocks, as the next layer."""
    def sweep(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        first = {name: block.column(name)[0].as_py() for name in ("tree", "block", "size")}
        levels = height(first["size"])
        top = send_up(block.column("digest").to_pylist(), levels)[levels, 0]
        return pa.table({"tree": [first["tree"]], "at": [first["block"]], "digest": [top],
                         "size": [-(-first["size"] // SPAN)]})

    return _blocks(layer.select("tree", "at", "digest", "size")).groupBy("tree", "block").applyInArrow(
        sweep, "tree long, at long, digest string, size long").checkpoint()


def with_proofs(layer: DataFrame, above: DataFrame) -> DataFrame:
    """The layer with ``proof``, ``subroot`` and ``root``, given those of the nodes above."""
    kept = layer.columns

    def sweep(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        levels = height(block.column("size")[0].as_py())
        nodes = send_up(block.column("digest").to_pylist(), levels)
        proofs = send_down(nodes, levels, top.column("proof")[0].as_py())
        out = block.select(kept)
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array([top.column(name)[0].as_py()] * len(block), pa.string()))
        steps = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return out.append_column("proof", pa.array(proofs, steps))

    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in layer.schema.fields)
    return _blocks(layer).groupBy("tree", "block").cogroup(above.groupBy("tree", "at")).applyInArrow(
        sweep, f"{columns}, subroot string, root string, proof {PROOF}")


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, key: str = "doc_id", group: str = "lang",
             carried: dict[str, Column] | None = None) -> DataFrame:
    """One row per input row: ``key``, ``group``, its ``leaf`` digest over ``fields``, its
    group's ``subroot``, the table's ``root`` and the ``proof`` that leads there.

    Keep the result to verify rows later: ``folded(leaf_digest(...), proof)`` equals
    ``root`` for an unchanged row and for no other.  ``carried`` adds small columns of
    the input; the names of the result's own columns are taken.

    Any field may be NULL; NULL groups and NULL keys come first.  Rows that share a key
    are leaves of their own, ordered by digest.  Texts of any length are digested where
    they are read and travel no further.  An empty table gives an empty result.
    """
    extra = carried or {}
    leaves = docs.select(F.col(key).alias("key"), F.col(group).alias("group"),
                         leaf_digest(*[F.col(name) for name in fields]).alias("digest"),
                         *[value.alias(f"carried_{name}") for name, value in extra.items()])
    numbered, _ = numbered_rows(leaves.checkpoint(), ["group", "key", "digest"], start=0, name="number")
    groups = numbered.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    trees, n_trees = numbered_rows(groups, ["group"], start=0, name="tree")
    most = trees.agg(F.max("size")).first()[0] or 0
    trees = trees.select(F.col("group").alias("named"), "tree", "first", "size")
    leaves = numbered.join(broadcast_small(trees), F.col("group").eqNullSafe(F.col("named"))).select(
        "tree", (F.col("number") - F.col("first")).alias("at"), "digest", "size", "key", "group",
        *[f"carried_{name}" for name in extra])

    def layers_above(layer: DataFrame, size: int) -> list[DataFrame]:
        layers = [layer]
        while size > 1:
            layers.append(tops(layers[-1]))
            size = -(-size // SPAN)
        return layers

    of_groups = layers_above(leaves, most)
    of_all = layers_above(of_groups[-1].select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "digest",
        F.lit(n_trees).cast("long").alias("size")), n_trees)
    above = of_all[-1].select("tree", "at", F.array().cast(PROOF).alias("proof"),
                              F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                              "digest")
    for layer in reversed(of_all[:-1]):
        above = with_proofs(layer, above)
    above = above.select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "proof",
                         F.col("digest").alias("subroot"), "root", "digest")
    for layer in reversed(of_groups[:-1]):
        above = with_proofs(layer, above)
    if len(of_groups) == 1:  # every group is a single leaf
        above = leaves.join(above.select("tree", "proof", "subroot", "root"), "tree")
    return above.select(F.col("key").alias(key), F.col("group").alias(group), F.col("digest").alias("leaf"),
                        "subroot", "root", "proof", *[F.col(f"carried_{name}").alias(name) for name in extra])

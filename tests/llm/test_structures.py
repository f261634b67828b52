"""Manifest, periodic runs and near-equal sets against brute force, on rows that the tests make up.

Odd rows are among them: NULL and empty texts, repeated rows and ids, columns with
names that the operators use, and one very long text.
"""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from playstar.llm import merkle, prefixjoin, runs

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, proof string, items string, kept string"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _table(spark, rows):
    full = [(i, s, lang, n, text, "clash", "clash", "clash") for i, s, lang, n, text in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def _tree_root(nodes):
    while len(nodes) > 1:
        nodes = [_digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_manifest_matches_a_tree_built_in_one_piece(spark):
    # One group has more rows than a block, so its tree takes two rounds.
    rows = [(i, "s", [None, "de", "en"][min(i % 7, 2)], i, f"Text {i}") for i in range(6000)]
    assert sum(r[2] == "en" for r in rows) > merkle.SPAN
    rows += [(None, None, None, None, None), (None, None, None, None, None), (5, "s", "en", 0, ""), (9, "a", "fr", 1, "é" * 50)]
    got = merkle.manifest(_table(spark, rows), carried={"changed": merkle.leaf_digest(F.lower("text"))}).withColumns({
        "back": merkle.folded(F.col("leaf"), F.col("proof")), "other": merkle.folded(F.col("changed"), F.col("proof"))})
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = sorted(((r[2] is not None, r[2] or "", r[0] is not None, r[0] or 0, _digest(*map(value, (r[0], r[1], r[2], r[3], r[4]))))
                     for r in rows))
    subroots = {k[1] or None: _tree_root([leaf[-1] for leaf in g]) for k, g in groupby(leaves, lambda x: x[:2])}
    found = got.collect()
    assert sorted(r.leaf for r in found) == sorted(leaf[-1] for leaf in leaves)
    assert {(r.lang, r.subroot) for r in found} == set(subroots.items())
    assert {r.root for r in found} == {r.back for r in found} == {_tree_root(list(subroots.values()))}
    assert all(r.other != r.root for r in found)
    assert merkle.manifest(_table(spark, rows).limit(0)).count() == 0
    alone = merkle.manifest(_table(spark, rows[:1])).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof == []


def _runs_by_extension(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_match_extension_of_every_period(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "one", "ha " * 6, "ha " * 5, "la la la la la la la la", "x y\t" * 30000 + "end"]
    for _ in range(300):
        words = rng.choices("abcd"[:rng.randint(1, 4)], k=rng.randint(1, 60))
        texts.append(" ".join(words[:20] + words[20:25] * rng.randint(1, 6) + words[25:]))
    docs = _table(spark, [(i // 2, None, None, 0, t) for i, t in enumerate(texts)])
    want = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        found = _runs_by_extension(words) if len(words) < 1000 else [(0, 60000, 2)]
        gone = {k for s, n, q in found for k in range(s + q, s + n)}
        want.append((i // 2, len(words), found, " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.kept) for r in runs.collapse_runs(docs).collect()]
    assert sorted(got) == sorted(want) and sum(len(w[2]) for w in want) > 100
    assert runs.collapse_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("edits", [1, 4])
def test_near_sets_match_brute_force(spark, edits):
    rng = random.Random(edits)
    new = lambda n: [str(rng.randrange(10 ** 9)) for _ in range(n)]
    passage, base = new(80), new(200)
    texts = [None, "", "  ", "A b", "a B", "a b c", "long " * 5000]
    for n in range(60):
        copy = base[:]
        for _ in range(rng.randint(0, edits)):      # copies of one text, each edited by itself
            copy[rng.randrange(200)] = new(1)[0]
        texts += [" ".join(copy), " ".join(new(rng.randint(3, 60)) + passage)]
        if n % 9 == 0:
            texts += [texts[-1].upper(), texts[-1] + " end"]
    ids = [None if i == 20 else i // 2 if i < 12 else i for i in range(len(texts))]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))})
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(a):
            if x and 100 * len(x & sets[b]) >= 90 * len(x | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    want = [(i, len(s), smallest[g]) for i, s, g in zip(ids, sets, group)]
    docs = _table(spark, [(i, None, None, 0, t) for i, t in zip(ids, texts)])
    assert sorted(map(str, (tuple(r) for r in prefixjoin.near_set_classes(docs).collect()))) == sorted(map(str, want))
    assert prefixjoin.near_set_classes(docs.limit(0)).count() == 0

"""Text operators against brute force, on small tables that the tests make up.

The texts are invented: repeated passages, edited copies, disguised insults and
odd rows (NULL, empty, blank, repeated).
"""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers.models import Unigram

import corpus_pipeline
from playstar.llm import (
    bagminhash, bitslice, bwt, bytepair, mixing, quality, recompression, recurrent, repeats, toxicity, unigram,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, long = text(70), text(3000)
    texts = [None, "", " \n\t", "one", "one", "x " * 300, "ab ab cd " * 90, long, long + " end"]
    for n in range(60):
        words = text(rng.randint(20, 200)).split()
        if n % 3 == 0:
            words[5:5] = passage.split()
        texts.append((" " if n % 5 else "\n").join(words))
        if n % 7 == 0:
            words[3] = "changed"
            texts += [" ".join(words), texts[-1]]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None][i % 2], ["b", "a", None][i % 3], 0, "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


def test_repeated_passages_match_brute_force(docs, texts):
    seen, want = {}, {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[s:s + 50]) for s in range(len(words) - 49)]
        gone = {s + k for s, w in enumerate(windows) if seen.get(w, i) < i for k in range(50)}
        for w in windows:
            seen.setdefault(w, i)
        want[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    got = recompression.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want
    assert sum(w[1] for w in want.values()) > 1000


def test_repeated_bytes_match_brute_force(docs, texts):
    seen, want = set(), {}
    for i, text in texts.items():
        data, gone = (text or "").encode(), set()
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone.update(range(s, s + 100))
            seen.add(data[s:s + 100])
        want[i] = len(data), len(gone), bytes(b for k, b in enumerate(data) if k not in gone)
    got = bwt.remove_repeated_bytes(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got} == want


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(n))
    passage = text(80)
    texts = [text(90), text(20) + " " + passage, passage + " " + text(70), text(3), None]
    rows = [(i, t, "en", 0) for t in texts for i in (None, None, 7)] + [(9, text(60), "de", 0)] * 3
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long").repartition(4)
    words = collections.Counter(w for _, t, _, _ in rows for w in {*(t or "").split()} if len((t or "").split()) > 3)
    for kept in (
            [(r.doc_id, r.kept) for r in recompression.remove_repeated_passages(table).collect()],
            [(r.doc_id, bytes(r.kept).decode()) for r in bwt.remove_repeated_bytes(table).collect()],
            [(r.doc_id, r.text) for r in corpus_pipeline.cut_repeated_text(spark, table, "").collect()]):
        assert collections.Counter(i for i, _ in kept) == collections.Counter(r[0] for r in rows)
        left = collections.Counter(w for _, t in kept if len(t.split()) > 3 for w in t.split())
        assert left == dict.fromkeys(words, 1)
        assert sum(len(t.split()) == 3 for _, t in kept) == 3


def test_a_passage_in_many_surroundings_is_merged_in_bounded_groups(spark):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = text(150)
    rows = [(i, text(110) + passage + text(110)) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    texts = repeats.with_places(table)
    found = repeats.by_document(repeats.judge_runs(bwt.window_runs(texts, 100), within=True))
    pieces = bwt.compared_pieces(texts, found, 100)
    merged = pieces.filter(F.length("piece") > 0).groupBy("core").count().agg(F.max("count")).first()[0]
    assert (merged or 0) <= 2 * repeats.CROWD
    seen = set()
    got = {r.doc_id: r.n_removed for r in bwt.remove_repeated_bytes(table).collect()}
    for i, t in rows:
        windows = [t[s:s + 100] for s in range(len(t) - 99)]
        assert got[i] == len({s + k for s, w in enumerate(windows) if w in seen for k in range(100)})
        seen.update(windows)


def test_merged_transforms_find_every_repeated_string(monkeypatch):
    monkeypatch.setattr(bwt, "SHARD_BYTES", 30)
    rng = random.Random(1)
    for _ in range(50):
        strings = [bytes(rng.choices(b"ab", k=rng.randint(0, 40))) for _ in range(rng.randint(1, 9))]
        counts = collections.Counter(s[i:i + 7] for s in strings for i in range(len(s) - 6))
        string, start, _ = bwt.repeated_starts(strings, 7)
        assert sorted(zip(string.tolist(), start.tolist())) == [
            (k, i) for k, s in enumerate(strings) for i in range(len(s) - 6) if counts[s[i:i + 7]] > 1]


def test_near_duplicates_match_brute_force(docs, texts):
    bags = {}
    for i, text in texts.items():
        w = (text or "").split()
        bags[i] = collections.Counter([tuple(w[k:k + 5]) for k in range(len(w) - 4)] or ([tuple(w)] if w else []))
    parent = {i: i for i in bags}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in bags:
        for b in bags:
            both, all_of = sum((bags[a] & bags[b]).values()), sum((bags[a] | bags[b]).values())
            if a < b and both and 5 * both >= 4 * all_of:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    assert {r.doc_id: r.class_id for r in bagminhash.near_duplicates(docs).collect()} == {i: root(i) for i in bags}


def test_a_member_of_many_large_buckets_is_joined_once(spark):
    # Made-up shingles: documents 1 to 8 share most of theirs, document 9 shares none.
    bags = spark.createDataFrame([(doc, [*range(20), -doc] if doc < 9 else [*range(100, 120)]) for doc in range(1, 10)],
                                 "doc long, bag array<int>")
    members = spark.createDataFrame([(band, doc) for doc in range(1, 10) for band in range(5)], "band long, doc long")
    found = bagminhash.linkable(members, bags, 0.8).collect()
    assert sorted((row.doc, sorted(row.places)) for row in found) == [(doc, [0, 1, 2, 3, 4]) for doc in range(1, 9)]


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    found, true = [], []
    for _ in range(300):
        name = rng.integers(0, 2 ** 63, 50, dtype=np.uint64)
        a, b = rng.integers(1, 9, 50), rng.integers(1, 9, 50)
        one, two = bagminhash.signatures(2, np.repeat([0, 1], 50), np.tile(name, 2), np.concatenate([a, b]))
        found.append((one == two).mean())
        true.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(found) - np.mean(true)) < 0.015


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(0, 0.2, (300, 8)), 2).tolist()
    vectors[20:40] = [vectors[0]] * 20
    rows = [(i, v) for i, v in enumerate(vectors)] + [(300, None), (350, [float("nan")] * 8), (400, [None] * 8)]
    got = bitslice.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                         F.col("vec_id") % 50 == 0, block_rows=100, block_queries=3)
    x = np.floor(np.array(vectors) * 256).astype(int)
    want = [(q, r + 1, i, s) for q in range(0, 300, 50) for r, (s, i) in enumerate(
        [(int(x[q] @ x[i]), i) for i in sorted(range(300), key=lambda i: (-(x[q] @ x[i]), i)) if i != q][:5])]
    assert sorted(map(tuple, got.collect())) == want


def test_quality_measures_match_brute_force(docs, texts):
    for row in quality.quality_verdicts(docs).collect():
        text = texts[row.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        many = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if many[w] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row.kept)


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    size = collections.Counter()
    taken, target = collections.Counter(), {}
    for r in rows:
        assert r._size == len(WORD.findall(r.text or "")) and 0 <= r._copies <= 2
        size[r.source] += r._size
        taken[r.source] += r._size * r._copies
        target[r.source] = r._target
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()))
    largest = max(r._size for r in rows)
    assert all(target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= largest for s in size)


def test_language_model_beats_its_base_and_base_is_exact(docs, texts):
    words = {i: [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None]
             for i, t in texts.items()}
    seen = collections.Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    total = seen.total()
    for r in recurrent.score_documents(docs).collect():
        ws = words[r.doc_id]
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(seen[w] > 0 for w in ws), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-6) and r.score < 0


def test_rows_that_share_an_id_are_scored_one_by_one(spark):
    rows = [(None, "a b"), (None, "c"), (None, None), (5, "a b c"), (5, "a b c"), (5, "a")]
    words = [[*(t or "").split(), None] for _, t in rows]
    learnt = [ws for (i, _), ws in zip(rows, words) if i is None or zlib.crc32(str(i).encode()) % 7 != 2]
    seen = collections.Counter(w for ws in learnt for w in ws)
    base = lambda ws: sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in ws)
    want = [(i or 0, len(ws), sum(seen[w] > 0 for w in ws), round(base(ws), 6)) for (i, _), ws in zip(rows, words)]
    got = recurrent.score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == sorted(want)


def test_training_rounds_cover_every_document(spark):
    ids = spark.range(1000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"))
    rounds = ids.select(recurrent.training_round(F.col("doc_id")).alias("turn")).collect()
    assert {r.turn for r in rounds} == set(range(recurrent.ROUNDS))


def test_training_keeps_all_lanes_busy_beside_a_long_text():
    rng = np.random.default_rng(3)
    sizes = np.array([30_000, 0, *rng.integers(1, 200, 300)])
    classes = rng.integers(0, recurrent.END, sizes.sum())
    inputs, targets = recurrent.stretches(classes, np.append(0, np.cumsum(sizes)))
    assert targets.shape[1] == recurrent.TRAINED_LANES and (targets >= 0).mean() > 0.99
    # Every word and every end is learnt once, in order, and every text begins with a start.
    line = targets.T.ravel()
    assert line[(line >= 0) & (line != recurrent.END)].tolist() == classes.tolist()
    assert (line == recurrent.END).sum() == len(sizes) == (inputs.T.ravel()[line >= 0] == recurrent.CLASSES).sum()


def test_byte_pairs_equal_the_public_encoder(spark, docs, texts):
    tokens = bytepair.read_ranks(spark, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken")
    public = tiktoken.Encoding("public", pat_str=bytepair.SPLIT_PATTERN, special_tokens={},
                               mergeable_ranks={t: i for i, t in enumerate(tokens)})
    for r in bytepair.encode_documents(docs, tokens).collect():
        text = texts[r.doc_id] or ""
        assert r.token_ids == public.encode_ordinary(text)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_token_counts_equal_the_public_unigram_model(docs, texts):
    scores = unigram.rank_scores(os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")
    worst = min(scores.values())
    public = Unigram([("<unk>", worst), *scores.items(), *[(f"<0x{b:02X}>", worst) for b in range(256)]], 0, True)
    for r in unigram.count_tokens(docs, scores).collect():
        text = texts[r.doc_id]
        assert r.n_tokens == (len(public.tokenize("▁" + text.replace(" ", "▁"))) if text else 0)


def test_toxicity_sees_through_disguises(spark):
    rng = random.Random(4)
    plain = ["garden", "river", "window", "letter", "morning", "table", "yellow", "summer", "idiom", "motor"]
    text = lambda *extra: " ".join(rng.sample([*rng.choices(plain, k=30), *extra], 30 + len(extra)))
    bad = ["idiot", "moron", "stupid"]
    rows = [(i, text(*bad) if i % 4 == 0 else text(), int(i % 4 == 0)) for i in range(400)]
    odd = [(1000, "You are an 1d10t and a m0ron, $tupid", 1), (1001, "what an i d i o t this m.o.r.o.n is, stuuupid", 1),
           (1002, None, 0), (1003, "", 0), (1004, text(), 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    judge = toxicity.learn(table.drop("toxic"), table.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(spark.createDataFrame(odd, "doc_id long, text string, toxic int"), *judge)
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in scored.collect())


@pytest.mark.parametrize("operator", [
    recompression.remove_repeated_passages, bwt.remove_repeated_bytes, bagminhash.near_duplicates,
    quality.quality_verdicts, mixing.mix_sources, recurrent.score_documents])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0

"""Graph, sketch, sampling and model jobs checked against brute-force
versions, their stated error bounds or held-out quality."""

import math
import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest

from playstar.operators.graph import co_occurrence, connected_components, most_similar
from playstar.plans import  sketches
from playstar.plans.star import StarInputs
from tests.test_fixtures import  T


@pytest.fixture(scope="module")
def fact_rows(spark, sf01):
    return [r.asDict() for r in StarInputs(spark, sf01).fact().collect()]


def _listeners(rows, item):
    out = defaultdict(set)
    for r in rows:
        if r[item] is not None:
            out[r[item]].add(r["user_id"])
    return out


def test_most_similar_items_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("playstar.operators.graph.ITEMS_PER_TASK", 3)  # more tasks than cores
    rng = random.Random(3)
    # Made-up edges: listener 0 has every item, copies and NULL included.
    edges = [(u, f"i{rng.randrange(40):02}") for u in range(1, 30) for _ in range(12)]
    edges += [(0, f"i{i:02}") for i in range(40)] + edges[:20] + [(None, "i01"), (3, None)]
    held = {}
    for user, item in edges:
        if user is not None and item is not None:
            held.setdefault(item, set()).add(user)
    want = set()
    for a in held:
        fit = sorted((-len(held[a] & held[b]) / (len(held[a]) * len(held[b])) ** 0.5, b, len(held[a] & held[b]))
                     for b in held if a != b and len(held[a] & held[b]) >= 2)[:5]
        want |= {(a, b, common, round(-score, 12), place) for place, (score, b, common) in enumerate(fit, 1)}
    found = most_similar(spark.createDataFrame(edges, "user long, item string"), "user", "item", 5, 2).collect()
    assert {(*row[:3], round(row.similarity, 12), row["rank"]) for row in found} == want and len(found) == len(want)
    assert most_similar(spark.createDataFrame([], "user long, item string"), "user", "item", 5, 2).count() == 0


def test_co_occurrence_with_chunked_listeners_matches_brute_force(spark):
    # Made-up edges: listener 1 plays many items, so it is split into chunks.
    edges = [(1, f"i{j:02d}") for j in range(23)] + [(2, "i01"), (2, "i02"), (2, "i22"),
                                                   (3, "i01"), (3, "i22"), (3, "i22")]
    df = spark.createDataFrame(edges, "user long, item string")
    got = {(r.item_a, r.item_b): r.n for r in co_occurrence(df, "user", "item", chunk=4).collect()}
    by_user = defaultdict(set)
    for u, i in edges:
        by_user[u].add(i)
    want = defaultdict(int)
    for items in by_user.values():
        s = sorted(items)
        for a in range(len(s)):
            for b in range(a + 1, len(s)):
                want[(s[a], s[b])] += 1
    assert got == dict(want)


def test_components_of_a_made_up_chain(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdefg"], "node string")
    links = spark.createDataFrame([("d", "e"), ("b", "c"), ("c", "d"), ("f", "g")],
                                  "src string, dst string")
    got = {r.node: r.component for r in
           connected_components(nodes, "node", links, "src", "dst").collect()}
    assert got == {"a": "a", "b": "b", "c": "b", "d": "b", "e": "b", "f": "f", "g": "f"}


def test_components_of_a_long_chain(spark):
    nodes = spark.range(400).withColumnRenamed("id", "node")
    links = spark.range(399).selectExpr("id AS src", "id + 1 AS dst")
    got = connected_components(nodes, "node", links, "src", "dst").select("component").distinct().collect()
    assert [r.component for r in got] == [0]


def test_approx_listeners_per_song_within_bounds(spark, sf01, fact_rows):
    got = {r.song_id: (r.plays, r.listeners) for r in
           sketches.approx_listeners_per_song(spark, sf01).collect()}
    lis = _listeners(fact_rows, "song_id")
    plays = defaultdict(int)
    for r in fact_rows:
        if r["song_id"] is not None:
            plays[r["song_id"]] += 1
    assert set(got) == set(lis)
    close = 0
    for s, (p, est) in got.items():
        exact = len(lis[s])
        assert p == plays[s] and est <= p
        assert abs(est - exact) <= max(0.15 * exact, 3)
        close += abs(est - exact) <= 0.05 * exact
    assert close >= 0.95 * len(got)


def test_approx_daily_listeners_within_bounds(spark, sf01, fact_rows):
    got = {r.play_date: (r.plays, r.listeners) for r in
           sketches.approx_daily_listeners(spark, sf01).collect()}
    users, plays = defaultdict(set), defaultdict(int)
    for r in fact_rows:
        users[r["start_time"].date()].add(r["user_id"])
        plays[r["start_time"].date()] += 1
    assert set(got) == set(users)
    close = 0
    for d, (p, est) in got.items():
        exact = len(users[d])
        assert p == plays[d] and est <= p and abs(est - exact) <= 0.06 * exact
        close += abs(est - exact) <= 0.02 * exact
    assert close >= 0.95 * len(got)


def test_session_quantiles_hold_their_rank_bound(spark, sf01, fact_rows):
    sessions = defaultdict(list)
    for r in fact_rows:
        sessions[(r["user_id"], r["session_id"])].append(r)
    groups = defaultdict(list)
    for rows in sessions.values():
        first = min(rows, key=lambda r: r["start_time"])
        groups[first["level"]].append(len(rows))
        groups["all"].append(len(rows))
    got = sketches.approx_session_length_quantiles(spark, sf01).collect()
    assert len(got) == 3 * len(groups)
    for r in got:
        values = sorted(groups[r.level])
        assert r.n_sessions == len(values)
        target = r.quantile * len(values)
        lo = sum(v < r.plays for v in values)
        hi = sum(v <= r.plays for v in values)
        assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_heavy_hitters(spark, sf01, fact_rows):
    counts = defaultdict(int)
    for r in fact_rows:
        if r["song_id"] is not None:
            counts[r["song_id"]] += 1
    m = sum(counts.values())
    got = {r.song_id: r.plays for r in sketches.heavy_hitter_songs(spark, sf01).collect()}
    for s, c in counts.items():
        if c >= 0.001 * m:
            assert s in got
        if c < 0.0005 * m:
            assert s not in got
    for s, p in got.items():
        assert abs(p - counts[s]) <= 0.0005 * m


def test_sample_is_exact_per_level_and_repeatable(spark, sf01, fact_rows):
    first = sketches.sample_plays_by_level(spark, sf01, n=300, seed=3).collect()
    again = sketches.sample_plays_by_level(spark, sf01, n=300, seed=3).collect()
    other = sketches.sample_plays_by_level(spark, sf01, n=300, seed=4).collect()
    per_level = defaultdict(int)
    for r in fact_rows:
        per_level[r["level"]] += 1
    got = defaultdict(int)
    for r in first:
        got[r.level] += 1
    assert dict(got) == {lvl: min(300, c) for lvl, c in per_level.items()}
    keys = {(r.start_time, r.user_id, r.session_id) for r in first}
    assert len(keys) == len(first)
    assert keys == {(r.start_time, r.user_id, r.session_id) for r in again}
    assert keys != {(r.start_time, r.user_id, r.session_id) for r in other}


def _auc(rows, score):
    pos = [r[score] for r in rows if r["label"] == 1]
    neg = [r[score] for r in rows if r["label"] == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))

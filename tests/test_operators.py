"""Generic operators against brute-force versions on made-up rows, and the
properties the loads rely on: row order and partitioning never change a
result."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from playstar.operators.graph import co_occurrence
from playstar.operators.joins import lookup
from playstar.operators.ordered import running_max, with_position, with_previous
from playstar.operators.sequence import numbered_rows
from playstar.plans.star import StarInputs
from tests.sql_compare import rows_of_spark

DAY = 86_400_000


def _events(seed=3, users=4, per_user=60):
    rnd = random.Random(seed)
    rows = []
    for u in range(users):
        # One busy user, spread over several days so rows cross day buckets.
        n = per_user * (8 if u == 0 else 1)
        times = sorted(rnd.sample(range(0, 6 * DAY, 997), n))
        for t in times:
            rows.append((u, t, rnd.choice(["free", "paid"]), rnd.choice([None, 1, 2, 3])))
    return rows


def test_previous_position_and_running_max_match_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "user long, t long, level string, mark int")
    day = F.floor(F.col("t") / DAY)
    prev = with_previous(df, ["user"], "t", day, ["level", "t"])
    pos = with_position(prev, ["user"], "t", day, "pos")
    out = running_max(pos, ["user"], "t", day, "mark", "best").collect()
    by_user = defaultdict(list)
    for r in rows:
        by_user[r[0]].append(r)
    want = {}
    for u, rs in by_user.items():
        best = None
        for i, r in enumerate(rs):
            if r[3] is not None:
                best = r[3] if best is None else max(best, r[3])
            p = rs[i - 1] if i else (None, None, None, None)
            want[(u, r[1])] = (p[2], p[1], i + 1, len(rs), best)
    got = {(r.user, r.t): (r.prev_level, r.prev_t, r.pos, r.pos_total, r.best) for r in out}
    assert got == want


def test_numbering_is_gapless_in_key_order(spark):
    rows = [(random.Random(i).randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(7)
    numbered, total = numbered_rows(df, ["a", "b"], start=5, name="n")
    assert "Window" not in numbered._jdf.queryExecution().toString()
    got = [(r.a, r.b, r.n) for r in numbered.collect()]
    assert total == 500
    assert sorted(got) == [(a, b, 5 + i) for i, (a, b) in enumerate(sorted(rows))]
    assert numbered_rows(df.limit(0), ["a"])[1] == 0


def test_fact_ignores_row_order_and_partitioning(spark, sf001):
    base = StarInputs(spark, sf001)
    want = rows_of_spark(base.fact())
    shuffled = StarInputs(spark, sf001)
    shuffled.raw_logs = shuffled.raw_logs.orderBy(F.rand(11)).repartition(13)
    shuffled.logs = shuffled.logs.repartition(5)
    assert rows_of_spark(shuffled.fact()) == want


def test_pairs_are_counted_where_their_rarer_item_is(spark):
    edges = spark.createDataFrame([(u, i) for u in range(6) for i in "abcd"[:2 + u % 3]], "u int, i string")
    pairs = co_occurrence(edges, "u", "i", chunk=2, min_count=2)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(item_a#\d+L?, item_b#", plan)
    assert {tuple(r) for r in pairs.collect()} == {
        ("a", "b", 6), ("a", "c", 4), ("b", "c", 4), ("a", "d", 2), ("b", "d", 2), ("c", "d", 2)}


def test_rows_without_a_key_do_not_meet_in_one_task(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = spark.range(1000).select("id", F.when(F.col("id") % 100 == 0, "a").alias("k"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = lookup(rows, spark.createDataFrame([("a", 7)], "name string, v int"), {"k": "name"}, ["v"])
        tasks = found.where("k IS NULL").groupBy(F.spark_partition_id()).count().collect()
        assert len(found.where("v = 7").collect()) == 10 and found.count() == 1000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tasks) > 1

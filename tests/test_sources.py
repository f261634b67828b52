"""File sources: a JSON round trip through real files, path mapping, and the
file inventory; plus the warehouse's all-or-nothing segments."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from playstar.plans import ingest
from playstar.schemas import STAGING_LOGS, STAGING_SONGS
from playstar.sources.inputs import read_input
from playstar.sources.json_ingest import list_files, parse_lines, read_json_files
from playstar.sources.warehouse import Warehouse
from tests.sql_compare import rows_of_spark


def _write_files(spark, source, folder, prefix):
    rows = (read_input(spark, source, "json_lines").where(F.col("path").startswith(prefix))
            .orderBy("path", "line_no").collect())
    by_path = {}
    for r in rows:
        by_path.setdefault(r.path, []).append(r.body)
    for path, bodies in by_path.items():
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write("\n".join(bodies) + "\n")
    return by_path


def test_json_files_round_trip_to_the_staged_table(spark, sf01):
    folder = tempfile.mkdtemp(prefix="playstar-json-")
    by_path = _write_files(spark, sf01, folder, "song_data/")
    parsed = read_json_files(spark, os.path.join(folder, "song_data"), STAGING_SONGS.schema)
    got = rows_of_spark(parsed.where(F.col("_reason").isNull())
                        .where("song_id IS NOT NULL AND artist_id IS NOT NULL")
                        .select(*STAGING_SONGS.columns))
    assert got == rows_of_spark(ingest.stage_song_catalog(spark, sf01))
    inventory = list_files(spark, folder, "*.json").collect()
    assert len(inventory) == len(by_path)
    sizes = {r.path.split(folder, 1)[1].lstrip("/"): r.length for r in inventory}
    for path, bodies in by_path.items():
        assert sizes[path] == sum(len(b.encode("utf-8")) + 1 for b in bodies)


def test_json_paths_map_nested_keys(spark):
    # Made-up lines whose values sit under nested keys.
    lines = spark.createDataFrame([(1, '{"who": {"id": "12"}, "sessionId": 3, "t": {"ms": 99}}')],
                                  "line_no int, body string")
    row = parse_lines(lines, STAGING_LOGS.schema,
                      paths={"userId": "$.who.id", "ts": "$.t.ms"}).first()
    assert (row.userId, row.sessionId, row.ts, row._reason) == (12, 3, 99, None)


def test_segments_are_all_or_nothing(spark):
    root = tempfile.mkdtemp(prefix="playstar-wh-")
    wh = Warehouse(spark, root)
    good = spark.createDataFrame([(1, "A", "B", "F", "free"), (2, "C", "D", "M", "paid")],
                                 wh.specs["users"].schema)
    wh.write("users", good, "a")
    bad = good.withColumn("user_id", F.when(F.col("user_id") == 2, F.raise_error("stop"))
                          .otherwise(F.col("user_id")))
    with pytest.raises(Exception):
        wh.write("users", bad, "b")
    assert not wh.has_write("users", "b")
    assert sorted(r.user_id for r in Warehouse(spark, root).read("users").collect()) == [1, 2]
    wh.drop("users")
    assert not wh.exists("users")
    wh.create("users")
    assert wh.exists("users") and wh.read("users").count() == 0

"""Files that are taken back or delivered again, and the star stored for joins.

All rows are made up for the tests.
"""

import tempfile

import pytest
from pyspark.sql import functions as F

from playstar.plans import load, placement
from playstar.schemas import LISTENER_STATE
from playstar.sources.warehouse import Warehouse
from tests.test_fixtures import DAY1, DAY2, EVENTS, T, _log_row, _write_source
from tests.test_upkeep import DAY3, LATER

TABLES = ("users", "listener_state", "time", "songs", "artists")


def _folder():
    return tempfile.mkdtemp(prefix="playstar-changes-")


def _tables(wh):
    return {name: sorted(map(str, wh.read(name).collect())) for name in TABLES} | {
        "songplays": sorted(map(str, wh.read("songplays").drop("songplay_id").collect()))}


# Listener 1 changes level and name in turn, 7 is known from before, and plays repeat in later files.
ROWS = [*EVENTS, *LATER,
        _log_row(DAY2, "1", 12, T + 9000, "free", "Alpha", "Ann", 200.5, "NextSong") | {"firstName": "Kim"},
        (DAY3, "1", 12, T + 9000, "paid", "Beta", "Ann", 180.25, "NextSong"),
        (DAY3, "1", 10, T + 1000, "free", "Beta", "Ann", 180.25, "NextSong"),
        (DAY3, "1", 10, T, "paid", None, None, None, "NextSong"),
        (DAY1, "7", 70, T + 50, "free", "Alpha", "Ann", 200.5, "NextSong"),
        (DAY2, "7", 71, T + 60, "paid", "Alpha", "Ann", 200.5, "NextSong")]


def _source(spark, rows):
    folder = _folder()
    _write_source(spark, folder, rows)
    spark.createDataFrame([(7, "Fay", "Lee", "F", "free", T - 9000)], LISTENER_STATE.schema).write.mode(
        "append").parquet(f"{folder}/listener_state.parquet")
    return folder


def test_colocated_tables_join_without_moving_plays(spark):
    wh = Warehouse(spark, _folder())
    load.full_load(load.StarLoader(wh), spark, _source(spark, ROWS))
    tables = placement.colocate(wh)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = placement.joined_star(spark, tables)
        rows = joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange" not in plan and plan.count("SortMergeJoin") >= 4
    songs = {r.song_id: r.title for r in wh.read("songs").collect()}
    assert len(rows) == wh.count("songplays") and all(r.title == songs.get(r.song_id) for r in rows)
    assert all(r.first_name and r.hour is not None for r in rows)

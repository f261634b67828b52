"""Hand-made edge cases run through the incremental load.

The rows below are made up for the test: a small catalogue with copies,
blank values, a key collision and an ambiguous match, and two daily log
files with copies, a replay, a late event and rows without keys.
"""

import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from playstar.functions.keys import surrogate_key
from playstar.operators.checks import ConstraintViolation
from playstar.plans import load
from playstar.schemas import JSON_LINES_SCHEMA, LISTENER_STATE, RAW_LOG_SCHEMA, STAGING_SONGS
from playstar.sources.warehouse import Warehouse

T = 1541289600000  # Sunday 2018-11-04 00:00:00 UTC
DAY1 = "log_data/2018/11/2018-11-04-events.json"
DAY2 = "log_data/2018/11/2018-11-05-events.json"

CATALOG = [
    # song_id, title, artist_id, artist_name, artist_location, duration
    ("SO1", "Alpha", "AR1", "Ann", "Oslo", 200.5),
    ("SO1", "Alpha", "AR1", "Ann", "Oslo", 200.5),
    ("SO2", "Beta", "AR1", "Ann", "\t", 180.25),
    ("SO3", "ab", "AR2", "c", "Rome", 10.5),
    ("SO4", "Alpha", "AR1", "Ann", "Oslo", 200.5),
    ("", "Gamma", "AR3", "Cy", "Lima", 99.5),
]

EVENTS = [
    # file, userId, sessionId, ts, level, song, artist, length, page
    (DAY1, "1", 10, T, "free", "Alpha", "Ann", 200.5, "NextSong"),
    (DAY1, "1", 10, T, "free", "Alpha", "Ann", 200.5, "NextSong"),
    (DAY1, "1", 11, T, "free", "Alpha", "Ann", 200.5, "NextSong"),
    (DAY1, "1", 10, T + 1000, "paid", "Beta", "Ann", 180.25, "NextSong"),
    (DAY1, "2", 20, T + 2000, "free", "a", "bc", 10.5, "NextSong"),
    (DAY1, "", 30, T + 3000, "free", "Alpha", "Ann", 200.5, "NextSong"),
    (DAY1, "3", 30, T + 4000, "free", None, None, None, "Home"),
    (DAY2, "1", 9, T - 1000, "free", "Beta", "Ann", 180.25, "NextSong"),
    (DAY2, "1", 10, T + 1000, "paid", "Beta", "Ann", 180.25, "NextSong"),
    (DAY2, "2", 21, 1546300799999, "paid", "Beta", "Ann", 180.26, "NextSong"),
]


def _log_row(file, user, session, ts, level, song, artist, length, page,
             location="Lima", agent="agent"):
    return {"artist": artist, "auth": "Logged In", "firstName": "Fay", "gender": "F",
            "itemInSession": "0", "lastName": "Lee", "length": length, "level": level,
            "location": location, "method": "PUT", "page": page, "registration": 1.0,
            "sessionId": session, "song": song, "status": "200", "ts": ts, "userAgent": agent,
            "userId": user, "src_file": file}


def _write_source(spark, folder, events, catalog=CATALOG):
    songs = [{"artist_id": a, "artist_latitude": None, "artist_location": loc,
              "artist_longitude": None, "artist_name": name, "duration": d, "num_songs": 1,
              "song_id": s, "title": t, "year": 2000} for s, t, a, name, loc, d in catalog]
    spark.createDataFrame(songs, STAGING_SONGS.schema).write.parquet(f"{folder}/song_records.parquet")
    spark.createDataFrame([_log_row(*e) if isinstance(e, tuple) else e for e in events],
                          RAW_LOG_SCHEMA).write.parquet(f"{folder}/log_events.parquet")
    spark.createDataFrame([], LISTENER_STATE.schema).write.parquet(
        f"{folder}/listener_state.parquet")
    spark.createDataFrame([], JSON_LINES_SCHEMA).write.parquet(f"{folder}/json_lines.parquet")


@pytest.fixture(scope="module")
def source(spark):
    folder = tempfile.mkdtemp(prefix="playstar-fixture-")
    _write_source(spark, folder, EVENTS)
    return folder


def _fact(df):
    return sorted((int(r.songplay_id), r.song_id) for r in df.collect())


EXPECTED_FACT = [
    (11541289600000, "SO1"), (21541289600000, "SO1"), (31541289601000, "SO2"),
    (41541289602000, None), (51541289599000, "SO2"), (61546300799999, None),
]


def test_daily_batches_follow_the_worked_example(spark, source):
    root = tempfile.mkdtemp(prefix="playstar-wh-")
    fact = load.load_daily_batches(spark, source, warehouse=root)
    assert _fact(fact) == EXPECTED_FACT
    wh = Warehouse(spark, root)
    users = {r.user_id: r.level for r in wh.read("users").collect()}
    assert users == {1: "paid", 2: "paid"}
    assert sorted(r.song_id for r in wh.read("songs").collect()) == ["SO1", "SO2", "SO3", "SO4"]
    artists = {r.artist_id: r.location for r in wh.read("artists").collect()}
    assert artists == {"AR1": "Oslo", "AR2": "Rome"}
    time = {r.start_time.isoformat(sep=" "): (r.hour, r.day, r.week, r.month, r.year, r.weekday)
            for r in wh.read("time").collect()}
    assert len(time) == 5
    assert time["2018-11-03 23:59:59"] == (23, 3, 44, 11, 2018, 6)
    assert time["2018-11-04 00:00:00"] == (0, 4, 44, 11, 2018, 0)
    assert time["2018-12-31 23:59:59.999000"] == (23, 31, 1, 12, 2018, 1)
    # After the first batch only: four plays, user 2 still free, three times.
    first = [seg for seg in wh.live_segments("users") if load.file_batch(DAY1) in seg.labels]
    batch1_users = {r.user_id: r.level for r in spark.read.parquet(first[0].path).collect()}
    assert batch1_users == {1: "paid", 2: "free"}
    assert wh.read("songplays").where(F.col("songplay_id") < 50000000000000).count() == 4


def test_later_loads_add_exactly_what_is_new(spark, source):
    """A second load of one warehouse brings one new song, artist, play and user."""
    later = tempfile.mkdtemp(prefix="playstar-fixture-")
    new_song = ("SO9", "Delta", "AR9", "Di", "Lima", 50.5)
    between = "log_data/2018/11/2018-11-04-events-02.json"   # sorts between the loaded files
    _write_source(spark, later, [*EVENTS, (between, "7", 70, T + 9000, "free", "Delta", "Di", 50.5, "NextSong")],
                  [*CATALOG, new_song])
    for job, key, new in ((load.build_songs, "song_id", "SO9"), (load.build_artists, "artist_id", "AR9"),
                          (load.build_users, "user_id", 7), (load.build_songplays, "user_id", 7),
                          (load.load_daily_batches, "user_id", 7)):
        root = tempfile.mkdtemp(prefix="playstar-wh-")
        before = [r[key] for r in job(spark, source, warehouse=root).collect()]
        for _ in range(2):                                  # the repeat changes nothing
            after = [r[key] for r in job(spark, later, warehouse=root).collect()]
            assert sorted(after) == sorted([*before, new]), job.__name__
    assert "SO9" in [r.song_id for r in Warehouse(spark, root).read("songplays").collect()]


def test_rerun_of_finished_batches_changes_nothing(spark, source):
    root = tempfile.mkdtemp(prefix="playstar-wh-")
    load.load_daily_batches(spark, source, warehouse=root)
    again = load.load_daily_batches(spark, source, warehouse=root)
    assert _fact(again) == EXPECTED_FACT


@pytest.mark.parametrize("table", ["staging_logs", "users", "listener_state", "songplays", "time"])
def test_resume_after_any_write_reaches_the_same_tables(spark, source, table):
    root = tempfile.mkdtemp(prefix="playstar-wh-")
    fact = load.resume_after_failure(spark, source, warehouse=root, stop_batch=2,
                                     stop_table=table)
    assert _fact(fact) == EXPECTED_FACT
    wh = Warehouse(spark, root)
    assert {r.user_id: r.level for r in wh.read("users").collect()} == {1: "paid", 2: "paid"}
    assert wh.read("time").count() == 5


def test_full_load_counts(spark, source):
    counts = {r.table_name: r.row_count for r in load.run_full_load(spark, source).collect()}
    assert counts["songs"] == 4 and counts["artists"] == 2
    assert counts["songplays"] == 6  # the replay of #4 shares its key
    assert counts["time"] == 5 and counts["users"] == 2
    assert counts["staging_logs"] == 9 and counts["staging_songs"] == 5


@pytest.mark.parametrize("override, message", [
    ({"level": "premium"}, "level"),
    ({"location": " "}, "location"),
])
def test_fact_rules_stop_the_load(spark, override, message):
    folder = tempfile.mkdtemp(prefix="playstar-fixture-")
    bad = _log_row(DAY1, "5", 50, T, "free", "Alpha", "Ann", 200.5, "NextSong")
    bad.update(override)
    _write_source(spark, folder, EVENTS[:1] + [bad])
    root = tempfile.mkdtemp(prefix="playstar-wh-")
    with pytest.raises(ConstraintViolation, match=message):
        load.build_songplays(spark, folder, warehouse=root)
    wh = Warehouse(spark, root)
    assert not wh.exists("songplays")


def test_tied_levels_in_one_millisecond_prefer_paid(spark):
    folder = tempfile.mkdtemp(prefix="playstar-fixture-")
    _write_source(spark, folder, [
        (DAY1, "7", 70, T, "free", "Alpha", "Ann", 200.5, "NextSong"),
        (DAY1, "7", 71, T, "paid", "Alpha", "Ann", 200.5, "NextSong"),
    ])
    users = load.build_users(spark, folder).collect()
    assert [(u.user_id, u.level) for u in users] == [(7, "paid")]


def test_surrogate_key_does_not_overflow(spark):
    row = spark.range(1).select(surrogate_key(F.lit(922338), F.lit(1541105830796)).alias("k")).first()
    assert row.k == decimal.Decimal("9223381541105830796")


def test_session_time_zone_does_not_change_the_fact(spark, source):
    before = _fact(load.build_songplays(spark, source))
    times = sorted(r.start_time for r in load.build_songplays(spark, source).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after_rows = load.build_songplays(spark, source)
        assert _fact(after_rows) == before
        assert sorted(r.start_time for r in after_rows.collect()) == times
        root = tempfile.mkdtemp(prefix="playstar-wh-")
        assert _fact(load.load_daily_batches(spark, source, warehouse=root)) == EXPECTED_FACT
        assert Warehouse(spark, root).read("time").count() == 5
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_empty_batch_changes_nothing(spark, source):
    root = tempfile.mkdtemp(prefix="playstar-wh-")
    load.load_daily_batches(spark, source, warehouse=root)
    loader = load.StarLoader(Warehouse(spark, root))
    empty = spark.createDataFrame([], RAW_LOG_SCHEMA)
    loader.load_batch(empty, "b999999")
    assert _fact(loader.wh.read("songplays")) == EXPECTED_FACT
    assert loader.wh.read("time").count() == 5


def test_source_folder_is_left_untouched(spark, source):
    before = sorted(os.listdir(source))
    load.run_full_load(spark, source)
    assert sorted(os.listdir(source)) == before


def test_a_bad_user_id_on_any_page_stops_the_fact_load(spark):
    folder = tempfile.mkdtemp(prefix="playstar-fixture-")
    # A made-up non-play row whose user id is not a number.
    _write_source(spark, folder, EVENTS[:1] + [(DAY1, "abc", 40, T, "free", None, None, None,
                                                 "Home")])
    with pytest.raises(Exception, match="userId"):
        load.build_songplays(spark, folder)


def test_distinct_rows_insert_conflicting_artists_twice(spark, source):
    from playstar.plans import star
    from playstar.plans.staging import clean_songs
    from playstar.sources.inputs import read_input

    catalog = clean_songs(read_input(spark, source, "song_records"))
    empty = spark.createDataFrame([], "artist_id string")
    per_key = star.insert_new_artists(empty, catalog).collect()
    as_rows = star.insert_new_artists(empty, catalog, one_per_key=False).collect()
    assert sorted(r.artist_id for r in per_key) == ["AR1", "AR2"]
    assert sorted(r.artist_id for r in as_rows) == ["AR1", "AR1", "AR2"]
    songs = star.insert_new_songs(empty.withColumnRenamed("artist_id", "song_id"), catalog,
                                  one_per_key=False).collect()
    assert sorted(r.song_id for r in songs) == ["SO1", "SO2", "SO3", "SO4"]

"""Changes to a loaded warehouse: late songs, merged files, erased listeners, kept totals.

All rows are made up for the tests.
"""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from playstar.operators.checks import ConstraintViolation
from playstar.plans import ingest, load, star
from playstar.schemas import LISTENER_STATE, STAGING_SONGS
from playstar.sources.warehouse import Warehouse
from tests.test_fixtures import DAY1, DAY2, EVENTS, T, _log_row, _write_source

DAY3 = "log_data/2018/11/2018-11-06-events.json"
EARLY = "log_data/2018/11/2018-11-03-events.json"
# A play of the first day that arrives with the third, one of a new song, and a cancellation.
LATER = [(DAY3, "2", 22, T + 5000, "paid", "Alpha", "Ann", 200.5, "NextSong"),
         (DAY3, "4", 40, T + 86400000, "free", "Delta", "Di", 50.5, "NextSong"),
         (DAY3, "2", 22, T + 90000000, "paid", None, None, None, "Cancellation Confirmation")]


def _folder():
    return tempfile.mkdtemp(prefix="playstar-upkeep-")


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def source(spark):
    folder = _folder()
    _write_source(spark, folder, [*EVENTS, *LATER])
    songs = spark.read.parquet(f"{folder}/song_records.parquet")
    late = ("SO9", "Delta", "AR9", "Di", "Lima", 50.5)
    other = _folder()
    _write_source(spark, other, [], [late])
    first, last = (f"song_data/2018/11/2018-11-{day}-songs.json" for day in ("04", "07"))
    songs.withColumn("src_file", F.lit(first)).unionByName(
        spark.read.parquet(f"{other}/song_records.parquet").withColumn("src_file", F.lit(last))).write.parquet(
        f"{folder}/song_deliveries.parquet")
    return folder


def test_a_file_that_arrives_before_a_restart_loses_no_play(spark, source):
    root, whole = _folder(), _folder()
    early = [(EARLY, "5", 50, T - 90000000, "free", "Alpha", "Ann", 200.5, "NextSong")]
    _write_source(spark, whole, [*EVENTS, *early])
    wh = Warehouse(spark, root)
    with pytest.raises(load.LoadInterrupted):
        load.daily_load(load.StarLoader(wh, stop_after=(load.file_batch(DAY2), "staging_logs")), spark, source)
    fact = load.load_daily_batches(spark, whole, warehouse=root)
    assert _rows(fact.drop("songplay_id")) == _rows(load.load_daily_batches(spark, whole).drop("songplay_id"))


def test_time_covers_plays_that_an_earlier_load_stored(spark, source):
    root = _folder()
    plays = load.build_songplays(spark, source, warehouse=root)
    for _ in range(2):
        times = load.build_time(spark, source, warehouse=root)
        assert _rows(times.select("start_time")) == _rows(plays.select("start_time").distinct())


@pytest.mark.parametrize("gender, level", [("Female", "free"), ("F", "premium")])
def test_a_long_value_that_newer_rows_hide_stops_the_users_load(spark, gender, level):
    for in_state in (True, False):
        folder, root = _folder(), _folder()
        row = _log_row(DAY1, "1", 1, T - 5000, "free" if in_state else level, "Alpha", "Ann", 200.5, "NextSong")
        _write_source(spark, folder, [*EVENTS, row | {"gender": "F" if in_state else gender}])
        state = spark.createDataFrame([(1, "Fay", "Lee", gender, level, T - 9000)], LISTENER_STATE.schema)
        state.limit(int(in_state)).write.mode("append").parquet(f"{folder}/listener_state.parquet")
        with pytest.raises(ConstraintViolation):
            load.build_users(spark, folder, warehouse=root)
        assert not glob.glob(f"{root}/*/*")


def test_bad_lines_are_set_aside_unless_strict(spark):
    folder, root = _folder(), _folder()
    lines = [("log_data/a.json", 1, '{"userId":1,"sessionId":7,"ts":5}'), ("log_data/a.json", 2, '{"userId":'),
             ("log_data/a.json", 3, '{"userId":"abc","sessionId":7,"ts":5}'), ("log_data/a.json", 4, "")]
    spark.createDataFrame(lines, "path string, line_no int, body string").write.parquet(f"{folder}/json_lines.parquet")
    assert [r.userId for r in ingest.stage_event_logs(spark, folder, warehouse=root).collect()] == [1]
    bad = Warehouse(spark, root).read("bad_lines").collect()
    assert {(r.line_no, r.reason) for r in bad} == {(2, "malformed"), (3, "bad_value")}
    with pytest.raises(Exception, match="rejected"):
        ingest.stage_event_logs(spark, folder, warehouse=_folder(), strict=True)


def test_batches_share_one_lookup_of_songs(spark, source, monkeypatch):
    calls, prepare = [], star.match_candidates
    monkeypatch.setattr(star, "match_candidates", lambda *tables: calls.append(tables) or prepare(*tables))
    load.load_daily_batches(spark, source)
    assert len(calls) == 1


def test_lookup_of_songs_follows_what_is_loaded(spark):
    loader = load.StarLoader(Warehouse(spark, _folder()))
    wh = loader.wh

    def add(song, title, artist, name):
        row = (artist, None, None, None, name, 9.5, 1, song, title, 2000)
        return spark.createDataFrame([row], STAGING_SONGS.schema)

    first, last = add("S5", "Alpha", "A1", "Ann"), add("S1", "Alpha", "A2", "Ann")
    assert loader.sought_songs().count() == 0
    for step, found in ((lambda: loader.load_songs(first, "a"), None), (lambda: loader.load_artists(first, "a"), "S5"),
                        (lambda: loader.load_artists(last, "b"), "S5"), (lambda: loader.load_songs(last, "b"), "S1"),
                        (lambda: wh.withdraw("songs", "b"), "S5")):
        step()
        loaded = star.match_candidates(wh.read_or_empty("songs"), wh.read_or_empty("artists"))
        assert _rows(loader.sought_songs()) == _rows(star.sought_songs(loaded))
        assert [r.song_id for r in loader.sought_songs().collect()] == [found] * (found is not None)

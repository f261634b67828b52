"""Raw JSON files loaded into the star schema, and reports on the feeds.

The log and song lines below are made up for the test.
"""

import json
import os
import tempfile

import pytest

from playstar.plans import feeds, feeds_sql, files
from playstar.sources.warehouse import Warehouse
from tests.sql_compare import assert_same

T = 1541289600000
LOG = "log_data/2018/11/2018-11-04-events.json"
SONG = "song_data/A/2018-11-04-songs.json"


def _event(**changes):
    return json.dumps({"userId": "1", "sessionId": 10, "ts": T, "level": "free", "song": "Alpha", "artist": "Ann",
                       "length": 200.5, "page": "NextSong", "location": "Oslo", "userAgent": "agent",
                       "firstName": "Fay", "lastName": "Lee", "gender": "F"} | changes)


SONGS = [json.dumps({"song_id": "SO1", "title": "Alpha", "artist_id": "AR1", "artist_name": "Ann",
                     "duration": 200.5, "year": 2000, "num_songs": 1}), '{"song_id": "SO2"', ""]
EVENTS = [_event(), _event(), _event(ts=T + 1, song="Beta"), _event(userId="", ts=T + 2),
          _event(ts=T + 3, location=" "), _event(ts=T + 4, level="premium"), _event(ts=T + 5) + "{}",
          _event(ts=T + 6, userId="1.9"), _event(ts=T + 7, userId="2", page="Home", location=None)]


def test_files_load_into_all_star_tables(spark):
    folder, root = (tempfile.mkdtemp(prefix="playstar-files-") for _ in range(2))
    for path, lines in ((LOG, EVENTS), (SONG, SONGS)):
        os.makedirs(os.path.dirname(f"{folder}/{path}"))
        with open(f"{folder}/{path}", "w") as out:
            out.write("\n".join(lines))
    for _ in range(2):                                      # the repeat changes nothing
        fact = files.load_star_from_folder(spark, folder, root)
        assert sorted((int(r.songplay_id), r.user_id, r.song_id) for r in fact.collect()) == [
            (11541289600000, 1, "SO1"), (21541289600001, 1, None)]
        stored = Warehouse(spark, root)
        assert {t: stored.read(t).count() for t in ("songs", "artists", "users", "time", "staging_logs")} == {
            "songs": 1, "artists": 1, "users": 1, "time": 2, "staging_logs": 4}
        assert sorted((r.path, r.reason) for r in stored.read("bad_lines").collect()) == [
            (LOG, "bad_value"), (LOG, "malformed"), (LOG, "missing_value"), (LOG, "too_long"), (SONG, "malformed")]


def test_keys_that_staging_ignores_are_shown(spark):
    folder = tempfile.mkdtemp(prefix="playstar-files-")
    rows = [(LOG, 1, '{"userid": 1, "ts": "5", "x": null}'), (LOG, 2, '{"ts": 5.5, "page": [1]} x'),
            (LOG, 3, '{"ts": 5.5, "page": {"a": 1}}'), (SONG, 1, '{"title": true, "ts": 1}'), (SONG, 2, "{}")]
    spark.createDataFrame(rows, "path string, line_no int, body string").write.parquet(f"{folder}/json_lines.parquet")
    found = {(r.feed, r.key_name, r.value_type, r.n_lines, r.column_name, r.loads)
             for r in feeds.json_key_drift(spark, folder).collect()}
    assert found == {
        ("log", "userid", "number", 1, "userId", False), ("log", "ts", "string", 1, "ts", True),
        ("log", "x", "null", 1, None, False), ("log", "ts", "number", 1, "ts", True),
        ("log", "page", "object", 1, "page", True), ("song", "title", "boolean", 1, "title", True),
        ("song", "ts", "number", 1, None, False)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (feeds.artist_catalog_growth, feeds_sql.ARTIST_CATALOG_GROWTH_SQL),
    (feeds.peak_concurrent_plays, feeds_sql.PEAK_CONCURRENT_PLAYS_SQL)], ids=["growth", "peak"])
def test_feed_reports_match_sql(spark, data_dir, job, sql, scale):
    assert_same(job(spark, f"{data_dir}/{scale}"), f"{data_dir}/{scale}", sql)

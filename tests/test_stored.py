"""The stored star: its layout, its summary, and its comparison with another one.

Rows that tests build are made up.
"""

import glob
import itertools
import random
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from playstar.plans import feeds, feeds_sql, layout, load, spelling
from playstar.schemas import SONGPLAYS
from playstar.sources.warehouse import Warehouse
from tests.sql_compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (feeds.shared_accounts, feeds_sql.SHARED_ACCOUNTS_SQL),
    (feeds.find_lost_log_events, feeds_sql.FIND_LOST_LOG_EVENTS_SQL)], ids=["shared", "lost"])
def test_feed_reports_match_sql(spark, data_dir, folder, job, sql):
    assert_same(job(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", sql)


def test_clustered_fact_keeps_its_rows_and_filters_skip_files(spark, sf001):
    root = tempfile.mkdtemp(prefix="playstar-stored-")
    report = layout.cluster_songplays(spark, sf001, warehouse=root).collect()
    wh = Warehouse(spark, root)
    plain = tempfile.mkdtemp(prefix="playstar-stored-")
    load.run_full_load(spark, sf001, warehouse=plain)
    assert sorted(map(str, wh.read(SONGPLAYS.name).collect())) == sorted(
        map(str, Warehouse(spark, plain).read(SONGPLAYS.name).collect()))
    fact = wh.read(SONGPLAYS.name).toPandas()
    path = wh.current_segments(SONGPLAYS.name)[0].path
    ranges = []
    for file in glob.glob(f"{path.removeprefix('file:')}/part-*"):
        rows = pq.read_table(file).to_pandas()
        dates = rows.start_time.dt.strftime("%Y-%m-%d")
        ranges.append({"start_date": (min(dates), max(dates)), "user_id": (min(rows.user_id), max(rows.user_id))})
    assert len(ranges) >= 64
    plays = {"start_date": Counter(fact.start_time.dt.strftime("%Y-%m-%d")), "user_id": Counter(map(str, fact.user_id))}
    for column, parse in (("start_date", str), ("user_id", int)):
        mine = [r for r in report if r.filter_column == column]
        assert {r.filter_value: r.n_plays for r in mine} == plays[column]
        for r in mine:
            assert r.files_total == len(ranges)
            assert r.n_files == sum(f[column][0] <= parse(r.filter_value) <= f[column][1] for f in ranges)
        assert sum(r.n_files for r in mine) / len(mine) <= len(ranges) / 3


def _edits(a, b):
    """0 or 1 edits between two texts, or None for more."""
    if a == b:
        return 0
    short, long = sorted((a, b), key=len)
    cut = {long[:i] + long[i + 1:] for i in range(len(long))}
    if len(short) == len(long):
        return 1 if cut & {short[:i] + short[i + 1:] for i in range(len(short))} and \
            sum(x != y for x, y in zip(a, b)) == 1 else None
    return 1 if short in cut else None


def test_misspelt_songs_match_brute_force(spark):
    draw = random.Random(5)
    texts = ["".join(t) for n in range(4) for t in itertools.product("aé🎵", repeat=n)]
    text = lambda: draw.choice([*texts, None, "Long title ", "Long  title ", "long title "])
    artists = [(f"A{i}", text()) for i in range(60)]
    songs = [(f"S{i:03}", text(), f"A{draw.randrange(70)}", 1.0) for i in range(300)]
    plays = [(text(), text()) for _ in range(300)] * 2
    names = dict(artists)
    want = {}
    for (song, artist), n in Counter(plays).items():
        if song is None or artist is None:
            continue
        found = []
        for song_id, title, artist_id, _ in songs:
            name = names.get(artist_id)
            if title is not None and name is not None:
                edits = _edits(song, title), _edits(artist, name)
                if None not in edits:
                    found.append((sum(edits), song_id, artist_id))
        edits, song_id, artist_id = min(found, default=(None, None, None))
        want[song, artist] = Row(song_id, artist_id, edits, len(found), n)
    got = spelling.match_misspelt(
        spark.createDataFrame(plays, "song string, artist string"),
        spark.createDataFrame(songs, "song_id string, title string, artist_id string, duration double"),
        spark.createDataFrame(artists, "artist_id string, name string")).collect()
    assert len(got) == len(want)
    assert {(r.song, r.artist): Row(*tuple(r)[2:]) for r in got} == want


def test_keys_of_misspelt_titles_are_not_sent_to_every_node(spark):
    plays = spark.createDataFrame([("Silnt Ocean", "Ana")], "song string, artist string")
    songs = spark.createDataFrame([("S1", "Silent Ocean", "A1", 1.0)],
                                  "song_id string, title string, artist_id string, duration double")
    artists = spark.createDataFrame([("A1", "Ana")], "artist_id string, name string")
    found = spelling.match_misspelt(plays, songs, artists)
    assert "BroadcastHashJoin [key#" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.first().song_id == "S1"

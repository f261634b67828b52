"""Star builds compared with the same rules written in SQL."""

import pytest

from playstar.plans import load, staging
from playstar.plans import star_sql as q
from tests.sql_compare import assert_same


@pytest.mark.parametrize("job, sql", [
    (staging.clean_log_rows, q.CLEAN_LOG_ROWS_SQL),
    (staging.clean_song_rows, q.CLEAN_SONG_ROWS_SQL),
    (load.build_songs, q.SONGS_SQL),
    (load.build_artists, q.ARTISTS_SQL),
    (load.build_songplays, q.SONGPLAYS_SQL),
    (load.build_users, q.USERS_SQL),
    (load.build_time, q.TIME_SQL),
])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)

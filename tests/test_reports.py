"""Listening reports compared with the same reports written in SQL."""

import pytest

from playstar.plans import reports
from playstar.plans import reports_sql as q
from tests.sql_compare import assert_same

CASES = [
    (reports.user_listening_summary, q.USER_LISTENING_SUMMARY_SQL),
    (reports.session_summary, q.SESSION_SUMMARY_SQL),
    (reports.repeat_listens, q.REPEAT_LISTENS_SQL),
    (reports.plays_by_hour, q.PLAYS_BY_HOUR_SQL),
    (reports.plays_by_weekday_level, q.PLAYS_BY_WEEKDAY_LEVEL_SQL),
    (reports.daily_activity, q.DAILY_ACTIVITY_SQL),
    (reports.match_rate_by_day, q.MATCH_RATE_BY_DAY_SQL),
    (reports.new_vs_returning_by_day, q.NEW_VS_RETURNING_BY_DAY_SQL),
    (reports.weekly_retention_cohorts, q.WEEKLY_RETENTION_COHORTS_SQL),
    (reports.plays_by_location, q.PLAYS_BY_LOCATION_SQL),
    (reports.plays_by_user_agent, q.PLAYS_BY_USER_AGENT_SQL),
    (reports.listening_time_by_level, q.LISTENING_TIME_BY_LEVEL_SQL),
    (reports.plays_by_release_decade, q.PLAYS_BY_RELEASE_DECADE_SQL),
    (reports.top_songs, q.TOP_SONGS_SQL),
    (reports.top_artists, q.TOP_ARTISTS_SQL),
    (reports.top_songs_per_location, q.TOP_SONGS_PER_LOCATION_SQL),
    (reports.song_transitions, q.SONG_TRANSITIONS_SQL),
    (reports.star_join_plays, q.STAR_JOIN_PLAYS_SQL),
    (reports.skip_rate_by_song, q.SKIP_RATE_BY_SONG_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


ODD_CASES = [
    (reports.user_listening_summary, q.USER_LISTENING_SUMMARY_SQL),
    (reports.plays_by_location, q.PLAYS_BY_LOCATION_SQL),
    (reports.plays_by_user_agent, q.PLAYS_BY_USER_AGENT_SQL),
    (reports.song_transitions, q.SONG_TRANSITIONS_SQL),
    (reports.top_songs, q.TOP_SONGS_SQL),
]


@pytest.mark.parametrize("job, sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_rows_match_sql(spark, data_dir, job, sql):
    """The copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = f"{data_dir}/odd"
    assert_same(job(spark, odd), odd, sql)

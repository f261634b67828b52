"""Feed, catalogue and behaviour reports compared with SQL, plus the reports
whose result has no SQL statement checked against a brute-force version."""

import pytest

from playstar.plans import behaviour, quality
from playstar.plans import behaviour_sql as b
from playstar.plans import quality_sql as q
from playstar.plans import star_sql as s
from tests.sql_compare import assert_same, duck, rows_of_spark

CASES = [
    (quality.dedupe_raw_events, q.DEDUPE_RAW_EVENTS_SQL),
    (quality.late_and_replayed_rows, q.LATE_AND_REPLAYED_ROWS_SQL),
    (quality.catalog_key_conflicts, q.CATALOG_KEY_CONFLICTS_SQL),
    (quality.artist_attribute_conflicts, q.ARTIST_ATTRIBUTE_CONFLICTS_SQL),
    (quality.ambiguous_song_matches, q.AMBIGUOUS_SONG_MATCHES_SQL),
    (quality.unmatched_plays, q.UNMATCHED_PLAYS_SQL),
    (quality.new_listeners, q.NEW_LISTENERS_SQL),
    (quality.check_play_constraints, q.CHECK_PLAY_CONSTRAINTS_SQL),
    (quality.detect_level_changes, s.LEVEL_CHANGES_SQL),
    (quality.compact_listener_state, s.COMPACT_STATE_SQL),
    (behaviour.page_activity, b.PAGE_ACTIVITY_SQL),
    (behaviour.http_status_by_page, b.HTTP_STATUS_BY_PAGE_SQL),
    (behaviour.churned_users, b.CHURNED_USERS_SQL),
    (behaviour.upgrade_funnel, b.UPGRADE_FUNNEL_SQL),
    (behaviour.advert_exposure, b.ADVERT_EXPOSURE_SQL),
    (behaviour.user_level_history, b.USER_LEVEL_HISTORY_SQL),
    (behaviour.level_conversions_by_day, b.LEVEL_CONVERSIONS_BY_DAY_SQL),
    (behaviour.user_level_scd, b.USER_LEVEL_SCD_SQL),
    (behaviour.session_page_paths, b.SESSION_PAGE_PATHS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_profile_log_columns_brute_force(spark, sf001):
    got = {r["column_name"]: r for r in quality.profile_log_columns(spark, sf001).collect()}
    pdf = duck(sf001).execute("SELECT * FROM log_events").fetchdf()
    assert set(got) == set(pdf.columns)
    for name in pdf.columns:
        col = pdf[name]
        r = got[name]
        assert r["n_rows"] == len(pdf)
        assert r["n_null"] == int(col.isna().sum())
        values = col.dropna()
        if col.dtype == object:
            assert r["n_blank"] == int(sum(1 for v in values if v.strip(" \t\n\r\f\v") == ""))
            assert r["n_distinct"] == len(set(values))
            assert r["min_len"] == min(len(v) for v in values)
            assert r["max_len"] == max(len(v) for v in values)
        else:
            assert r["n_blank"] == 0 and r["min_len"] is None
            assert r["n_distinct"] == len(set(values.tolist()))


def test_normalized_song_match_brute_force(spark, sf01):
    import unicodedata
    from collections import defaultdict

    from playstar.plans.star import StarInputs

    def norm(v):
        return " ".join(unicodedata.normalize("NFC", v).casefold().split())

    inputs = StarInputs(spark, sf01)
    songs = {r.song_id: r for r in inputs.songs.collect()}
    names = {r.artist_id: r.name for r in inputs.artists.collect()}
    cands = [(s.song_id, s.artist_id, norm(s.title), norm(names[s.artist_id]), s.duration)
             for s in songs.values() if s.artist_id in names and s.title is not None
             and names[s.artist_id] is not None and s.duration is not None]
    exact = {(s.title, names[s.artist_id], s.duration) for s in songs.values()
             if s.artist_id in names}
    plays = defaultdict(int)
    for r in inputs.plays().collect():
        if r.song is not None and r.artist is not None and r.length is not None:
            plays[(r.song, r.artist, r.length)] += 1
    got = {(r.song, r.artist, r.length): (r.song_id, r.artist_id, r.exact, r.plays)
           for r in quality.normalized_song_match(spark, sf01).collect()}
    assert set(got) == set(plays)
    for key, n in plays.items():
        song, artist, length = key
        hits = sorted((sid, aid) for sid, aid, t, a, d in cands
                      if t == norm(song) and a == norm(artist) and abs(d - length) <= 0.005)
        best = hits[0] if hits else (None, None)
        assert got[key] == (best[0], best[1], key in exact, n)


@pytest.mark.parametrize("job, sql", [
    (quality.dedupe_raw_events, q.DEDUPE_RAW_EVENTS_SQL),
    (quality.unmatched_plays, q.UNMATCHED_PLAYS_SQL),
    (quality.late_and_replayed_rows, q.LATE_AND_REPLAYED_ROWS_SQL),
    (quality.catalog_key_conflicts, q.CATALOG_KEY_CONFLICTS_SQL),
    (behaviour.user_level_history, b.USER_LEVEL_HISTORY_SQL),
    (quality.detect_level_changes, s.LEVEL_CHANGES_SQL),
], ids=["dedupe_raw_events", "unmatched_plays", "late_and_replayed_rows",
        "catalog_key_conflicts", "user_level_history", "detect_level_changes"])
def test_odd_rows_match_sql(spark, data_dir, job, sql):
    """The copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = f"{data_dir}/odd"
    assert_same(job(spark, odd), odd, sql)

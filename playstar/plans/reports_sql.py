"""The listening reports written as plain SQL over the input tables, used by
tests to check the Spark jobs in an independent engine (DuckDB)."""

from __future__ import annotations

from playstar.plans.star_sql import STAR_CTES, USER_CTES

_W = f"WITH {STAR_CTES}"

USER_LISTENING_SUMMARY_SQL = f"""{_W}
SELECT user_id, count(*) AS plays, count(DISTINCT session_id) AS sessions,
  count(DISTINCT song_id) AS songs, count(*) FILTER (WHERE level = 'paid') AS paid_plays,
  min(start_time) AS first_play, max(start_time) AS last_play
FROM fact GROUP BY user_id"""

SESSION_SUMMARY_SQL = f"""{_W}
SELECT user_id, session_id, min(start_time) AS session_start, max(start_time) AS session_end,
  CAST(epoch_ms(max(start_time)) - epoch_ms(min(start_time)) AS BIGINT) AS span_ms,
  count(*) AS plays, count(song_id) AS matched, count(DISTINCT song_id) AS songs
FROM fact GROUP BY user_id, session_id"""

REPEAT_LISTENS_SQL = f"""{_W}
SELECT user_id, song_id, count(*) AS plays, count(DISTINCT session_id) AS sessions,
  min(start_time) AS first_play, max(start_time) AS last_play
FROM fact WHERE song_id IS NOT NULL GROUP BY user_id, song_id HAVING count(*) >= 2"""

PLAYS_BY_HOUR_SQL = f"""{_W}
SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS plays,
  count(DISTINCT user_id) AS listeners, count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM fact GROUP BY 1"""

PLAYS_BY_WEEKDAY_LEVEL_SQL = f"""{_W}
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, level, count(*) AS plays,
  count(DISTINCT user_id) AS listeners
FROM fact GROUP BY 1, 2"""

DAILY_ACTIVITY_SQL = f"""{_W}
SELECT CAST(start_time AS DATE) AS play_date, count(*) AS plays,
  count(DISTINCT user_id) AS listeners,
  count(DISTINCT CAST(user_id AS VARCHAR) || ':' || CAST(session_id AS VARCHAR)) AS sessions,
  CAST(count(*) FILTER (WHERE level = 'paid') AS DOUBLE) / count(*) AS paid_share
FROM fact GROUP BY 1"""

MATCH_RATE_BY_DAY_SQL = f"""{_W}
SELECT CAST(start_time AS DATE) AS play_date, count(*) AS plays, count(song_id) AS matched,
  CAST(count(song_id) AS DOUBLE) / count(*) AS match_rate
FROM fact GROUP BY 1"""

NEW_VS_RETURNING_BY_DAY_SQL = f"""{_W},
firsts AS (SELECT user_id, CAST(min(start_time) AS DATE) AS first_date FROM fact GROUP BY 1),
active AS (SELECT DISTINCT user_id, CAST(start_time AS DATE) AS play_date FROM fact)
SELECT a.play_date, count(*) FILTER (WHERE a.play_date = f.first_date) AS new_users,
  count(*) FILTER (WHERE a.play_date > f.first_date) AS returning_users
FROM active a JOIN firsts f USING (user_id) GROUP BY 1"""

WEEKLY_RETENTION_COHORTS_SQL = f"""{_W},
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', start_time) AS DATE) AS week FROM fact),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
  s.cohort_size, count(*) AS active_users
FROM weeks w JOIN cohorts c USING (user_id) JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY 1, 2, 3"""

PLAYS_BY_LOCATION_SQL = f"""{_W}
SELECT location, count(*) AS plays, count(DISTINCT user_id) AS listeners,
  count(DISTINCT CASE WHEN level = 'paid' THEN user_id END) AS paid_listeners
FROM fact GROUP BY 1"""

PLAYS_BY_USER_AGENT_SQL = f"""{_W}
SELECT user_agent, count(*) AS plays, count(DISTINCT user_id) AS listeners,
  count(DISTINCT CAST(user_id AS VARCHAR) || ':' || CAST(session_id AS VARCHAR)) AS sessions
FROM fact GROUP BY 1"""

LISTENING_TIME_BY_LEVEL_SQL = f"""{_W}
SELECT f.level, count(*) AS plays, count(f.song_id) AS matched_plays,
  coalesce(sum(CASE WHEN f.song_id IS NOT NULL THEN s.duration END), 0.0) / 3600.0
    AS listened_hours,
  count(DISTINCT f.user_id) AS listeners
FROM fact f LEFT JOIN songs s ON f.song_id = s.song_id GROUP BY 1"""

PLAYS_BY_RELEASE_DECADE_SQL = f"""{_W}
SELECT CASE WHEN s.year IS NULL OR s.year = 0 THEN NULL
            ELSE CAST(floor(s.year / 10) * 10 AS INTEGER) END AS decade,
  count(*) AS plays, count(DISTINCT f.song_id) AS songs, count(DISTINCT f.user_id) AS listeners
FROM fact f LEFT JOIN songs s ON f.song_id = s.song_id WHERE f.song_id IS NOT NULL GROUP BY 1"""

TOP_SONGS_SQL = f"""{_W},
counts AS (SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
           FROM fact WHERE song_id IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY plays DESC) AS INTEGER) AS rank FROM counts)
SELECT r.song_id, s.title, a.name AS artist_name, r.plays, r.listeners, r.rank
FROM ranked r LEFT JOIN songs s ON r.song_id = s.song_id
  LEFT JOIN artists a ON s.artist_id = a.artist_id
WHERE r.rank <= 100"""

TOP_ARTISTS_SQL = f"""{_W},
counts AS (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
             count(DISTINCT song_id) AS songs FROM fact WHERE artist_id IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY plays DESC) AS INTEGER) AS rank FROM counts)
SELECT r.artist_id, a.name, r.plays, r.listeners, r.songs, r.rank
FROM ranked r LEFT JOIN artists a ON r.artist_id = a.artist_id WHERE r.rank <= 100"""

TOP_SONGS_PER_LOCATION_SQL = f"""{_W},
counts AS (SELECT location, song_id, count(*) AS plays FROM fact
           WHERE song_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY location ORDER BY plays DESC) AS INTEGER)
             AS rank FROM counts)
SELECT location, song_id, plays, rank FROM ranked WHERE rank <= 5"""

SONG_TRANSITIONS_SQL = f"""{_W},
pairs AS (SELECT user_id, lag(song_id) OVER (PARTITION BY user_id, session_id
            ORDER BY start_time, songplay_id) AS from_song_id, song_id AS to_song_id FROM fact)
SELECT from_song_id, to_song_id, count(*) AS n, count(DISTINCT user_id) AS listeners
FROM pairs WHERE from_song_id IS NOT NULL AND to_song_id IS NOT NULL GROUP BY 1, 2"""

STAR_JOIN_PLAYS_SQL = f"""WITH {USER_CTES}
SELECT f.*, s.title AS song_title, s.year AS song_year, s.duration AS song_duration,
  a.name AS artist_name, a.location AS artist_location, a.latitude AS artist_latitude,
  a.longitude AS artist_longitude, u.first_name AS user_first_name,
  u.last_name AS user_last_name, u.gender AS user_gender, u.level AS user_level,
  CAST(hour(f.start_time) AS INTEGER) AS hour, CAST(day(f.start_time) AS INTEGER) AS day,
  CAST(week(f.start_time) AS INTEGER) AS week, CAST(month(f.start_time) AS INTEGER) AS month,
  CAST(year(f.start_time) AS INTEGER) AS year,
  CAST(dayofweek(f.start_time) AS INTEGER) AS weekday
FROM fact f LEFT JOIN songs s ON f.song_id = s.song_id
  LEFT JOIN artists a ON f.artist_id = a.artist_id
  LEFT JOIN users u ON f.user_id = u.user_id"""

SKIP_RATE_BY_SONG_SQL = f"""{_W},
nxt AS (SELECT song_id, start_time, lead(start_time) OVER (PARTITION BY user_id, session_id
          ORDER BY start_time) AS next_start FROM fact),
p AS (SELECT n.*, s.duration FROM nxt n LEFT JOIN songs s ON n.song_id = s.song_id
      WHERE n.song_id IS NOT NULL)
SELECT song_id, count(*) AS plays, count(next_start) AS followed,
  count(*) FILTER (WHERE next_start IS NOT NULL
                     AND epoch_ms(next_start) - epoch_ms(start_time) < duration * 1000) AS skips,
  CASE WHEN count(next_start) > 0 THEN
    CAST(count(*) FILTER (WHERE next_start IS NOT NULL
           AND epoch_ms(next_start) - epoch_ms(start_time) < duration * 1000) AS DOUBLE)
    / count(next_start) END AS skip_rate
FROM p GROUP BY song_id"""

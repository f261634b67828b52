"""Feed, catalogue and matching reports written as plain SQL over the input
tables, used by tests to check the Spark jobs in DuckDB."""

from __future__ import annotations

from playstar.plans.star_sql import STAR_CTES, USER_CTES, _WS

_W = f"WITH {STAR_CTES}"
_EVENT_COLS = ("artist, auth, firstName, gender, itemInSession, lastName, length, level, "
               "location, method, page, registration, sessionId, song, status, ts, userAgent, "
               "userId")

DEDUPE_RAW_EVENTS_SQL = f"""
SELECT {_EVENT_COLS}, count(*) AS n_copies, min(src_file) AS first_file,
  max(src_file) AS last_file
FROM log_events GROUP BY ALL"""

LATE_AND_REPLAYED_ROWS_SQL = f"""
WITH per_file AS (
  SELECT {_EVENT_COLS}, src_file, count(*) AS c FROM log_events GROUP BY ALL),
marked AS (
  SELECT *, min(src_file) OVER (PARTITION BY {_EVENT_COLS}) AS first_file,
    CAST(strptime(regexp_extract(src_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-events', 1), '%Y-%m-%d')
         AS DATE) AS file_date
  FROM per_file)
SELECT src_file, file_date, sum(c) AS n_rows, sum(c - 1) AS n_copies,
  sum(CASE WHEN first_file < src_file THEN c ELSE 0 END) AS n_replays,
  sum(CASE WHEN ts IS NOT NULL AND CAST(make_timestamp(ts * 1000) AS DATE) < file_date
      THEN c ELSE 0 END) AS n_late,
  sum(CASE WHEN userId IS NULL OR trim(userId, {_WS}) = '' OR sessionId IS NULL OR ts IS NULL
      THEN c ELSE 0 END) AS n_null_key
FROM marked GROUP BY src_file, file_date"""

CATALOG_KEY_CONFLICTS_SQL = f"""{_W}
SELECT c.song_id, count(*) AS n_rows,
  count(DISTINCT [c.title, c.artist_id, CAST(c.year AS VARCHAR), CAST(c.duration AS VARCHAR)])
    AS n_versions,
  any_value(s.title) AS kept_title
FROM catalog c LEFT JOIN songs s ON c.song_id = s.song_id
GROUP BY c.song_id HAVING count(*) >= 2"""

ARTIST_ATTRIBUTE_CONFLICTS_SQL = f"""{_W}
SELECT artist_id,
  count(DISTINCT [artist_name, artist_location, CAST(artist_latitude AS VARCHAR),
                  CAST(artist_longitude AS VARCHAR)]) AS n_versions,
  coalesce(list_sort(list_distinct(list(artist_name) FILTER (WHERE artist_name IS NOT NULL))),
           []) AS names,
  coalesce(list_sort(list_distinct(list(artist_location)
                                   FILTER (WHERE artist_location IS NOT NULL))), []) AS locations
FROM catalog GROUP BY artist_id HAVING n_versions >= 2"""

AMBIGUOUS_SONG_MATCHES_SQL = f"""{_W},
keys AS (
  SELECT s.title, a.name, s.duration, count(DISTINCT s.song_id) AS n_songs,
    arg_min(s.song_id, s.song_id || '|' || s.artist_id) AS chosen_song_id
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id
  WHERE s.title IS NOT NULL AND a.name IS NOT NULL AND s.duration IS NOT NULL
  GROUP BY 1, 2, 3 HAVING count(DISTINCT s.song_id) >= 2),
pc AS (SELECT song, artist, length, count(*) AS plays FROM plays GROUP BY 1, 2, 3)
SELECT k.title, k.name AS artist_name, k.duration, k.n_songs, k.chosen_song_id,
  coalesce(pc.plays, 0) AS plays
FROM keys k LEFT JOIN pc ON k.title = pc.song AND k.name = pc.artist AND k.duration = pc.length"""

UNMATCHED_PLAYS_SQL = f"""{_W}
SELECT p.song, p.artist, p.length, count(*) AS plays, count(DISTINCT p.userId) AS listeners,
  make_timestamp(min(p.ts) * 1000) AS first_seen, make_timestamp(max(p.ts) * 1000) AS last_seen
FROM plays p LEFT JOIN candidates c
  ON p.song = c.title AND p.artist = c.name AND p.length = c.duration
WHERE c.song_id IS NULL GROUP BY 1, 2, 3"""

NEW_LISTENERS_SQL = f"""WITH {USER_CTES},
fresh AS (SELECT * FROM batch_rows WHERE user_id NOT IN (SELECT user_id FROM listener_state)),
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
    start_time DESC NULLS LAST, level DESC NULLS LAST, first_name ASC NULLS LAST,
    last_name ASC NULLS LAST, gender ASC NULLS LAST) AS rn FROM fresh) f WHERE rn = 1)
SELECT n.user_id, t.first_play, t.plays, n.first_name, n.last_name, n.gender, n.level
FROM newest n JOIN (SELECT user_id, min(start_time) AS first_play, count(*) AS plays
                    FROM fresh GROUP BY 1) t ON n.user_id = t.user_id"""

CHECK_PLAY_CONSTRAINTS_SQL = f"""{_W}
SELECT * FROM (
  SELECT 'ts' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS "limit",
    count(*) FILTER (WHERE ts IS NULL) AS violations FROM plays
  UNION ALL SELECT 'userId', 'not_null', NULL, count(*) FILTER (WHERE userId IS NULL) FROM plays
  UNION ALL SELECT 'sessionId', 'not_null', NULL, count(*) FILTER (WHERE sessionId IS NULL)
    FROM plays
  UNION ALL SELECT 'level', 'not_null', NULL, count(*) FILTER (WHERE level IS NULL) FROM plays
  UNION ALL SELECT 'location', 'not_null', NULL, count(*) FILTER (WHERE location IS NULL)
    FROM plays
  UNION ALL SELECT 'userAgent', 'not_null', NULL, count(*) FILTER (WHERE userAgent IS NULL)
    FROM plays
  UNION ALL SELECT 'level', 'max_length', 4, count(*) FILTER (WHERE length(level) > 4) FROM plays
  UNION ALL SELECT 'gender', 'max_length', 1, count(*) FILTER (WHERE length(gender) > 1)
    FROM plays) r"""

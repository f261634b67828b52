"""The staging and star rules written as plain SQL over the input tables
(``log_events``, ``song_records``, ``listener_state``).

Tests run these statements in an independent SQL engine (DuckDB) and compare
the result with the Spark jobs.  Each constant is a complete statement; the
``*_CTES`` constants are shared ``WITH`` clauses.
"""

from __future__ import annotations

from playstar.schemas import LOG_DDL, SONG_DDL

# Space, tab, line feed, carriage return, form feed, vertical tab.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _cols(ddl: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in ddl.split(",")]


def _blank_select(ddl: str, extra: list[str]) -> str:
    out = []
    for name, typ in _cols(ddl):
        if name == "userId":
            out.append(f"CAST(CASE WHEN trim(userId, {_WS}) = '' THEN NULL ELSE userId END AS INTEGER)"
                       " AS userId")
        elif typ == "STRING":
            out.append(f"CASE WHEN trim({name}, {_WS}) = '' THEN NULL ELSE {name} END AS {name}")
        else:
            out.append(name)
    return ", ".join(out + extra)


CLEAN_LOGS_SELECT = (f"SELECT {_blank_select(LOG_DDL, ['src_file'])} FROM log_events")
CLEAN_SONGS_SELECT = f"SELECT {_blank_select(SONG_DDL, [])} FROM song_records"

STAGING_CTES = f"""
clean_logs AS (
  SELECT * FROM ({CLEAN_LOGS_SELECT}) r
  WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL),
catalog AS (
  SELECT * FROM ({CLEAN_SONGS_SELECT}) r
  WHERE song_id IS NOT NULL AND artist_id IS NOT NULL)"""

STAR_CTES = STAGING_CTES + """,
songs AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title ASC NULLS LAST,
      artist_id ASC NULLS LAST, year ASC NULLS LAST, duration ASC NULLS LAST) AS rn
    FROM catalog) s WHERE rn = 1),
artists AS (
  SELECT artist_id, name, location, latitude, longitude FROM (
    SELECT artist_id, artist_name AS name, artist_location AS location,
      artist_latitude AS latitude, artist_longitude AS longitude,
      row_number() OVER (PARTITION BY artist_id ORDER BY artist_name ASC NULLS LAST,
        artist_location ASC NULLS LAST, artist_latitude ASC NULLS LAST,
        artist_longitude ASC NULLS LAST) AS rn
    FROM catalog) a WHERE rn = 1),
candidates AS (
  SELECT title, name, duration, song_id, artist_id FROM (
    SELECT s.title, a.name, s.duration, s.song_id, s.artist_id,
      row_number() OVER (PARTITION BY s.title, a.name, s.duration
                         ORDER BY s.song_id, s.artist_id) AS rn
    FROM songs s JOIN artists a ON s.artist_id = a.artist_id
    WHERE s.title IS NOT NULL AND a.name IS NOT NULL AND s.duration IS NOT NULL) c
  WHERE rn = 1),
plays AS (SELECT * FROM clean_logs WHERE page = 'NextSong'),
matched AS (
  SELECT make_timestamp(p.ts * 1000) AS start_time, p.userId AS user_id, p.level,
    c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
    p.song, p.artist, p.length, p.ts
  FROM plays p LEFT JOIN candidates c
    ON p.song = c.title AND p.artist = c.name AND p.length = c.duration),
fact_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY start_time, user_id, session_id
      ORDER BY level ASC NULLS LAST, song_id ASC NULLS LAST, artist_id ASC NULLS LAST,
        location ASC NULLS LAST, user_agent ASC NULLS LAST, song ASC NULLS LAST,
        artist ASC NULLS LAST, length ASC NULLS LAST) AS rn
    FROM matched) m WHERE rn = 1),
fact AS (
  SELECT CAST(CAST(row_number() OVER (ORDER BY start_time, user_id, session_id) AS VARCHAR)
              || CAST(ts AS VARCHAR) AS DECIMAL(38,0)) AS songplay_id,
    start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
  FROM fact_rows)"""

CLEAN_LOG_ROWS_SQL = f"WITH {STAGING_CTES} SELECT * FROM clean_logs"
CLEAN_SONG_ROWS_SQL = f"WITH {STAGING_CTES} SELECT * FROM catalog"
SONGS_SQL = f"WITH {STAR_CTES} SELECT * FROM songs"
ARTISTS_SQL = f"WITH {STAR_CTES} SELECT * FROM artists"
SONGPLAYS_SQL = f"WITH {STAR_CTES} SELECT * FROM fact"
TIME_SQL = f"""WITH {STAR_CTES}
SELECT DISTINCT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
  CAST(day(start_time) AS INTEGER) AS day, CAST(week(start_time) AS INTEGER) AS week,
  CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
  CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM fact"""

USER_CTES = STAR_CTES + """,
state_rows AS (
  SELECT user_id, first_name, last_name, gender, level, start_time FROM listener_state),
batch_rows AS (
  SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
    ts AS start_time FROM plays),
state_newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
    start_time DESC NULLS LAST, level DESC NULLS LAST, first_name ASC NULLS LAST,
    last_name ASC NULLS LAST, gender ASC NULLS LAST) AS rn FROM state_rows) s WHERE rn = 1),
all_newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
    start_time DESC NULLS LAST, level DESC NULLS LAST, first_name ASC NULLS LAST,
    last_name ASC NULLS LAST, gender ASC NULLS LAST) AS rn
    FROM (SELECT * FROM state_rows UNION ALL SELECT * FROM batch_rows) u) s WHERE rn = 1),
users AS (
  SELECT n.user_id,
    CASE WHEN o.user_id IS NULL THEN n.first_name ELSE o.first_name END AS first_name,
    CASE WHEN o.user_id IS NULL THEN n.last_name ELSE o.last_name END AS last_name,
    CASE WHEN o.user_id IS NULL THEN n.gender ELSE o.gender END AS gender,
    CASE WHEN o.user_id IS NULL THEN n.level
         WHEN o.first_name = n.first_name AND o.last_name = n.last_name
              AND o.gender = n.gender AND o.level <> n.level THEN n.level
         ELSE o.level END AS level,
    o.level AS old_level, n.level AS new_level, n.start_time AS changed_at,
    (o.user_id IS NOT NULL AND o.first_name = n.first_name AND o.last_name = n.last_name
      AND o.gender = n.gender AND o.level <> n.level) AS changes
  FROM all_newest n LEFT JOIN state_newest o ON n.user_id = o.user_id)"""

USERS_SQL = f"WITH {USER_CTES} SELECT user_id, first_name, last_name, gender, level FROM users"
LEVEL_CHANGES_SQL = f"""WITH {USER_CTES}
SELECT user_id, old_level, new_level, changed_at FROM users WHERE changes"""
COMPACT_STATE_SQL = f"""WITH {USER_CTES}
SELECT user_id, first_name, last_name, gender, level, start_time FROM state_newest"""

# The fact as the daily load leaves it: each source file in name order is a
# batch, a key is kept from the first file holding it (tie order within that
# file), and numbering continues across batches.
DAILY_FACT_CTES = STAR_CTES + """,
daily_matched AS (
  SELECT make_timestamp(p.ts * 1000) AS start_time, p.userId AS user_id, p.level,
    c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
    p.song, p.artist, p.length, p.ts, p.src_file
  FROM plays p LEFT JOIN candidates c
    ON p.song = c.title AND p.artist = c.name AND p.length = c.duration),
daily_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY start_time, user_id, session_id
      ORDER BY src_file, level ASC NULLS LAST, song_id ASC NULLS LAST, artist_id ASC NULLS LAST,
        location ASC NULLS LAST, user_agent ASC NULLS LAST, song ASC NULLS LAST,
        artist ASC NULLS LAST, length ASC NULLS LAST) AS rn
    FROM daily_matched) m WHERE rn = 1),
daily_fact AS (
  SELECT CAST(CAST(row_number() OVER (ORDER BY src_file, start_time, user_id, session_id)
                   AS VARCHAR) || CAST(ts AS VARCHAR) AS DECIMAL(38,0)) AS songplay_id,
    start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
  FROM daily_rows)"""

DAILY_SONGPLAYS_SQL = f"WITH {DAILY_FACT_CTES} SELECT * FROM daily_fact"

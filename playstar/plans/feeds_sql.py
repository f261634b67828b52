"""The feed reports as plain SQL over the input tables."""

from playstar.plans.star_sql import STAGING_CTES

ARTIST_CATALOG_GROWTH_SQL = r"""
WITH dated AS (
  SELECT CAST(regexp_extract(src_file, '(\d{4}-\d{2}-\d{2})-songs', 1) AS DATE) AS file_date,
    song_id, artist_id FROM song_deliveries),
kept AS (
  SELECT * FROM dated WHERE regexp_matches(song_id, '[^ \t\n\r\f\v]') AND regexp_matches(artist_id, '[^ \t\n\r\f\v]')),
songs AS (SELECT d, count(*) AS n FROM (SELECT min(file_date) AS d FROM kept GROUP BY song_id) s GROUP BY d),
artists AS (SELECT d, count(*) AS n FROM (SELECT min(file_date) AS d FROM kept GROUP BY artist_id) a GROUP BY d)
SELECT f.file_date, coalesce(s.n, 0) AS new_songs, coalesce(a.n, 0) AS new_artists
FROM (SELECT DISTINCT file_date FROM dated) f
LEFT JOIN songs s ON s.d = f.file_date LEFT JOIN artists a ON a.d = f.file_date"""

PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH {STAGING_CTES},
runs AS (
  SELECT ts, ts + CAST(ceil(max(length)) AS BIGINT) * 1000 AS until FROM clean_logs
  WHERE page = 'NextSong' GROUP BY ts, userId, sessionId HAVING max(length) > 0),
days AS (
  SELECT ts, until, unnest(range(ts // 86400000, (until - 1) // 86400000 + 1)) * 86400000 AS day FROM runs),
changes AS (
  SELECT day, greatest(ts, day) AS moment, 1 AS c FROM days
  UNION ALL SELECT day, until, -1 FROM days WHERE until < day + 86400000),
moments AS (SELECT day, moment, sum(c) AS c FROM changes GROUP BY day, moment),
playing AS (SELECT day, moment, sum(c) OVER (PARTITION BY day ORDER BY moment) AS n FROM moments),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, moment) AS rn FROM playing)
SELECT CAST(make_timestamp(day * 1000) AS DATE) AS play_date, CAST(n AS BIGINT) AS peak,
  make_timestamp(moment * 1000) AS peak_at
FROM ranked WHERE rn = 1"""

SHARED_ACCOUNTS_SQL = f"""
WITH {STAGING_CTES},
runs AS (
  SELECT userId, sessionId, ts, ts + CAST(ceil(max(length)) AS BIGINT) * 1000 AS until FROM clean_logs
  WHERE page = 'NextSong' GROUP BY ts, userId, sessionId HAVING max(length) > 0),
marked AS (
  SELECT *, CASE WHEN ts <= max(until) OVER (PARTITION BY userId, sessionId ORDER BY ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS fresh FROM runs),
parts AS (SELECT *, sum(fresh) OVER (PARTITION BY userId, sessionId ORDER BY ts) AS part FROM marked),
merged AS (SELECT userId, min(ts) AS ts, max(until) AS until FROM parts GROUP BY userId, sessionId, part),
changes AS (
  SELECT userId, moment, sum(c) AS c FROM (
    SELECT userId, ts AS moment, 1 AS c FROM merged UNION ALL SELECT userId, until, -1 FROM merged) x
  GROUP BY userId, moment),
playing AS (
  SELECT userId, moment, sum(c) OVER w AS n, lead(moment) OVER w AS next FROM changes
  WINDOW w AS (PARTITION BY userId ORDER BY moment)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY n DESC, moment) AS rn,
    sum(next - moment) OVER (PARTITION BY userId) AS overlap_ms
  FROM playing WHERE n >= 2)
SELECT userId AS user_id, CAST(n AS BIGINT) AS max_sessions, make_timestamp(moment * 1000) AS max_at,
  CAST(overlap_ms AS BIGINT) AS overlap_ms
FROM ranked WHERE rn = 1"""

FIND_LOST_LOG_EVENTS_SQL = """
WITH items AS (
  SELECT sessionId AS session_id, TRY_CAST(itemInSession AS BIGINT) AS item, min(ts) AS first_ts, max(ts) AS last_ts
  FROM log_events WHERE sessionId IS NOT NULL AND TRY_CAST(itemInSession AS BIGINT) >= 0 GROUP BY ALL),
paired AS (
  SELECT *, coalesce(lag(item) OVER w + 1, 0) AS first_item, lag(last_ts) OVER w AS before_ts FROM items
  WINDOW w AS (PARTITION BY session_id ORDER BY item))
SELECT session_id, first_item, item - 1 AS last_item, item - first_item AS n_lost,
  make_timestamp(before_ts * 1000) AS lost_after, make_timestamp(first_ts * 1000) AS lost_before
FROM paired WHERE item > first_item"""

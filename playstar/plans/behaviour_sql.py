"""Listener-behaviour reports written as plain SQL over the input tables,
used by tests to check the Spark jobs in DuckDB."""

from __future__ import annotations

from playstar.plans.star_sql import STAGING_CTES, USER_CTES

_W = f"WITH {STAGING_CTES}"

PAGE_ACTIVITY_SQL = f"""{_W}
SELECT page, level, count(*) AS events, count(DISTINCT userId) AS users,
  count(DISTINCT CAST(userId AS VARCHAR) || ':' || CAST(sessionId AS VARCHAR)) AS sessions
FROM clean_logs GROUP BY 1, 2"""

HTTP_STATUS_BY_PAGE_SQL = """
SELECT page, method, status, count(*) AS events,
  count(*) FILTER (WHERE auth IS DISTINCT FROM 'Logged In') AS logged_out
FROM log_events GROUP BY 1, 2, 3"""

CHURNED_USERS_SQL = f"""{_W},
cc AS (SELECT userId, ts, level FROM clean_logs WHERE page = 'Cancellation Confirmation'),
churn AS (SELECT userId, min(ts) AS churned_at FROM cc GROUP BY 1),
lvl AS (SELECT c.userId, max(c.level) AS level FROM cc c JOIN churn h
        ON c.userId = h.userId AND c.ts = h.churned_at GROUP BY 1),
before AS (
  SELECT p.userId, count(DISTINCT CAST(p.ts AS VARCHAR) || ':' || CAST(p.sessionId AS VARCHAR))
      AS plays,
    count(DISTINCT CAST(make_timestamp(p.ts * 1000) AS DATE)) AS active_days
  FROM clean_logs p JOIN churn h ON p.userId = h.userId
  WHERE p.page = 'NextSong' AND p.ts < h.churned_at GROUP BY 1)
SELECT h.userId AS user_id, h.churned_at, l.level, coalesce(b.plays, 0) AS plays,
  coalesce(b.active_days, 0) AS active_days
FROM churn h JOIN lvl l ON h.userId = l.userId LEFT JOIN before b ON h.userId = b.userId"""

UPGRADE_FUNNEL_SQL = f"""{_W},
v AS (SELECT userId, ts, level FROM clean_logs WHERE page = 'Upgrade'),
firsts AS (SELECT userId, min(ts) AS first_view FROM v GROUP BY 1),
lvl AS (SELECT v.userId, max(v.level) AS level_at_view FROM v JOIN firsts f
        ON v.userId = f.userId AND v.ts = f.first_view GROUP BY 1),
sub AS (SELECT s.userId, min(s.ts) AS first_submit FROM clean_logs s JOIN firsts f
        ON s.userId = f.userId
        WHERE s.page = 'Submit Upgrade' AND s.ts >= f.first_view
          AND s.ts <= f.first_view + 604800000 GROUP BY 1)
SELECT f.userId AS user_id, f.first_view, s.first_submit, s.first_submit IS NOT NULL AS converted,
  l.level_at_view
FROM firsts f JOIN lvl l ON f.userId = l.userId LEFT JOIN sub s ON f.userId = s.userId"""

ADVERT_EXPOSURE_SQL = f"""{_W}
SELECT userId AS user_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day,
  count(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
  count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM clean_logs WHERE level = 'free' AND page IN ('Roll Advert', 'NextSong') GROUP BY 1, 2"""

_HISTORY_TAIL = """
points AS (SELECT userId AS user_id, ts, max(level) AS level FROM clean_logs
           WHERE page = 'NextSong' AND level IS NOT NULL GROUP BY 1, 2),
marked AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts) AS prev_level
           FROM points),
grouped AS (SELECT *, sum(CASE WHEN prev_level IS NULL OR prev_level <> level THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS period
            FROM marked),
periods AS (SELECT user_id, period, any_value(level) AS level, min(ts) AS valid_from,
              count(*) AS plays FROM grouped GROUP BY 1, 2),
history AS (SELECT user_id, level, valid_from,
              lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to, plays,
              lag(level) OVER (PARTITION BY user_id ORDER BY valid_from) AS from_level
            FROM periods)"""
_HISTORY_CTES = f"{_W},{_HISTORY_TAIL}"

USER_LEVEL_HISTORY_SQL = f"""{_HISTORY_CTES}
SELECT user_id, level, valid_from, valid_to, plays FROM history"""

LEVEL_CONVERSIONS_BY_DAY_SQL = f"""{_HISTORY_CTES}
SELECT CAST(make_timestamp(valid_from * 1000) AS DATE) AS change_date,
  count(*) FILTER (WHERE from_level = 'free' AND level = 'paid') AS upgrades,
  count(*) FILTER (WHERE from_level = 'paid' AND level = 'free') AS downgrades,
  count(*) FILTER (WHERE NOT (from_level = 'free' AND level = 'paid')
                     AND NOT (from_level = 'paid' AND level = 'free')) AS other
FROM history WHERE from_level IS NOT NULL GROUP BY 1"""

USER_LEVEL_SCD_SQL = f"""WITH {USER_CTES},{_HISTORY_TAIL}
SELECT h.user_id, u.first_name, u.last_name, u.gender, h.level,
  make_timestamp(h.valid_from * 1000) AS valid_from,
  make_timestamp(h.valid_to * 1000) AS valid_to, h.valid_to IS NULL AS is_current
FROM history h LEFT JOIN users u ON h.user_id = u.user_id"""

SESSION_PAGE_PATHS_SQL = f"""{_W},
steps AS (SELECT userId, sessionId, coalesce(page, '?') AS page,
            row_number() OVER (PARTITION BY userId, sessionId
              ORDER BY ts, TRY_CAST(itemInSession AS INTEGER) ASC NULLS LAST,
                page ASC NULLS LAST) AS step
          FROM (SELECT DISTINCT userId, sessionId, ts, itemInSession, page FROM clean_logs)),
paths AS (SELECT userId, sessionId, string_agg(page, ' > ' ORDER BY step) AS path,
            CAST(count(*) AS INTEGER) AS steps
          FROM steps WHERE step <= 5 GROUP BY 1, 2)
SELECT path, steps, count(*) AS sessions, count(DISTINCT userId) AS listeners
FROM paths GROUP BY 1, 2"""

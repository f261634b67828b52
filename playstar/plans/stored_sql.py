"""The reports on the stored star as plain SQL over the input tables."""

from playstar.plans.star_sql import USER_CTES

LISTENING_CUBE_SQL = f"""
WITH {USER_CTES},
attributed AS (
  SELECT f.user_id, f.song_id, f.artist_id, strftime(f.start_time, '%Y-%m') AS play_month, f.level, u.gender
  FROM fact f LEFT JOIN users u ON u.user_id = f.user_id)
SELECT concat_ws(',', CASE WHEN grouping(artist_id) = 0 THEN 'artist_id' END,
    CASE WHEN grouping(play_month) = 0 THEN 'play_month' END, CASE WHEN grouping(level) = 0 THEN 'level' END,
    CASE WHEN grouping(gender) = 0 THEN 'gender' END) AS grouped_by,
  artist_id, play_month, level, gender, count(*) AS plays, count(DISTINCT user_id) AS listeners,
  count(DISTINCT song_id) AS songs
FROM attributed GROUP BY CUBE (artist_id, play_month, level, gender)"""

"""Reference SQL (DuckDB) for the final results of the closed-window streams."""

from ..plans.games_sql import EVENTS_CTE

LIVE_USER_SESSIONS_SQL = f"""
WITH {EVENTS_CTE}, accepted AS (SELECT * FROM events WHERE epoch_ms(publish_time) < event_ms + 300000),
ordered AS (SELECT user, event_ms, lag(event_ms) OVER (PARTITION BY user ORDER BY event_ms) AS prev FROM accepted),
marked AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_ms - prev >= 300000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user ORDER BY event_ms ROWS UNBOUNDED PRECEDING) AS s
  FROM ordered
),
sessions AS (SELECT user, min(event_ms) AS first_ms, max(event_ms) AS last_ms, count(*) AS events FROM marked GROUP BY user, s)
SELECT user, make_timestamp(first_ms * 1000) AS session_start, make_timestamp((last_ms + 300000) * 1000) AS session_end,
       CAST(floor((last_ms + 300000 - first_ms) / 1000) AS BIGINT) AS duration_s, events
FROM sessions
"""

LIVE_SPAMMY_USERS_SQL = f"""
WITH {EVENTS_CTE}, accepted AS (SELECT * FROM events WHERE epoch_ms(publish_time) < window_ms + 3600000),
totals AS (SELECT window_ms, user, sum(score) AS total_score FROM accepted GROUP BY window_ms, user),
means AS (SELECT window_ms, avg(total_score) AS window_mean FROM totals GROUP BY window_ms)
SELECT make_timestamp(t.window_ms * 1000) AS window_start, t.user, CAST(t.total_score AS BIGINT) AS total_score, m.window_mean
FROM totals t JOIN means m USING (window_ms)
WHERE CAST(t.total_score AS DOUBLE) > m.window_mean * 2.5
"""

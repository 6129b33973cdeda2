"""Reference SQL (DuckDB dialect) for the batch game jobs, over a view ``game_events``.

``EVENTS_CTE`` states the parsing rule: each message once; valid when the payload is UTF-8 text whose
CSV fields (double-quote quoting, doubled quotes) number at least four and whose third and fourth are
integers within 64 bits, white space around them ignored. The test suite compares each job in
``scoreflow.plans.games`` with the statement of the same name.
"""

_WS = r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

EVENTS_CTE = f"""
msgs AS (
  SELECT msg_id, any_value(publish_time) AS publish_time, any_value(payload) AS payload FROM game_events GROUP BY msg_id
), texts AS (
  SELECT *, TRY(decode(payload)) AS t FROM msgs
), fields AS (
  SELECT *, regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM texts
), unquoted AS (
  SELECT *, list_transform(raw, lambda f: CASE WHEN f LIKE '"%"' AND length(f) >= 2
                                              THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fs
  FROM fields
), typed AS (
  SELECT msg_id, publish_time, payload, t IS NOT NULL AND len(fs) >= 4 AS enough,
         fs[1] AS user, fs[2] AS team,
         TRY_CAST(regexp_extract(fs[3], '^[{_WS}]*([+-]?[0-9]+)[{_WS}]*$', 1) AS BIGINT) AS score,
         TRY_CAST(regexp_extract(fs[4], '^[{_WS}]*([+-]?[0-9]+)[{_WS}]*$', 1) AS BIGINT) AS event_ms
  FROM unquoted
), parsed AS (
  SELECT *, enough AND score IS NOT NULL AND event_ms IS NOT NULL AS valid FROM typed
), events AS (
  SELECT msg_id, publish_time, coalesce(user, '') AS user, coalesce(team, '') AS team, score, event_ms,
         make_timestamp(event_ms * 1000) AS event_time, event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS window_ms
  FROM parsed WHERE valid
)"""

_HOUR = "strftime(make_timestamp(window_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.000'"

COUNT_PARSE_ERRORS_SQL = f"""
WITH {EVENTS_CTE}
SELECT count(*) FILTER (WHERE NOT valid) AS num_parse_errors, count(*) FILTER (WHERE valid) AS num_valid,
       count(*) AS num_messages
FROM parsed
"""

PARSE_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT msg_id, user, team, score, event_time FROM events
"""

REJECTED_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT msg_id, publish_time, payload FROM parsed WHERE NOT valid
"""

USER_SCORE_SQL = f"""
WITH {EVENTS_CTE}
SELECT user, CAST(sum(score) AS BIGINT) AS total_score FROM events GROUP BY user
"""

HOURLY_TEAM_SCORE_SQL = f"""
WITH {EVENTS_CTE}
SELECT team, CAST(sum(score) AS BIGINT) AS total_score, {_HOUR} AS window_start
FROM events
WHERE event_ms > epoch_ms(TIMESTAMP '2026-03-09 00:00:00') AND event_ms < epoch_ms(TIMESTAMP '2026-03-16 00:00:00')
GROUP BY team, window_ms
"""

USER_DAILY_ACTIVITY_SQL = f"""
WITH {EVENTS_CTE}
SELECT user, CAST(event_time AS DATE) AS day, count(*) AS events, CAST(sum(score) AS BIGINT) AS total_score
FROM events GROUP BY user, day
"""

ACTIVE_USERS_PER_HOUR_SQL = f"""
WITH {EVENTS_CTE}
SELECT team, make_timestamp(window_ms * 1000) AS window_start, count(DISTINCT user) AS active_users, count(*) AS events
FROM events GROUP BY team, window_ms
"""

SPAMMY_USERS_SQL = f"""
WITH {EVENTS_CTE}, totals AS (
  SELECT window_ms, user, sum(score) AS total_score FROM events GROUP BY window_ms, user
), means AS (
  SELECT window_ms, avg(total_score) AS window_mean FROM totals GROUP BY window_ms
)
SELECT make_timestamp(t.window_ms * 1000) AS window_start, t.user, CAST(t.total_score AS BIGINT) AS total_score, m.window_mean
FROM totals t JOIN means m USING (window_ms)
WHERE CAST(t.total_score AS DOUBLE) > m.window_mean * 2.5
"""

TOP_USERS_OVERALL_SQL = f"""
WITH {EVENTS_CTE}, totals AS (SELECT user, CAST(sum(score) AS BIGINT) AS total_score FROM events GROUP BY user)
SELECT CAST(row_number() OVER (ORDER BY total_score DESC, user) AS INTEGER) AS rank, user, total_score
FROM totals ORDER BY total_score DESC, user LIMIT 10
"""

LATE_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT msg_id, team, event_time, publish_time, {_HOUR} AS window_start
FROM events WHERE epoch_ms(publish_time) >= window_ms + 3600000 + 7200000
"""

USER_SESSIONS_SQL = f"""
WITH {EVENTS_CTE}, ordered AS (
  SELECT user, event_ms, lag(event_ms) OVER (PARTITION BY user ORDER BY event_ms) AS prev FROM events
), marked AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_ms - prev >= 300000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user ORDER BY event_ms ROWS UNBOUNDED PRECEDING) AS s
  FROM ordered
), sessions AS (
  SELECT user, min(event_ms) AS first_ms, max(event_ms) AS last_ms, count(*) AS events FROM marked GROUP BY user, s
)
SELECT user, make_timestamp(first_ms * 1000) AS session_start, make_timestamp((last_ms + 300000) * 1000) AS session_end,
       CAST(floor((last_ms + 300000 - first_ms) / 1000) AS BIGINT) AS duration_s, events
FROM sessions
"""

FILTER_TIME_RANGE_SQL = f"""
WITH {EVENTS_CTE}
SELECT msg_id, user, team, score, event_time FROM events
WHERE event_ms > epoch_ms(TIMESTAMP '2026-03-09 00:00:00') AND event_ms < epoch_ms(TIMESTAMP '2026-03-16 00:00:00')
"""

DECODE_PAYLOADS_SQL = """
WITH msgs AS (SELECT msg_id, any_value(payload) AS payload FROM game_events GROUP BY msg_id)
SELECT msg_id, TRY(decode(payload)) IS NOT NULL AS utf8_ok, TRY(decode(payload)) AS text FROM msgs
"""

PREVIEW_EVENTS_SQL = """
SELECT msg_id, any_value(publish_time) AS publish_time, any_value(payload) AS payload
FROM game_events GROUP BY msg_id ORDER BY msg_id LIMIT 20
"""

_FLAGS = """
totals AS (SELECT window_ms, user, sum(score) AS total_score FROM events GROUP BY window_ms, user),
means AS (SELECT window_ms, avg(total_score) AS window_mean FROM totals GROUP BY window_ms),
flags AS (
  SELECT t.window_ms, t.user FROM totals t JOIN means m USING (window_ms)
  WHERE CAST(t.total_score AS DOUBLE) > m.window_mean * 2.5
)"""

EVENTS_WITHOUT_SPAMMERS_SQL = f"""
WITH {EVENTS_CTE}, {_FLAGS}
SELECT e.msg_id, e.user, e.team, e.score, e.event_time
FROM events e ANTI JOIN flags f ON e.window_ms = f.window_ms AND e.user = f.user
"""

SPAM_SHARE_BY_TEAM_SQL = f"""
WITH {EVENTS_CTE}, {_FLAGS}, marked AS (
  SELECT e.*, f.user IS NOT NULL AS spam FROM events e LEFT JOIN flags f ON e.window_ms = f.window_ms AND e.user = f.user
)
SELECT team, make_timestamp(window_ms * 1000) AS window_start, CAST(sum(score) AS BIGINT) AS total_score,
       CAST(sum(CASE WHEN spam THEN score ELSE 0 END) AS BIGINT) AS spam_score,
       CAST(sum(CASE WHEN spam THEN 0 ELSE score END) AS BIGINT) AS clean_score
FROM marked GROUP BY team, window_ms
"""

TEAM_HOUR_RANK_SQL = f"""
WITH {EVENTS_CTE}, totals AS (
  SELECT window_ms, team, CAST(sum(score) AS BIGINT) AS total_score FROM events GROUP BY window_ms, team
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY window_ms ORDER BY total_score DESC) AS INTEGER) AS rank FROM totals
)
SELECT make_timestamp(window_ms * 1000) AS window_start, team, total_score, rank FROM ranked WHERE rank <= 3
"""

USER_TEAM_CONFLICTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT user, list_sort(list(DISTINCT team)) AS teams, count(*) AS events
FROM events GROUP BY user HAVING count(DISTINCT team) >= 2
"""

_SESSIONS = """
ordered AS (SELECT user, event_ms, lag(event_ms) OVER (PARTITION BY user ORDER BY event_ms) AS prev FROM {src}),
marked AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_ms - prev >= 300000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user ORDER BY event_ms ROWS UNBOUNDED PRECEDING) AS s
  FROM ordered
),
sessions AS (
  SELECT user, min(event_ms) AS first_ms, max(event_ms) AS last_ms, count(*) AS events,
         CAST(floor((max(event_ms) + 300000 - min(event_ms)) / 1000) AS BIGINT) AS duration_s,
         (max(event_ms) + 300000 - 1) - ((max(event_ms) + 300000 - 1) % 1800000 + 1800000) % 1800000 AS end_window_ms
  FROM marked GROUP BY user, s
)"""

SESSIONS_PER_WINDOW_SQL = f"""
WITH {EVENTS_CTE}, {_SESSIONS.format(src="events")}
SELECT make_timestamp(end_window_ms * 1000) AS window_start, count(*) AS sessions, CAST(sum(duration_s) AS BIGINT) AS total_duration_s
FROM sessions GROUP BY end_window_ms
"""

MEAN_SESSION_LENGTH_SQL = f"""
WITH {EVENTS_CTE}, accepted AS (SELECT * FROM events WHERE epoch_ms(publish_time) < event_ms + 300000),
{_SESSIONS.format(src="accepted")}
SELECT avg(duration_s) AS mean_duration,
       strftime(make_timestamp(end_window_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.000' AS window_start
FROM sessions GROUP BY end_window_ms
"""

DEDUPED_MESSAGES_SQL = """
SELECT msg_id, any_value(publish_time) AS publish_time, any_value(payload) AS payload FROM game_events GROUP BY msg_id
"""

TEAM_HOUR_TOTALS_SQL = f"""
WITH {EVENTS_CTE}
SELECT team, CAST(sum(score) AS BIGINT) AS total_score, {_HOUR} AS window_start FROM events GROUP BY team, window_ms
"""

LATE_EVENT_SHARE_SQL = f"""
WITH {EVENTS_CTE}
SELECT team, make_timestamp(window_ms * 1000) AS window_start, count(*) AS events,
       count(*) FILTER (WHERE epoch_ms(publish_time) >= window_ms + 3600000 + 7200000) AS late_events,
       count(*) FILTER (WHERE epoch_ms(publish_time) >= window_ms + 3600000 + 7200000) / count(*) AS late_share
FROM events GROUP BY team, window_ms
"""

PROFILE_COLUMNS_SQL = f"""
WITH {EVENTS_CTE}
SELECT 'user' AS column_name, count(user) AS non_null, count(*) - count(user) AS nulls, count(DISTINCT user) AS distinct_values,
       min(user) AS min_value, max(user) AS max_value FROM events
UNION ALL
SELECT 'team', count(team), count(*) - count(team), count(DISTINCT team), min(team), max(team) FROM events
UNION ALL
SELECT 'score', count(score), count(*) - count(score), count(DISTINCT score), CAST(min(score) AS VARCHAR), CAST(max(score) AS VARCHAR) FROM events
UNION ALL
SELECT 'event_time', count(event_time), count(*) - count(event_time), count(DISTINCT event_time),
       strftime(min(event_time), '%Y-%m-%d %H:%M:%S.%g'), strftime(max(event_time), '%Y-%m-%d %H:%M:%S.%g') FROM events
"""

USER_TOTALS_MAP_SQL = f"""
WITH {EVENTS_CTE}, totals AS (SELECT window_ms, user, CAST(sum(score) AS BIGINT) AS total FROM events GROUP BY window_ms, user)
SELECT make_timestamp(window_ms * 1000) AS window_start, map_from_entries(list(struct_pack(k := user, v := total) ORDER BY user)) AS user_totals
FROM totals GROUP BY window_ms
"""

PLAYER_RETENTION_SQL = f"""
WITH {EVENTS_CTE}, days AS (SELECT DISTINCT user, CAST(publish_time AS DATE) AS day FROM events),
cohorts AS (SELECT user, min(day) AS cohort_day FROM days GROUP BY user),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_n, count(*) AS users, any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size) AS retention
FROM days JOIN cohorts USING (user) JOIN sizes USING (cohort_day) GROUP BY cohort_day, day_n
"""

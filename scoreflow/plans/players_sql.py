"""Reference SQL (DuckDB dialect) for the player-export and region-code loaders, over views named after
the landed tables. Each line is split into CSV fields (double-quote quoting, doubled quotes); empty and
missing fields are NULL."""

_WS = r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

_FIELDS = """
list_transform(regexp_extract_all(',' || {col}, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN f LIKE '"%"' AND length(f) >= 2 THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END)"""

PLAYER_LINES_CTE = f"""
player_raw AS (
  SELECT path, line_no, {_FIELDS.format(col="line")} AS fs,
         CAST(regexp_extract(path, 'version=([0-9]+)', 1) AS INTEGER) AS version
  FROM player_exports
), player_cells AS (
  SELECT path, line_no, version,
         nullif(fs[1], '') AS c0, nullif(fs[2], '') AS c1, nullif(fs[3], '') AS c2,
         nullif(fs[4], '') AS c3, nullif(fs[5], '') AS c4
  FROM player_raw
), player_typed AS (
  SELECT path, line_no, version,
         TRY_CAST(regexp_extract(c0, '^[{_WS}]*([+-]?[0-9]+)[{_WS}]*$', 1) AS BIGINT) AS player_id,
         c1 AS user, c2 AS team, c3 AS region,
         TRY_CAST(regexp_extract(c4, '^[{_WS}]*([+-]?[0-9]+)[{_WS}]*$', 1) AS BIGINT) AS signup_ms
  FROM player_cells
), player_kept AS (SELECT * FROM player_typed WHERE player_id IS NOT NULL)"""

READ_PLAYER_VERSION_SQL = f"""
WITH {PLAYER_LINES_CTE}
SELECT c0 AS _c0, c1 AS _c1, c2 AS _c2, c3 AS _c3, c4 AS _c4, version FROM player_cells WHERE version = 2
"""

LOAD_PLAYER_EXPORTS_SQL = f"""
WITH {PLAYER_LINES_CTE}
SELECT player_id, user, team, region, signup_ms, version FROM player_kept
"""

LATEST_PLAYER_PROFILE_SQL = f"""
WITH {PLAYER_LINES_CTE}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY version DESC, path DESC, line_no DESC) AS r FROM player_kept
)
SELECT player_id, user, team, region, signup_ms, version FROM ranked WHERE r = 1
"""

LOAD_REGION_CODES_SQL = f"""
WITH raw AS (
  SELECT {_FIELDS.format(col="line")} AS fs FROM region_codes WHERE line_no > 1 AND line <> ''
)
SELECT nullif(fs[1], '') AS name, nullif(fs[2], '') AS post_abbr FROM raw
"""

SCORE_BY_REGION_SQL_TEMPLATE = """
WITH {events_cte}, {players_cte}, profiles AS (
  SELECT user, nullif(region, '') AS region,
         row_number() OVER (PARTITION BY user ORDER BY version DESC, player_id DESC) AS r
  FROM player_kept WHERE user IS NOT NULL
)
SELECT p.region, CAST(e.event_time AS DATE) AS day, count(*) AS events, CAST(sum(e.score) AS BIGINT) AS total_score
FROM events e LEFT JOIN (SELECT * FROM profiles WHERE r = 1) p USING (user)
GROUP BY p.region, day
"""


def _score_by_region() -> str:
    from .games_sql import EVENTS_CTE

    return SCORE_BY_REGION_SQL_TEMPLATE.format(events_cte=EVENTS_CTE.strip(), players_cte=PLAYER_LINES_CTE.strip())


SCORE_BY_REGION_SQL = _score_by_region()

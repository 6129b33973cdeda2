"""Batch game and player jobs compared with their reference SQL (DuckDB) on the smallest and the odd tables."""

import collections
import datetime as dt
import os

import duckdb
import pytest

from scoreflow.plans import games, games_sql, players, players_sql

PAIRS = [
    ("count_parse_errors", games.count_parse_errors, games_sql.COUNT_PARSE_ERRORS_SQL),
    ("parse_events", games.parse_events, games_sql.PARSE_EVENTS_SQL),
    ("rejected_events", games.rejected_events, games_sql.REJECTED_EVENTS_SQL),
    ("user_score", games.user_score, games_sql.USER_SCORE_SQL),
    ("hourly_team_score", games.hourly_team_score_second_week, games_sql.HOURLY_TEAM_SCORE_SQL),
    ("user_daily_activity", games.user_daily_activity, games_sql.USER_DAILY_ACTIVITY_SQL),
    ("active_users_per_hour", games.active_users_per_hour, games_sql.ACTIVE_USERS_PER_HOUR_SQL),
    ("spammy_users", games.spammy_users, games_sql.SPAMMY_USERS_SQL),
    ("top_users_overall", games.top_users_overall, games_sql.TOP_USERS_OVERALL_SQL),
    ("late_events", games.late_events, games_sql.LATE_EVENTS_SQL),
    ("user_sessions", games.user_sessions, games_sql.USER_SESSIONS_SQL),
    ("filter_time_range", games.filter_time_range, games_sql.FILTER_TIME_RANGE_SQL),
    ("decode_payloads", games.decode_payloads, games_sql.DECODE_PAYLOADS_SQL),
    ("preview_events", games.preview_events, games_sql.PREVIEW_EVENTS_SQL),
    ("events_without_spammers", games.events_without_spammers, games_sql.EVENTS_WITHOUT_SPAMMERS_SQL),
    ("spam_share_by_team", games.spam_share_by_team, games_sql.SPAM_SHARE_BY_TEAM_SQL),
    ("team_hour_rank", games.team_hour_rank, games_sql.TEAM_HOUR_RANK_SQL),
    ("user_team_conflicts", games.user_team_conflicts, games_sql.USER_TEAM_CONFLICTS_SQL),
    ("sessions_per_window", games.sessions_per_window, games_sql.SESSIONS_PER_WINDOW_SQL),
    ("mean_session_length", games.mean_session_length, games_sql.MEAN_SESSION_LENGTH_SQL),
    ("read_player_version", lambda s, d: players.read_player_version(s, d, preview_rows=0), players_sql.READ_PLAYER_VERSION_SQL),
    ("load_player_exports", players.load_player_exports, players_sql.LOAD_PLAYER_EXPORTS_SQL),
    ("latest_player_profile", players.latest_player_profile, players_sql.LATEST_PLAYER_PROFILE_SQL),
    ("load_region_codes", players.load_region_codes, players_sql.LOAD_REGION_CODES_SQL),
]


def normal(row):
    out = []
    for v in row:
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(v, float):
            v = round(v, 9)
        if isinstance(v, (bytes, bytearray, memoryview)):
            v = bytes(v)
        if isinstance(v, list):
            v = tuple(v)
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, scale):
    data_dir = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("game_events", "player_exports", "region_codes"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    want = collections.Counter(normal(r) for r in con.execute(sql).fetchall())
    got = collections.Counter(normal(tuple(r)) for r in job(spark, data_dir).collect())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])

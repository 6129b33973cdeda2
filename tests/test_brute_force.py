"""Jobs compared with direct Python statements of their rules on the smallest tables."""

import collections
import csv
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from scoreflow.plans import games, players
from tests.helpers import parse_payload

H = 3_600_000
INT = re.compile(r"^\s*([+-]?[0-9]+)\s*$")


def ms_ts(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


@pytest.fixture(scope="module")
def valid(small_dir):
    first = {}
    for r in pq.read_table(f"{small_dir}/game_events.parquet").to_pylist():
        first.setdefault(r["msg_id"], r)
    parsed = {m: parse_payload(r["payload"]) for m, r in first.items()}
    return {m: p for m, p in parsed.items() if p}


@pytest.fixture(scope="module")
def typed_players(small_dir):
    out = []
    for r in pq.read_table(f"{small_dir}/player_exports.parquet").to_pylist():
        rec = next(csv.reader([r["line"]])) if r["line"] else []
        rec = [(x if x != "" else None) for x in rec[:5]] + [None] * (5 - min(len(rec), 5))
        version = int(re.search(r"version=([0-9]+)", r["path"]).group(1))
        m = INT.match(rec[0] or "")
        if not m or not -(2**63) <= int(m.group(1)) < 2**63:
            continue
        signup = INT.match(rec[4] or "")
        out.append((r["path"], r["line_no"], int(m.group(1)), rec[1], rec[2], rec[3],
                    int(signup.group(1)) if signup else None, version))
    return out


def test_team_hour_rank(spark, small_dir, valid):
    totals = collections.defaultdict(collections.Counter)
    for _, team, score, ms in valid.values():
        totals[ms - ms % H][team] += score
    want = set()
    for w, c in totals.items():
        for team, v in c.items():
            rank = 1 + sum(1 for x in c.values() if x > v)
            if rank <= 3:
                want.add((ms_ts(w), team, v, rank))
    assert {tuple(r) for r in games.team_hour_rank(spark, small_dir).collect()} == want


def test_user_team_conflicts(spark, small_dir, valid):
    teams, n = collections.defaultdict(set), collections.Counter()
    for user, team, _, _ in valid.values():
        teams[user].add(team)
        n[user] += 1
    want = {(u, tuple(sorted(ts)), n[u]) for u, ts in teams.items() if len(ts) >= 2}
    assert {(r.user, tuple(r.teams), r.events) for r in games.user_team_conflicts(spark, small_dir).collect()} == want


def test_iterative_spammer_removal(spark, small_dir, valid):
    totals = collections.defaultdict(collections.Counter)
    for user, _, score, ms in valid.values():
        totals[ms - ms % H][user] += score
    want = set()
    for w, c in totals.items():
        remaining, rnd = dict(c), 0
        while remaining:
            rnd += 1
            mean = sum(remaining.values()) / len(remaining)
            new = [u for u, v in remaining.items() if float(v) > 2.5 * mean]
            if not new:
                break
            for u in new:
                want.add((ms_ts(w), u, c[u], rnd))
                del remaining[u]
    got = {tuple(r) for r in games.iterative_spammer_removal(spark, small_dir).collect()}
    assert got == want
    maps = {r.window_start: dict(r.user_totals) for r in games.user_totals_map(spark, small_dir).collect()}
    assert maps == {ms_ts(w): dict(c) for w, c in totals.items()}


def test_player_tables(spark, small_dir, typed_players):
    got = collections.Counter(tuple(r) for r in players.load_player_exports(spark, small_dir).collect())
    assert got == collections.Counter(t[2:] for t in typed_players)
    best = {}
    for t in typed_players:
        key = (t[7], t[0], t[1])
        if t[2] not in best or key > best[t[2]][0]:
            best[t[2]] = (key, t)
    assert {tuple(r) for r in players.latest_player_profile(spark, small_dir).collect()} == {t[2:] for _, t in best.values()}


def test_score_by_region(spark, small_dir, valid, typed_players):
    profile = {}
    for t in typed_players:
        if t[3] is None:
            continue
        key = (t[7], t[2])
        if t[3] not in profile or key > profile[t[3]][0]:
            profile[t[3]] = (key, t[5] or None)
    want = collections.defaultdict(lambda: [0, 0])
    for user, _, score, ms in valid.values():
        region = profile[user][1] if user in profile else None
        cell = want[(region, ms_ts(ms).date())]
        cell[0] += 1
        cell[1] += score
    got = {(r.region, r.day): [r.events, r.total_score] for r in players.score_by_region(spark, small_dir).collect()}
    assert got == dict(want)

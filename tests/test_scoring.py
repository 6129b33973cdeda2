import collections
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scoreflow.functions.common import parse_minute
from scoreflow.operators import scoring as sc
from scoreflow.plans import games
from tests.helpers import game_rows, parse_payload, sessions

H = 3_600_000
M = 60_000


def events_df(spark, rows):
    """Typed events from (user, team, score, event_ms) tuples."""
    data = [(i, u, t, s, ms) for i, (u, t, s, ms) in enumerate(rows)]
    df = spark.createDataFrame(data, "msg_id BIGINT, user STRING, team STRING, score BIGINT, event_ms BIGINT")
    return df.withColumn("event_time", F.timestamp_millis("event_ms"))


def test_strict_time_range(spark):
    rows = [("u", "t", s, ms) for ms, s in [(3600000, 1), (3600001, 2), (7199999, 4), (7200000, 8), (10800000, 16)]]
    kept = sc.filter_time_range(events_df(spark, rows), 3600000, 10800000)
    got = {r.window_ms: r.total_score for r in sc.team_window_totals(kept).collect()}
    assert got == {H: 6, 2 * H: 8}
    assert parse_minute("1970-01-01-01-00") == H


def test_spammer_and_tie(spark):
    flagged = events_df(spark, [("a", "t", 1, 0), ("b", "t", 1, 0), ("c", "t", 1, 0), ("d", "t", 17, 0)])
    assert [r.user for r in sc.spammy_users(flagged).collect()] == ["d"]
    tie = events_df(spark, [("a", "t", 1, 0), ("b", "t", 1, 0), ("c", "t", 1, 0), ("d", "t", 5, 0)])
    assert sc.spammy_users(tie).count() == 0


def test_user_summed_across_teams(spark):
    rows = [("a", "t1", 1, 0), ("b", "t1", 1, 0), ("c", "t1", 1, 0), ("d", "t1", 9, 0), ("d", "t2", 8, 0)]
    assert [r.user for r in sc.spammy_users(events_df(spark, rows)).collect()] == ["d"]


def test_mean_session_length_of_odd_messages(spark, tmp_path):
    # Made-up messages: copies, an id used twice, users without a name, late arrivals and no event at all.
    sent = [(1, 0, b"u,t,1,0"), (1, 0, b"u,t,1,0"), (2, 4 * M, b"u,t,1,240000"), (2, 5 * M, b"v,t,1,299999"), (3, 10 * M, b",t,1,599999"),
            (4, 10 * M, b",,1,600000"), (5, 15 * M, b",t,1,600000"), (6, 9 * M, b"u,t,1,540000"), (7, 1, b"bad"), (8, 1, b"")]
    game_rows(spark, sent).write.parquet(str(tmp_path / "game_events.parquet"))
    got = {r.window_start[11:16]: r.mean_duration for r in games.mean_session_length(spark, str(tmp_path)).collect()}
    assert got == {"00:00": (540 + 300 + 300 + 300) / 4}


def test_batch_jobs_match_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/game_events.parquet").to_pylist()
    first = {}
    for r in table:
        first.setdefault(r["msg_id"], r)
    valid = [p for p in (parse_payload(r["payload"]) for r in first.values()) if p]
    per_user = collections.defaultdict(list)
    for u, _, _, ms in valid:
        per_user[u].append(ms)
    want = sorted((u, f, last + 300_000, n) for u, ts in per_user.items() for f, last, n in sessions(ts))
    got = sorted(
        (r.user, int(r.session_start.timestamp() * 1000), int(r.session_end.timestamp() * 1000), r.events)
        for r in games.user_sessions(spark, small_dir).collect()
    )
    assert len(got) == len(want)
    totals = collections.defaultdict(collections.Counter)
    for u, _, s, ms in valid:
        totals[ms - ms % H][u] += s
    flagged = {(w, u) for w, c in totals.items() for u, v in c.items() if float(v) > 2.5 * (sum(c.values()) / len(c))}
    spam = {(int(r.window_start.timestamp() * 1000), r.user) for r in games.spammy_users(spark, small_dir).collect()}
    assert spam == flagged
    assert games.events_without_spammers(spark, small_dir).count() == sum(
        1 for u, _, _, ms in valid if (ms - ms % H, u) not in flagged
    )


def test_spam_share_law_and_rounds(spark, small_dir):
    share = games.spam_share_by_team(spark, small_dir)
    assert share.where(F.col("total_score") != F.col("spam_score") + F.col("clean_score")).count() == 0
    rounds = games.iterative_spammer_removal(spark, small_dir)
    first = {(r.window_start, r.user) for r in rounds.where("round = 1").collect()}
    once = {(r.window_start, r.user) for r in games.spammy_users(spark, small_dir).collect()}
    assert first == once


def test_rank_ties_share(spark):
    rows = [("u", "a", 5, 0), ("u", "b", 5, 0), ("u", "c", 4, 0), ("u", "d", 3, 0), ("u", "e", 1, 0)]
    totals = sc.team_window_totals(events_df(spark, rows))
    ranked = totals.withColumn("rank", sc.rank_within(totals, "window_ms"))
    got = sorted((r.team, r.rank) for r in ranked.where("rank <= 3").collect())
    assert got == [("a", 1), ("b", 1), ("c", 3)]


def test_late_event_share_matches_late_events(spark, small_dir):
    share = games.late_event_share(spark, small_dir)
    late = games.late_events(spark, small_dir)
    assert share.agg(F.sum("late_events")).first()[0] == late.count()
    assert share.agg(F.sum("events")).first()[0] == games.parse_events(spark, small_dir).count()
    assert share.where((F.col("late_share") < 0) | (F.col("late_share") > 1)).count() == 0

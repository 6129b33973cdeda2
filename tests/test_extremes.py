"""Broken clocks and absurd scores concern their own rows only."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from scoreflow.plans import games, players

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
MS = int(T0.timestamp() * 1000)
TOP = 2**63 - 1

# Made-up payloads: the last ones have times and scores at the ends of 64 bits.
PLAIN = [f"u{k % 5},t{k % 2},{1 + k % 7},{MS + 60_000 * k}" for k in range(200)]
EXTREME = [f"x,t0,5,{TOP}", f"x,t0,5,{-TOP - 1}", f"x,t1,5,{9_223_372_036_854_775}", f"big,big,{TOP},{MS}", f"big,big,{TOP},{MS + 1}", f"low,low,{-TOP - 1},{MS}"]


def write_log(spark, folder, payloads):
    rows = [(k, T0 + dt.timedelta(minutes=k % 200, seconds=1), bytearray(p.encode())) for k, p in enumerate(payloads)]
    spark.createDataFrame(rows, "msg_id long, publish_time timestamp, payload binary").coalesce(1).write.parquet(os.path.join(folder, "game_events.parquet"))


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    folders = [str(tmp_path_factory.mktemp(name)) for name in ("plain", "extreme")]
    write_log(spark, folders[0], PLAIN)
    write_log(spark, folders[1], PLAIN + EXTREME)
    return folders


def rows_of(df):
    """Rows about the ordinary users and teams, without wall-clock columns."""
    keep = [F.col(c).cast("string") if kind in ("timestamp", "date") else F.col(c) for c, kind in df.dtypes if c not in ("processing_time", "window_mean")]
    return {str(r) for r in df.select(keep).collect() if not {"x", "big", "low"} & {str(v) for v in r}}


def test_total_beyond_64_bits_is_null_for_its_key(spark, logs):
    totals = {r["user"]: r["total_score"] for r in games.user_score(spark, logs[1]).collect()}
    assert totals["big"] is None and totals["low"] == -TOP - 1 and totals["x"] == 15


def test_players_are_replaced_by_higher_versions_only(spark, tmp_path):
    schema = "player_id long, user string, team string, region string, signup_ms long, version int"
    spark.createDataFrame([(k, "old", "t", "R", 0, v) for k, v in ((1, 1), (2, 2), (3, 3))], schema).write.saveAsTable("players_by_version")
    lines = [(f"exports/users/version=2/part-{k}.csv", k, f"{k},new,t,R,0") for k in (1, 2, 3, 4)]
    spark.createDataFrame(lines, "path string, line_no long, line string").write.parquet(str(tmp_path / "player_exports.parquet"))
    table = players.upsert_players(spark, str(tmp_path), "players_by_version")
    assert {r["player_id"]: (r["user"], r["version"]) for r in table.collect()} == {1: ("new", 2), 2: ("old", 2), 3: ("old", 3), 4: ("new", 2)}

import collections

import pyarrow.parquet as pq

from scoreflow.operators import events as ev
from scoreflow.plans import games
from tests.helpers import game_rows, parse_payload

# Made-up bus payloads covering the parsing rules.
CASES = [
    (b"a,b,1,1000", ("a", "b", 1, 1000)),
    (b"a,b,1,1000,x", ("a", "b", 1, 1000)),
    (b"a,b,1,1000,x,y", ("a", "b", 1, 1000)),
    (b'"a,z",b, 7 ,1000', ("a,z", "b", 7, 1000)),
    (b'"a""q",b,+7,1000', ('a"q', "b", 7, 1000)),
    (b",,1,1000", ("", "", 1, 1000)),
    (b"a,b,-3,1000\r\n", ("a", "b", -3, 1000)),
    (b"a, b ,1,1000", ("a", " b ", 1, 1000)),
    (b"a,b,1", None),
    (b"a,b,1.5,1000", None),
    (b"a,b,,1000", None),
    (b"", None),
    (b"a,b,1_0,1000", None),
    (b"a,b,99999999999999999999,1000", None),
    (b"a,b,1,1772409600.123", None),
    (b"a,b\xff,1,1000", None),
]


def test_parse_rules(spark):
    log = game_rows(spark, [(i, 0, p) for i, (p, _) in enumerate(CASES)])
    got = {r.msg_id: (r.user, r.team, r.score, r.event_ms) for r in ev.valid_events(log).collect()}
    for i, (payload, expected) in enumerate(CASES):
        assert got.get(i) == expected, payload
        assert parse_payload(payload) == expected, payload


def test_copies_count_once_and_laws(spark):
    rows = [(1, 0, b"a,t,5,1000"), (1, 0, b"a,t,5,1000"), (2, 0, b"a,t,5,1000"), (3, 0, b"bad"), (3, 0, b"bad")]
    log = game_rows(spark, rows)
    assert ev.valid_events(log).count() == 2
    assert ev.rejected_messages(log).count() == 1
    c = ev.parse_error_counts(log).first()
    assert (c.num_parse_errors, c.num_valid, c.num_messages) == (1, 2, 3)


def test_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/game_events.parquet").to_pylist()
    first = {}
    for r in table:
        first.setdefault(r["msg_id"], r)
    parsed = {m: parse_payload(r["payload"]) for m, r in first.items()}
    valid = {m: p for m, p in parsed.items() if p}
    counts = games.count_parse_errors(spark, small_dir).first()
    assert counts.num_messages == len(first)
    assert counts.num_valid == len(valid)
    totals = collections.Counter()
    for user, _, score, _ in valid.values():
        totals[user] += score
    got = {r.user: r.total_score for r in games.user_score(spark, small_dir).collect()}
    assert got == dict(totals)
    rejected = {r.msg_id for r in games.rejected_events(spark, small_dir).collect()}
    assert rejected == set(first) - set(valid)


def test_decode_payloads(spark):
    log = game_rows(spark, [(1, 0, b"x\r\n"), (2, 0, b"\xff"), (3, 0, b"")])
    got = {r.msg_id: (r.utf8_ok, r.text) for r in ev.decoded_messages(log).collect()}
    assert got == {1: (True, "x\r\n"), 2: (False, None), 3: (True, "")}


def test_preview_is_lowest_distinct_ids(spark, small_dir):
    got = [r.msg_id for r in games.preview_events(spark, small_dir).collect()]
    ids = sorted({r["msg_id"] for r in pq.read_table(f"{small_dir}/game_events.parquet").to_pylist()})
    assert got == ids[:20]


def test_observed_metric(spark):
    log = game_rows(spark, [(1, 0, b"a,t,1,1"), (2, 0, b"nope")])
    observed, obs = ev.observe_parse_errors(log)
    observed.count()
    assert obs.get["num_parse_errors"] == 1


def test_messages_with_very_many_fields(spark):
    name = ",".join("x" * 30_000)
    rows = [b"a,b,1,1000" + b",x" * 30_000, f'"{name}",b,2,1000{"," * 1_000_000}'.encode(), b'"a""q"z,b,3,1000,"' + b"," * 30_000, b"a,b,1" + b" " * 30_000, b"," * 30_000, b"a,b,4,1000"]
    log = game_rows(spark, [(i, 0, p) for i, p in enumerate(rows)])
    got = {r.msg_id: (r.user, r.score) for r in ev.valid_events(log).collect()}
    assert got == {0: ("a", 1), 1: (name, 2), 2: ('"a"q"z', 3), 5: ("a", 4)}
    assert ev.parse_error_counts(log).first().num_parse_errors == 2

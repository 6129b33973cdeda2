"""Pure-Python statements of the rules, used as brute-force references in tests."""

import csv
import re

INT = re.compile(r"^\s*([+-]?[0-9]+)\s*$")


def parse_payload(payload: bytes):
    """(user, team, score, event_ms) or None."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        rec = next(csv.reader([text]))
    except (StopIteration, csv.Error):
        return None
    if len(rec) < 4:
        return None
    a, b = INT.match(rec[2]), INT.match(rec[3])
    if not (a and b):
        return None
    score, ms = int(a.group(1)), int(b.group(1))
    if not (-(2**63) <= score < 2**63 and -(2**63) <= ms < 2**63):
        return None
    return rec[0], rec[1], score, ms


def sessions(times, gap=300_000):
    """[(first, last, count)] of sorted event times split where the gap is >= gap."""
    times = sorted(times)
    out = []
    for t in times:
        if out and t - out[-1][1] < gap:
            f, _, n = out[-1]
            out[-1] = (f, t, n + 1)
        else:
            out.append((t, t, 1))
    return out


def game_rows(spark, rows):
    """A bus-log DataFrame from (msg_id, publish_ms, payload) tuples."""
    import datetime as dt

    data = [(m, dt.datetime.fromtimestamp(p / 1000, dt.timezone.utc), bytearray(b)) for m, p, b in rows]
    return spark.createDataFrame(data, "msg_id BIGINT, publish_time TIMESTAMP, payload BINARY")

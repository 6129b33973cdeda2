import base64
import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from scoreflow.operators import feeds as fd
from scoreflow.plans import feeds

# Made-up feed objects covering the validation rules.
BODY = b'2024-01-01\nid,name\n1,Ann\n2,"B, C"\n2\n'
GOOD = "landing/feeds/people/people_20240101_0.csv.gz"


def objects(spark, items):
    rows = [(p, dt.datetime(2024, 1, 2), len(c), bytearray(c)) for p, c in items]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def run(spark, items):
    u = fd.unpack(fd.feed_objects(objects(spark, items))).cache()
    checks = {r.path: r for r in fd.file_checks(u).collect()}
    rows = fd.routed_rows(u).collect()
    return checks, rows


def test_feed_variants(spark):
    def name(i):
        return f"landing/feeds/people/people_20240101_{i}.csv.gz"

    items = [
        (name(0), gzip.compress(BODY)),
        (name(1), gzip.compress(BODY.replace(b"\n", b"\r\n"))),
        (name(2), gzip.compress(BODY.replace(b"2024-01-01", b"2024-01-02"))),
        (name(3), gzip.compress(BODY.replace(b"\n2\n", b"\n5\n"))),
        (name(4), gzip.compress(BODY + b"\njunk\nmore\n")),
        (name(5), gzip.compress(b"2024-01-01\nid,name\n0\n")),
        (name(6), gzip.compress(b"2024-01-01\nid,name\n")),
        (name(7), gzip.compress(b'2024-01-01\nid,name\n1,Ann\n2,"B, C"\n')),
        ("landing/feeds/people/people_20240101_8.bin", gzip.compress(BODY)),
        (name(9), BODY),
        (name(10), gzip.compress(BODY)[:-6]),
    ]
    checks, rows = run(spark, items)
    verdict = {p: c.valid for p, c in checks.items()}
    assert [verdict[p] for p, _ in items] == [True, True, False, False, True, True, False, False, True, False, False]
    assert checks[name(5)].actual_rows == 0 and checks[name(5)].declared_rows == 0
    assert checks[name(7)].declared_rows is None and checks[name(7)].actual_rows == 2
    assert checks[name(9)].status == "not_gzip" and checks[name(10)].status == "corrupt"
    good = sorted((r.row_number, dict(r.fields)) for r in rows if r.path == name(0))
    assert good == [(1, {"id": "1", "name": "Ann"}), (2, {"id": "2", "name": "B, C"})]
    crlf = sorted((r.row_number, dict(r.fields)) for r in rows if r.path == name(1))
    assert crlf == good
    assert all(not r.valid for r in rows if r.path == name(3))


def test_header_rules(spark):
    body = b'2024-01-01\nrow_number,a,b,a, c\n1,2,3,4,5,6\n,x\n2\n'
    checks, rows = run(spark, [(GOOD, gzip.compress(body))])
    got = sorted((r.row_number, dict(r.fields)) for r in rows)
    assert got == [(1, {"a": "4", "b": "3", " c": "5"}), (2, {"a": None, "b": None, " c": None})]


def test_bom_and_trailing_spaces(spark):
    items = [("landing/feeds/x/x_20240101_0.csv.gz", gzip.compress("﻿2024-01-01\nid\n1\n1\n".encode())),
             ("landing/feeds/x/x_20240101_1.csv.gz", gzip.compress(b"2024-01-01   \nid\nz\n1\n"))]
    checks, _ = run(spark, items)
    assert [checks[p].header_ok for p, _ in items] == [False, True]


def test_type_inference_and_report(spark):
    body = b"2024-01-01\nn,x,t,s\n1,1.5,2024-01-01T00:00:00Z,a\n-2,3,2024-01-02T10:00:00Z,\n2\n"
    other = b"2024-01-02\nn,x,t,s\n7,1e3,nope,b\n1\n"
    items = [(GOOD, gzip.compress(body)), ("landing/feeds/people/people_20240102_0.csv.gz", gzip.compress(other))]
    u = fd.unpack(fd.feed_objects(objects(spark, items))).cache()
    checks = fd.file_checks(u)
    types = {r.column_name: r.type for r in fd.infer_column_types(fd.routed_rows(u, checks), checks).collect()}
    assert types == {"n": "BIGINT", "x": "DOUBLE", "t": "STRING", "s": "STRING"}
    report = {(r.feed, str(r.business_date)): (r.files, r.valid_files, r.valid_rows, r.invalid_rows)
              for r in fd.daily_report(checks).collect()}
    assert report == {("people", "2024-01-01"): (1, 1, 2, 0), ("people", "2024-01-02"): (1, 1, 1, 0)}


def test_feed_jobs_match_python(spark, small_dir):
    import csv
    import re
    import zlib

    import pyarrow.parquet as pq

    from scoreflow.plans import feeds

    want_rows, want_checks = {}, {}
    for f in pq.read_table(f"{small_dir}/feed_files.parquet").to_pylist():
        content, path = f["content"], f["path"]
        lines = None
        if content[:2] == b"\x1f\x8b":
            try:
                d = zlib.decompressobj(31)
                raw = d.decompress(content) + d.flush()
                if d.eof and not d.unused_data:
                    lines = [s.strip() for s in raw.decode("utf-8", "replace").split("\n")]
            except zlib.error:
                pass
        lines = lines or []
        date = lines[0] if lines else None
        header = lines[1] if len(lines) > 1 else None
        body = []
        for line in lines[2:]:
            if line == "":
                break
            body.append(line)
        trailer = int(body.pop()) if body and re.fullmatch(r"[+-]?[0-9]+", body[-1]) else None
        m = re.search(r"_(\d{4})(\d{2})(\d{2})_[^/_]*$", path)
        expected = f"{m.group(1)}-{m.group(2)}-{m.group(3)}" if m else None
        ok = (date is not None and date == expected) and (trailer is not None and trailer == len(body))
        want_checks[path] = (expected, trailer, len(body), ok)
        names = header.split(",") if header is not None else []
        for i, line in enumerate(body, 1):
            rec = next(csv.reader([line]))
            fields = {n: (rec[j] if j < len(rec) and rec[j] != "" else None) for j, n in enumerate(names)}
            fields.pop("row_number", None)
            want_rows[(path, i)] = (ok, fields)
    got_checks = {r.path: (r.expected_date, r.declared_rows, r.actual_rows, r.valid)
                  for r in feeds.feed_checks(spark, small_dir).collect()}
    assert got_checks == want_checks
    got_rows = {(r.path, r.row_number): (r.valid, dict(r.fields)) for r in feeds.ingest_feed(spark, small_dir).collect()}
    assert got_rows == want_rows


def test_feeds_of_a_landing_folder(spark, tmp_path):
    body = "2024-01-01\norder_id, user, price ,currency\n1,ann,2.5,PLN\n2,ann,x,PLN\n3,,1,\n4,bo,,PLN\n4\n"
    landed = {"shop_orders/shop_orders_20240101_0.csv.gz": body, "shop_orders/shop_orders_20240102_0.csv.gz": body, "people/people_20240101_0.csv.gz": body}
    for name, text in landed.items():
        path = tmp_path / "landing" / "feeds" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(text.encode()))
    got = {tuple(r) for r in feeds.shop_revenue(spark, str(tmp_path)).collect()}
    assert got == {(dt.date(2024, 1, 1), "PLN", 3, 2, 2.5), (dt.date(2024, 1, 1), None, 1, 0, 1.0)}
    rows = feeds.ingest_feed_folder(spark, str(tmp_path)).collect()
    assert len(rows) == 12 and sum(r.valid for r in rows) == 8


def test_column_profile(spark):
    def name(i):
        return f"landing/feeds/p/p_20240101_{i}.csv.gz"

    files = [
        b"2024-01-01\nid,x,at,row_number,none\n7,1.50,2024-01-02T00:00:00Z,9\n+7,1.5,2024-01-01T00:00:00Z\n10,-2e1\n3\n",
        b"2024-01-01\nid,t\n-3,b\n,a\n2\n", b"2024-01-01\nid,bad\nx,y\n5\n", b"2024-01-01\nlast\n0\n"]
    u = fd.unpack(fd.feed_objects(objects(spark, [(name(i), gzip.compress(f)) for i, f in enumerate(files)])))
    checks = fd.file_checks(u)
    got = {r.column_name: tuple(r)[2:] for r in fd.column_profile(fd.routed_rows(u, checks), checks).collect()}
    assert got == {
        "id": ("BIGINT", 0.2, 3, "-3", "10"), "x": ("DOUBLE", 0.4, 2, "-2e1", "1.5"), "t": ("STRING", 0.6, 2, "a", "b"),
        "at": ("TIMESTAMP", 0.6, 2, "2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z"), "none": ("STRING", 1.0, 0, None, None), "last": ("STRING", 1.0, 0, None, None)}


def test_written_tables_of_a_feed(spark, tmp_dir):
    """Rows and types of valid.<feed> and invalid.<feed>, from objects that are turned around and so have to be decrypted."""
    good, bad = b"2024-01-01\nid,name\n1,Ann\n2,\n2\n", b"2024-01-01\nid,name\n3,Cy\n7\n"
    items = [(f"landing/feeds/people/people_20240101_{i}.csv.gz", base64.b64encode(gzip.compress(body))) for i, body in enumerate((good, bad))]
    u = fd.unpack(fd.feed_objects(objects(spark, items), decrypt=lambda c: F.unbase64(c.cast("string")))).cache()
    written = feeds.write_feed_tables(spark, u, "valid_people", "invalid_people", tmp_dir)
    assert written == [("valid_people.people", 2), ("invalid_people.people", 1)]
    valid, invalid = (spark.table(f"{verdict}_people.people") for verdict in ("valid", "invalid"))
    assert valid.dtypes == invalid.dtypes == [("id", "bigint"), ("name", "string"), ("row_number", "bigint")]
    assert sorted(map(tuple, valid.collect())) == [(1, "Ann", 1), (2, None, 2)] and list(map(tuple, invalid.collect())) == [(3, "Cy", 1)]


def test_a_failed_run_leaves_all_tables_of_the_feeds(spark, tmp_dir):
    def lines(*bodies):
        return fd.unpack(fd.feed_objects(objects(spark, [
            (f"landing/feeds/{feed}/{feed}_20240101_0.csv.gz", gzip.compress(body)) for feed, body in bodies]))).cache()

    def tables():
        return {feed: [tuple(r) for r in spark.table(f"valid_kept.{feed}").orderBy("row_number").collect()] for feed in ("cats", "dogs")}

    feeds.write_feed_tables(spark, lines(("cats", b"2024-01-01\nid\n1\n1\n"), ("dogs", b"2024-01-01\nid\n2\n1\n")), "valid_kept", "invalid_kept", tmp_dir)
    assert tables() == {"cats": [(1, 1)], "dogs": [(2, 1)]}
    u = lines(("cats", b"2024-01-01\nid,name\n3,Tom\n1\n"), ("dogs", b"2024-01-01\nid\n4\n1\n"))
    checks = fd.file_checks(u)
    broken = F.when(F.col("feed") == "dogs", F.raise_error(F.lit("broken")).cast("long")).otherwise(F.col("row_number"))
    rows = feeds.staged_rows(u, checks)
    with pytest.raises(Exception, match="broken"):
        feeds.replace_feed_tables(rows.withColumn("row_number", broken), checks, "valid_kept", "invalid_kept")
    assert tables() == {"cats": [(1, 1)], "dogs": [(2, 1)]}
    feeds.replace_feed_tables(rows, checks, "valid_kept", "invalid_kept")
    assert tables() == {"cats": [(3, "Tom", 1)], "dogs": [(4, 1)]}

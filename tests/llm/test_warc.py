import base64
import gzip
import hashlib
import os

import pytest

from scoreflow.llm import warc
from scoreflow.llm.warc import CaptureIndex, read_captures, read_index, url_key, write_archives, write_index


def page_rows():
    """Made-up pages: copies, empty and very long ones, odd URLs."""
    rows = [(i, f"http://h{i % 7}.example.com/p{i % 50}?q={i % 3}", f"<p>page {i % 90}</p>") for i in range(300)]
    rows += [(1000 + i, "https://hot.example.org/", "<b>same</b>") for i in range(200)]
    return rows + [(2000, None, None), (2001, "", ""), (2002, "http://[bad", "é\r\n\r\nWARC/1.1\r\n"), (2003, "http://x.example/a b\r\n ", "é" * 9_000_000),
                   (2004, "HTTP://User@X.Example:8080", "z"), (-5, "http://x.example/", "z")]


def by_rule(rows, least):
    """{id: (bytes, digest, type, id of the response)} stated in plain Python."""
    groups = {}
    for i, _, html in rows:
        groups.setdefault((html or "").encode(), []).append(i)
    out = {}
    for payload, ids in groups.items():
        for i in ids:
            revisit = len(payload) >= least and i != max(ids)
            out[str(i)] = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisit else "response", str(max(ids)) if revisit else None)
    return out


@pytest.mark.parametrize("least,file_bytes", [(0, warc.FILE_BYTES), (12, 4000)])
def test_round_trip(spark, tmp_dir, monkeypatch, least, file_bytes):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 16)
    rows = page_rows()
    df = spark.createDataFrame(rows, "id long, url string, html string").selectExpr("*", "'x' AS digest", "1 AS n").repartition(3)
    archives, index = os.path.join(tmp_dir, "archives"), os.path.join(tmp_dir, "index")
    write_archives(df, archives, least, file_bytes=file_bytes)
    write_index(read_captures(spark, archives), index, file_bytes)
    captures = read_index(spark, index).collect()
    assert len(captures) == len(rows)
    assert {r["id"]: (r["payload_bytes"], r["digest"], r["type"], r["refers_to"]) for r in captures} == by_rule(rows, least)

    files = {}
    for r in captures:
        files.setdefault(r["file"], []).append(r["length"])
    assert all(sum(lengths) <= file_bytes or len(lengths) == 1 for lengths in files.values())
    assert len(files) > 20 if file_bytes == 4000 else len(files) <= 6
    with open(captures[0]["file"].removeprefix("file:"), "rb") as f:  # any gzip reader can read an archive
        assert gzip.decompress(f.read()).startswith(b"WARC/1.1\r\nWARC-Type: re")
    lookup = CaptureIndex(spark, index)
    assert len(lookup.captures("http://hot.example.org/")) == 200
    for i, url, html in (rows[5], rows[299], rows[-3], rows[-2]):
        own = {r["id"]: r for r in lookup.captures(url)}
        assert set(own) == {str(j) for j, other, _ in rows if url_key(other) == url_key(url)}
        if own[str(i)]["type"] == "response":
            assert lookup.payload(own[str(i)]) == html.encode()
    assert lookup.captures("http://none.example/") == [] and lookup.captures("http://zz.zz/") == []


def test_rows_without_id_and_empty_table(spark, tmp_dir):
    df = spark.createDataFrame([(None, "http://a.example/", "x"), (1, "http://a.example/", "x"), (1, None, "x")], "id int, url string, html string")
    for name, pages, expected in (("a", df, [("1", "response"), ("1", "response"), (None, "response")]), ("b", df.where("false"), [])):
        archives, index = (os.path.join(tmp_dir, f"{kind}-{name}") for kind in ("archives", "index"))
        write_archives(pages, archives)
        write_index(read_captures(spark, archives), index)
        assert sorted(((r["id"], r["type"]) for r in read_index(spark, index).collect()), key=str) == expected
        assert len(CaptureIndex(spark, index).captures("http://a.example")) == (2 if expected else 0)


def test_url_keys():
    assert url_key("http://Www.Example.com:80/a?b=c#d") == "com,example,www)/a?b=c"
    assert url_key("https://example.com:8443") == "com,example:8443)/"
    assert [url_key(u) for u in (None, "", "no url", "http://[bad")] == ["", "", "no url", "http://[bad"]

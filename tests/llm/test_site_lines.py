import re

import numpy as np
from pyspark.sql import functions as F

from scoreflow.llm.site_lines import host, visible_text, without_boilerplate


def by_rule(rows, share, least):
    """{id: (text, lines, dropped)} stated in plain Python."""
    pages = [(i, h, [x.strip(" ") for x in re.split(r"[\r\n]+", t or "") if x.strip(" ")]) for i, h, t in rows]
    on, total = {}, {}
    for _, h, lines in pages:
        total[h] = total.get(h, 0) + 1
        for line in set(lines):
            on[h, line] = on.get((h, line), 0) + 1
    out = {}
    for i, h, lines in pages:
        kept = [x for x in lines if h is None or on[h, x] < least or on[h, x] <= share * total[h]]
        out[i] = "\n".join(kept), len(lines), len(lines) - len(kept)
    return out


def test_lines_common_within_a_site(spark):
    rng = np.random.default_rng(2)
    hosts = ["big.example", *(f"h{k}.example" for k in range(12)), None]
    rows = []
    for i in range(900):
        h = hosts[0] if i % 3 == 0 else hosts[rng.integers(1, len(hosts))]
        lines = [f"menu of {h}", "", f"  line {rng.integers(0, 30)} ", f"text {i}", "menu everywhere" if i % 7 == 0 else " ", f"text {i}"]
        rows.append((i, h, "\r\n".join(lines)))
    rows += [(1000, "big.example", None), (1001, "big.example", ""), (1002, "one.example", "x\n" * 5000)]
    df = spark.createDataFrame(rows, "id int, host string, text string").selectExpr("*", "'x' AS line", "0 AS pages")
    got = {r["id"]: (r["text"], r["lines"], r["dropped"]) for r in without_boilerplate(df, 0.1, 5).collect()}
    assert got == by_rule(rows, 0.1, 5)
    assert without_boilerplate(df.where("false")).count() == 0


def test_share_decides_on_small_sites(spark):
    sizes = {"one.example": 1, "two.example": 2, "four.example": 4, "twenty.example": 20, "thirty.example": 30}
    rows = [(100 * k + i, h, f"text {i}" + "\nfooter" * (i != 1 or n == 2) + "\ntwice" * (i < 2)) for k, (h, n) in enumerate(sizes.items()) for i in range(n)]
    got = {r["id"]: (r["text"], r["lines"], r["dropped"]) for r in without_boilerplate(spark.createDataFrame(rows, "id int, host string, text string")).collect()}
    assert got == by_rule(rows, 0.1, 2)
    assert [got[i][0].split("\n") for i in (0, 100, 200, 300, 400)] == [["text 0", "footer", "twice"], ["text 0"], ["text 0"], ["text 0", "twice"], ["text 0", "twice"]]


def test_hosts_and_visible_text(spark):
    rows = [("HTTP://User@Www.Example.com:80/a?b", "<p>One<br>two</p><script>var x='</p>';</script><!-- <b>no</b> -->three"), ("no url", "plain < text"), (None, None)]
    df = spark.createDataFrame(rows, "url string, html string")
    got = df.select(host(F.col("url")), visible_text(F.col("html"))).collect()
    assert [r[0] for r in got] == ["www.example.com", None, None]
    assert [r[1] and r[1].split("\n") for r in got] == [["", "One", "two", "", "", "three"], ["plain < text"], None]


def test_hosts_of_urls_that_break_the_rules(spark):
    hosts = {
        "http://my_blog.example.com/a": "my_blog.example.com", "https://a.example/b c": "a.example", "https://a.example/x|y?{z}": "a.example",
        " http://A.example?q=http://b.example/": "a.example", "http://a.example#me@b.example": "a.example", "http://me:x@y@a.example:8080": "a.example",
        "http://[2001:DB8::1]:80/": "[2001:db8::1]", "//a.example/b": "a.example", "http:///b": None, "mailto:me@a.example": None, "/b?u=http://a.example/": None, "": None}
    got = spark.createDataFrame([(u,) for u in hosts], "url string").select("url", host(F.col("url"))).collect()
    assert dict(map(tuple, got)) == hosts


def test_much_unclosed_markup(spark):
    n = 1_000_000 // 8
    rows = ["<" * 8 * n, "a<!-- b" * n, "a<script>b" * n, "a < b <i>c</i>", "a<b" * n + ">c"]
    got = [r[0] for r in spark.createDataFrame([(r,) for r in rows], "html string").select(visible_text(F.col("html"))).collect()]
    assert got == [rows[0], "a\n", "a\n", "a < b \nc\n", "a<b" * (n - 1) + "a\nc"]

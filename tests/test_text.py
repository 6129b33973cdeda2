import collections

import pyarrow.parquet as pq
import regex

from scoreflow.operators import text as tx
from scoreflow.plans import text

# Made-up lines exercising each tokenizer rule.
LINES = {
    "Don't stop-me": (["dont", "stopme"], ["don", "stop"], ["Don", "t", "stop", "me"]),
    "a1b": (["ab"], ["a"], ["a1b"]),
    '"Żółw"': (["żółw"], ["żółw"], ['"Żółw"']),
    "x_y\tTab": (["xy", "tab"], ["x"], ["x_y", "Tab"]),
    "42": ([], [], ["42"]),
    "": ([], [], []),
    "a b c\x1fd  e": (["a", "b", "c", "d", "e"], ["a", "e"], ["a", "b", "c", "d", "e"]),
    "x²": (["x"], ["x"], ["x²"]),
}


def test_tokenizers(spark):
    df = spark.createDataFrame([(k,) for k in LINES], "value string")
    for i, name in enumerate(("letters_only", "first_run", "word_chars")):
        got = {r.value: list(r.tokens) for r in tx.with_tokens(df, name).collect()}
        for line, expected in LINES.items():
            assert got[line] == expected[i], (name, line)


def test_merge_partial_counts(spark):
    lines = ["a\t1", "a\tx", "a\t2", "b\t4", "c 3", "d\t1\t2", "e\t+7", "e\t 7 ", "f\t2.0", "\t5", "g\t99999999999999999999", " h\t1\r"]
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    got = {r.word: r["count"] for r in tx.merge_partial_counts(df).collect()}
    assert got == {"a": 3, "b": 4, "e": 14, "h": 1}
    assert tx.merge_partial_counts(spark.createDataFrame([], "line string")).count() == 0
    inner = "a" + " " * 1_000_000 + "b"
    long_ones = spark.createDataFrame([(f"\xa0{inner}\t5\u3000",), (inner,), (" " * 1_000_000 + "c\t1",)], "line string")
    assert {r.word: r["count"] for r in tx.merge_partial_counts(long_ones).collect()} == {inner: 5, "c": 1}


def test_word_counts_match_python(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/text_lines.parquet").to_pylist()
    want = collections.Counter(t for r in rows for t in regex.findall(r'[\p{L}\p{N}_"]+', r["value"]))
    got = {r.word: r["count"] for r in text.wordcount_word_chars(spark, small_dir).collect()}
    assert got == dict(want)
    top = [(r.rank, r.word, r["count"]) for r in text.top_words(spark, small_dir).collect()]
    ordered = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert top == [(i + 1, w, c) for i, (w, c) in enumerate(ordered)]


def test_heavy_hitters_bounds(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/text_lines.parquet").to_pylist()
    exact = collections.Counter(t for r in rows for t in regex.findall(r'[\p{L}\p{N}_"]+', r["value"]))
    n = sum(exact.values())
    phi, eps = 0.01, 0.002
    got = {r.word: r.est_count for r in tx.heavy_hitters(tx.explode_tokens(spark.createDataFrame(rows), "word_chars"), phi, eps).collect()}
    for w, c in exact.items():
        if c >= phi * n:
            assert w in got
        if c < (phi - eps) * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= eps * n


def test_misra_gries_small_budget(spark):
    # Made-up skewed stream with a budget far below the vocabulary, to force pruning.
    words = ["hot"] * 500 + ["warm"] * 200 + [f"w{i}" for i in range(300)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    got = {r.word: r.est_count for r in tx.heavy_hitters(df, phi=0.15, eps=0.05).collect()}
    assert set(got) == {"hot", "warm"}
    assert 500 - 50 <= got["hot"] <= 500 and 200 - 50 <= got["warm"] <= 200


def test_stems_and_newest_versions(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2)
    rows = [("a.txt", 1, "x y", t0), ("a.v2.txt", 1, "z", t0 + dt.timedelta(hours=1)), (".hidden", 1, "q", t0),
            ("noext", 1, "n n", t0), ("b.txt", 1, "old", t0), ("b.txt", 1, "new new", t0 + dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string, landed_at timestamp")
    chosen = {r.stem: r.file_name for r in text.newest_versions(df).collect()}
    assert chosen == {"a": "a.v2.txt", "noext": "noext", "b": "b.txt"}

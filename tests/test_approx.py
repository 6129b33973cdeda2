"""Approximate jobs stay within their stated error bounds of the exact values."""

import collections
import math

from scoreflow.plans import games, text


def within_rank(values, got, q):
    """``got`` is one of the values whose 1-based rank is within 0.01 n + 1 of q n."""
    values = sorted(values)
    n = len(values)
    return any(abs((i + 1) - q * n) <= 0.01 * n + 1 for i, v in enumerate(values) if v == got)


def test_approx_users_within_ten_percent(spark, small_dir):
    exact = {(r.team, r.window_start): r.active_users for r in games.active_users_per_hour(spark, small_dir).collect()}
    for r in games.approx_active_users_per_hour(spark, small_dir).collect():
        assert abs(r.approx_users - exact[(r.team, r.window_start)]) <= 0.1 * exact[(r.team, r.window_start)]


def test_lag_quantiles_rank_bounds(spark, small_dir):
    from pyspark.sql import functions as F

    from scoreflow.operators import scoring as sc

    e = games.events(spark, small_dir, keep=("publish_time",))
    lags = e.select(
        sc.window_start_ms(F.unix_millis("publish_time")).alias("w"),
        (F.unix_millis("publish_time") - F.col("event_ms")).alias("lag"),
    ).collect()
    by_window = collections.defaultdict(list)
    for r in lags:
        by_window[r.w].append(r.lag)
    for r in games.delivery_lag_quantiles(spark, small_dir).collect():
        values = by_window[int(r.window_start.timestamp() * 1000)]
        assert r.events == len(values)
        assert within_rank(values, r.lag_p50_ms, 0.5) and within_rank(values, r.lag_p99_ms, 0.99)


def test_vocabulary_sketch(spark, small_dir):
    import pyarrow.parquet as pq
    import regex

    words = collections.defaultdict(set)
    lines = collections.Counter()
    for r in pq.read_table(f"{small_dir}/text_lines.parquet").to_pylist():
        key = (r["file_name"], r["landed_at"].replace(tzinfo=None))
        lines[key] += 1
        words[key].update(regex.findall(r'[\p{L}\p{N}_"]+', r["value"]))
    for r in text.approx_distinct_words_per_file(spark, small_dir).collect():
        key = (r.file_name, r.landed_at)
        assert r.lines == lines[key]
        assert math.isclose(r.approx_words, len(words[key]), rel_tol=0.1, abs_tol=0.0)

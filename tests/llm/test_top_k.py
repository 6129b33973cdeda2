import math

import numpy as np
import pytest

from scoreflow.llm import top_k as module
from scoreflow.llm.top_k import products, top_k


def by_rule(rows, queries, k, scale):
    """Sorted (query id, rank, id, score) from all products, in Python's own integers."""
    def whole(v):
        ok = v and all(x is not None and math.isfinite(x) for x in v)
        return [math.floor(x * scale) for x in v] if ok else None

    known = [(i, w) for i, v in rows if i is not None and (w := whole(v))]
    out = []
    for q, v in queries:
        if q is not None and (own := whole(v)):
            scores = [(-sum(a * b for a, b in zip(own, w)), i) for i, w in known if i != q and len(w) == len(own)]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def result(df):
    return sorted(map(tuple, df.select("query_id", "rank", "id", "score").collect()))


@pytest.mark.parametrize("spread", [0.0, 1.5])
@pytest.mark.parametrize("noise", [0.05, 1.0])
def test_exact_for_any_spread_of_lengths_and_directions(spark, monkeypatch, spread, noise):
    monkeypatch.setattr(module, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(module, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(module, "FIRST", 40)
    rng = np.random.default_rng(int(10 * spread + noise))
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 700)] + noise * rng.normal(size=(700, 16))
    vectors *= np.exp(spread * rng.normal(size=700))[:, None] / np.linalg.norm(vectors, axis=1)[:, None]
    rows = [(i, list(map(float, v))) for i, v in enumerate(vectors)]
    rows += [(1000 + i, v) for i, (_, v) in enumerate(rows[:60])]  # ties
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("vec_id", "embedding", "1 AS size", "2 AS id")
    rows = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    queries = [r for r in rows if r[0] % 20 == 0]
    assert result(top_k(df, df.where("vec_id % 20 = 0"), 10)) == by_rule(rows, queries, 10, 1024)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 0.0]), (None, [9.0, 9.0]),
            (6, [0.0, 0.0]), (7, [-1.0, -2.0]), (8, [1.0, 2.0, 3.0]), (9, [1e9, 1e9]), (10, [-1e9, 3e9])]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    assert result(top_k(df, df, 3)) == [(q, r, i, min(max(s, -(2**63)), 2**63 - 1)) for q, r, i, s in by_rule(rows, rows, 3, 1024)]
    assert top_k(df.where("false"), df, 3).count() == 0 and top_k(df, df.where("false"), 3).count() == 0


def test_products_are_exact():
    rng = np.random.default_rng(0)
    for top in (900, 10**6, 2**40):
        a, b = rng.integers(-top, top, (5, 8)), rng.integers(-top, top, (6, 8))
        exact = a.astype(object) @ b.T.astype(object)
        assert (products(a, b) == np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)).all()


def test_large_components(spark):
    rows = [(0, [1e13, 1.0]), (1, [1e-3, 0.0]), (2, [1e200, -1e200]), (3, [1.0, 1.0]), (4, [0.0, 0.0]), (5, [-2e16, 3.0]), (6, [0.5, 0.25])]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    expected = [(q, i, min(max(s, -(2**63)), 2**63 - 1)) for q, _, i, s in by_rule(rows, rows, 10, 1024)]
    assert sorted((q, i, s) for q, _, i, s in result(top_k(df, df, 10))) == sorted(expected)
    assert len(expected) == 7 * 6

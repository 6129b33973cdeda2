import re

import numpy as np
import pytest

from scoreflow.llm import jaccard
from scoreflow.llm.components import connected_components
from scoreflow.llm.jaccard import jaccard_components


def grams(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def by_rule(rows, width, percent):
    """{id: (set size, component, links)} from comparing all pairs."""
    sets = [(i, grams(text, width)) for i, text in rows]
    name, links = {i: i for i, _ in rows}, dict.fromkeys((i for i, _ in rows), 0)
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = {x: new if y == old else y for x, y in name.items()}
    return {i: (len(s), name[i], links[i]) for i, s in sets}


def made_up_texts(seed):
    """Copies of a few texts with more and more words changed, texts that share a passage, and short ones."""
    rng = np.random.default_rng(seed)
    words = [f"w{k}" for k in range(3000)]
    passage = list(rng.choice(words, 40))
    out = []
    for size in (6, 12, 30, 90, 250):
        base = list(rng.choice(words, size))
        for changed in range(36):
            copy = list(base)
            for at in rng.integers(0, size, rng.integers(0, 1 + size * changed // 400 + 1)):
                copy[at] = rng.choice(words)
            out.append(" ".join(copy))
    for _ in range(60):
        own = list(rng.choice(words, rng.integers(2, 60)))
        out.append(" ".join([*own, *passage]))
    out += ["", None, " \n", "one", "One", "one two", "one two three", "ONE\ttwo\nthree", "é é é é é é é é", "a a a a a a a a"]
    return [(int(i), t) for i, t in zip(rng.permutation(len(out)) + 1, out)]


@pytest.mark.parametrize("width, percent, rare", [(4, 85, 8), (5, 80, 2), (3, 60, 1)])
def test_finds_every_link(spark, monkeypatch, width, percent, rare):
    monkeypatch.setattr(jaccard, "RARE", rare)
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 7)
    rows = made_up_texts(width)
    df = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'x' AS set", "1 AS size").repartition(5)
    want = by_rule(rows, width, percent)
    counted = {r["id"]: (r["size"], r["component"], r["links"]) for r in jaccard_components(df, width, percent, count_links=True).collect()}
    assert counted == want
    assert {r["id"]: (r["size"], r["component"]) for r in jaccard_components(df, width, percent).collect()} == {i: w[:2] for i, w in want.items()}


def test_repeated_rows_and_empty_table(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (1, "something else"), (2, text), (None, "eight nine"), (3, text + " eight")]
    got = sorted(map(tuple, jaccard_components(spark.createDataFrame(rows, "doc_id int, text string"), 2, 80, count_links=True).collect()), key=str)
    assert got == sorted([(1, 6, 1, 3), (1, 6, 1, 3), (1, 1, 1, 0), (2, 6, 1, 3), (None, 1, None, 0), (3, 7, 1, 3)], key=str)
    assert jaccard_components(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(k + 1, k) for k in range(100, 160)] + [(5, k) for k in range(6, 40)] + [(70, 71), (71, 70), (80, 80)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(100, 161)} | {k: 5 for k in range(5, 40)} | {70: 70, 71: 70}

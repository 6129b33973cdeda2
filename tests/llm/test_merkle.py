import hashlib

import pytest
from pyspark.sql import functions as F

from scoreflow.llm import merkle


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climbed(digests, width):
    """Root and the siblings of every leaf from the bottom up, level by level for the whole tree."""
    level, places, proofs = digests, list(range(len(digests))), [""] * len(digests)
    while len(level) > 1:
        runs = [level[k : k + width] for k in range(0, len(level), width)]
        for leaf, place in enumerate(places):
            run = runs[place // width]
            proofs[leaf] += "".join(run[: place % width] + run[place % width + 1 :])
        places = [place // width for place in places]
        level = [h("".join(run)) for run in runs]
    return level[0], proofs


def by_level(rows, width):
    groups = {}
    for source, doc_id, digest in sorted(rows, key=lambda r: ((r[0] is not None, (r[0] or "").encode()), (r[1] is not None, r[1] or 0), r[2])):
        groups.setdefault(source, []).append((doc_id, digest))
    trees = {source: climbed([d for _, d in leaves], width) for source, leaves in groups.items()}
    root, tops = climbed([t[0] for t in trees.values()], width)
    return sorted(((source, doc_id, digest, trees[source][0], root, h(proof + top))
                   for (source, leaves), top in zip(groups.items(), tops) for (doc_id, digest), proof in zip(leaves, trees[source][1])), key=str)


@pytest.mark.parametrize("width,levels", [(16, 3), (3, 2), (2, 1)])
def test_every_leaf_leads_to_the_root(spark, width, levels):
    sizes = {None: 5, "": 1, "a": 16, "B": 17, "é": 2, "hot": 300}
    rows = [(source, i * 7 % 1000, h(f"{source}{i}")) for source, n in sizes.items() for i in range(n)]
    rows += [("a", 7, h("other")), ("a", 7, h("other")), ("a", None, h("no id"))]  # repeated and missing ids
    df = spark.createDataFrame(rows, "source string, doc_id long, digest string").selectExpr("*", "1 AS tree", "2 AS root").repartition(5)
    found = merkle.manifest(df, shape=merkle.Shape(width, levels)).select("*", merkle.witness_digest(F.col("steps")).alias("proof"), merkle.folded_root(F.col("leaf"), F.col("steps")).alias("folded"),
                                       merkle.folded_root(F.sha2("leaf", 256), F.col("steps")).alias("other")).collect()
    assert sorted(((r.group, r.id, r.leaf, r.subroot, r.root, r.proof) for r in found), key=str) == by_level(rows, width)
    assert all(r.folded == r.root != r.other for r in found)


def test_small_tables(spark):
    df = spark.createDataFrame([("a", 1, h("x"))], "source string, doc_id long, digest string")
    (row,) = merkle.manifest(df).collect()
    assert row.leaf == row.subroot == row.root == h("x") and row.steps == []
    assert merkle.manifest(df.where("false")).collect() == []


def test_digest_of_a_row(spark):
    df = spark.createDataFrame([(12, "é:", None, ""), (None, None, None, "x" * 3_000_000)], "a long, b string, c long, d string")
    got = [r[0] for r in df.select(merkle.row_digest(*map(F.col, "abcd"))).collect()]
    assert got == [h("2:123:é:-0:"), h("---3000000:" + "x" * 3_000_000)]

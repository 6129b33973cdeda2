import os
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline
from scoreflow.session import stage


def test_stages_follow_one_another(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    kept = [{r["doc_id"] for r in docs.select("doc_id").collect()}]
    for _, step in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(step(spark, docs, small_dir), "corpus")
        assert docs.columns == columns
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    assert all(after <= before for before, after in zip(kept, kept[1:]))
    assert len(kept[-1]) > 0.6 * len(kept[0])
    packed = corpus_pipeline.pack(spark, docs, small_dir)
    assert {r["doc_id"] for r in packed.collect()} == kept[-1]


def test_copies_with_repeated_ids(spark):
    """Rows that repeat an id, a text or both, and rows without either."""
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (2, "ab"), (3, "c"), (None, "d"), (4, None), (5, ""), (6, "e")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'own' AS digest", "7 AS kept")
    for step in (corpus_pipeline.drop_copies, corpus_pipeline.drop_similar):
        left = step(spark, docs, "")
        assert left.columns == docs.columns
        assert step(spark, docs.where("false"), "").count() == 0
    left = corpus_pipeline.drop_copies(spark, docs, "")
    assert sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str) == sorted([(1, "a b"), (1, "c"), (None, "d"), (4, None), (6, "e")], key=str)


def test_copies_are_removed_by_row(spark):
    """Copies without an id, and copies whose id also belongs to a document that stays."""
    text = " ".join(f"w{i}" for i in range(60))
    near = [text, f"{text} more", f"{text} other"]
    rows = [(None, "x"), (5, "x"), (5, "y"), (1, "x"), (None, "z"), (None, "z"), (7, near[0]), (7, "own text of some words"), (None, near[1]), (3, near[2])]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    exact = corpus_pipeline.drop_copies(spark, docs, "")
    left = [(1, "x"), (3, near[2]), (5, "y"), (7, near[0]), (7, "own text of some words"), (None, near[1]), (None, "z")]
    assert sorted(map(tuple, exact.collect()), key=str) == sorted(left, key=str)
    similar = corpus_pipeline.drop_similar(spark, exact, "")
    assert sorted(map(tuple, similar.collect()), key=str) == sorted([r for r in left if r[1] not in near[:2]], key=str)

import hashlib
import re

from scoreflow.llm.exact_dedup import exact_groups


def by_rule(rows):
    """{id: (keep_id, group size, digest)} stated in plain Python."""
    groups = {}
    for i, text in rows:
        key = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()
        groups.setdefault(key, []).append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), key) for key, g in groups.items() for _, i in g}


def result(df):
    return {r["id"]: (r["keep_id"], r["group_size"], r["digest"]) for r in df.collect()}


def test_groups_of_every_size(spark):
    rows = [(i, "one and the same") for i in range(400)]
    rows += [(1000 + i, f"text {i // 2}" + " " * (i % 3)) for i in range(300)]
    rows += [(2000, None), (2001, ""), (2002, " \n\t"), (2003, " "), (2004, "é" * 50_000), (2005, "é " * 50_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    groups = exact_groups(df)
    assert result(groups) == by_rule(rows)
    kept = groups.where("kept").collect()
    assert {r["id"] for r in kept} == {keep for keep, _, _ in by_rule(rows).values()} and len(kept) == len({r["digest"] for r in kept})


def test_repeated_rows_null_ids_and_extra_columns(spark):
    rows = [(1, "a b", 5), (1, "a b", 6), (None, "ab", 7), (3, "c", 8), (None, "d", 9)]
    df = spark.createDataFrame(rows, "doc_id int, text string, digest int").withColumnRenamed("digest", "keep_id")
    got = sorted(((r["id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_groups(df).collect()), key=str)
    assert got == sorted([(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (3, 3, 1, True), (None, None, 1, True)], key=str)


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0

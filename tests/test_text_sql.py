import collections
import os

import duckdb
import pytest

from scoreflow.plans import text, text_sql

PAIRS = [
    ("file_stems", text.file_stems, text_sql.FILE_STEMS_SQL),
    ("tokens_word_chars", text.tokens_word_chars, text_sql.WORD_CHAR_TOKENS_SQL),
    ("tokens_first_run", text.tokens_first_run, text_sql.FIRST_RUN_TOKENS_SQL),
    ("tokens_letters_only", text.tokens_letters_only, text_sql.LETTERS_ONLY_TOKENS_SQL),
    ("wordcount_word_chars", text.wordcount_word_chars, text_sql.WORD_CHAR_COUNTS_SQL),
    ("wordcount_first_run", text.wordcount_first_run, text_sql.FIRST_RUN_COUNTS_SQL),
    ("wordcount_letters_only", text.wordcount_letters_only, text_sql.LETTERS_ONLY_COUNTS_SQL),
    ("top_words", text.top_words, text_sql.TOP_WORDS_SQL),
    ("distinct_words_by_tokenizer", text.distinct_words_by_tokenizer, text_sql.DISTINCT_WORDS_BY_TOKENIZER_SQL),
    ("merge_partial_counts", text.merge_partial_counts, text_sql.MERGED_PARTIAL_COUNTS_SQL),
]


def normal(row):
    out = []
    for v in row:
        if hasattr(v, "tzinfo") and v.tzinfo is not None:
            v = v.replace(tzinfo=None)
        out.append(tuple(v) if isinstance(v, list) else v)
    return tuple(out)


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, scale):
    data_dir = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("text_lines", "partial_counts"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    want = collections.Counter(normal(r) for r in con.execute(sql).fetchall())
    got = collections.Counter(normal(tuple(r)) for r in job(spark, data_dir).collect())
    assert got == want

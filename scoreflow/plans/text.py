"""Batch word-count jobs over landed text (table ``text_lines``: file_name, line_no, value, landed_at)
and mapper partial counts (table ``partial_counts``: task, line)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import TOKENIZERS, file_stem, tokenize
from ..operators import text as tx
from ..operators.scoring import top_n
from ..session import scratch_path, stage, use_utc
from ..sinks import write_single_csv, write_text
from ..sources.tables import read_table

LINE_KEY = ["file_name", "line_no", "landed_at"]


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "text_lines")


def _tokens_per_line(spark: SparkSession, data_dir: str, tokenizer: str) -> DataFrame:
    return lines(spark, data_dir).select(*LINE_KEY, tokenize(F.col("value"), tokenizer).alias("tokens"))


def tokens_letters_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens_per_line(spark, data_dir, "letters_only")


def tokens_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens_per_line(spark, data_dir, "first_run")


def tokens_word_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens_per_line(spark, data_dir, "word_chars")


def wordcount_letters_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.word_counts(lines(spark, data_dir), "letters_only")


def wordcount_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.word_counts(lines(spark, data_dir), "first_run")


def wordcount_word_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.word_counts(lines(spark, data_dir), "word_chars")


def tab_lines(counts: DataFrame) -> DataFrame:
    """'word<TAB>count' text lines."""
    return counts.select(F.format_string("%s\t%d", "word", "count").alias("value"))


def colon_lines(counts: DataFrame) -> DataFrame:
    """'word: count' text lines."""
    return counts.select(F.format_string("%s: %d", "word", "count").alias("value"))


def distinct_words_by_tokenizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and distinct words under each tokenizer, from one scan of the text.

    The three token lists are tagged and exploded together, then counted per (tokenizer, word) with
    map-side combine, then summarised per tokenizer.
    """
    src = lines(spark, data_dir).select("value")
    tagged = F.array(*[F.struct(F.lit(t).alias("tokenizer"), tokenize(F.col("value"), t).alias("tokens")) for t in TOKENIZERS])
    per_tok = src.select(F.inline(tagged)).select("tokenizer", F.explode("tokens").alias("word"))
    per_word = per_tok.groupBy("tokenizer", "word").agg(F.count(F.lit(1)).alias("n"))
    found = per_word.groupBy("tokenizer").agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct_words"))
    every = spark.createDataFrame([(t,) for t in TOKENIZERS], "tokenizer string")
    return every.join(found, "tokenizer", "left").select(
        "tokenizer",
        F.coalesce(F.col("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.col("distinct_words"), F.lit(0)).cast("bigint").alias("distinct_words"),
    )


def top_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    counts = tx.word_counts(lines(spark, data_dir), "word_chars")
    return top_n(counts, n, [F.col("count").desc(), F.col("word").asc()]).select("rank", "word", "count")


def approx_distinct_words_per_file(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact lines and HyperLogLog++ vocabulary size per file version (file_name, landed_at)."""
    src = lines(spark, data_dir).select("file_name", "landed_at", tokenize(F.col("value"), "word_chars").alias("t"))
    rows = src.select("file_name", "landed_at", F.posexplode_outer("t").alias("pos", "word"))
    first_of_line = F.col("pos").isNull() | (F.col("pos") == 0)
    return rows.groupBy("file_name", "landed_at").agg(
        F.count_if(first_of_line).alias("lines"),
        F.approx_count_distinct("word", rsd).cast("double").alias("approx_words"),
    )


def heavy_hitter_words(spark: SparkSession, data_dir: str, phi: float = 0.001, eps: float = 0.0002) -> DataFrame:
    tokens = tx.explode_tokens(lines(spark, data_dir), "word_chars")
    return tx.heavy_hitters(tokens, phi, eps)


def file_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    names = lines(spark, data_dir).select("file_name").distinct()
    return names.select("file_name", file_stem(F.col("file_name")).alias("stem"))


def newest_versions(text: DataFrame) -> DataFrame:
    """Per non-empty stem, the newest file version: latest landed_at, ties to the larger file_name.

    Versions are first reduced to one row each (a map-side-combined distinct), so the per-stem choice
    works on versions, not lines.
    """
    versions = text.select("file_name", "landed_at").distinct().withColumn("stem", file_stem(F.col("file_name")))
    newest = versions.where(F.col("stem") != "").groupBy("stem").agg(
        F.max(F.struct("landed_at", "file_name")).alias("v")
    )
    return newest.select("stem", F.col("v.file_name").alias("file_name"), F.col("v.landed_at").alias("landed_at"))


def wordcount_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per stem from the newest version of each stem (the end state of the live job)."""
    text = lines(spark, data_dir)
    chosen = newest_versions(text)
    kept = text.join(chosen, ["file_name", "landed_at"])
    return tx.count_by_key(tx.explode_tokens(kept, "word_chars", keep=("stem",)), "stem", "word")


def word_counts_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per kind of document, which is what a file's name begins with ('notes' in 'notes_01.txt'), and each
    word's share of all tokens of that kind."""
    kind = F.regexp_extract("file_name", r"^(\p{L}*)", 1).alias("kind")
    tokens = lines(spark, data_dir).select(kind, F.explode(tokenize(F.col("value"), "word_chars")).alias("word"))
    counts = stage(tx.count_by_key(tokens, "kind", "word"), "kind-counts")
    totals = counts.groupBy("kind").agg(F.sum("count").alias("tokens"))
    return counts.join(totals, "kind").select("kind", "word", "count", (F.col("count") / F.col("tokens")).alias("share"))


def search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each word occurs in the newest version of every file stem, and how telling it is there.

    ``weight`` is the count times ln(stems / stems with the word): words found everywhere weigh nothing.
    """
    text = lines(spark, data_dir)
    kept = text.join(newest_versions(text), ["file_name", "landed_at"])
    words = tx.explode_tokens(kept, "letters_only", keep=("stem", "line_no"))
    postings = stage(words.groupBy("word", "stem").agg(
        F.count(F.lit(1)).alias("count"), F.sort_array(F.collect_set("line_no")).alias("lines")), "postings")
    stems = postings.select("stem").distinct().count()
    spread = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return postings.join(spread, "word").select("word", "stem", "count", "lines", (F.col("count") * F.log(F.lit(float(stems)) / F.col("n"))).alias("weight"))


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tx.merge_partial_counts(read_table(spark, data_dir, "partial_counts"))


# ---------------------------------------------------------------- jobs with sinks

WORD_COUNT_SCHEMA = "word STRING, count BIGINT"


def _written(counts: DataFrame, write: Callable[[DataFrame, str], None], output: str | None) -> DataFrame:
    """``counts``, computed once, after writing them to ``output`` or else to a new folder."""
    counts = stage(counts, "word-counts")
    write(counts, output or scratch_path(counts.sparkSession, "word-count-files"))
    return counts


def run_wordcount_letters_only(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Letters-only counts, also written as 'word<TAB>count' text lines."""
    return _written(wordcount_letters_only(spark, data_dir), lambda counts, path: write_text(tab_lines(counts), path), output)


def run_wordcount_first_run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """First-run counts; they also overwrite ``output`` with one headerless CSV file word,count."""
    return _written(wordcount_first_run(spark, data_dir), write_single_csv, output)


def run_wordcount_word_chars(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Case-sensitive counts, also written as 'word: count' text lines."""
    return _written(wordcount_word_chars(spark, data_dir), lambda counts, path: write_text(colon_lines(counts), path), output)


def run_merge_partial_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merged partial counts, also written as 'word<TAB>count' text lines."""
    return _written(merge_partial_counts(spark, data_dir), lambda counts, path: write_text(tab_lines(counts), path), output)


def wordcount_to_new_table(spark: SparkSession, data_dir: str, table: str | None = None,
                           options: dict[str, str] | None = None) -> DataFrame:
    """Saves the first-run counts as a new table (an existing table makes the job fail untouched)."""
    from ..session import run_database
    from ..sinks import create_table

    table = table or f"`{run_database(spark, 'wordcount')}`.first_run_counts"
    create_table(wordcount_first_run(spark, data_dir), table, options=options)
    return spark.table(table)


def wordcount_replace_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Creates the word-count table if missing and replaces all its rows with this run's counts."""
    from ..session import run_database
    from ..sinks import replace_table

    table = table or f"`{run_database(spark, 'wordcount')}`.word_chars_counts"
    replace_table(wordcount_word_chars(spark, data_dir), table, WORD_COUNT_SCHEMA)
    return spark.table(table)


def wordcount_run_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Writes this run's first-run counts under ``root/<yyyyMMdd-HHmmss>`` and reads them back."""
    from ..session import scratch_path
    from ..sinks import write_run_snapshot

    root = root or scratch_path(spark, "wordcount-runs")
    path = write_run_snapshot(wordcount_first_run(spark, data_dir), root, fmt="parquet")
    return spark.read.parquet(path)

"""Streaming word counts over landed text lines.

``run_live_word_counts`` keeps one running count per distinct word (state grows with the vocabulary,
not the text) and appends the changed counts each trigger. ``run_word_counts_per_file`` counts every
landed file version; readers take the newest version of each stem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import file_stem, tokenize
from .common import latest_per_key, read_batches, run_dir, run_query, table_stream, write_batch


def run_live_word_counts(lines: DataFrame, panes_path: str, checkpoint: str, every: str | None = None):
    words = lines.select(F.explode(tokenize(F.col("value"), "word_chars")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, panes_path, batch_id)

    w = counts.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return run_query(w, every)


def live_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "live-word-counts")
    run_live_word_counts(table_stream(spark, data_dir, "text_lines"), f"{root}/panes", f"{root}/checkpoint")
    panes = read_batches(spark, f"{root}/panes", "word STRING, count BIGINT, batch_id BIGINT")
    return latest_per_key(panes, ["word"]).select("word", "count")


def run_word_counts_per_file(lines: DataFrame, root: str, every: str | None = None):
    """Counts the words of every landed file version once. ``lines`` needs file_name, landed_at and value.

    Each micro-batch stores the counts of its own lines and which versions they belong to, so a version that lands in
    several parts adds up, and one without any word is known all the same.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        named = batch.withColumn("stem", file_stem(F.col("file_name"))).where(F.col("stem") != "")
        words = named.select("stem", "landed_at", "file_name", F.explode(tokenize(F.col("value"), "word_chars")).alias("word"))
        write_batch(words.groupBy("stem", "landed_at", "file_name", "word").agg(F.count(F.lit(1)).alias("count")), f"{root}/counts", batch_id)
        write_batch(named.select("stem", "landed_at", "file_name").distinct(), f"{root}/versions", batch_id)

    return run_query(lines.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/checkpoint"), every)


def newest_counts(spark: SparkSession, root: str) -> DataFrame:
    """stem, word and count of the newest version of every stem: the latest landed, then the larger file name."""
    version = "stem STRING, landed_at TIMESTAMP, file_name STRING"
    newest = read_batches(spark, f"{root}/versions", version).groupBy("stem").agg(F.max(F.struct("landed_at", "file_name")).alias("v")).select("stem", "v.*")
    counts = read_batches(spark, f"{root}/counts", f"{version}, word STRING, count BIGINT")
    return counts.join(newest, ["stem", "landed_at", "file_name"]).groupBy("stem", "word").agg(F.sum("count").alias("count"))


def wordcount_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "per-file-counts")
    run_word_counts_per_file(table_stream(spark, data_dir, "text_lines"), root)
    return newest_counts(spark, root)

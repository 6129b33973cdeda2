"""Word counting: tokens per line, counts per word, mapper-output merging and heavy hitters.

Counting explodes tokens into rows and aggregates with ``groupBy(word).count()``: Spark combines
per task before the shuffle, so the very frequent words of a Zipf vocabulary cost one partial row per
task rather than a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.common import strict_long, strip_whitespace
from ..functions.events import rows_where
from ..functions.text import tokenize


def with_tokens(lines: DataFrame, tokenizer: str, col: str = "value") -> DataFrame:
    return lines.withColumn("tokens", tokenize(F.col(col), tokenizer))


def explode_tokens(lines: DataFrame, tokenizer: str, col: str = "value", keep=()) -> DataFrame:
    """One row per token (``word``), with the ``keep`` columns of its line."""
    return lines.select(*keep, F.explode(tokenize(F.col(col), tokenizer)).alias("word"))


def count_by_key(tokens: DataFrame, *keys: str) -> DataFrame:
    return tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def word_counts(lines: DataFrame, tokenizer: str, col: str = "value") -> DataFrame:
    return count_by_key(explode_tokens(lines, tokenizer, col), "word")


def merge_partial_counts(lines: DataFrame, col: str = "line") -> DataFrame:
    """Sums 'word<TAB>count' lines per word. A line is used when, stripped, it holds exactly one tab
    and the part after it is an integer within 64 bits (white space around it ignored)."""
    parts = F.split(strip_whitespace(F.col(col)), "\t")
    n = strict_long(F.get(parts, 1))
    parsed = lines.select(F.get(parts, 0).alias("word"), (F.size(parts) == 2).alias("one_tab"), n.alias("n"))
    used = rows_where(parsed.withColumn("used", F.col("one_tab") & F.col("n").isNotNull()), "used", ["word", "n"])
    return used.groupBy("word").agg(F.sum("n").alias("count"))


def heavy_hitters(tokens: DataFrame, phi: float = 0.001, eps: float = 0.0002) -> DataFrame:
    """Words with frequency at least ``phi`` of all tokens, with counts within ``eps`` of the total.

    One pass with a frequent-items sketch of 4 / eps counters. Its estimates are off by less than half of ``eps``, so
    the words with an estimate of (phi - eps / 2) N or more hold every word of frequency phi and none below phi - eps.
    """
    most = int(1 / (phi - eps)) + 1
    sketch = tokens.agg(F.expr(f"approx_top_k(word, {most}, {max(most, int(4 / eps))})").alias("top"), F.count("word").alias("n"))
    return sketch.select("n", F.inline("top")).where(F.col("count") >= (phi - eps / 2) * F.col("n")).select(
        F.col("item").alias("word"), F.col("count").alias("est_count"))

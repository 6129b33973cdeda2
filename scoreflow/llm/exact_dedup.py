"""Exact deduplication with the most frequent texts split off.

Texts are compared by the digest of what is left when white space is deleted. A frequent-items sketch (the
Misra-Gries family) names the few digests that make up a large share of all rows. Their groups are summed up
exactly, which leaves one row each, and those rows are broadcast: documents of the large groups learn which
copy stays without being moved. All other digests are grouped by an ordinary shuffle, whose groups are small.
Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.session import stage

#: The characters that do not count when texts are compared.
IGNORED = " \t\n\x0b\f\r"

#: Most digests that are treated as frequent; the broadcast table never has more rows.
MOST_FREQUENT = 256
#: Counters of the sketch: a digest with over about 1 / 4096 of all rows is sure to be noticed.
COUNTERS = 8192


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, length, digest)``: code points of the text, and SHA-256 of it without white space.

    A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("id"),
        F.char_length(text).alias("length"),
        F.sha2(F.translate(text, IGNORED, ""), 256).alias("digest"),
    )


def _groups(rows: DataFrame) -> DataFrame:
    """Of each digest: the row that stays (longest text, then smallest id, a null id last) and the size."""
    order = F.struct(-F.col("length"), F.col("id").isNull(), "id", "row")
    return rows.groupBy("digest").agg(F.min_by(F.struct("id", "row"), order).alias("keep"), F.count("*").alias("group_size"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, keep_id, group_size, kept, digest)``, one row for every row of ``docs``.

    Of equal texts, the longest stays (white space counts here), then the one with the smallest id; of rows
    that repeat even the id, one stays. Other columns of ``docs`` are not read. An empty table gives an
    empty result.
    """
    rows = stage(digests(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "digests")
    frequent = (
        rows.agg(F.expr(f"approx_top_k(digest, {MOST_FREQUENT}, {COUNTERS})").alias("top"), F.count("*").alias("n"))
        .select("n", F.inline("top")).where(F.col("count") * COUNTERS >= F.col("n") * 2)
        .select(F.col("item").alias("digest"))
    )
    large = _groups(rows.join(F.broadcast(frequent), "digest", "left_semi"))
    split = rows.join(F.broadcast(large), "digest", "left")
    rest = split.where("group_size IS NULL").select(rows.columns)
    return (
        split.where("group_size IS NOT NULL").unionByName(rest.join(_groups(rest), "digest"))
        .select("id", F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "digest")
    )

"""Choosing the labelled texts that a classifier is fitted on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.rows import BROADCAST_IDS


def training_labels(labels: DataFrame, label: str, id_col: str = "doc_id") -> DataFrame:
    """``(id, label)`` of the rows to learn from: all but the third of the ids held out for evaluation.

    An id is held out when the CRC-32 of its decimal text leaves the remainder 1 on division by 3. Rows
    without an id or with a label other than 0 and 1 teach nothing and are left out.
    """
    return (
        labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
        .where(~held_out(F.col("id")) & F.col("label").isin(0, 1))
    )


def held_out(doc_id) -> F.Column:
    """Whether an id belongs to the third that no classifier learns from (false for a null id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, per_share: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, label, text, share)`` of every labelled document, each share of about ``per_share`` labels in a partition of its own.

    An id with both labels counts as 1. The hash of an id gives its share, and every text is moved only once. Up to
    ``BROADCAST_IDS`` labels are broadcast, so that texts without a label stay where they are; more are sent to
    the partitions of their shares, as the texts are.
    """
    count = labels.count()
    shares = max(1, -(-count // per_share))
    share = F.pmod(F.hash("id"), F.lit(shares)).alias("share")  # the partition that ``repartition`` sends an id to
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if count > BROADCAST_IDS:
        texts, labels = texts.repartition(shares, "id"), labels.repartition(shares, "id")
    ids = labels.groupBy("id").agg(F.max("label").alias("label"))
    if count > BROADCAST_IDS:
        return texts.join(ids.hint("shuffle_hash"), "id").select("id", "label", "text", share)  # without sorting all texts
    return texts.join(F.broadcast(ids), "id").select("id", "label", "text", share).repartitionById(shares, "share")


def sampled_texts(docs: DataFrame, labels: DataFrame, per_class: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, label, text)`` of at most ``per_class`` labelled documents of each class.

    The ids with the lowest hashes are taken, whatever the order of the tables. Only that bounded list of
    ids is broadcast; the texts of all other documents are skipped where they are read.
    """
    order = F.xxhash64("id")
    chosen = [labels.where(F.col("label") == y).orderBy(order, "id").limit(per_class) for y in (0, 1)]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]).dropDuplicates(["id"]))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(ids, "id").select("id", "label", "text")


def row_weights(labels: DataFrame, sampled: np.ndarray) -> np.ndarray:
    """For the label of each sampled text, how many labelled rows it stands for."""
    totals = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    return np.array([totals.get(y, 0) for y in (0, 1)])[sampled] / np.bincount(sampled, minlength=2)[sampled]

"""Cleans a folder's documents for training and packs what is left into batches.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is what the stage before it kept, and returns the
documents that it keeps with all their columns; the last one returns the packed batches. Classifiers learn from
the folder's ``labels``. Every stage works on whole texts and judges every document it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm import exact_dedup, jaccard, packing, quality, toxicity
from scoreflow.llm.jobs import table
from scoreflow.llm.labelled import training_labels
from scoreflow.llm.rows import broadcast_if_small
from scoreflow.session import stage


def _numbered(docs: DataFrame) -> DataFrame:
    """``(doc, id)``: every row of ``docs`` with an id of its own, written down so that the numbers last.

    Ids sort by ``doc_id``, missing ones last, and then by row.
    """
    own = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("doc_id"), F.monotonically_increasing_id().alias("row"))
    return stage(docs.select(F.struct("*").alias("doc"), own.alias("id")), "numbered")


def _kept(numbered: DataFrame, groups: DataFrame, kept: str) -> DataFrame:
    """The documents of ``numbered`` without the rows that are not ``kept`` in ``groups``."""
    dropped = broadcast_if_small(groups.where(f"NOT ({kept})").select("id.row"))
    return numbered.select("doc", "id.row").join(dropped, "row", "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose toxicity score reaches the threshold of their language."""
    labels = training_labels(table(spark, data_dir, "labels"), "toxic")
    return toxicity.without_toxic(docs, toxicity.fit(docs, labels))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are likelier of bad than of good quality."""
    labels = training_labels(table(spark, data_dir, "labels"), "quality")
    return quality.without_bad(docs, quality.fit(docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of texts that are equal but for white space, whatever their ids."""
    rows = _numbered(docs)
    return _kept(rows, exact_dedup.exact_groups(rows, "id", "doc.text"), "kept")


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group tied together by similar five-word sequences."""
    rows = _numbered(docs)
    return _kept(rows, jaccard.jaccard_components(rows, width=5, percent=80, id_col="id", text_col="doc.text"), "id = component")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The padded training batch of every remaining document's tokens."""
    return packing.packed(packing.token_lengths(docs)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("exact copies", drop_copies),
    ("similar documents", drop_similar),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents, each reading what the one before it has written."""
    docs = table(spark, data_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, data_dir), "corpus")
    return docs

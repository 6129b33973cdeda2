"""Jobs over a data folder's text tables, each applying one operator with its production settings."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm import exact_dedup, jaccard, packing, pieces, quality, section_tokens, site_lines, top_k, toxicity, url_rules, warc
from scoreflow.llm.labelled import held_out, training_labels
from scoreflow.session import scratch_path
from scoreflow.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the quality labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scores = quality.score(docs, quality.fit(docs, training_labels(labels, "quality")))
    return scores.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         F.col("good").cast("int").alias("predicted"), "difference")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the toxicity labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scores = toxicity.score(docs, toxicity.fit(docs, training_labels(labels, "toxic")))
    return scores.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         F.col("toxic").cast("int").alias("predicted"), "language")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each group of texts that are equal but for white space."""
    groups = exact_dedup.exact_groups(table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The padded training batch of every document's tokens."""
    lengths = packing.token_lengths(table(spark, data_dir, "documents"))
    return packing.packed(lengths).withColumnRenamed("id", "doc_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents tied together by a similarity of at least 0.85 on their four-word sequences."""
    groups = jaccard.jaccard_components(table(spark, data_dir, "documents"), width=4, percent=85)
    return groups.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and digest of the text they decode to.

    The ids are hashed as unsigned 32-bit integers, lowest byte first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch["pieces"].values.to_numpy().astype("<u4"), batch["pieces"].offsets.to_numpy()
            digests = [hashlib.sha256(ids[a:b].data).hexdigest() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(at).astype(np.int64)), pa.array(digests, pa.string()), batch["decoded_sha256"]],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    found = pieces.encoded(table(spark, data_dir, "documents"))
    found = found.select(F.col("id").alias("doc_id"), "pieces", F.sha2("decoded", 256).alias("decoded_sha256"))
    return found.mapInArrow(run, f"doc_id {dict(found.dtypes)['doc_id']}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector, among all others."""
    vectors = table(spark, data_dir, "embeddings")
    found = top_k.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page without the lines that its site repeats."""
    pages = table(spark, data_dir, "pages")
    text = site_lines.visible_text(F.col("html"))
    found = site_lines.without_boilerplate(pages.select(F.col("page_id").alias("id"), site_lines.host(F.col("url")).alias("host"), text.alias("text")))
    return found.withColumnRenamed("id", "page_id")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document; a token across a line break counts for the line it begins in."""
    found = section_tokens.section_tokens(table(spark, data_dir, "documents"), rule="first")
    return found.withColumnRenamed("id", "doc_id").withColumn("tokens", F.col("tokens").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page to WARC archives, indexes them, and returns what the index says of each page."""
    folder = scratch_path(spark, "warc")
    warc.write_archives(table(spark, data_dir, "pages").select(F.col("page_id").alias("id"), "url", "html"), f"{folder}/archives")
    warc.write_index(warc.read_captures(spark, f"{folder}/archives"), f"{folder}/index")
    return warc.read_index(spark, f"{folder}/index").select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"), "url", "file", "offset", "length")


#: Which hosts and paths of a crawl are wanted.
CRAWL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the rules of the crawl allow every page's URL, and which of them decided."""
    rules = spark.createDataFrame(CRAWL_RULES, "action string, host string, path string")
    return url_rules.judged(table(spark, data_dir, "pages"), rules).withColumnRenamed("id", "page_id")

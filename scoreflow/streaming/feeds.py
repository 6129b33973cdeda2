"""Incremental feed ingest: each landed object is validated once and its rows appended to the valid or
invalid rows of its feed. Rows are stored partitioned by feed, verdict and batch id, so the per-feed
tables are partition filters and a replayed micro-batch replaces only its own output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feeds as fd
from .common import read_batches, run_dir, run_query, table_stream, write_batch


def landed_objects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Objects landing under ``landing_dir`` as a stream of (path, modificationTime, length, content)."""
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    return spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true").load(landing_dir)


def run_ingest_new_feeds(spark: SparkSession, objects: DataFrame, rows_path: str, checkpoint: str):
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        unpacked = fd.unpack(fd.feed_objects(batch)).persist()
        rows = fd.routed_rows(unpacked).withColumn("verdict", F.when(F.col("valid"), "valid").otherwise("invalid"))
        write_batch(rows, rows_path, batch_id, ("feed", "verdict"))
        unpacked.unpersist()

    return run_query(objects.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint))


def feed_table(spark: SparkSession, rows_path: str, feed: str, valid: bool) -> DataFrame:
    """The rows of ``valid.<feed>`` or ``invalid.<feed>``."""
    rows = spark.read.parquet(rows_path)
    return rows.where((F.col("feed") == feed) & (F.col("verdict") == ("valid" if valid else "invalid")))


def ingest_new_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "feed-ingest")
    run_ingest_new_feeds(spark, table_stream(spark, data_dir, "feed_files"), f"{root}/rows", f"{root}/checkpoint")
    rows = read_batches(spark, f"{root}/rows", "path STRING, row_number BIGINT, valid BOOLEAN, fields MAP<STRING, STRING>")
    return rows.select("path", "row_number", "valid", "fields")

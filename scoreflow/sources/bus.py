"""Reading an exported message bus by topic or subscription.

The export holds the records of every topic as Parquet files under ``topics/<topic>``, and the table ``subscriptions``
with the topic that each subscription belongs to. A live Kafka topic is read with Spark's own source and
``streaming.common.bus_messages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import use_utc

MESSAGES = "msg_id BIGINT, publish_time TIMESTAMP, payload BINARY"
SUBSCRIPTIONS = "subscription STRING, topic STRING"


def topic_of(spark: SparkSession, root: str, topic: str | None = None, subscription: str | None = None) -> str:
    """The topic to read. One of both names is required; with both, the subscription decides."""
    if not subscription:
        if not topic:
            raise ValueError("name a topic or a subscription")
        return topic
    found = spark.read.schema(SUBSCRIPTIONS).parquet(f"{root}/subscriptions").where(F.col("subscription") == subscription).first()
    if found is None:
        raise ValueError(f"no subscription {subscription!r}")
    return found["topic"]


def bus_stream(
    spark: SparkSession, root: str, topic: str | None = None, subscription: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The records of a topic as a stream, redelivered copies included and payloads unchanged.

    The checkpoint of the query that reads the stream keeps the position: started again, it goes on with the files that it
    has not read. ``files_per_batch`` bounds a micro-batch, such as the first one over a long history.
    """
    use_utc(spark)
    reader = spark.readStream.schema(MESSAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{root}/topics/{topic_of(spark, root, topic, subscription)}")

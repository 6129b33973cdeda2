"""Batch jobs over handed-over JSON order maps (table ``order_payloads``: payload_id, created_at, payload)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.orders import total_message, total_summary, with_order_totals
from ..session import use_utc
from ..sources.tables import read_table


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "order_payloads")


def order_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_order_totals(payloads(spark, data_dir)).select("payload_id", "orders")


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload: the total order value, as a number, a JSON summary and a message."""
    t = with_order_totals(payloads(spark, data_dir)).select("payload_id", F.col("total").alias("total_order_value"))
    return t.select(
        "payload_id",
        "total_order_value",
        total_summary(F.col("total_order_value")).alias("summary"),
        total_message(F.col("total_order_value")).alias("message"),
    )


def daily_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of created_at: payloads, valid payloads and the sum of their totals."""
    p = with_order_totals(payloads(spark, data_dir)).select(F.to_date("created_at").alias("day"), "total")
    return p.groupBy("day").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count("total").alias("valid_payloads"),
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("total_value"),
    )

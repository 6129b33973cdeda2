"""Checks of customer accounts from JSON-lines exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import scan_json

CUSTOMERS = "id BIGINT, name STRING"
ACCOUNTS = "id BIGINT, customer_id BIGINT, account_balance DOUBLE"
TRANSACTIONS = "account_id BIGINT, amount DOUBLE"


def reconcile_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's balance against the sum of its transactions.

    ``folder`` holds ``customers``, ``accounts`` and ``transactions`` as JSON lines. An account that only transactions name has no
    balance and no customer; one without transactions has a total of 0. Of repeated ids of accounts or customers, the row with the
    smallest values counts. ``difference`` is the balance less the total, rounded to cents.
    """
    transactions = scan_json(spark, f"{folder}/transactions", TRANSACTIONS).groupBy("account_id").agg(
        F.count("*").alias("transactions"), F.sum("amount").alias("transaction_total"))
    accounts = scan_json(spark, f"{folder}/accounts", ACCOUNTS).groupBy(F.col("id").alias("account_id")).agg(
        F.min(F.struct("customer_id", "account_balance")).alias("account"))
    customers = scan_json(spark, f"{folder}/customers", CUSTOMERS).groupBy(F.col("id").alias("customer_id")).agg(F.min("name").alias("customer_name"))
    found = accounts.select("account_id", "account.*").join(transactions, "account_id", "full").join(customers, "customer_id", "left")
    total = F.coalesce("transaction_total", F.lit(0.0))
    return found.where("account_id IS NOT NULL").select(
        "account_id", "customer_name", "account_balance", F.coalesce("transactions", F.lit(0)).alias("transactions"),
        total.alias("transaction_total"), F.round(F.col("account_balance") - total, 2).alias("difference"))

"""Reading the landed input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


#: Session setting: spread tables that scan as a few tasks over all cores. Off unless it is "true".
SPREAD_CONF = "spark.scoreflow.spreadInputs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table as a DataFrame; Parquet, so filters and projections reach the scan.

    A table that landed as one file with one row group scans as one task. Where all tables are that small, the session
    setting ``spark.scoreflow.spreadInputs`` deals their rows out to all cores; that moves every row, so it is off
    by default.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return df.repartition(spark.sparkContext.defaultParallelism) if spark.conf.get(SPREAD_CONF, "false") == "true" else df


def table_schema(spark: SparkSession, data_dir: str, name: str):
    """Schema of a landed table, used to declare streaming sources over the same files."""
    return read_table(spark, data_dir, name).schema


def scan_table(spark: SparkSession, name: str, fmt: str | None = None) -> DataFrame:
    """A catalog table by name, or a path in a given format (for warehouses reached by connector)."""
    if fmt is None:
        return spark.table(name)
    return spark.read.format(fmt).load(name)


def scan_query(spark: SparkSession, sql: str, stage_as: str | None = None) -> DataFrame:
    """A SQL result as a source. With ``stage_as`` the result is first saved as a table and read back,
    so later steps re-read the staged rows instead of recomputing the query."""
    df = spark.sql(sql)
    if stage_as is None:
        return df
    df.write.mode("overwrite").saveAsTable(stage_as)
    return spark.table(stage_as)

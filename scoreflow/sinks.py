"""Writers: text lines, a single CSV, warehouse tables (create, replace, append) and run snapshots."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text(lines: DataFrame, path: str) -> None:
    """Sharded text files of the single string column (one part per task)."""
    lines.write.mode("overwrite").text(path)


def write_single_csv(df: DataFrame, path: str, files: int = 1) -> None:
    """Overwrites ``path`` with ``files`` headerless CSV parts. ``repartition`` (not ``coalesce``) keeps
    the work before it parallel; only the final write runs in ``files`` tasks."""
    df.repartition(files).write.mode("overwrite").option("escape", '"').csv(path, header=False)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def create_table(df: DataFrame, table: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Saves a new table; fails, leaving the existing one untouched, if the name is taken.
    Connector options (for example a direct write method) pass straight through."""
    df.write.format(fmt).options(**(options or {})).mode("errorifexists").saveAsTable(table)


def new_table_folder(spark: SparkSession, database: str, table: str) -> str:
    """An unused folder for a table's rows, in the folder of its database."""
    home = spark.catalog.getDatabase(f"`{database}`").locationUri
    return f"{home.rstrip('/')}/{table}-{uuid.uuid4().hex[:12]}"


def switch_table(spark: SparkSession, table: str, folder: str) -> None:
    """Makes ``table`` the Parquet files in ``folder``, with their columns, whatever it was before.

    With equal columns the table changes over in one step. Otherwise its entry in the catalog is made anew, and it is
    missing for a moment. Tables made here never own their files, so the earlier rows stay in their folder.
    """
    schema = spark.read.parquet(folder).schema
    if spark.catalog.tableExists(table):
        if spark.table(table).schema == schema:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=folder, source="parquet", schema=schema)


def replace_table(df: DataFrame, table: str, schema: str, fmt: str = "parquet") -> None:
    """Creates the table with ``schema`` if needed, then replaces all its rows (empty input empties it).

    The rows are written in full to a new folder beside the table, and only then does the table change over to it. So
    readers see the old rows until the new ones are complete, and a job that fails leaves the old ones as they are.
    Earlier folders stay until they are removed by hand.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING {fmt}")
    *database, name = [part.strip("`") for part in table.split(".")]
    folder = new_table_folder(spark, database[-1] if database else spark.catalog.currentDatabase(), name)
    columns = [F.col(f"`{field.name}`").cast(field.dataType) for field in spark.table(table).schema]
    df.select(*columns).write.format(fmt).save(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def append_table(df: DataFrame, table: str, schema: str | None = None, fmt: str = "parquet") -> None:
    """Appends rows, creating the table on first use. With ``schema`` the rows are conformed to it:
    exactly the declared columns, in order, each cast to its type (a missing column is an error)."""
    spark = df.sparkSession
    if schema:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING {fmt}")
        fields = [c.strip().split(" ", 1) for c in schema.split(",")]
        df = df.select(*[F.col(n.strip("`")).cast(t) for n, t in fields])
        df.write.insertInto(table)
    else:
        df.write.format(fmt).mode("append").saveAsTable(table)


def run_folder(root: str, run_time: dt.datetime | None = None) -> str:
    """``root/yyyyMMdd-HHmmss`` of the run start (UTC)."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    return f"{root.rstrip('/')}/{run_time.strftime('%Y%m%d-%H%M%S')}"


def write_run_snapshot(df: DataFrame, root: str, run_time: dt.datetime | None = None, fmt: str = "csv") -> str:
    """Writes this run's rows under their own timestamped folder; earlier runs' folders are untouched
    (writing into an existing run folder is an error)."""
    path = run_folder(root, run_time)
    df.write.mode("errorifexists").format(fmt).save(path)
    return path

"""Batch feed-ingest jobs over landed feed objects (table ``feed_files``: path, modification_time,
length, content)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feeds as fd
from ..session import ensure_checkpoint_dir, run_database, scratch_path, use_utc, stage as staged
from ..sinks import ensure_database, new_table_folder, switch_table
from ..sources.files import scan_files
from ..sources.tables import read_table


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "feed_files")


def unpacked(spark: SparkSession, data_dir: str, decrypt: Callable[[Column], Column] | None = None,
             stage: bool = False) -> DataFrame:
    """Classified lines of all landed objects. ``stage`` checkpoints them to the shared work folder
    so jobs that read them more than once unpack each object once."""
    out = fd.unpack(fd.feed_objects(feed_files(spark, data_dir), decrypt))
    if stage:
        ensure_checkpoint_dir(spark)
        out = out.checkpoint()
    return out


def summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary of every landed object; its rows are only counted."""
    return fd.unpack(fd.feed_objects(feed_files(spark, data_dir)), rows=False)


def unpack_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries(spark, data_dir).select("path", "status", "text_bytes")


def split_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    c = fd.file_checks(summaries(spark, data_dir))
    return c.select("path", "unpacked", "date_line", "header_line", F.col("actual_rows").alias("rows"),
                    F.col("declared_rows").alias("trailer"))


def feed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    c = fd.file_checks(summaries(spark, data_dir))
    return c.select("path", "expected_date", "header_ok", "declared_rows", "actual_rows", "trailer_ok", "valid")


def feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.row_lines(unpacked(spark, data_dir))


def feed_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.daily_report(fd.file_checks(summaries(spark, data_dir)))


def ingest_feed(spark: SparkSession, data_dir: str, decrypt: Callable[[Column], Column] | None = None,
                valid_db: str | None = None, invalid_db: str | None = None) -> DataFrame:
    """Every data row with its file's verdict and its fields by column name.

    The rows also replace the tables of every feed in ``valid_db`` and ``invalid_db``, by default new databases.
    """
    u = unpacked(spark, data_dir, decrypt, stage=True)
    checks = staged(fd.file_checks(u), "feed-checks")
    rows = staged_rows(u, checks)
    replace_feed_tables(rows, checks, valid_db or run_database(spark, "valid"), invalid_db or run_database(spark, "invalid"))
    return rows.select("path", "row_number", "valid", "fields")


def infer_feed_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    u = unpacked(spark, data_dir, stage=True)
    checks = fd.file_checks(u)
    return fd.infer_column_types(fd.routed_rows(u, checks), checks)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, share of nulls, distinct values and extremes of every feed column over the valid files."""
    u = unpacked(spark, data_dir, stage=True)
    checks = fd.file_checks(u)
    return fd.column_profile(fd.routed_rows(u, checks), checks)


def write_feed_tables(spark: SparkSession, u: DataFrame, valid_db: str = "valid", invalid_db: str = "invalid",
                      location: str | None = None) -> list[tuple[str, int]]:
    """Replaces ``valid.<feed>`` and ``invalid.<feed>`` for every feed in ``u`` (staged unpacked lines).

    Returns (table, rows written) pairs; see ``replace_feed_tables``.
    """
    for db in (valid_db, invalid_db):
        ensure_database(spark, db, f"{location}/{db}" if location else None)
    checks = staged(fd.file_checks(u), "feed-checks")
    tables = replace_feed_tables(staged_rows(u, checks), checks, valid_db, invalid_db)
    return [(f"{db}.{feed}", spark.table(f"`{db}`.`{feed}`").count()) for db, feed in tables]


def staged_rows(u: DataFrame, checks: DataFrame) -> DataFrame:
    """Every data row, written once in a folder for each feed and verdict, so that a table's rows are read alone."""
    rows = fd.routed_rows(u, checks)
    path = scratch_path(u.sparkSession, "routed-rows")
    rows.write.partitionBy("feed", "valid").parquet(path)
    return u.sparkSession.read.schema(rows.schema).parquet(path)


def replace_feed_tables(rows: DataFrame, checks: DataFrame, valid_db: str, invalid_db: str) -> list[tuple[str, str]]:
    """Replaces both tables of every feed in ``checks`` with its ``rows``; returns (database, table) pairs.

    Columns are the feed's header names (in first-seen order) plus row_number, typed by inference.
    Both tables of a feed are replaced in full, even when empty, so no old rows survive a run. All tables are written
    beside the old ones before the first changes over, so a run that fails while writing leaves them all as they are.
    """
    spark = rows.sparkSession
    types = {(r.feed, r.column_name): r.type for r in fd.infer_column_types(rows, checks).collect()}
    order = (  # a feed without a header has one row, without a name
        checks.select("feed", "path", F.posexplode_outer("names").alias("pos", "name"))
        .groupBy("feed", "name")
        .agg(F.min(F.struct("path", "pos")).alias("first"))
        .collect()
    )
    columns: dict[str, list[str]] = {r.feed: [] for r in order}
    for r in sorted((r for r in order if r.name not in (None, "row_number")), key=lambda r: (r.feed, r.first.path, r.first.pos)):
        columns[r.feed].append(r.name)
    folders = {}
    for feed, names in sorted(columns.items()):
        if not feed:
            continue
        sel = [fd.typed_value(F.col("fields")[n], types.get((feed, n), "STRING")).alias(n) for n in names]
        sel.append(F.col("row_number"))
        for db, flag in ((valid_db, True), (invalid_db, False)):
            out = rows.where((F.col("feed") == feed) & (F.col("valid") == flag)).select(*sel)
            folders[db, feed] = new_table_folder(spark, db, feed)
            out.write.parquet(folders[db, feed])
    for (db, feed), folder in folders.items():
        switch_table(spark, f"`{db}`.`{feed}`", folder)
    return list(folders)


def typed_feed_tables(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Writes the typed valid and invalid table of every feed and lists them: table, rows, and the
    table's columns with their types, read back from the catalog."""
    root = location or scratch_path(spark, "feed-tables")
    run = root.rsplit("-", 1)[-1]
    written = write_feed_tables(spark, unpacked(spark, data_dir, stage=True), f"valid_{run}", f"invalid_{run}", root)
    described = []
    for table, n in written:
        schema = spark.table(table).schema
        described.append((table.split(".", 1)[1], table.split(".", 1)[0].rsplit("_", 1)[0], n,
                          ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)))
    return spark.createDataFrame(described, "feed string, verdict string, rows bigint, columns string")


def ingest_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row of the feed files in a landing folder, with its file's verdict and its fields by column name."""
    objects = scan_files(spark, folder)
    return fd.routed_rows(fd.unpack(fd.feed_objects(objects)), fd.file_checks(fd.unpack(fd.feed_objects(objects), rows=False)))


def shop_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, buyers and revenue per business date and currency, from the valid shop order feeds in a landing folder.

    An order without a price, or with one that is no number, adds nothing to the revenue.
    """
    use_utc(spark)
    objects = fd.feed_objects(scan_files(spark, folder).where(F.col("path").contains("/landing/feeds/shop_orders/")))
    checks = fd.file_checks(fd.unpack(objects, rows=False)).withColumn("names", F.transform("names", lambda name: F.trim(name)))
    orders = fd.routed_rows(fd.unpack(objects), checks).where("valid").select(
        F.to_date(fd.expected_date(F.col("path"))).alias("business_date"), *(F.try_element_at("fields", F.lit(c)).alias(c) for c in ("user", "price", "currency")))
    price = F.when(fd.is_decimal(F.col("price")), F.col("price").try_cast("double"))
    return orders.groupBy("business_date", "currency").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user").alias("buyers"), F.coalesce(F.sum(price), F.lit(0.0)).alias("revenue"))

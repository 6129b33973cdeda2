"""Player exports and region codes: CSV objects loaded into typed tables.

``player_exports`` holds the lines of headerless CSV objects under ``exports/users/version=<v>/``;
``region_codes`` the lines of one CSV object with a header. ``read_player_folder`` reads the same
layout straight from storage, with the version folders discovered as a partition column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.common import first_fields, strict_long
from ..functions.events import rows_where
from ..operators.events import valid_events
from ..session import run_database, scratch_path, use_utc
from ..sinks import ensure_database, replace_table
from ..sources.files import scan_csv, scan_csv_typed
from ..sources.tables import read_table

PLAYER_FIELDS = ["player_id", "user", "team", "region", "signup_ms"]
PLAYER_SCHEMA = "player_id BIGINT, user STRING, team STRING, region STRING, signup_ms BIGINT, version INT"
_CSV = {"escape": '"', "mode": "PERMISSIVE"}


def _csv_fields(line: Column, n: int) -> Column:
    return F.from_csv(first_fields(line, n), ", ".join(f"_c{i} STRING" for i in range(n)), _CSV)


def version_of(path: Column) -> Column:
    return F.regexp_extract(path, r"version=([0-9]+)", 1).try_cast("int")


def player_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """_c0.._c4 as strings (NULL when empty or missing, extras dropped) and version, per line."""
    use_utc(spark)
    src = read_table(spark, data_dir, "player_exports")
    rec = _csv_fields(F.col("line"), 5)
    return src.select("path", "line_no", *[rec[f"_c{i}"].alias(f"_c{i}") for i in range(5)],
                      version_of(F.col("path")).alias("version"))


def read_player_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Headerless player CSV under ``folder/version=<v>/``: strings _c0.. plus the partition column."""
    return scan_csv(spark, folder)


def read_player_version(spark: SparkSession, data_dir: str, version: int = 2, view: str = "player_exports",
                        preview_rows: int = 20) -> DataFrame:
    """Registers the exports as a view, selects one version with SQL on the partition column and shows a
    repeatable preview (the lowest ``preview_rows`` rows by first field; a per-task top-n, not a sort)."""
    player_lines(spark, data_dir).drop("path", "line_no").createOrReplaceTempView(view)
    out = spark.sql(f"SELECT _c0, _c1, _c2, _c3, _c4, version FROM {view} WHERE version = {int(version)}")
    if preview_rows:
        out.orderBy("_c0").show(preview_rows, truncate=False)
    return out


def typed_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines: a line whose player_id is not an integer is dropped; a bad signup_ms is NULL."""
    raw = player_lines(spark, data_dir)
    typed = raw.select(
        "path",
        "line_no",
        strict_long(F.col("_c0")).alias("player_id"),
        F.col("_c1").alias("user"),
        F.col("_c2").alias("team"),
        F.col("_c3").alias("region"),
        strict_long(F.col("_c4")).alias("signup_ms"),
        "version",
    ).withColumn("kept", F.col("player_id").isNotNull())
    return rows_where(typed, "kept", ["path", "line_no", *PLAYER_FIELDS, "version"])


def load_player_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_players(spark, data_dir).select(*PLAYER_FIELDS, "version")


def latest_player_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per player: highest version, then greatest (path, line_no). A max over a struct,
    so each task keeps one candidate per player before the shuffle."""
    t = typed_players(spark, data_dir)
    best = t.groupBy("player_id").agg(
        F.max(F.struct("version", "path", "line_no", "user", "team", "region", "signup_ms")).alias("b")
    )
    return best.select("player_id", *[F.col(f"b.{c}").alias(c) for c in PLAYER_FIELDS[1:]], F.col("b.version").alias("version"))


def store_player_versions(lines: DataFrame, path: str) -> None:
    """Stores each player's last line of every version in ``lines``, by version; a version loaded again replaces itself."""
    last = lines.where("version IS NOT NULL").groupBy("player_id", "version").agg(
        F.max_by(F.struct("user", "team", "region"), F.struct("path", "line_no")).alias("p"))
    last.select("player_id", "p.*", "version").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(path)


def player_spans(spark: SparkSession, path: str) -> DataFrame:
    """A player's consecutive versions with the same team and region as one row, valid until ``to_version``."""
    rows = spark.read.schema("player_id BIGINT, user STRING, team STRING, region STRING, version INT").parquet(path)
    order = Window.partitionBy("player_id").orderBy("version")
    before = F.lag(F.struct("team", "region")).over(order)
    starts = (before.isNull() | ~before.eqNullSafe(F.struct("team", "region"))).cast("int")
    spans = rows.withColumn("starts", starts).withColumn("span", F.sum("starts").over(order)).groupBy("player_id", "span", "team", "region").agg(
        F.max_by("user", "version").alias("user"), F.min("version").alias("from_version"))
    until = F.lead("from_version").over(Window.partitionBy("player_id").orderBy("from_version"))
    return spans.select("player_id", "user", "team", "region", "from_version", until.alias("to_version"))


def player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past and current team and region of every player across export versions."""
    path = scratch_path(spark, "player-versions")
    store_player_versions(typed_players(spark, data_dir), path)
    return player_spans(spark, path)


def user_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region per user text: the line with the highest version, then greatest player_id; '' is NULL."""
    t = typed_players(spark, data_dir).where(F.col("user").isNotNull())
    best = t.groupBy("user").agg(F.max(F.struct("version", "player_id", "region")).alias("b"))
    region = F.col("b.region")
    return best.select("user", F.when(region != "", region).alias("region"))


def score_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events and score per player region (NULL for users without a profile).

    Events are first reduced to one row per (user, day) with map-side combine, so the join to the
    profiles sees one row per active user-day; a user with a large share of the events adds no skew.
    """
    use_utc(spark)
    ev = valid_events(read_table(spark, data_dir, "game_events"), keep=())
    per_user_day = ev.groupBy("user", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.try_sum("score").alias("total_score")
    )
    joined = per_user_day.join(user_regions(spark, data_dir), "user", "left")
    return joined.groupBy("region", "day").agg(
        F.sum("events").cast("bigint").alias("events"), F.try_sum("total_score").cast("bigint").alias("total_score")
    )


def region_code_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """name, post_abbr of every non-empty line after the header, verbatim; empty fields are NULL."""
    use_utc(spark)
    src = read_table(spark, data_dir, "region_codes").where((F.col("line_no") > 1) & (F.col("line") != ""))
    rec = _csv_fields(F.col("line"), 2)
    return src.select(rec["_c0"].alias("name"), rec["_c1"].alias("post_abbr"))


REGION_SCHEMA = "name STRING, post_abbr STRING"


def load_csv_table(spark: SparkSession, paths, database: str, table: str, schema: str = REGION_SCHEMA,
                   header: bool = True, location: str | None = None) -> DataFrame:
    """Creates ``database`` if needed and replaces ``database.table`` with the rows of CSV objects read
    with the declared (nullable) columns; ``header`` says whether each object starts with a header line."""
    ensure_database(spark, database, location)
    target = f"`{database}`.`{table}`"
    replace_table(scan_csv_typed(spark, paths, schema, header=header), target, schema)
    return spark.table(target)


def load_region_codes(spark: SparkSession, data_dir: str, database: str | None = None,
                      table: str = "region_codes") -> DataFrame:
    """Creates the dataset if needed and replaces the region table (nullable name, post_abbr)."""
    if database:
        ensure_database(spark, database)
    else:
        database = run_database(spark, "regions")
    target = f"`{database}`.`{table}`"
    replace_table(region_code_rows(spark, data_dir), target, REGION_SCHEMA)
    return spark.table(target)


def replace_player_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Replaces the typed player table, by default a new one, with every kept line of every version."""
    table = table or f"`{run_database(spark, 'players')}`.player_exports"
    replace_table(load_player_exports(spark, data_dir), table, PLAYER_SCHEMA)
    return spark.table(table)


def upsert_players(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upserts current profiles into a players table keyed by player_id, by default a new one; a row is replaced only
    by a higher version. The merged rows are complete before the table changes over to them."""
    table = table or f"`{run_database(spark, 'players')}`.players"
    merged = latest_player_profile(spark, data_dir)
    if spark.catalog.tableExists(table):
        current = spark.table(table)
        both = current.withColumn("stays", F.lit(True)).unionByName(merged.withColumn("stays", F.lit(False)))
        merged = both.groupBy("player_id").agg(  # of equal versions, the one in the table stays
            F.max_by(F.struct(*[c for c in current.columns if c != "player_id"]), F.struct("version", "stays")).alias("p")
        ).select("player_id", "p.*")
    replace_table(merged, table, PLAYER_SCHEMA)
    return spark.table(table)

from pyspark.sql import functions as F
import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from scoreflow import sinks
from scoreflow.plans import games, players


def test_create_replace_append(spark, tmp_dir):
    sinks.ensure_database(spark, "sinktest", os.path.join(tmp_dir, "db"))
    df = spark.createDataFrame([("a", 1)], "word string, count bigint")
    sinks.create_table(df, "sinktest.t1")
    with pytest.raises(AnalysisException):
        sinks.create_table(spark.createDataFrame([("b", 2)], "word string, count bigint"), "sinktest.t1")
    assert [tuple(r) for r in spark.table("sinktest.t1").collect()] == [("a", 1)]
    sinks.replace_table(df, "sinktest.t2", "word STRING, count BIGINT")
    sinks.replace_table(spark.createDataFrame([], "word string, count bigint"), "sinktest.t2", "word STRING, count BIGINT")
    assert spark.table("sinktest.t2").count() == 0
    wide = spark.createDataFrame([("t", 3, "2026-01-01 00:00:00.000", "extra")], "team string, total_score bigint, window_start string, x string")
    sinks.append_table(wide, "sinktest.board", games.LEADER_BOARD_SCHEMA)
    sinks.append_table(wide, "sinktest.board", games.LEADER_BOARD_SCHEMA)
    assert spark.table("sinktest.board").columns == ["team", "total_score", "window_start"]
    assert spark.table("sinktest.board").count() == 2


def test_run_snapshots(spark, tmp_dir):
    df = spark.createDataFrame([("a", 1)], "word string, count bigint")
    p1 = sinks.write_run_snapshot(df, tmp_dir, dt.datetime(2026, 1, 1, 0, 0, 0))
    p2 = sinks.write_run_snapshot(df, tmp_dir, dt.datetime(2026, 1, 1, 0, 0, 1))
    assert p1.endswith("20260101-000000") and p2.endswith("20260101-000001")
    assert sorted(os.listdir(tmp_dir)) == ["20260101-000000", "20260101-000001"]


def test_single_csv(spark, tmp_dir):
    df = spark.range(100).selectExpr("cast(id as string) word", "id as count").repartition(5)
    out = os.path.join(tmp_dir, "csv")
    sinks.write_single_csv(df, out)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1


def test_player_version_partition(spark, tmp_dir):
    # Made-up headerless export objects laid out by version folder.
    for v, lines in ((1, ["1,a,T,R01,10", "2,b,T,,20"]), (2, ["1,a,T,R02,11", "player_id,user,team,region,signup_ms"])):
        os.makedirs(os.path.join(tmp_dir, f"version={v}"))
        with open(os.path.join(tmp_dir, f"version={v}", "part-0.csv"), "w") as f:
            f.write("\n".join(lines) + "\n")
    players.read_player_folder(spark, tmp_dir).createOrReplaceTempView("exports_folder")
    got = spark.sql("SELECT _c0, _c3 FROM exports_folder WHERE version = 2 ORDER BY _c0").collect()
    assert [tuple(r) for r in got] == [("1", "R02"), ("player_id", "region")]


def test_latest_profile_and_regions(spark, small_dir):
    prof = players.latest_player_profile(spark, small_dir)
    assert prof.count() == prof.select("player_id").distinct().count()
    regions = players.load_region_codes(spark, small_dir)
    assert regions.columns == ["name", "post_abbr"]
    assert regions.count() > 0


def test_load_csv_table(spark, tmp_dir):
    # Made-up region CSV objects with a header, a quoted comma and empty fields.
    src = os.path.join(tmp_dir, "regions")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w") as f:
        f.write('name,post_abbr\n"North, East",R01\nSouth,\n,R03\n')
    out = players.load_csv_table(spark, src, "regions_db", "regions", location=os.path.join(tmp_dir, "db"))
    assert sorted((r.name or "", r.post_abbr or "") for r in out.collect()) == [("", "R03"), ("North, East", "R01"), ("South", "")]
    again = players.load_csv_table(spark, src, "regions_db", "regions")
    assert again.count() == 3


def test_tables_and_queries_as_sources(spark, tmp_path):
    from scoreflow.sources.tables import scan_query, scan_table

    spark.range(5).write.saveAsTable("numbers_to_scan")
    spark.range(3).write.json(str(tmp_path / "json"))
    assert scan_table(spark, "numbers_to_scan").count() == 5 and scan_table(spark, str(tmp_path / "json"), "json").count() == 3
    for name in (None, "scanned_numbers"):
        assert scan_query(spark, "SELECT id FROM numbers_to_scan WHERE id > 1", name).count() == 3
    assert spark.table("scanned_numbers").count() == 3


def test_a_failed_replacement_leaves_the_old_rows(spark, tmp_dir):
    sinks.ensure_database(spark, "replaced", f"{tmp_dir}/replaced")
    sinks.replace_table(spark.range(3), "`replaced`.`t`", "id BIGINT")
    failing = spark.range(100).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("broken"))).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="broken"):
        sinks.replace_table(failing, "replaced.t", "id BIGINT")
    assert sorted(r.id for r in spark.table("replaced.t").collect()) == [0, 1, 2]
    sinks.replace_table(spark.table("replaced.t").where("id > 0"), "replaced.t", "id BIGINT")  # the table may replace itself
    assert sorted(r.id for r in spark.table("replaced.t").collect()) == [1, 2]


def test_players_and_events_are_written_to_tables(spark, small_dir, tmp_dir):
    sinks.ensure_database(spark, "written", f"{tmp_dir}/written")
    for _ in range(2):  # a second run replaces the rows
        events = games.write_events(spark, small_dir, "written")
        exports = players.replace_player_table(spark, small_dir, "written.player_exports")
        rejected = spark.table("written.rejected_events")
    assert sorted(events.collect()) == sorted(games.parse_events(spark, small_dir).collect())
    assert sorted(rejected.collect()) == sorted(games.rejected_events(spark, small_dir).collect()) != []
    assert exports.count() == players.load_player_exports(spark, small_dir).count() > 0


def test_a_table_changes_over_to_other_columns(spark, tmp_dir):
    sinks.ensure_database(spark, "switched", f"{tmp_dir}/switched")
    folders = [f"{tmp_dir}/{k}" for k in range(3)]
    for folder, rows in zip(folders, (spark.range(2), spark.range(3), spark.range(4).selectExpr("id", "'x' AS other"))):
        rows.write.parquet(folder)
        sinks.switch_table(spark, "`switched`.`t`", folder)
        assert sorted(spark.table("switched.t").collect()) == sorted(rows.collect())
    assert [spark.read.parquet(f).count() for f in folders] == [2, 3, 4]

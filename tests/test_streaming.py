import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from scoreflow.plans.games import clean_team_score, mean_session_length
from scoreflow.streaming.leaderboard import latest_panes, panes, run_leader_board, team_rows
from scoreflow.streaming.text import newest_counts, run_word_counts_per_file

SCHEMA = "msg_id BIGINT, publish_time TIMESTAMP, payload BINARY"
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def land(spark, folder, name, rows):
    """Writes made-up bus messages (msg_id, publish minute, payload) as one landed file."""
    data = [(m, T0 + dt.timedelta(minutes=p), bytearray(b)) for m, p, b in rows]
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def stream(spark, folder):
    return spark.readStream.schema(SCHEMA).parquet(os.path.join(folder, "*"))


def payload(minute, score, user="u", team="t"):
    ms = int((T0 + dt.timedelta(minutes=minute)).timestamp() * 1000)
    return f"{user},{team},{score},{ms}".encode()


def ids(spark, root):
    return sorted(r.msg_id for r in spark.read.parquet(f"{root}/messages").collect())


def rerun_last_batch(root):
    """Makes the next start repeat the newest micro-batch, as after a crash before its commit."""
    commits = os.path.join(root, "checkpoint", "commits")
    newest = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (newest, f".{newest}.crc"):
        os.remove(os.path.join(commits, name))


def test_leader_board_lateness_and_retries(spark, tmp_dir):
    # One team; each batch lands one event (event minute, score), published at the given minute.
    batches = [(10, 1, 11), (20, 2, 170), (21, 4, 179), (22, 8, 180), (70, 16, 200)]
    root = f"{tmp_dir}/board"
    for i, (minute, score, published) in enumerate(batches):
        land(spark, f"{tmp_dir}/in", f"{i:02d}", [(i, published, payload(minute, score))])
        run_leader_board(stream(spark, f"{tmp_dir}/in"), root)
    # Hour 00:00 closes to late data at 03:00: the 8 published at 03:00 counts for the user only.
    for _ in range(2):
        teams = {r.window_start: r.total_score for r in team_rows(spark, root).collect()}
        assert teams == {"2026-03-02 00:00:00.000": 7, "2026-03-02 01:00:00.000": 16}
        assert [r.total_score for r in latest_panes(spark, f"{root}/leader_board_users", "user STRING").collect()] == [31]
        panes = spark.read.parquet(f"{root}/leader_board_teams").where(F.col("window_ms") % 86_400_000 == 0)
        assert sorted(r.total_score for r in panes.collect()) == [1, 3, 7]
        rerun_last_batch(root)
        run_leader_board(stream(spark, f"{tmp_dir}/in"), root)


def test_panes_of_a_live_board(spark):
    hour = [(10, 1, 11), (12, 2, 13), (14, 4, 59.5), (20, 8, 60), (21, 16, 69), (22, 32, 71), (23, 64, 180)]
    rows = [("t", 0, score, int((T0 + dt.timedelta(minutes=m)).timestamp() * 1000), T0 + dt.timedelta(minutes=p)) for m, score, p in hour]
    events = spark.createDataFrame(rows, "team string, msg_id int, score long, event_ms long, publish_time timestamp")
    minute = (F.unix_millis("pane_time") - int(T0.timestamp() * 1000)) / 60_000
    got = panes(events).select("timing", minute.cast("int"), "total_score").orderBy("pane_time").collect()
    assert [tuple(r) for r in got] == [("early", 15, 3), ("on_time", 60, 7), ("late", 70, 31), ("late", 80, 63)]


def test_an_hour_ends_on_a_quiet_board(spark, tmp_dir):
    """Time passes without messages, and every team gets one pane that is on time."""
    def tick(name, minute):
        spark.createDataFrame([(T0 + dt.timedelta(minutes=minute),)], "timestamp timestamp").coalesce(1).write.parquet(f"{tmp_dir}/ticks/{name}")

    root = f"{tmp_dir}/board"
    land(spark, f"{tmp_dir}/in", "0", [(1, 10, payload(9, 1)), (2, 11, payload(9, 2, team="s"))])
    tick("0", 12)
    for k, minute in enumerate([30, 61, 90, 200], 1):
        ticks = spark.readStream.schema("timestamp timestamp").parquet(f"{tmp_dir}/ticks/*")
        run_leader_board(stream(spark, f"{tmp_dir}/in"), root, users=False, ticks=ticks)
        if k == 3:
            rerun_last_batch(root)
            run_leader_board(stream(spark, f"{tmp_dir}/in"), root, users=False, ticks=ticks)
        tick(str(k), minute)
        if minute == 90:
            land(spark, f"{tmp_dir}/in", "1", [(3, 80, payload(59, 4))])
    panes = spark.read.parquet(f"{root}/leader_board_teams").orderBy("batch_id", "team").collect()
    assert [(r.team, r.timing, r.total_score) for r in panes] == [
        ("s", "early", 2), ("t", "early", 1), ("s", "on_time", 2), ("t", "on_time", 1), ("t", "late", 5)]


@pytest.mark.parametrize("job", [clean_team_score, mean_session_length])
def test_batch_jobs_append_to_their_tables(spark, small_dir, job):
    name = f"{job.__name__}_{uuid.uuid4().hex}"
    rows = job(spark, small_dir, table=name).count()
    assert rows and job(spark, small_dir, table=name).count() == rows and spark.table(name).count() == 2 * rows


def test_feed_ingest_resumes_without_repeats(spark, tmp_dir):
    import gzip

    from scoreflow.streaming.feeds import run_ingest_new_feeds

    schema = "path string, modification_time timestamp, length bigint, content binary"

    def land_feed(name, rows):
        # Made-up feed objects, one landed file per call.
        data = [(p, dt.datetime(2024, 1, 2), len(c), bytearray(c)) for p, c in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(tmp_dir, "landing", name))

    good = gzip.compress(b"2024-01-01\nid,name\n1,Ann\n2,Bo\n2\n")
    land_feed("0", [("landing/feeds/p/p_20240101_0.csv.gz", good)])
    def src():
        return spark.readStream.schema(schema).parquet(os.path.join(tmp_dir, "landing", "*"))

    run_ingest_new_feeds(spark, src(), f"{tmp_dir}/rows", f"{tmp_dir}/ck")
    land_feed("1", [("landing/feeds/p/p_20240102_0.csv.gz", good)])
    run_ingest_new_feeds(spark, src(), f"{tmp_dir}/rows", f"{tmp_dir}/ck")
    run_ingest_new_feeds(spark, src(), f"{tmp_dir}/rows", f"{tmp_dir}/ck")
    rows = spark.read.parquet(f"{tmp_dir}/rows")
    got = sorted((r.path.split("_")[1], r.row_number, r.valid, r.verdict) for r in rows.collect())
    assert got == [("20240101", 1, True, "valid"), ("20240101", 2, True, "valid"),
                   ("20240102", 1, False, "invalid"), ("20240102", 2, False, "invalid")]


def test_newest_version_of_a_stem(spark, tmp_dir):
    schema = "file_name string, line_no bigint, value string, landed_at timestamp"
    t0 = dt.datetime(2026, 3, 2)
    later = t0 + dt.timedelta(hours=1)
    landings = [
        [("a.txt", 1, "x y x", t0), ("b.txt", 1, "q", t0), ("c.txt", 1, "gone", t0), ("007.txt", 1, "bond", t0), ("2026.txt", 1, "n", t0)],
        [("a.v2.txt", 1, "z", later), ("b.old.txt", 1, "old", t0 - dt.timedelta(days=1)), ("c.txt", 1, " - ", later)],
        [("a.v2.txt", 2, "z é", later), (".txt", 1, "no stem", later)],  # the rest of a version
    ]
    for k, rows in enumerate(landings):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(tmp_dir, "landing", str(k)))
        lines = spark.readStream.schema(schema).parquet(os.path.join(tmp_dir, "landing", "*"))
        run_word_counts_per_file(lines, f"{tmp_dir}/words")
    got = sorted((r.stem, r.word, r["count"]) for r in newest_counts(spark, f"{tmp_dir}/words").collect())
    assert got == [("007", "bond", 1), ("2026", "n", 1), ("a", "z", 2), ("a", "é", 1), ("b", "q", 1)]


def test_feeds_landing_in_a_folder(spark, tmp_dir):
    import gzip

    from scoreflow.streaming.feeds import landed_objects, run_ingest_new_feeds

    folder = os.path.join(tmp_dir, "landing", "feeds", "p")
    os.makedirs(folder)
    for day in (1, 2):  # made-up feed files, one before each run
        with open(os.path.join(folder, f"p_2024010{day}_0.csv.gz"), "wb") as f:
            f.write(gzip.compress(b"2024-01-01\nid,name\n1,Ann\n1\n"))
        run_ingest_new_feeds(spark, landed_objects(spark, os.path.join(tmp_dir, "landing")), f"{tmp_dir}/rows", f"{tmp_dir}/ck")
    assert sorted((r.row_number, r.valid) for r in spark.read.parquet(f"{tmp_dir}/rows").collect()) == [(1, False), (1, True)]


def test_tables_stored_as_folders_are_ingested(spark, small_dir, tmp_dir):
    from scoreflow.plans.feeds import feed_files, ingest_feed
    from scoreflow.streaming.feeds import ingest_new_feeds

    files = feed_files(spark, small_dir)
    files.repartition(3).write.parquet(f"{tmp_dir}/several/feed_files.parquet")
    files.where("false").write.parquet(f"{tmp_dir}/none/feed_files.parquet")

    def rows(df):
        return sorted((r.path, r.row_number, r.valid, sorted(r.fields.items())) for r in df.collect())

    want = rows(ingest_feed(spark, small_dir))
    assert want and rows(ingest_new_feeds(spark, f"{tmp_dir}/several")) == want == rows(ingest_new_feeds(spark, small_dir))
    assert rows(ingest_new_feeds(spark, f"{tmp_dir}/none")) == []


def test_words_of_a_table_stored_as_a_folder(spark, tmp_dir):
    from scoreflow.streaming.text import live_word_counts

    lines = spark.createDataFrame([("a b a",), ("b é",), ("A",), ("- ",)], "value string")
    lines.repartition(3).write.parquet(f"{tmp_dir}/several/text_lines.parquet")
    lines.where("false").write.parquet(f"{tmp_dir}/none/text_lines.parquet")
    got = {r.word: r["count"] for r in live_word_counts(spark, f"{tmp_dir}/several").collect()}
    assert got == {"a": 2, "b": 2, "é": 1, "A": 1}
    assert live_word_counts(spark, f"{tmp_dir}/none").collect() == []

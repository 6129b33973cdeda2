import glob
import os

from scoreflow.plans import games, text


def read_lines(folder, pattern="part-*"):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, pattern))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_text_writers(spark, small_dir, tmp_dir):
    games.run_user_score(spark, small_dir, f"{tmp_dir}/users")
    users = {r.user: r.total_score for r in games.user_score(spark, small_dir).collect()}
    lines = read_lines(f"{tmp_dir}/users")
    assert sorted(lines) == sorted(f"user: {u}, total_score: {n}" for u, n in users.items())

    text.run_wordcount_letters_only(spark, small_dir, f"{tmp_dir}/letters")
    counts = {r.word: r["count"] for r in text.wordcount_letters_only(spark, small_dir).collect()}
    assert sorted(read_lines(f"{tmp_dir}/letters")) == sorted(f"{w}\t{n}" for w, n in counts.items())

    text.run_wordcount_word_chars(spark, small_dir, f"{tmp_dir}/chars")
    counts = {r.word: r["count"] for r in text.wordcount_word_chars(spark, small_dir).collect()}
    assert sorted(read_lines(f"{tmp_dir}/chars")) == sorted(f"{w}: {n}" for w, n in counts.items())

    text.run_wordcount_first_run(spark, small_dir, f"{tmp_dir}/csv")
    parts = glob.glob(f"{tmp_dir}/csv/part-*.csv")
    assert len(parts) == 1
    back = spark.read.csv(f"{tmp_dir}/csv", schema="word string, count bigint")
    want = {r.word: r["count"] for r in text.wordcount_first_run(spark, small_dir).collect()}
    assert {r.word: r["count"] for r in back.collect()} == want


def test_hourly_append(spark, small_dir, tmp_dir):
    from scoreflow.sinks import ensure_database

    ensure_database(spark, "boards", os.path.join(tmp_dir, "boards"))
    games.run_hourly_team_score(spark, small_dir, "boards.leader_board", *games.SECOND_WEEK)
    games.run_hourly_team_score(spark, small_dir, "boards.leader_board", *games.SECOND_WEEK)
    table = spark.table("boards.leader_board")
    assert table.columns == ["team", "total_score", "window_start"]
    assert table.count() == 2 * games.hourly_team_score_second_week(spark, small_dir).count()

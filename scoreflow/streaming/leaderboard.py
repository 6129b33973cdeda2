"""The live leaderboard: team totals per hour revised by late data, and running all-time user totals.

Every micro-batch stores the sums of its own new events. A pane is the total of a key over all batches so far; it is
appended for the keys that the batch has changed, and for all teams of an hour when that hour ends, be there news or
not. A retried batch replaces its own sums and panes, so nothing counts twice, and readers take the newest pane of a
key and never sum panes.

Lateness is judged by arrival: an event counts for its hour only if the bus accepted it before the hour's end plus
the allowed lateness. That needs only the row, so it is exact on every replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.common import format_instant, window_number
from ..operators.scoring import HOUR_MS, MINUTE_MS, with_window
from ..session import stage
from .common import latest_per_key, read_batches, run_dir, table_stream, write_batch
from .events import News, Progress, clock, parsed, run_messages, store_events, store_progress
from .store import HourlySums, RunningSums, summed

TEAM_KEYS, USER_KEYS = "team STRING, window_ms BIGINT", "user STRING"
LATENESS_MS = 120 * MINUTE_MS


def accepted_for_team_board(events: DataFrame, width_ms: int = HOUR_MS, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Events with their window, without those that arrived after its end plus the allowed lateness."""
    return with_window(events, width_ms).where(F.unix_millis("publish_time") < F.col("window_ms") + F.lit(width_ms + lateness_ms))


def append_team_panes(events: DataFrame, root: str, progress: Progress) -> None:
    """Appends a pane for every team and hour that the batch's events change, and for all teams of the hours that end now.

    ``timing`` is ``early`` until the hour ends, ``on_time`` for the pane of its end, and ``late`` after that.
    """
    spark, batch_id = events.sparkSession, progress.batch_id
    hour = window_number(F.col("window_ms"), HOUR_MS).alias("hour")
    own = accepted_for_team_board(events).groupBy(hour, "team").agg(F.try_sum("score").alias("total_score"))
    own = stage(own, "team-sums")
    changed = [r["hour"] for r in own.select("hour").distinct().collect()]
    store, ended = HourlySums(spark, f"{root}/team_sums", "team STRING", "total_score"), progress.passed(HOUR_MS)
    earlier = store.read({*changed, *ended}, batch_id)
    if changed:
        store.add(own, changed, batch_id)
    totals = own if earlier is None else summed(earlier.unionByName(own), ["hour", "team"], ["total_score"])
    news = totals.join(own.select("hour", "team", F.lit(True).alias("changed")), ["hour", "team"], "left")
    end = (F.col("hour") + 1) * HOUR_MS
    due = F.lit(progress.before_ms).isNull() | (end > F.lit(progress.before_ms))
    timing = F.when(end > F.lit(progress.now_ms), "early").when(due, "on_time").otherwise("late")
    panes = news.withColumn("timing", timing).where("changed OR timing = 'on_time'").select(
        "team", (F.col("hour") * HOUR_MS).alias("window_ms"), "total_score", "timing", format_instant(F.current_timestamp()).alias("processing_time"))
    write_batch(panes, f"{root}/leader_board_teams", batch_id)


def append_user_panes(events: DataFrame, root: str, batch_id: int) -> None:
    """Appends the new all-time total of every user with news."""
    store = RunningSums(events.sparkSession, f"{root}/user_sums", USER_KEYS, "total_score")
    own = stage(events.groupBy("user").agg(F.try_sum("score").alias("total_score")), "user-sums")
    store.add(own, batch_id)
    panes = store.of(own.select("user"), batch_id).withColumn("processing_time", format_instant(F.current_timestamp()))
    write_batch(panes, f"{root}/leader_board_users", batch_id)


def run_leader_board(
    messages: DataFrame, root: str, teams: bool = True, users: bool = True, every: str | None = None, ticks: DataFrame | None = None
) -> StreamingQuery:
    """One parsed stream feeding ``leader_board_teams`` and ``leader_board_users`` in ``root``.

    Live, ``every`` sets how often panes appear: early ones, then the one after the hour's end, then late updates. The clock,
    or the stream ``ticks`` in its place, ends an hour even if there are no more messages.
    """
    def on_new(news: News) -> None:
        events = store_events(news, root)
        if teams:
            append_team_panes(events, root, store_progress(news, root))
        if users:
            append_user_panes(events, root, news.batch_id)

    return run_messages(messages, root, on_new, every, clock(messages.sparkSession) if every and ticks is None else ticks, parsed)


def latest_panes(spark: SparkSession, path: str, keys: str) -> DataFrame:
    """The newest pane of every key."""
    panes = read_batches(spark, path, f"{keys}, total_score BIGINT, processing_time STRING, batch_id BIGINT")
    return latest_per_key(panes, [k.split()[0] for k in keys.split(", ")])


def team_rows(spark: SparkSession, root: str) -> DataFrame:
    window = format_instant(F.timestamp_millis("window_ms")).alias("window_start")
    return latest_panes(spark, f"{root}/leader_board_teams", TEAM_KEYS).select("team", "total_score", window, "processing_time")


def leaderboard_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "leaderboard-teams")
    run_leader_board(table_stream(spark, data_dir, "game_events"), root, users=False)
    return team_rows(spark, root)


def leaderboard_users(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "leaderboard-users")
    run_leader_board(table_stream(spark, data_dir, "game_events"), root, teams=False)
    return latest_panes(spark, f"{root}/leader_board_users", USER_KEYS).select("user", "total_score", "processing_time")


def leader_board(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "leader-board")
    run_leader_board(table_stream(spark, data_dir, "game_events"), root)
    return team_rows(spark, root)


def panes(events: DataFrame, early_ms: int = 5 * MINUTE_MS, late_ms: int = 10 * MINUTE_MS) -> DataFrame:
    """Every pane of a team's hour, as a board that fires on time would show it.

    Before the hour ends a pane appears every ``early_ms`` if there is news, one appears at its end, and after that
    one every ``late_ms`` with late events. ``total_score`` is the total up to that pane.
    """
    published, end = F.unix_millis("publish_time"), F.col("window_ms") + F.lit(HOUR_MS)
    due = published - F.pmod(published, F.lit(early_ms)) + F.lit(early_ms)
    late = published - end
    at = F.when(published >= end, end + late - F.pmod(late, F.lit(late_ms)) + F.lit(late_ms)).otherwise(F.least(due, end))
    sums = accepted_for_team_board(events).withColumn("pane_ms", at).groupBy("team", "window_ms", "pane_ms").agg(F.try_sum("score").alias("score"))
    so_far = Window.partitionBy("team", "window_ms").orderBy("pane_ms")
    return sums.select(
        "team", format_instant(F.timestamp_millis("window_ms")).alias("window_start"),
        F.when(F.col("pane_ms") < end, "early").when(F.col("pane_ms") == end, "on_time").otherwise("late").alias("timing"),
        F.timestamp_millis("pane_ms").alias("pane_time"), F.try_sum("score").over(so_far).alias("total_score"))


def team_score_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..plans.games import events

    return panes(events(spark, data_dir))

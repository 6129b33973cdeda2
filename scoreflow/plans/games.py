"""Batch jobs over the game-event bus log (table ``game_events``: msg_id, publish_time, payload)."""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.common import format_instant, format_instant_millis, parse_minute
from ..functions.events import event_time, parse_columns, rows_where
from ..operators import events as ev
from ..operators import scoring as sc
from ..operators import sessions as ss
from ..session import run_database, scratch_path, stage, use_utc
from ..sinks import append_table, replace_table, write_text
from ..sources.files import scan_text
from ..sources.tables import read_table
from ..streaming.game_stats import clean_totals, mean_lengths

log = logging.getLogger(__name__)

DEFAULT_START_MIN = "1970-01-01-00-00"
DEFAULT_STOP_MIN = "2100-01-01-00-00"
SECOND_WEEK = ("2026-03-09-00-00", "2026-03-16-00-00")
TEAM_LATENESS_MS = 120 * sc.MINUTE_MS
SESSION_WINDOW_MS = 30 * sc.MINUTE_MS


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "game_events")


def events(spark: SparkSession, data_dir: str, keep=("publish_time",)) -> DataFrame:
    """Typed, deduplicated events: msg_id, user, team, score, event_ms, event_time (+ ``keep``)."""
    return ev.valid_events(messages(spark, data_dir), keep=keep)


def read_typed_events(spark: SparkSession, path: str) -> DataFrame:
    """Typed events written by the streaming parse job (``streaming.events.run_parse``), in the shape the
    scoring operators take. Filters on ``event_time`` reach this Parquet scan, so a job over a time
    range reads only the matching row groups instead of parsing the whole bus log."""
    use_utc(spark)
    return spark.read.parquet(path).withColumn("event_ms", F.unix_millis("event_time"))


def staged_events(spark: SparkSession, data_dir: str, keep=("publish_time",)) -> DataFrame:
    """The typed events written once to the shared work folder, for jobs that read them in several
    branches (totals, means, and the events they filter): the log is scanned and parsed once."""
    return stage(events(spark, data_dir, keep).drop("event_time"), "typed-events").withColumn(
        "event_time", F.timestamp_millis("event_ms")
    )


# ---------------------------------------------------------------- parsing and quarantine


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per parsable message."""
    return events(spark, data_dir, keep=()).select(*ev.EVENT_COLUMNS)


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that is not a game event, once, with its raw bytes."""
    return ev.rejected_messages(messages(spark, data_dir))


def count_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.parse_error_counts(messages(spark, data_dir))


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.decoded_messages(messages(spark, data_dir))


def preview_events(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` lowest message ids with their raw payloads: a repeatable first look at the log.

    Taking the lowest ``m`` rows is a per-task top-m plus a small merge, so the log is never shuffled.
    Redelivered copies can crowd the first ``m`` rows, so ``m`` grows until it holds ``n`` distinct ids
    or the whole log; only a distinct count reaches the driver.
    """
    log = messages(spark, data_dir).select("msg_id", "publish_time", "payload")
    m = n * 2
    while True:
        head = log.orderBy("msg_id").limit(m)
        got = head.agg(F.count_distinct("msg_id").alias("ids"), F.count(F.lit(1)).alias("rows")).first()
        if got["ids"] >= n or got["rows"] < m:
            return head.dropDuplicates(["msg_id"]).orderBy("msg_id").limit(n)
        m *= 4


# ---------------------------------------------------------------- scoring


def user_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score per user over all time and teams."""
    return sc.sum_by_key(events(spark, data_dir, keep=()), "user")


def user_score_lines(scores: DataFrame) -> DataFrame:
    """'user: <user>, total_score: <n>' text lines."""
    return scores.select(F.format_string("user: %s, total_score: %d", "user", "total_score").alias("value"))


def hourly_team_score(spark: SparkSession, data_dir: str, start_min: str = DEFAULT_START_MIN,
                      stop_min: str = DEFAULT_STOP_MIN, window_minutes: int = 60) -> DataFrame:
    """Team totals per fixed window for events strictly inside (start_min, stop_min), UTC."""
    kept = sc.filter_time_range(events(spark, data_dir, keep=()), parse_minute(start_min), parse_minute(stop_min))
    totals = sc.team_window_totals(kept, window_minutes * sc.MINUTE_MS)
    return sc.format_window_start(totals).select("team", "total_score", "window_start")


def hourly_team_score_second_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly team totals for the second week of March 2026, appended to a new leader board."""
    return run_hourly_team_score(spark, data_dir, None, *SECOND_WEEK)


def filter_time_range(spark: SparkSession, data_dir: str, start_min: str = SECOND_WEEK[0],
                      stop_min: str = SECOND_WEEK[1]) -> DataFrame:
    """Valid events strictly between two instants."""
    kept = sc.filter_time_range(events(spark, data_dir, keep=()), parse_minute(start_min), parse_minute(stop_min))
    return kept.select(*ev.EVENT_COLUMNS)


def user_team_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose events name two or more distinct team texts."""
    e = events(spark, data_dir, keep=())
    return (
        e.groupBy("user")
        .agg(F.sort_array(F.collect_set("team")).alias("teams"), F.count(F.lit(1)).alias("events"))
        .where(F.size("teams") >= 2)
    )


def team_hour_rank(spark: SparkSession, data_dir: str, podium: int = 3) -> DataFrame:
    """Teams ranked within each hour by total score; ranks up to ``podium``, ties share a rank."""
    totals = sc.team_window_totals(events(spark, data_dir, keep=()))
    ranked = totals.withColumn("rank", sc.rank_within(totals, "window_ms").cast("int"))
    return ranked.where(F.col("rank") <= podium).select(
        F.timestamp_millis("window_ms").alias("window_start"), "team", "total_score", "rank"
    )


def top_users_overall(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    totals = sc.sum_by_key(events(spark, data_dir, keep=()), "user")
    top = sc.top_n(totals, n, [F.col("total_score").desc(), F.col("user").asc()])
    return top.select("rank", "user", "total_score")


def active_users_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    e = sc.with_window(events(spark, data_dir, keep=()))
    return e.groupBy("team", "window_start").agg(
        F.count_distinct("user").alias("active_users"), F.count(F.lit(1)).alias("events")
    )


def approx_active_users_per_hour(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per team and hour: fixed-size sketches merge map-side."""
    e = sc.with_window(events(spark, data_dir, keep=()))
    return e.groupBy("team", "window_start").agg(
        F.approx_count_distinct("user", rsd).cast("double").alias("approx_users"),
        F.count(F.lit(1)).alias("events"),
    )


def delivery_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and p99 of publish_time - event_time per hour of arrival."""
    e = events(spark, data_dir, keep=("publish_time",))
    e = e.withColumn("lag_ms", F.unix_millis("publish_time") - F.col("event_ms")).withColumn(
        "window_ms", sc.window_start_ms(F.unix_millis("publish_time"))
    )
    q = F.percentile_approx("lag_ms", [0.5, 0.99], accuracy)
    return (
        e.groupBy("window_ms")
        .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
        .select(
            F.timestamp_millis("window_ms").alias("window_start"),
            "events",
            F.col("q")[0].cast("double").alias("lag_p50_ms"),
            F.col("q")[1].cast("double").alias("lag_p99_ms"),
        )
    )


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    e = events(spark, data_dir, keep=()).withColumn("day", F.to_date("event_time"))
    return e.groupBy("user", "day").agg(F.count(F.lit(1)).alias("events"), F.try_sum("score").alias("total_score"))


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many players of each cohort (by first active day) are active on each later day.

    Days are those of arrival at the bus, as players' clocks can be wrong.
    """
    days = stage(events(spark, data_dir).select("user", F.to_date("publish_time").alias("day")).distinct(), "active-days")
    first = days.groupBy("user").agg(F.min("day").alias("cohort_day"))
    active = days.join(first, "user").groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_n")).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("day_n") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("users") / F.col("cohort_size"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, nulls, distinct values, min and max (as text) of user, team, score and event_time.

    Every distinct value is counted first, strings as text and the others as numbers, so that no task sorts or holds
    the events themselves once for each column.
    """
    columns = {  # name: (kind, value, text of a value of that kind)
        "user": ("text", F.col("user"), lambda x: x),
        "team": ("text", F.col("team"), lambda x: x),
        "score": ("number", F.col("score"), lambda x: x.cast("string")),
        "event_time": ("number", F.unix_micros("event_time"), lambda x: format_instant_millis(F.timestamp_micros(x))),
    }
    none = {"text": F.lit(None).cast("string"), "number": F.lit(None).cast("bigint")}
    values = [
        F.struct(F.lit(name).alias("column_name"), *[c.alias(k) for k, c in (none | {kind: value}).items()])
        for name, (kind, value, _) in columns.items()
    ]
    e = events(spark, data_dir, keep=())
    counts = e.select(F.inline(F.array(*values))).groupBy("column_name", "text", "number").agg(F.count(F.lit(1)).alias("rows"))
    stats = []
    for name, (kind, _, as_text) in columns.items():
        own = F.col("column_name") == name
        value = F.when(own, F.col(kind))
        stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.coalesce(F.sum(F.when(value.isNotNull(), F.col("rows"))), F.lit(0)).alias("non_null"),
                F.coalesce(F.sum(F.when(own & value.isNull(), F.col("rows"))), F.lit(0)).alias("nulls"),
                F.count(value).alias("distinct_values"),
                as_text(F.min(value)).alias("min_value"),
                as_text(F.max(value)).alias("max_value"),
            )
        )
    return counts.agg(F.array(*stats).alias("s")).select(F.inline("s"))


# ---------------------------------------------------------------- spam


def spammy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = stage(sc.user_window_totals(events(spark, data_dir, keep=())), "user-hour-totals")
    flagged = sc.flag_spammers(totals)
    return flagged.select(F.timestamp_millis("window_ms").alias("window_start"), "user", "total_score", "window_mean")


def events_without_spammers(spark: SparkSession, data_dir: str) -> DataFrame:
    e = sc.with_window(staged_events(spark, data_dir, keep=()))
    spam = sc.spammy_users(e)
    return sc.exclude_spammers(e, spam).select(*ev.EVENT_COLUMNS)


def user_totals_map(spark: SparkSession, data_dir: str) -> DataFrame:
    m = sc.user_totals_map(events(spark, data_dir, keep=()))
    return m.select(F.timestamp_millis("window_ms").alias("window_start"), "user_totals")


def user_team_totals(e: DataFrame, name: str = "user-team-totals") -> DataFrame:
    """Sums per window, user and team, written once: both the spam test and the team totals are made from them."""
    return stage(e.groupBy("window_ms", "user", "team").agg(F.try_sum("score").alias("score")), name)


def spam_share_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and hour: all score, the flagged users' score and the rest."""
    totals = user_team_totals(sc.with_window(events(spark, data_dir, keep=())))
    marked = sc.mark_spam(totals, sc.flag_spammers(sc.sum_by_key(totals, "window_ms", "user")))
    spam = F.when(F.col("is_spam"), F.col("score")).otherwise(F.lit(0))
    return (
        marked.groupBy("team", "window_ms")
        .agg(F.try_sum("score").alias("total_score"), F.try_sum(spam).alias("spam_score"))
        .select(
            "team",
            F.timestamp_millis("window_ms").alias("window_start"),
            "total_score",
            "spam_score",
            F.try_subtract("total_score", "spam_score").alias("clean_score"),
        )
    )


def iterative_spammer_removal(spark: SparkSession, data_dir: str, weight: float = 2.5) -> DataFrame:
    """Repeats the spammer test on the users not yet flagged until a round flags nobody. Every round but the last
    removes a user, so it ends.

    Each round is one distributed pass over the per-(hour, user) totals; only the count of newly
    flagged users reaches the driver. The remaining totals are checkpointed each round so the plan
    does not grow with the number of rounds.
    """
    from ..session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    remaining = sc.user_window_totals(events(spark, data_dir, keep=())).checkpoint()
    flagged_rounds = []
    for rnd in itertools.count(1):
        new = sc.flag_spammers(remaining, weight).select(
            "window_ms", "user", "total_score", F.lit(rnd).alias("round")
        ).checkpoint()
        if new.isEmpty():
            break
        flagged_rounds.append(new)
        remaining = remaining.join(new.select("window_ms", "user"), ["window_ms", "user"], "left_anti").checkpoint()
    if not flagged_rounds:
        schema = "window_start TIMESTAMP, user STRING, total_score BIGINT, round INT"
        return spark.createDataFrame([], schema)
    out = flagged_rounds[0]
    for more in flagged_rounds[1:]:
        out = out.unionByName(more)
    return out.select(
        F.timestamp_millis("window_ms").alias("window_start"), "user", "total_score", F.col("round").cast("int")
    )


def clean_team_score(spark: SparkSession, data_dir: str, window_minutes: int = 60, table: str | None = None) -> DataFrame:
    """Team totals per window without that window's spammers.

    Events count only if they arrived (publish_time) before their window closed; no lateness. The rows are appended
    to ``table``, or without one to a new table game_stats_teams of this run.
    """
    totals = user_team_totals(sc.arrived_in_window(events(spark, data_dir), window_minutes * sc.MINUTE_MS))
    return appended(clean_totals(totals)[1], table, "game_stats_teams")


def appended(rows: DataFrame, table: str | None, name: str, schema: str | None = None) -> DataFrame:
    """``rows`` after appending them to ``table``, or without one to a new table ``name`` of this run."""
    spark = rows.sparkSession
    if table is None:
        table = f"`{run_database(spark, 'game_stats')}`.{name}"
        append_table(rows, table, schema)
        return spark.table(table)
    rows = stage(rows, "appended")
    append_table(rows, table, schema)
    return rows


# ---------------------------------------------------------------- lateness


def late_events(spark: SparkSession, data_dir: str, lateness_minutes: int = 120) -> DataFrame:
    """Events the live team board drops: arrived at or after their hour's end plus the allowance."""
    e = sc.with_window(events(spark, data_dir, keep=("publish_time",)))
    close_ms = F.col("window_ms") + F.lit(sc.HOUR_MS + lateness_minutes * sc.MINUTE_MS)
    late = e.where(F.unix_millis("publish_time") >= close_ms)
    return late.select(
        "msg_id", "team", "event_time", "publish_time",
        format_instant(F.timestamp_millis("window_ms")).alias("window_start"),
    )


def late_event_share(spark: SparkSession, data_dir: str, lateness_minutes: int = 120) -> DataFrame:
    """Per team and hour: valid events, those the live board drops as too late (published at or after
    the hour's end plus the allowance), and their share; for tuning the allowed lateness."""
    e = sc.with_window(events(spark, data_dir, keep=("publish_time",)))
    close_ms = F.col("window_ms") + F.lit(sc.HOUR_MS + lateness_minutes * sc.MINUTE_MS)
    late = F.unix_millis("publish_time") >= close_ms
    out = e.groupBy("team", "window_start").agg(F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late_events"))
    return out.withColumn("late_share", F.col("late_events") / F.col("events"))


# ---------------------------------------------------------------- sessions


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.session_table(events(spark, data_dir, keep=()))


def sessions_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ss.sessions_by_end_window(events(spark, data_dir, keep=()), SESSION_WINDOW_MS)
    return s.groupBy("window_ms").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("duration_s").alias("total_duration_s")
    ).select(F.timestamp_millis("window_ms").alias("window_start"), "sessions", "total_duration_s")


def session_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    s = ss.sessions_by_end_window(events(spark, data_dir, keep=()), SESSION_WINDOW_MS)
    q = F.percentile_approx("duration_s", [0.5, 0.9], accuracy)
    return s.groupBy("window_ms").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q")).select(
        F.timestamp_millis("window_ms").alias("window_start"),
        "sessions",
        F.col("q")[0].cast("double").alias("p50_s"),
        F.col("q")[1].cast("double").alias("p90_s"),
    )


def session_length_by_team(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Mean and approximate quantiles of session length per team and day of a session's first event."""
    at = ss.representable(events(spark, data_dir, keep=())).groupBy("user", "event_ms").agg(
        F.count(F.lit(1)).alias("events"), F.min_by("team", "msg_id").alias("team"))
    points = stage(at, "session-points")
    found = ss.sessions_of_points(points.drop("team")).join(points.select("user", F.col("event_ms").alias("first_ms"), "team"), ["user", "first_ms"])
    length = ss.session_columns()["duration_s"].alias("duration_s")
    rows = found.select("team", F.to_date(F.timestamp_millis("first_ms")).alias("day"), length)
    q = F.percentile_approx("duration_s", [0.5, 0.9], accuracy)
    return rows.groupBy("team", "day").agg(F.count(F.lit(1)).alias("sessions"), F.avg("duration_s").alias("mean_s"), q.alias("q")).select(
        "team", "day", "sessions", "mean_s", F.col("q")[0].cast("double").alias("p50_s"), F.col("q")[1].cast("double").alias("p90_s"))


def mean_session_length(spark: SparkSession, data_dir: str, gap_minutes: int = 5, window_minutes: int = 30,
                        table: str | None = None) -> DataFrame:
    """Mean session length per window of session end, over events that arrived (publish_time) less than one gap
    after they happened. The rows are appended to ``table``, or without one to a new table game_stats_sessions."""
    gap = gap_minutes * sc.MINUTE_MS
    e = ss.representable(events(spark, data_dir))
    accepted = e.where(F.unix_millis("publish_time") < F.col("event_ms") + F.lit(gap))
    return appended(mean_lengths(ss.sessions(accepted, gap), window_minutes * sc.MINUTE_MS, gap), table, "game_stats_sessions")


# ---------------------------------------------------------------- archived files


def file_events(spark: SparkSession, path: str) -> DataFrame:
    """Every line of archived event files with user, team, score, event_ms and ``valid``. Lines have no message id, so
    each one counts, repeats too."""
    use_utc(spark)
    return parse_columns(scan_text(spark, path).select(F.col("value").cast("binary").alias("payload")))


def score_event_files(spark: SparkSession, path: str, start_min: str = DEFAULT_START_MIN, stop_min: str = DEFAULT_STOP_MIN,
                      table: str | None = "leader_board", user_lines: str | None = None) -> DataFrame:
    """Scores archived event files in one run: team totals per hour for events strictly between two minutes.

    The rows are also appended to ``table``, None being a new one. ``user_lines`` names a new folder for the all-time user totals, as lines
    'user: <user>, total_score: <n>'. The number of lines that are no events is logged.
    """
    parsing = Observation("event_lines")
    lines = file_events(spark, path).observe(parsing, F.count_if(~F.col("valid")).alias("num_parse_errors"))
    events = stage(rows_where(lines, "valid", ["user", "team", "score", "event_ms"]), "file-events")
    if user_lines:
        user_score_lines(sc.sum_by_key(events, "user")).write.text(user_lines)
    log.info("%d lines of %s could not be parsed", parsing.get["num_parse_errors"], path)
    kept = sc.filter_time_range(events, parse_minute(start_min), parse_minute(stop_min))
    totals = sc.format_window_start(sc.team_window_totals(kept)).select("team", "total_score", "window_start")
    return appended(totals, table, "leader_board", LEADER_BOARD_SCHEMA)


# ---------------------------------------------------------------- jobs with sinks

LEADER_BOARD_SCHEMA = "team STRING, total_score BIGINT, window_start STRING"
TEAM_HOUR_KEYS = ["team", "window_start"]
EVENT_SCHEMA = "msg_id BIGINT, user STRING, team STRING, score BIGINT, event_time TIMESTAMP"
REJECT_SCHEMA = "msg_id BIGINT, publish_time TIMESTAMP, payload BINARY"


def write_events(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Parses the log once and replaces two tables of ``database`` (by default a new one): ``events`` with the typed
    events, which are returned, and ``rejected_events`` with every other message and its raw bytes.

    The number of messages that could not be parsed, copies included, is logged.
    """
    database = database or run_database(spark, "parsed")
    observed, parsing = ev.observe_parse_errors(messages(spark, data_dir))
    raw = [F.when(~F.col("valid"), F.col(name)).alias(name) for name in ("publish_time", "payload")]
    parsed = stage(observed.select("msg_id", "valid", *raw, "user", "team", "score", "event_ms"), "parsed-messages")
    log.info("%d of %d messages could not be parsed", parsing.get["num_parse_errors"], parsing.get["num_messages"])
    valid = parsed.where("valid").select("msg_id", "user", "team", "score", "event_ms").distinct()
    replace_table(valid.withColumn("event_time", event_time(F.col("event_ms"))), f"`{database}`.events", EVENT_SCHEMA)
    rejected = parsed.where("NOT valid").select("msg_id", "publish_time", "payload").distinct()
    replace_table(rejected, f"`{database}`.rejected_events", REJECT_SCHEMA)
    return spark.table(f"`{database}`.events")


def write_rejected_events(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Replaces ``table``, by default a new one, with every message that is not a game event."""
    table = table or f"`{run_database(spark, 'parsed')}`.rejected_events"
    replace_table(rejected_events(spark, data_dir), table, REJECT_SCHEMA)
    return spark.table(table)


def run_user_score(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Total score per user, also written to ``output`` (by default a new folder) as 'user: <user>, total_score: <n>' lines."""
    scores = stage(user_score(spark, data_dir), "user-scores")
    write_text(user_score_lines(scores), output or scratch_path(spark, "user-score-lines"))
    return scores


def run_hourly_team_score(spark: SparkSession, data_dir: str, table: str | None = "leader_board",
                          start_min: str = DEFAULT_START_MIN, stop_min: str = DEFAULT_STOP_MIN,
                          window_minutes: int = 60) -> DataFrame:
    """The hourly team totals, appended to ``table`` (None: a new one) with exactly its declared columns."""
    totals = hourly_team_score(spark, data_dir, start_min, stop_min, window_minutes)
    return appended(totals, table, "leader_board", LEADER_BOARD_SCHEMA)


def store_team_scores(events: DataFrame, path: str, batch_name: str) -> None:
    """Stores one batch's team totals per hour under its name; running the batch again replaces them."""
    totals = sc.format_window_start(sc.team_window_totals(events)).select("team", "window_start", "total_score", F.lit(batch_name).alias("batch"))
    totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def team_scores(spark: SparkSession, path: str) -> DataFrame:
    """Team totals per hour over all batches stored in ``path``."""
    stored = spark.read.schema("team STRING, window_start STRING, total_score BIGINT, batch STRING").parquet(path)
    return sc.sum_totals(stored, *TEAM_HOUR_KEYS).select("team", "total_score", "window_start")


def upsert_team_scores(spark: SparkSession, data_dir: str, split_at: str = "2026-03-16 00:00:00") -> DataFrame:
    """Stores the log in two batches (published before ``split_at`` UTC, then the rest), the second one twice, which
    changes nothing, and returns the totals."""
    path = scratch_path(spark, "team-hour-scores")
    ev = events(spark, data_dir, keep=("publish_time",))
    early = F.col("publish_time") < F.to_timestamp(F.lit(split_at))
    for name, batch in (("before", ev.where(early)), ("after", ev.where(~early)), ("after", ev.where(~early))):
        store_team_scores(batch, path, name)
    return team_scores(spark, path)

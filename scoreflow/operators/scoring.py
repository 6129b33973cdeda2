"""Score aggregation over typed events: totals per key, per window, ranks and spam filtering.

All aggregations are built-in ``groupBy().agg`` so Spark combines map-side before the shuffle:
a single user holding a large share of the events costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.common import floor_to, format_instant, has_windows

HOUR_MS = 3_600_000
MINUTE_MS = 60_000


def window_start_ms(ms: Column, width_ms: int = HOUR_MS) -> Column:
    return floor_to(ms, width_ms)


def with_window(events: DataFrame, width_ms: int = HOUR_MS, col: str = "event_ms") -> DataFrame:
    """Adds ``window_ms`` (epoch-aligned, half-open fixed window) and ``window_start`` TIMESTAMP.

    An event whose time lies beyond what a timestamp can hold (a broken clock) is in no window.
    """
    return events.where(has_windows(F.col(col))).withColumn("window_ms", window_start_ms(F.col(col), width_ms)).withColumn(
        "window_start", F.timestamp_millis(F.col("window_ms"))
    )


def arrived_in_window(events: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Events with their window that the bus accepted before it ended."""
    return with_window(events, width_ms).where(F.unix_millis("publish_time") < F.col("window_ms") + F.lit(width_ms))


def filter_time_range(events: DataFrame, start_ms: int, stop_ms: int) -> DataFrame:
    """Keeps ``start < event_time < stop``; an event exactly on either bound is dropped."""
    return events.where((F.col("event_ms") > F.lit(start_ms)) & (F.col("event_ms") < F.lit(stop_ms)))


def sum_by_key(events: DataFrame, *keys: str) -> DataFrame:
    """``total_score`` per key; NULL for a key whose total has over 64 bits."""
    return events.groupBy(*keys).agg(F.try_sum("score").alias("total_score"))


def sum_totals(parts: DataFrame, *keys: str) -> DataFrame:
    """``total_score`` per key from partial totals."""
    return parts.groupBy(*keys).agg(F.try_sum("total_score").alias("total_score"))


def team_window_totals(events: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """team, window_ms, total_score."""
    return sum_by_key(with_window(events, width_ms), "team", "window_ms")


def format_window_start(df: DataFrame) -> DataFrame:
    return df.withColumn("window_start", format_instant(F.timestamp_millis(F.col("window_ms"))))


def user_window_totals(events: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """window_ms, user, total_score summed across teams."""
    return sum_by_key(with_window(events, width_ms), "window_ms", "user")


def flag_spammers(user_totals: DataFrame, weight: float = 2.5) -> DataFrame:
    """Users whose window total exceeds ``weight`` times that window's mean user total.

    The mean is over all users of the window, flagged ones included; the test is strict and in
    doubles. The per-window means are one row per window, joined back on the window key; adaptive
    execution broadcasts them once their real size is known, so the user totals are not shuffled again.
    """
    means = user_totals.groupBy("window_ms").agg(F.avg("total_score").alias("window_mean"))
    return (
        user_totals.join(means, "window_ms")
        .where(F.col("total_score").cast("double") > F.col("window_mean") * F.lit(weight))
        .select("window_ms", "user", "total_score", "window_mean")
    )


def spammy_users(events: DataFrame, weight: float = 2.5, width_ms: int = HOUR_MS) -> DataFrame:
    return flag_spammers(user_window_totals(events, width_ms), weight)


def exclude_spammers(events: DataFrame, spammers: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Drops a flagged user's events in the flagged window only (left anti join on window and user)."""
    keyed = events if "window_ms" in events.columns else with_window(events, width_ms)
    return keyed.join(spammers.select("window_ms", "user"), ["window_ms", "user"], "left_anti")


def mark_spam(events: DataFrame, spammers: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Adds ``is_spam``: the event's (window, user) is flagged."""
    keyed = events if "window_ms" in events.columns else with_window(events, width_ms)
    flags = spammers.select("window_ms", "user", F.lit(True).alias("is_spam"))
    return keyed.join(flags, ["window_ms", "user"], "left").withColumn(
        "is_spam", F.coalesce(F.col("is_spam"), F.lit(False))
    )


def user_totals_map(events: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """One ``user -> total`` map per window, keys in code-point order."""
    totals = user_window_totals(events, width_ms)
    return totals.groupBy("window_ms").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("user", "total_score")))).alias("user_totals")
    )


def rank_within(df: DataFrame, partition: str, score: str = "total_score") -> Column:
    """1 + number of rows of the partition with a strictly higher score (ties share a rank)."""
    return F.rank().over(Window.partitionBy(partition).orderBy(F.col(score).desc()))


def top_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """First ``n`` rows in ``order`` with rank 1..n. Spark plans this as TakeOrderedAndProject: each
    task keeps its own top n and only those reach the final merge."""
    ranked = df.orderBy(*order).limit(n)
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))

"""Game events: message dedupe, parsing, quarantine and the parse-error metric.

Bus messages are ``(msg_id, publish_time, payload)``. The bus delivers at least once, so a message
can appear several times as an exact copy with the same ``msg_id``; every job counts it once.

Parsing is a narrow projection. Dedupe happens *after* parsing and projection, so the one shuffle
it costs (hash on ``msg_id``, which is uniformly spread and never skewed) carries only the few typed
columns a job needs, not the raw payload bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.events import decode_utf8, event_time, parse_columns, rows_where

EVENT_COLUMNS = ["msg_id", "user", "team", "score", "event_time"]


def with_parsed(messages: DataFrame) -> DataFrame:
    """Adds user, team, score, event_ms and the ``valid`` flag to each message."""
    return parse_columns(messages)


def valid_events(messages: DataFrame, keep=("publish_time",), dedupe: bool = True) -> DataFrame:
    """Typed events of the parsable messages, one row per ``msg_id``.

    Columns: msg_id, user, team, score, event_ms, event_time plus any of ``keep``.

    Copies of a message are identical rows, so the dedupe is a ``distinct`` over the few typed columns:
    a hash aggregate with no buffers, combined map-side before its shuffle.
    """
    parsed = rows_where(with_parsed(messages), "valid", ["msg_id", *keep, "user", "team", "score", "event_ms"])
    if dedupe:
        parsed = parsed.distinct()
    return parsed.withColumn("event_time", event_time(F.col("event_ms")))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not a game event, once per ``msg_id``, with their raw bytes."""
    parsed = with_parsed(messages).withColumn("invalid", ~F.col("valid"))
    return rows_where(parsed, "invalid", ["msg_id", "publish_time", "payload"]).distinct()


def parse_error_counts(messages: DataFrame) -> DataFrame:
    """One row: num_parse_errors, num_valid, num_messages over distinct ``msg_id``."""
    flagged = (
        with_parsed(messages)
        .select("msg_id", F.col("valid").alias("ok"))
        .distinct()
    )
    return flagged.agg(
        F.count_if(~F.col("ok")).alias("num_parse_errors"),
        F.count_if(F.col("ok")).alias("num_valid"),
        F.count(F.lit(1)).alias("num_messages"),
    )


def observe_parse_errors(messages: DataFrame, name: str = "event_parsing") -> tuple[DataFrame, Observation]:
    """Attaches the ``num_parse_errors`` job metric to a pass over the parsed messages.

    The metric is read from the returned Observation once an action on the DataFrame has run;
    it counts rows (copies included), which is what a streaming job sees message by message.
    """
    obs = Observation(name)
    observed = with_parsed(messages).observe(
        obs,
        F.count_if(~F.col("valid")).alias("num_parse_errors"),
        F.count(F.lit(1)).alias("num_messages"),
    )
    return observed, obs


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Per distinct ``msg_id``: utf8_ok and the exact decoded text (NULL when not UTF-8)."""
    text = decode_utf8(F.col("payload"))
    return messages.select("msg_id", text.isNotNull().alias("utf8_ok"), text.alias("text")).distinct()


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each message once, with its publish time and raw payload."""
    return messages.select("msg_id", "publish_time", "payload").distinct()

"""Decoding and parsing of game-event bus payloads.

A payload is UTF-8 text holding one CSV record ``user,team,score,timestamp_ms[,readable_time...]``
with double-quote quoting and doubled-quote escapes. It is valid when it decodes, has at least four
fields, and the third and fourth are integers within 64 bits (white space around them ignored).
User and team are kept verbatim; an empty one becomes ''. Further fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import first_fields, millis_to_timestamp, strict_long

_FIELDS = "f1 STRING, f2 STRING, f3 STRING, f4 STRING"
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}


def decode_utf8(payload: Column) -> Column:
    """Text of the bytes, or NULL when they are not valid UTF-8 (an empty payload gives '')."""
    text = payload.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_payload(payload: Column) -> Column:
    """STRUCT<user, team, score BIGINT, event_ms BIGINT>, or NULL for a payload that is not a game event."""
    text = decode_utf8(payload)
    rec = F.from_csv(first_fields(text, 4), _FIELDS, _CSV_OPTIONS)
    score = strict_long(rec["f3"])
    event_ms = strict_long(rec["f4"])
    parsed = F.struct(
        F.coalesce(rec["f1"], F.lit("")).alias("user"),
        F.coalesce(rec["f2"], F.lit("")).alias("team"),
        score.alias("score"),
        event_ms.alias("event_ms"),
    )
    return F.when(text.isNotNull() & score.isNotNull() & event_ms.isNotNull(), parsed)


def event_time(event_ms: Column) -> Column:
    return millis_to_timestamp(event_ms)


def parse_columns(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds user, team, score, event_ms and ``valid`` to each message.

    Each step is its own column, so Spark evaluates the CSV parse and the integer checks once per row
    (a projection that reuses an expensive column is not inlined into its consumers).
    """
    return (
        messages.withColumn("_text", decode_utf8(F.col(payload)))
        .withColumn("_rec", F.from_csv(first_fields(F.col("_text"), 4), _FIELDS, _CSV_OPTIONS))
        .withColumn("score", strict_long(F.col("_rec.f3")))
        .withColumn("event_ms", strict_long(F.col("_rec.f4")))
        .withColumn("valid", F.col("_text").isNotNull() & F.col("score").isNotNull() & F.col("event_ms").isNotNull())
        .withColumn("user", F.coalesce(F.col("_rec.f1"), F.lit("")))
        .withColumn("team", F.coalesce(F.col("_rec.f2"), F.lit("")))
        .drop("_text", "_rec")
    )


def rows_where(df: DataFrame, flag: str, columns: list[str]) -> DataFrame:
    """The ``columns`` of the rows whose boolean ``flag`` is true.

    Emitted through a generator rather than a filter: a filter on a parsed column would be pushed
    down and re-inlined into the scan (evaluating the parse twice, and before any redistribution),
    while a generator's output is computed exactly once, where it stands in the plan.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.when(F.col(flag), F.array(row)).otherwise(F.array_repeat(row, 0))))

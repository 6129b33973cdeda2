"""Small expressions shared by several parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that a default (argument-less) string split and strip treat as white space:
# ASCII space and controls \t \n \v \f \r, the separators U+001C..U+001F, NEL, NBSP and the
# Unicode space separators, line and paragraph separators.
WHITESPACE = (
    "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_CLASS = f"[{WHITESPACE}]"

# An optional sign and decimal digits, surrounded by optional white space.
_INTEGER_TEXT = rf"^{WHITESPACE_CLASS}*([+-]?[0-9]+){WHITESPACE_CLASS}*$"

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def strict_long(text: Column) -> Column:
    """BIGINT of text that is an optional sign plus ASCII digits within 64 bits, white space around
    ignored; NULL for anything else ('1.5', '1_0', '', out of range).

    Text made only of digits and signs takes a fast path (``try_cast`` accepts exactly the valid ones
    among those); anything else is checked against the full pattern.
    """
    plain = F.translate(text, "0123456789+-", "") == ""
    digits = F.regexp_extract(text, _INTEGER_TEXT, 1)
    return F.when(plain, text.try_cast("bigint")).otherwise(F.when(digits != "", digits.try_cast("bigint")))


def strip_whitespace(text: Column) -> Column:
    """Remove white space (as a default strip sees it) from both ends."""
    return F.btrim(text, F.lit(WHITESPACE))


# The CSV parser fails on records with more fields than it has room for; only records longer than that are cut.
_MOST_FIELDS = 20_000
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'


def first_fields(record: Column, n: int) -> Column:
    """A CSV record with no more than its first ``n`` fields if it is so long that it may have too many to be parsed."""
    cut = F.regexp_extract(record, rf"^{_CSV_FIELD}(?:,{_CSV_FIELD}){{0,{n - 1}}}", 0)
    return F.when(F.length(record) > _MOST_FIELDS, cut).otherwise(record)


MILLIS_MAX = 9_223_372_036_854_775  # largest |ms| whose microseconds fit in 64 bits


def millis_to_timestamp(ms: Column) -> Column:
    """TIMESTAMP of epoch milliseconds; NULL when the instant cannot be represented in microseconds."""
    return F.when(ms.between(-MILLIS_MAX, MILLIS_MAX), F.timestamp_millis(ms))


def has_windows(ms: Column) -> Column:
    """Whether the windows and sessions around an instant can be represented: it is a day or more within the range."""
    return F.abs(F.greatest(ms, F.lit(-(2**62)))) <= MILLIS_MAX - 86_400_000


def format_instant(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.000': whole seconds and a literal .000, in the (UTC) session zone."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss'.000'")


def format_instant_millis(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSS' in the (UTC) session zone."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")


def floor_to(ms: Column, width_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_ms`` holding ``ms`` (exact for negative instants)."""
    return ms - F.pmod(ms, F.lit(width_ms))


def window_number(ms: Column, width_ms: int) -> Column:
    """Number of the epoch-aligned window of ``ms``, 0 being the one that starts at the epoch."""
    return F.floor(floor_to(ms, width_ms) / F.lit(width_ms))


def parse_minute(text: str) -> int:
    """Epoch milliseconds of a 'yyyy-MM-dd-HH-mm' UTC bound (unpadded fields accepted)."""
    import datetime as dt

    y, mo, d, h, mi = (int(p) for p in text.split("-"))
    moment = dt.datetime(y, mo, d, h, mi, tzinfo=dt.timezone.utc)
    return int(moment.timestamp() * 1000)

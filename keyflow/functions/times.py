"""Event times written as ``yyyyMMddHHmmss`` text, read as UTC.

Parsing is strict: a time is valid only when the text is exactly fourteen
ASCII digits naming a real instant (month 1-12, a day that exists, hour 0-23,
minute and second 0-59).  Anything else -- 13 digits, dashes, padding, empty,
null -- gives null, or raises in strict mode.  Parsing and formatting do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_PATTERN = "yyyyMMddHHmmss"


def is_compact_digits(text: Column) -> Column:
    return text.rlike("^[0-9]{14}$") & (F.length(text) == 14)


def parse_compact_time(text: Column | str, strict: bool = False) -> Column:
    """Timestamp named by ``yyyyMMddHHmmss`` text in UTC, else null (or an error)."""
    text = F.col(text) if isinstance(text, str) else text

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    parsed = F.when(
        is_compact_digits(text) & (F.substring(text, 13, 2) < "60"),
        F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
                             part(13, 2), F.lit("UTC")))
    if strict:
        return F.when(parsed.isNull(),
                      F.raise_error(F.concat(F.lit("invalid event time: "),
                                             F.coalesce(text, F.lit("null"))))
                      ).otherwise(parsed)
    return parsed


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as ``timestamp_ntz``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Render an instant in UTC with a datetime pattern."""
    return F.date_format(utc_wall_clock(ts), pattern)


def format_compact_time(ts: Column | str) -> Column:
    """Render an instant back as ``yyyyMMddHHmmss`` in UTC."""
    return format_utc(ts, COMPACT_PATTERN)

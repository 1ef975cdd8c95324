"""Late-data policies replayed over a recorded log.

A stream's watermark trails the greatest event time seen so far.  On a
recorded log the watermark *before* a row is a running maximum over all
strictly earlier rows in arrival order -- one global order, so it is computed
with the hot-key-safe :func:`~keyflow.operators.prefix.running_aggregate`
(range-partitioned, with bounded carries) rather than an unpartitioned window.
A row is late when its window has ended at or before that watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.prefix import running_aggregate


def window_start(ts: Column | str, size_seconds: int) -> Column:
    """Start of the epoch-aligned window of ``size_seconds`` holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_seconds * 1_000_000)))


def window_end(start: Column | str, size_seconds: int) -> Column:
    start = F.col(start) if isinstance(start, str) else start
    return start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(size_seconds))


def most_windows(df: DataFrame, time_col: str, size_seconds: int) -> int:
    """How many windows of ``size_seconds`` (0: instants) the times of ``df`` can lie in, with one for null times."""
    us = F.unix_micros(F.col(time_col))
    span = df.agg(F.max(us) - F.min(us)).first()[0]
    return (span or 0) // max(1, size_seconds * 1_000_000) + 3


def seconds(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(n))


def with_prior_max(records: DataFrame, order: list[str], time_col: str,
                   out: str = "prior_max", bound: DataFrame | int | None = None) -> DataFrame:
    """Add the greatest ``time_col`` of all strictly earlier records (null for the first).

    ``records`` must be unique in ``order``.  ``bound`` is a frame with at
    least as many rows (typically the scanned table, counted from file
    metadata) or a known row count; see :func:`running_aggregate`.
    """
    return running_aggregate(records, [], order, F.col(time_col), "max", out, inclusive=False, bound=bound)


def is_late(end: Column, prior_max: Column, delay_seconds: int) -> Column:
    """True when the window end is at or before the watermark ``prior_max - delay``."""
    return F.coalesce(end <= prior_max - seconds(delay_seconds), F.lit(False))

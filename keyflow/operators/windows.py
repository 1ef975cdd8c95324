"""Keyed counts and sums over tumbling, sliding and session windows.

Windows are half-open ``[start, end)`` and aligned to the Unix epoch.  The
built-in ``window`` expression expands a row into every sliding window that
holds it inside the same generated stage, and the partial aggregate combines
rows map-side, so only one row per key and window per task is shuffled --
hot keys cost nothing extra.

Sliding counts over a table are counted by panes instead: rows are first
counted per key and pane -- the slices of time, ``gcd(size, slide)`` wide,
whose rows all share the same windows -- and only those counts are spread
into the windows holding each pane.  A row is hashed once, not once per
window it lies in (six times for 30 s windows every 5 s), and the spread
works on aggregated rows.  Streams keep the built-in expression, whose
state Spark manages per window.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.prefix import running_aggregate

_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def _cols(keys):
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def time_window(time_col: str, size: str, slide: str | None = None) -> Column:
    return F.window(time_col, size, slide) if slide else F.window(time_col, size)


def window_aggregate(df: DataFrame, keys: list, time_col: str, size: str,
                     slide: str | None = None, aggs: list[Column] | None = None) -> DataFrame:
    """Aggregate ``aggs`` (default ``count``) per key and window.

    Returns the keys, ``window_start``, ``window_end`` and the aggregates.
    """
    aggs = aggs or [F.count(F.lit(1)).alias("count")]
    grouped = df.groupBy(*_cols(keys), time_window(time_col, size, slide).alias("w")).agg(*aggs)
    names = [a for a in grouped.columns if a != "w"]
    return grouped.select(*names[:len(keys)], F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), *names[len(keys):])


def window_count(df: DataFrame, keys: list, time_col: str, size: str,
                 slide: str | None = None) -> DataFrame:
    """Rows per key and window: keys, window_start, window_end, count."""
    if slide and not df.isStreaming:
        size_s, slide_s = duration_seconds(size), duration_seconds(slide)
        if size_s and slide_s and size_s != slide_s:
            return pane_window_count(df, keys, time_col, size_s, slide_s)
    return window_aggregate(df, keys, time_col, size, slide)


def duration_seconds(duration: str) -> int | None:
    """Whole seconds of a duration such as ``"30 seconds"`` or ``"1 minute"``, else None."""
    m = re.fullmatch(r"\s*(\d+)\s+(second|minute|hour|day)s?\s*", duration)
    return int(m.group(1)) * _UNIT_SECONDS[m.group(2)] if m else None


def _floor_div(a: Column, b: int) -> Column:
    """Exact floor of ``a / b`` for long ``a`` and positive ``b``."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def pane_window_count(df: DataFrame, keys: list, time_col: str, size_s: int, slide_s: int) -> DataFrame:
    """Sliding-window counts per key, counted per pane first (see the module notes).

    Same rows as the built-in sliding ``window``: keys, window_start,
    window_end, count, for every window holding at least one row.  Like the
    built-in, it needs a slide no longer than the window.
    """
    if slide_s > size_s:
        raise ValueError(f"slide {slide_s} s is longer than the window {size_s} s")
    pane_us = math.gcd(size_s, slide_s) * 1_000_000
    slide_us, size_us = slide_s * 1_000_000, size_s * 1_000_000
    us = F.unix_micros(F.col(time_col))
    panes = (df.where(F.col(time_col).isNotNull())
             .groupBy(*_cols(keys), (us - F.pmod(us, F.lit(pane_us))).alias("_pane"))
             .agg(F.count(F.lit(1)).alias("_n")))
    names = panes.columns[:len(keys)]
    pane = F.col("_pane")
    # Window k is [k * slide, k * slide + size); it holds the pane when it starts at or before
    # the pane and ends at or after the pane's end.
    first_k = -_floor_div(F.lit(size_us - pane_us) - pane, slide_us)
    last_k = _floor_div(pane, slide_us)
    spread = panes.select(*names, "_n", F.explode(F.sequence(first_k, last_k)).alias("_k"))
    counts = spread.groupBy(*names, "_k").agg(F.sum("_n").alias("count"))
    start_us = F.col("_k") * F.lit(slide_us)
    return counts.select(*names, F.timestamp_micros(start_us).alias("window_start"),
                         F.timestamp_micros(start_us + F.lit(size_us)).alias("window_end"), "count")


def session_aggregate(df: DataFrame, keys: list, time_col: str, gap: str,
                      aggs: list[Column] | None = None) -> DataFrame:
    """Aggregate per key and session; a session ends after ``gap`` without rows.

    Rows exactly one gap apart share a session.  A session ends at its last
    row's time plus the gap.
    """
    aggs = aggs or [F.count(F.lit(1)).alias("count")]
    grouped = df.groupBy(*_cols(keys), F.session_window(time_col, gap).alias("s")).agg(*aggs)
    names = [a for a in grouped.columns if a != "s"]
    return grouped.select(*names[:len(keys)], F.col("s.start").alias("session_start"),
                          F.col("s.end").alias("session_end"), *names[len(keys):])


def merge_sessions(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Sessions with ``count`` that were found in separate parts of the input, put together where they touch.

    A part may also bridge two sessions.  The running end of a key's sessions tells where a new one
    begins; keys with very many sessions are split.
    """
    starts = parts.groupBy(*keys, "session_start").agg(F.max("session_end").alias("session_end"), F.sum("count").alias("count"))
    bound = parts.select(*keys)
    reached = running_aggregate(starts, keys, ["session_start"], F.col("session_end"), "max", "_reached", inclusive=False, bound=bound)
    first = F.when(F.coalesce(F.col("session_start") > F.col("_reached"), F.lit(True)), F.col("session_start"))
    labelled = running_aggregate(reached, keys, ["session_start"], first, "max", "_session", bound=bound)
    return labelled.groupBy(*keys, "_session").agg(F.max("session_end").alias("session_end"), F.sum("count").alias("count")).select(
        *keys, F.col("_session").alias("session_start"), "session_end", "count")


def end_millis(col: Column | str) -> Column:
    """A window end as epoch milliseconds."""
    return F.unix_millis(F.col(col) if isinstance(col, str) else col)

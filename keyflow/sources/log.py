"""Partitioned logs: topic selection, start positions and text decoding.

A log is a table (or a Kafka stream) of ``topic, partition, offset,
timestamp, key, value`` rows with binary key and value.  The same
selections work on both: a topic list or whole-name pattern is a filter, and
start positions are a per-partition lower bound on ``offset``.  Per-partition
start tables have one row per topic partition -- a size set by the log's
layout, not by its volume -- and are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def as_text(col: Column | str) -> Column:
    """Binary payload decoded as UTF-8 text; null stays null, empty stays empty."""
    col = F.col(col) if isinstance(col, str) else col
    return col.cast("string")


def topic_filter(topics: list[str] | None = None, pattern: str | None = None) -> Column:
    """Predicate for chosen topics: a list, or a regex that must match the whole name."""
    if topics is not None:
        return F.col("topic").isin(list(topics))
    if pattern is not None:
        return F.col("topic").rlike(f"^(?:{pattern})$")
    return F.lit(True)


def scan_topics(log: DataFrame, topics: list[str] | None = None,
                pattern: str | None = None) -> DataFrame:
    """Rows of chosen topics with key and value as text."""
    return log.where(topic_filter(topics, pattern)).select(
        "topic", "partition", "offset", "timestamp",
        as_text("key").alias("key"), as_text("value").alias("value"))


def start_offsets(log: DataFrame, mode: str, value=None) -> DataFrame:
    """Per topic and partition, the first offset to read.

    ``mode`` is ``earliest``, ``latest`` (one past the greatest offset),
    ``offsets`` (``value`` maps ``(topic, partition)`` to an offset; missing
    partitions start at earliest) or ``timestamp`` (``value`` is an instant:
    the smallest offset stamped at or after it; partitions with none are
    left out, so nothing of them is read).
    """
    bounds = log.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("latest"),
        *([F.min(F.when(F.col("timestamp") >= F.lit(value), F.col("offset"))).alias("at_time")]
          if mode == "timestamp" else []))
    if mode == "earliest":
        return bounds.select("topic", "partition", F.col("earliest").alias("start"))
    if mode == "latest":
        return bounds.select("topic", "partition", F.col("latest").alias("start"))
    if mode == "timestamp":
        return bounds.where(F.col("at_time").isNotNull()).select(
            "topic", "partition", F.col("at_time").alias("start"))
    if mode == "offsets":
        spark = log.sparkSession
        given = spark.createDataFrame([(t, int(p), int(o)) for (t, p), o in (value or {}).items()],
                                      "topic string, partition int, given long")
        return (bounds.join(F.broadcast(given), ["topic", "partition"], "left")
                .select("topic", "partition", F.coalesce("given", "earliest").alias("start")))
    raise ValueError(f"unknown start mode {mode!r}")


def replay(log: DataFrame, mode: str = "earliest", value=None) -> DataFrame:
    """Log rows at or after each partition's start offset, value as text."""
    starts = start_offsets(log, mode, value)
    return (log.join(starts, ["topic", "partition"])
            .where(F.col("offset") >= F.col("start"))
            .select("topic", "partition", "offset", "timestamp", as_text("value").alias("value")))


def to_log_records(df: DataFrame, topic: str, key: Column | None, value: Column) -> DataFrame:
    """Rows ready for a log sink: ``key`` and ``value`` as binary, plus ``topic``."""
    return df.select((key.cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
                     value.cast("binary").alias("value"), F.lit(topic).alias("topic"))

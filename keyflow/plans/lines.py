"""Typed ``name id time`` activity lines: decoding and per-person running histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.times import parse_compact_time
from keyflow.operators.prefix import running_aggregate
from keyflow.sources.tables import load


def split_lines(lines: DataFrame, strict: bool = False, empty_end: bool = True) -> DataFrame:
    """Fields of each line split at single spaces: name, entity_id, event_time, event_ts, valid.

    A line with fewer than three fields is not valid and its fields are null.
    Without ``empty_end``, empty fields at the end of a line don't count.
    In strict mode the job fails at the first short line or bad time instead.
    """
    fields = F.split(F.col("line") if empty_end else F.rtrim("line"), " ", -1)
    valid = F.size(fields) >= 3
    out = lines.select("line_no", "received_at", fields.alias("_f"), valid.alias("valid"))
    out = out.select("line_no", "received_at", "valid",
                     *[F.when(F.col("valid"), F.col("_f")[i]).alias(n)
                       for i, n in enumerate(["name", "entity_id", "event_time"])])
    out = out.withColumn("event_ts", parse_compact_time("event_time"))
    if strict:
        out = out.withColumn("event_ts", F.when(
            ~F.col("valid") | F.col("event_ts").isNull(),
            F.raise_error(F.concat(F.lit("bad activity line "), F.col("line_no").cast("string"))))
            .otherwise(F.col("event_ts")))
    return out


def histories(lines: DataFrame) -> DataFrame:
    """Per valid line: the person's line count so far and all their times in arrival order."""
    parsed = split_lines(lines).where("valid")
    running = running_aggregate(parsed, ["entity_id"], ["received_at", "line_no"], F.col("event_time"),
                                "collect", "times")
    return running.select("line_no", "entity_id", "name", F.size("times").cast("long").alias("count"), "times")


def decode_activity_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines split into fields, with a strictly parsed time and a validity flag."""
    return split_lines(load(spark, folder, "activity_lines"), empty_end=False).select(
        "line_no", "name", "entity_id", "event_time", "event_ts", "valid")


def running_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed line, the person's count so far and all their times in arrival order."""
    return histories(load(spark, folder, "activity_lines"))


_T = ("CASE WHEN regexp_full_match(event_time, '[0-9]{14}') AND "
      "strftime(try_strptime(event_time, '%Y%m%d%H%M%S'), '%Y%m%d%H%M%S') = event_time "
      "THEN timezone('UTC', try_strptime(event_time, '%Y%m%d%H%M%S')) END")

SPLIT_LINES_SQL = f"""
WITH s AS (SELECT line_no, string_split(rtrim(line, ' '), ' ') AS f FROM activity_lines),
v AS (
  SELECT line_no, len(f) >= 3 AS valid,
         CASE WHEN len(f) >= 3 THEN f[1] END AS name, CASE WHEN len(f) >= 3 THEN f[2] END AS entity_id,
         CASE WHEN len(f) >= 3 THEN f[3] END AS event_time
  FROM s)
SELECT line_no, name, entity_id, event_time, {_T} AS event_ts, valid FROM v
"""

HISTORIES_SQL = """
WITH s AS (SELECT line_no, received_at, string_split(line, ' ') AS f FROM activity_lines),
v AS (SELECT line_no, received_at, f[1] AS name, f[2] AS entity_id, f[3] AS event_time FROM s WHERE len(f) >= 3)
SELECT line_no, entity_id, name,
       count(*) OVER w::BIGINT AS count, list(event_time) OVER w AS times
FROM v WINDOW w AS (PARTITION BY entity_id ORDER BY received_at, line_no ROWS UNBOUNDED PRECEDING)
"""

"""Page-edit jobs: net bytes changed per user in short windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.render import key_total_line
from keyflow.operators.prefix import group_bound
from keyflow.operators.runs import label_runs, with_previous
from keyflow.operators.windows import window_aggregate
from keyflow.sources.tables import load


def byte_diff_totals(edits: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Per user and window: the sum of signed byte changes (null as 0) and a ``(user,n)`` line."""
    named = edits.where(F.col("user").isNotNull())
    totals = window_aggregate(named, ["user"], "edited_at", size, None,
                              [F.sum(F.coalesce(F.col("byte_diff"), F.lit(0)).cast("long")).alias("total")])
    return totals.withColumn("line", key_total_line("user", "total"))


def rollbacks(edits: DataFrame) -> DataFrame:
    """Edits that take back, to the byte, all that another user had just done to a title in a row.

    Edits without a user, or with an unknown byte change on either side, are none.
    """
    order = ["edited_at", "edit_id"]
    bound = group_bound(None, edits, ["title"])
    rows = label_runs(edits.select("title", *order, "user", "byte_diff"), ["title"], order, ["user"],
                      F.col("user") == F.col("previous.user"), bound=bound)
    runs = rows.groupBy("title", "run").agg(
        F.min(F.struct(*order, "user", "byte_diff")).alias("first"), F.count(F.lit(1)).alias("edits"),
        F.when(F.count("byte_diff") == F.count(F.lit(1)), F.sum("byte_diff").cast("long")).alias("bytes"))
    runs = runs.select("title", *[F.col(f"first.{c}").alias(c) for c in (*order, "user", "byte_diff")], "edits", "bytes")
    after = with_previous(runs, ["title"], order, ["user", "edits", "bytes"], bound=bound)
    undone = after.where((F.col("byte_diff") == -F.col("previous.bytes")) & (F.col("byte_diff") != 0)
                         & F.col("user").isNotNull() & F.col("previous.user").isNotNull())
    return undone.select("edit_id", "edited_at", "title", "user", F.col("previous.user").alias("undone_user"),
                         F.col("previous.edits").alias("undone_edits"), F.col("previous.bytes").alias("undone_bytes"))


def edit_rollbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Page edits that undo everything the previous editor did in a row."""
    return rollbacks(load(spark, folder, "edits"))


def edit_byte_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Net bytes changed per user in 5 s windows, with report lines."""
    return byte_diff_totals(load(spark, folder, "edits"))


BYTE_DIFF_TOTALS_SQL = """
SELECT "user", to_timestamp((epoch_us(edited_at) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(edited_at) // 5000000) * 5 + 5) AS window_end,
       sum(coalesce(byte_diff, 0))::BIGINT AS total,
       '(' || "user" || ',' || sum(coalesce(byte_diff, 0))::BIGINT::VARCHAR || ')' AS line
FROM edits WHERE "user" IS NOT NULL GROUP BY "user", window_start, window_end
"""

ROLLBACKS_SQL = """
WITH p AS (SELECT *, lag("user") OVER (PARTITION BY title ORDER BY edited_at, edit_id) AS pu FROM edits),
r AS (
  SELECT *, count(*) FILTER (WHERE NOT coalesce("user" = pu, false)) OVER (
    PARTITION BY title ORDER BY edited_at, edit_id) AS run FROM p),
g AS (
  SELECT title, run, arg_min(edit_id, (edited_at, edit_id)) AS edit_id, count(*)::BIGINT AS edits,
         CASE WHEN count(byte_diff) = count(*) THEN sum(byte_diff)::BIGINT END AS bytes, any_value("user") AS who
  FROM r GROUP BY title, run)
SELECT e.edit_id, e.edited_at, e.title, e."user", b.who AS undone_user, b.edits AS undone_edits, b.bytes AS undone_bytes
FROM g JOIN g b ON b.title = g.title AND b.run = g.run - 1 JOIN edits e ON e.edit_id = g.edit_id
WHERE e.byte_diff = -b.bytes AND b.bytes <> 0 AND e."user" IS NOT NULL AND b.who IS NOT NULL
"""

"""Ordered alerts on one clock for all persons, which also moves when the whole input is silent.

Event time trails the greatest time seen by ``delay_seconds``, and jumps to the end of the latest window once nobody has
had an alert for ``idle_seconds``.  A window is released, its rows numbered by time, when the clock reaches
its end; alerts for it that come later are late and stored apart.  A steady beat of empty batches lets the clock
run without input.

What one batch leaves to the next is stored by batch: the clock (one row) and the rows of open windows.
So a batch that runs again after a failure starts from the same state, and nothing is kept per person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.times import parse_compact_time
from keyflow.operators.copies import collapse_copies
from keyflow.operators.prefix import running_aggregate
from keyflow.operators.running import running_position
from keyflow.streaming.io import batch_path, write_batch

ORDER = ["arrived_at", "seq"]
CLOCK = "top long, mark long, heard long, cause string"


def start_release(alerts: DataFrame, root: str, checkpoint: str, size_seconds: int = 120, delay_seconds: int = 600,
                  idle_seconds: float = 180, trigger: str = "5 seconds") -> StreamingQuery:
    """Write alerts to ``released`` under ``root``, window by window, with ``position``, ``released_at`` and ``cause``.

    ``alerts`` has ``entity_id``, ``event_time`` (14 digits), ``arrived_at`` and ``seq``, which order them, and any other columns.
    Late alerts go to ``late``, rows without a valid time to ``set_aside``.  Rows without an entity move the clock only.
    """
    size, delay, idle = (int(s * 1_000_000) for s in (size_seconds, delay_seconds, idle_seconds))
    beat = alerts.sparkSession.readStream.format("rate").load().select(F.unix_micros("timestamp").alias("beat"))
    rows = alerts.select(F.struct("*").alias("alert")).unionByName(beat, allowMissingColumns=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = lambda name, i: spark.read.parquet(batch_path(f"{root}/{name}", i))
        then = stored("clock", batch_id - 1).first() if batch_id else spark.createDataFrame([(None,) * 4], CLOCK).first()
        now = batch.agg(F.max("beat")).first()[0] or then["heard"] or 0
        timed = batch.where("alert is not null").select("alert.*").withColumn("t", F.unix_micros(parse_compact_time("event_time")))
        write_batch(timed.where("t is null").drop("t"), f"{root}/set_aside", batch_id)
        # The clock before a row: where the last batch left it, or moved on by earlier rows of this one.
        seen = running_aggregate(collapse_copies(timed.where("t is not null"), ORDER), [], ORDER, F.col("t"), "max", "prior", inclusive=False)
        seen = seen.withColumn("window", F.col("t") - F.pmod("t", F.lit(size)))
        before = F.greatest(F.lit(then["mark"]).cast("long"), F.col("prior") - delay)
        write_batch(seen.withColumn("late", F.coalesce(F.col("window") + size <= before, F.lit(False))).drop("prior"), f"{root}/arrived", batch_id)
        arrived = stored("arrived", batch_id)
        latest = arrived.agg(F.max("t")).first()[0]
        top = max((t for t in (then["top"], latest) if t is not None), default=None)
        heard = then["heard"] if latest is None else now
        silent = latest is None and top is not None and now - heard > idle
        moved = None if top is None else top - top % size + size if silent else top - delay
        mark = max((m for m in (then["mark"], moved) if m is not None), default=None)

        write_batch(arrived.where("late").drop("late", "window", "t"), f"{root}/late", batch_id)
        waiting = arrived.where("not late and entity_id is not null").drop("late")
        if batch_id:
            waiting = waiting.unionByName(stored("open", batch_id - 1))
        due = F.col("window") + size <= (mark if mark is not None else -2**63)
        numbered = running_position(waiting.where(due), ["entity_id", "window"], ["t", *ORDER])
        cause = "idle" if silent else "progress"
        write_batch(numbered.select(
            *alerts.columns, F.timestamp_micros("window").alias("window_start"), F.col("position").cast("int").alias("position"),
            F.timestamp_micros(F.lit(now)).alias("released_at"), F.lit(cause).alias("cause")), f"{root}/released", batch_id)
        write_batch(waiting.where(~due), f"{root}/open", batch_id)
        write_batch(spark.createDataFrame([(top, mark, heard, cause)], CLOCK), f"{root}/clock", batch_id)

    return rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start()

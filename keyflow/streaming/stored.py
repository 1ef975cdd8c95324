"""Streams on stored tables: windows that no row is too late for, and joins that miss no pair.

Spark's own windowed streams and stream-stream joins forget state once a watermark
has passed, and drop what comes after.  Here each micro-batch stores what it adds:

* Windowed jobs store partial results.  Reading adds them up, so a row counts whenever it
  comes; :func:`start_corrected` also publishes every window that a batch changed, as a message that replaces
  the one before it with the same key.
* :func:`start_matching` stores both sides.  New rows of either side meet all stored rows of the other,
  and each other, so a pair is found once, in the batch that brings its second row.

All folders are named by batch.  A batch that runs again after a failure finds what it had already
written and reads only what earlier batches wrote, so it gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.sources.log import to_log_records
from keyflow.streaming.io import batch_path, write_batch

Publisher = Callable[[DataFrame, int], None]


def to_log(root: str, topic: str) -> Publisher:
    """Publish rows with ``key`` and ``value`` to a log folder, once for each batch."""
    return lambda rows, batch_id: write_batch(to_log_records(rows, topic, F.col("key"), F.col("value")), root, batch_id)


def latest_messages(log: DataFrame) -> DataFrame:
    """The last ``value`` published for each ``key``, as text."""
    last = F.max_by("value", "batch_id").cast("string").alias("value")
    return log.groupBy(F.col("key").cast("string").alias("key")).agg(last)


def _started(stream: DataFrame, sink: Publisher, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=trigger) if trigger else writer).start()


def start_parts(stream: DataFrame, parts_of: Callable[[DataFrame], DataFrame], root: str, checkpoint: str,
                trigger: str | None = None) -> StreamingQuery:
    """Store ``parts_of`` each batch under ``root``; the reader adds them up."""
    return _started(stream, lambda batch, batch_id: write_batch(parts_of(batch), root, batch_id), checkpoint, trigger)


def start_corrected(stream: DataFrame, parts_of: Callable[[DataFrame], DataFrame], whole: Callable[[DataFrame], DataFrame],
                    publish: Publisher, root: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Store ``parts_of`` each batch, and publish the windows it changed anew.

    ``parts_of`` returns rows with ``window_start``; ``whole`` adds up the stored parts of some windows and turns
    them into messages with ``key`` and ``value``.  Parts are stored by hour, so a batch reads only the hours that it changed.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(parts_of(batch).withColumn("hour", F.date_format("window_start", "yyyyMMddHH")), root, batch_id, partition_by=["hour"])
        own = spark.read.parquet(batch_path(root, batch_id)) if _holds_rows(spark, root, batch_id) else None
        if own is None:
            return
        changed = own.select("hour", "window_start").distinct()
        hours = [str(r["hour"]) for r in changed.select("hour").distinct().collect()]
        stored = spark.read.option("basePath", root).parquet(root).where(F.col("hour").cast("string").isin(hours) & (F.col("batch_id") <= batch_id))
        publish(whole(stored.join(changed.select("window_start"), "window_start", "left_semi")), batch_id)

    return _started(stream, sink, checkpoint, trigger)


def _holds_rows(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether a committed batch wrote any file; a partitioned write of no rows leaves none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(batch_path(root, batch_id))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return any(not f.getPath().getName().startswith("_") for f in files)


def stored_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """What the batches up to this one wrote, with ``batch_id``."""
    return spark.read.parquet(root).where(F.col("batch_id") <= batch_id)


def start_matching(left: DataFrame, right: DataFrame, match: Callable[[DataFrame, DataFrame], DataFrame], root: str, checkpoint: str,
                   then: Publisher, prepare: Callable[[DataFrame, int], DataFrame] = lambda rows, _: rows,
                   trigger: str | None = None) -> StreamingQuery:
    """Hand ``then`` the rows of ``match`` that each batch adds, whichever side's rows come first.

    Both streams are read by one query, so their positions are committed together.  ``match`` must pair single rows:
    what it gives for two tables has to be what it gives for their parts.  ``prepare`` filters new rows
    of the left side and may store others elsewhere.  There is no watermark: stored rows stay.
    """
    both = left.select(F.struct(*left.columns).alias("l")).unionByName(
        right.select(F.struct(*right.columns).alias("r")), allowMissingColumns=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(prepare(batch.where("l is not null").select("l.*"), batch_id), f"{root}/left", batch_id)
        write_batch(batch.where("r is not null").select("r.*"), f"{root}/right", batch_id)
        lefts, rights = (stored_before(spark, f"{root}/{side}", batch_id) for side in ("left", "right"))
        new, old = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
        then(match(lefts.where(new).drop("batch_id"), rights.drop("batch_id")).unionByName(
            match(lefts.where(old).drop("batch_id"), rights.where(new).drop("batch_id"))), batch_id)

    return _started(both, sink, checkpoint, trigger)


def message_key(*parts: Column | str) -> Column:
    """Parts of a key joined by ``|``; times as epoch milliseconds."""
    return F.concat_ws("|", *parts)

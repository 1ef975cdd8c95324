"""Typed ``name id time`` lines read from text files as they are added to a folder.

A bad line is set aside with its file, its number there and the reason, so that it can be
found and mended.  Large files are read in pieces by many tasks: lines are numbered within each
piece, and the number of lines in the pieces before it is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.times import parse_compact_time
from keyflow.streaming.io import write_batch

# The last part of a path, without an extension.
FILE_NAME = r"([^/]+?)(\.[^/.]*)?$"


def read_lines(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines in ``folder`` and below it, which end at a line feed, with their place: ``path`` and ``block``."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.text(folder).select(F.regexp_replace("value", r"\r\z", "").alias("line"), F.col("_metadata.file_path").alias("path"),
                                      F.col("_metadata.file_block_start").alias("block"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the number of each line in its file from 1.

    ``lines`` must be as read: a task numbers its rows in the order of the file.
    """
    placed = lines.withColumn("id", F.monotonically_increasing_id())
    blocks = placed.groupBy("path", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(offsets, ["path", "block"]).withColumn("line_no", F.col("id") + F.col("shift")).drop("id", "shift", "block")


def split_typed_lines(lines: DataFrame, file: str = FILE_NAME) -> DataFrame:
    """Fields and time of each numbered line, and the ``reason`` why it is none of an activity; null if it is one."""
    fields = F.split("line", " ", -1)
    at = parse_compact_time(F.get(fields, F.lit(2)))
    reason = F.when(F.size(fields) < 3, "fewer than three fields").when(at.isNull(), "invalid time")
    return lines.select(F.regexp_extract("path", file, 1).alias("file"), "line_no", F.get(fields, F.lit(0)).alias("name"), F.get(fields, F.lit(1)).alias("entity_id"),
                        at.alias("event_ts"), "line", reason.alias("reason"))


def start_activity_file_ingest(lines: DataFrame, out_root: str, quarantine_root: str, checkpoint: str,
                               file: str = FILE_NAME, trigger: str | None = None) -> StreamingQuery:
    """Clean activities to ``out_root``, each once; other lines to ``quarantine_root`` with file, number and reason.

    ``file`` is a pattern whose first group names a file by its path.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        split = split_typed_lines(number_lines(batch), file)
        write_batch(split.where("reason is null").drop("line", "reason"), out_root, batch_id)
        write_batch(split.where("reason is not null").select("file", "line_no", "line", "reason"), quarantine_root, batch_id)

    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=trigger) if trigger else writer).start()

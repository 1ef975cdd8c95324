"""Text files of typed lines, read as a stream: numbers, reasons, restarts and files in pieces."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from keyflow.streaming.jobs import finish
from keyflow.streaming.line_files import number_lines, read_lines, start_activity_file_ingest


def test_files_are_read_once_and_bad_lines_keep_their_place(spark):
    root = tempfile.mkdtemp(prefix="files-")
    os.makedirs(f"{root}/in")
    paths = [f"{root}/{d}" for d in ("out", "bad", "ck")]
    # Made-up lines: a carriage return, an empty line, an empty name, a bad time, a last line without a line feed.
    texts = {"one.txt": "ann 1 20260302100000\r\n\n  20260302100001\nbob 2 2026\n", "two.txt": "eve 3 20260302100002 more"}
    for name, text in texts.items():
        with open(f"{root}/in/{name}", "w", newline="") as f:
            f.write(text)
        finish(start_activity_file_ingest(read_lines(spark, f"{root}/in"), *paths))
    good = sorted((r["file"], r["line_no"], r["name"], r["entity_id"], r["event_ts"].second) for r in spark.read.parquet(paths[0]).collect())
    assert good == [("one", 1, "ann", "1", 0), ("one", 3, "", "", 1), ("two", 1, "eve", "3", 2)]
    bad = sorted((r["file"], r["line_no"], r["line"], r["reason"]) for r in spark.read.parquet(paths[1]).collect())
    assert bad == [("one", 2, "", "fewer than three fields"), ("one", 4, "bob 2 2026", "invalid time")]


def test_a_file_read_in_pieces_keeps_its_numbers(spark):
    root = tempfile.mkdtemp(prefix="pieces-")
    for name, n in (("a", 5000), ("b", 30)):
        with open(f"{root}/{name}.txt", "w") as f:
            f.writelines(f"{i} {'x' * (i % 50)}\n" for i in range(1, n + 1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = spark.read.option("lineSep", "\n").text(root).select(
            F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"))
        assert lines.rdd.getNumPartitions() > 5
        got = number_lines(lines).select("line_no", F.split("line", " ")[0].cast("long").alias("i")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 5030 and all(r["line_no"] == r["i"] for r in got)

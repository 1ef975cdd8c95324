"""Alerts released by one clock: by progress, by silence of the whole input, and across a restart."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from keyflow.streaming.io import read_folder
from keyflow.streaming.release import start_release

SCHEMA = "entity_id string, event_time string, s long, seq long"


def _wait(query, done, seconds=90):
    end = time.time() + seconds
    while not done():
        assert query.isActive, query.exception()
        assert time.time() < end, query.lastProgress
        time.sleep(0.5)


def test_open_windows_go_once_everybody_is_silent(spark):
    root = tempfile.mkdtemp(prefix="release-")
    src, out, ck = (os.path.join(root, d) for d in ("src", "out", "ck"))

    def deliver(*rows):
        made = spark.createDataFrame([(e, t, s, s) for e, t, s in rows], SCHEMA).withColumn("arrived_at", F.timestamp_seconds("s")).drop("s")
        made.coalesce(1).write.mode("append").parquet(src)
        return made.schema

    def start(idle):
        return start_release(read_folder(spark, src, schema, None), out, ck, idle_seconds=idle, trigger="1 second")

    def released():
        if not os.path.exists(f"{out}/released/batch_id=0/_SUCCESS"):
            return []
        rows = spark.read.parquet(f"{out}/released").collect()
        return sorted((r["entity_id"], r["event_time"], r["position"], r["cause"]) for r in rows)

    # Made-up alerts: b moves the clock past a's window, one row has no valid time, another no entity.
    schema = deliver(("a", "20260302100130", 1), ("a", "20260302100010", 2), ("b", "20260302101500", 3), ("b", "soon", 4), (None, "20260302101510", 5))
    query = start(3600)
    first = [("a", "20260302100010", 1, "progress"), ("a", "20260302100130", 2, "progress")]
    try:
        _wait(query, lambda: released() == first)
    finally:
        query.stop()
    query = start(3)  # after a restart, silence closes the window of b
    try:
        _wait(query, lambda: released() == [*first, ("b", "20260302101500", 1, "idle")])
        deliver(("c", "20260302101559", 6), ("c", "20260302101600", 7))
        _wait(query, lambda: len(released()) == 4)
    finally:
        query.stop()
    assert released()[-1] == ("c", "20260302101600", 1, "idle")
    assert [r["seq"] for r in spark.read.parquet(f"{out}/late").collect()] == [6]
    assert [r["seq"] for r in spark.read.parquet(f"{out}/set_aside").collect()] == [4]

"""Streams equal their batch forms, and restarts lose nothing and count nothing twice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from keyflow.plans import activities as acts
from keyflow.plans import words
from keyflow.streaming import jobs
from keyflow.streaming.io import read_folder
from keyflow.streaming.stored import latest_messages
from tests.conftest import assert_same_rows, data_dir
from tests.replay import arrow_schema, split_by, write_chunks


def _small(name):
    return os.path.join(data_dir(), "sf0.001", f"{name}.parquet")


def _run_available(query_factory):
    q = query_factory()
    q.processAllAvailable()
    q.stop()


def test_hot_words_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="hw-")
    src, out, ck = (os.path.join(root, d) for d in ("src", "out", "ck"))
    frame = pq.read_table(_small("sentences")).to_pandas()
    schema = arrow_schema(_small("sentences"))
    chunks = split_by(frame, ["sent_at", "msg_id"], 5)
    write_chunks(chunks[2:] + chunks[:2], src, schema)  # the first hours come last
    stream = read_folder(spark, src, spark.read.parquet(_small("sentences")).schema)
    _run_available(lambda: jobs.start_hot_words(stream, out, ck))
    messages = latest_messages(spark.read.parquet(out + "/log"))
    rows, rejected = words.decode_leaderboards(messages)
    assert rejected.count() == 0
    expected = words.trending_words(spark.read.parquet(_small("sentences")))
    assert_same_rows(rows.toPandas(), expected.toPandas())


def test_resumable_word_count_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="wc-")
    src, out, ck = (os.path.join(root, d) for d in ("src", "out", "ck"))
    frame = pq.read_table(_small("sentences")).to_pandas()
    schema = arrow_schema(_small("sentences"))
    chunks = split_by(frame, ["sent_at", "msg_id"], 6)
    sch = spark.read.parquet(_small("sentences")).schema
    write_chunks(chunks[:3], src, schema)
    _run_available(lambda: jobs.start_resumable_word_count(read_folder(spark, src, sch), out, ck, "1 second"))
    write_chunks(chunks[3:], src, schema, start=3)
    _run_available(lambda: jobs.start_resumable_word_count(read_folder(spark, src, sch), out, ck, "1 second"))
    got = jobs.final_word_totals(spark, out).toPandas()
    expected = words.literal_word_totals(spark.read.parquet(_small("sentences"))).toPandas()
    assert_same_rows(got, expected)


def test_activity_ingest_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="ing-")
    src, out, bad, ck = (os.path.join(root, d) for d in ("src", "out", "bad", "ck"))
    frame = pq.read_table(_small("activities")).to_pandas()
    schema = arrow_schema(_small("activities"))
    chunks = split_by(frame, ["arrived_at", "seq"], 4)
    # Redeliver part of the first chunk inside the last one.
    chunks[-1] = pd.concat([chunks[-1], chunks[0].head(50)])
    sch = spark.read.parquet(_small("activities")).schema
    write_chunks(chunks[:2], src, schema)
    _run_available(lambda: jobs.start_activity_ingest(read_folder(spark, src, sch), out, bad, ck, trigger="1 second"))
    write_chunks(chunks[2:], src, schema, start=2)
    _run_available(lambda: jobs.start_activity_ingest(read_folder(spark, src, sch), out, bad, ck, trigger="1 second"))
    got = spark.read.parquet(out).drop("batch_id", "day").toPandas()
    expected = acts.activity_ingest(spark, os.path.join(data_dir(), "sf0.001")).toPandas()
    assert_same_rows(got, expected)
    quarantined = spark.read.parquet(bad)
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_idle_flush_closes_quiet_windows(spark):
    root = tempfile.mkdtemp(prefix="idle-")
    src, out, ck = (os.path.join(root, d) for d in ("src", "out", "ck"))
    base = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)

    def row(seq, ent, et, arrive):
        return {"seq": seq, "entity_id": ent, "name": "n", "event_time": et, "location": "L",
                "arrived_at": base + dt.timedelta(seconds=arrive)}

    first = pd.DataFrame([row(1, "a", "20260302100030", 0), row(2, "a", "20260302100010", 1),
                          row(3, "b", "20260302101500", 2), row(4, "a", "20260302101501", 3)])
    # Late for its window once the watermark is 10:05:01 (window [10:02, 10:04)); bad time set aside.
    second = pd.DataFrame([row(5, "a", "20260302100230", 4), row(6, "a", "2026030210", 5),
                           row(7, "b", "20260302101510", 6)])
    schema = arrow_schema(_small("activities"))
    write_chunks([first, second], src, schema)
    sch = spark.read.parquet(_small("activities")).schema
    q = jobs.start_idle_flush(read_folder(spark, src, sch), out, ck, idle_ms=1500, trigger="500 milliseconds")
    deadline = time.time() + 60
    try:
        while time.time() < deadline and q.exception() is None:
            try:
                done = spark.read.parquet(out).count() >= 5
            except Exception:
                done = False
            if done and not q.status["isDataAvailable"]:
                break
            time.sleep(1)
        assert q.exception() is None
    finally:
        q.stop()
    got = spark.read.parquet(out).toPandas()
    batch_input = spark.createDataFrame(pd.concat([first, second]), sch)
    expected = acts.ordered_alerts(batch_input).toPandas()
    assert_same_rows(got, expected)
    assert 5 not in set(got.seq)


def test_rows_after_an_idle_flush_are_late_by_the_watermark_only(spark):
    root = tempfile.mkdtemp(prefix="idle-")
    src, out, ck = (os.path.join(root, d) for d in ("src", "out", "ck"))
    base = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
    schema = arrow_schema(_small("activities"))
    rows = [{"seq": i, "entity_id": "a", "name": "n", "event_time": t, "location": "L", "arrived_at": base}
            for i, t in enumerate(["20260302100430", "20260302100010", "20260302100440", "20260302100420"])]
    write_chunks([pd.DataFrame(rows[:1])], src, schema)
    q = jobs.start_idle_flush(read_folder(spark, src, spark.read.parquet(_small("activities")).schema), out, ck,
                              idle_ms=1000, trigger="500 milliseconds")

    def wait_for(n: int) -> list[tuple]:
        deadline, got = time.time() + 40, []
        while time.time() < deadline and len(got) < n and q.exception() is None:
            time.sleep(0.5)
            if os.path.isdir(os.path.join(out, "_spark_metadata")):
                got = sorted((r.seq, r.position) for r in spark.read.schema("seq long, position int").parquet(out).collect())
        return got

    try:
        assert wait_for(1) == [(0, 1)]
        more = os.path.join(root, "more")
        write_chunks([pd.DataFrame(rows[1:])], more, schema)
        for name in os.listdir(more):
            os.rename(os.path.join(more, name), os.path.join(src, "more-" + name))
        assert wait_for(4) == [(0, 1), (1, 1), (2, 3), (3, 2)]
    finally:
        q.stop()


def test_alert_log_is_ordered_per_person_and_bad_rows_set_aside(spark):
    import json

    import pyarrow as pa
    root = tempfile.mkdtemp(prefix="alerts-")
    src, out, aside, ck = (os.path.join(root, d) for d in ("src", "out", "aside", "ck"))
    base = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)

    def record(offset, ent, et, text=None):
        # Made-up alert messages for the test; one is deliberately cut short.
        value = text if text is not None else json.dumps({"hddd": "L", "hdfssj": et, "sfzhm": ent, "xm": "n"},
                                                         sort_keys=True, separators=(",", ":"))
        return {"key": (ent or "").encode(), "value": value.encode(), "topic": "alerts", "partition": 0,
                "offset": offset, "timestamp": base + dt.timedelta(seconds=offset)}

    first = [record(1, "a", "20260302100030"), record(2, "a", "20260302100010"),
             record(3, "b", "20260302101500"), record(4, "a", "20260302101501")]
    second = [record(5, "a", "20260302100230"), record(6, "a", "2026030210"),
              record(7, "b", "20260302101510"), record(8, None, None, text='{"sfzhm":"a","hdf')]
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])
    write_chunks([pd.DataFrame(first), pd.DataFrame(second)], src, schema)
    log_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    ordered, set_aside = jobs.start_alert_log_ordering(read_folder(spark, src, log_schema), out, aside, ck,
                                                       idle_ms=1500, trigger="500 milliseconds")
    set_aside.processAllAvailable()
    set_aside.stop()
    deadline = time.time() + 60
    try:
        while time.time() < deadline and ordered.exception() is None:
            try:
                done = spark.read.parquet(out).count() >= 5
            except Exception:
                done = False
            if done and not ordered.status["isDataAvailable"]:
                break
            time.sleep(1)
        assert ordered.exception() is None
    finally:
        ordered.stop()
    got = spark.read.parquet(out).toPandas()
    decoded = jobs.alert_activities(spark.read.parquet(src))
    assert_same_rows(got, acts.ordered_alerts(decoded).toPandas())
    assert 5 not in set(got.seq) and len(got) == 5
    assert sorted(r.seq for r in spark.read.parquet(aside).collect()) == [6, 8]

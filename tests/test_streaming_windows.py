"""Windowed streams over activities and sentences equal their batch forms, however late rows come."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from keyflow.operators.windows import merge_sessions
from keyflow.plans import activities as acts
from keyflow.plans import words
from keyflow.sources.tables import load
from keyflow.streaming import jobs
from keyflow.streaming.io import read_folder
from keyflow.streaming.stored import latest_messages
from tests.conftest import assert_same_rows, data_dir
from tests.replay import arrow_schema, split_by, write_chunks

SENTINEL = "zz-sentinel"


def _folder():
    return os.path.join(data_dir(), "sf0.001")


def _small(name):
    return os.path.join(_folder(), f"{name}.parquet")


def _late(chunks: list[pd.DataFrame]) -> list[pd.DataFrame]:
    """The parts of a table in an order in which most rows come hours after later ones."""
    return chunks[1::2] + chunks[::2]


def _activity_stream(spark, root, parts=5):
    frame = pq.read_table(_small("activities")).to_pandas()
    src = os.path.join(root, "activities")
    write_chunks(_late(split_by(frame, ["arrived_at", "seq"], parts)), src, arrow_schema(_small("activities")))
    return read_folder(spark, src, spark.read.parquet(_small("activities")).schema)


def _drain(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _run(spark, start, compare_with, read=lambda spark, out: spark.read.parquet(out)):
    root = tempfile.mkdtemp(prefix="win-")
    out = os.path.join(root, "out")
    _drain(start(_activity_stream(spark, root), out, os.path.join(root, "ck")))
    assert_same_rows(read(spark, out).toPandas(), compare_with.toPandas())


def test_tumbling_count_stream_equals_batch(spark):
    _run(spark, jobs.start_tumbling_count, acts.tumbling_count(spark, _folder()), jobs.window_totals)


def test_sliding_count_stream_equals_batch(spark):
    _run(spark, jobs.start_sliding_count, acts.sliding_count(spark, _folder()), jobs.window_totals)


def test_session_count_stream_equals_batch(spark):
    _run(spark, jobs.start_session_count, acts.session_count(spark, _folder()), jobs.session_totals)


def test_a_late_row_bridges_two_sessions(spark):
    made = spark.createDataFrame([("a", 0, 12, 3), ("a", 20, 31, 2), ("a", 12, 20, 1), ("a", 50, 60, 1), ("b", 31, 41, 1), ("a", 50, 60, 1)],
                                 "entity_id string, s long, e long, count long")
    parts = made.select("entity_id", F.timestamp_seconds("s").alias("session_start"), F.timestamp_seconds("e").alias("session_end"), "count")
    got = sorted((r[0], r[1].timestamp(), r[2].timestamp(), r[3]) for r in merge_sessions(parts, ["entity_id"]).collect())
    assert got == [("a", 0, 31, 6), ("a", 50, 60, 2), ("b", 31, 41, 1)]


def test_watched_activities_stream_equals_batch(spark):
    keyset = load(spark, _folder(), "keyset")
    _run(spark, lambda s, out, ck: jobs.start_watched_activities(s, keyset, out, ck),
         acts.watched_activities(spark, _folder()))


def test_activity_report_from_json_lines(spark):
    root = tempfile.mkdtemp(prefix="report-")
    frame = pq.read_table(_small("activities")).to_pandas()
    chunks = _late(split_by(frame, ["arrived_at", "seq"], 4))
    src = os.path.join(root, "json")
    os.makedirs(src)
    for i, chunk in enumerate(chunks):
        path = os.path.join(src, f"part-{i:05d}.json")
        chunk.to_json(path, orient="records", lines=True, date_format="iso", date_unit="us")
        os.utime(path, (1_800_000_000 + i, 1_800_000_000 + i))
    schema = spark.read.parquet(_small("activities")).schema
    out = os.path.join(root, "out")
    _drain(jobs.start_activity_report(read_folder(spark, src, schema, fmt="json"), out, os.path.join(root, "ck")))
    got = sorted(r.value for r in latest_messages(spark.read.parquet(out + "/log")).collect())
    expected = sorted(r.line for r in acts.activity_window_count(spark, _folder()).collect())
    assert got == expected


def test_event_time_collect_stream_sets_aside_and_collects(spark):
    root = tempfile.mkdtemp(prefix="etc-")
    base = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)

    def row(seq, entity, et):
        return {"seq": seq, "entity_id": entity, "name": None, "event_time": et, "location": None,
                "arrived_at": base + dt.timedelta(seconds=seq)}

    # Made-up activities: times in order, a repeated delivery, a bad time and a row without an id.
    rows = [row(1, "a", "20260302100001"), row(2, "b", "20260302100002"), row(2, "b", "20260302100002"),
            row(3, "a", "20260302100004"), row(4, "a", "2026030210000"), row(5, None, "20260302100006"),
            row(6, "b", "20260302100009"), row(7, "a", "20260302100012"),
            row(8, SENTINEL, "20300101000000"), row(9, SENTINEL, "20300102000000")]
    frames = [pd.DataFrame([r]) for r in rows]
    schema = arrow_schema(_small("activities"))
    src = os.path.join(root, "src")
    write_chunks(frames, src, schema)
    stream = read_folder(spark, src, spark.read.parquet(_small("activities")).schema)
    out, aside = os.path.join(root, "out"), os.path.join(root, "aside")
    for q in jobs.start_event_time_collect(stream, out, aside, os.path.join(root, "ck")):
        _drain(q)
    got = spark.read.parquet(out).where(F.col("entity_id") != SENTINEL)
    batch = spark.read.parquet(src).where(F.col("seq") < 8)
    assert_same_rows(got.toPandas(), acts.collect_event_times(batch).toPandas())
    assert sorted(r.seq for r in spark.read.parquet(aside).collect()) == [4, 5]


def test_tumbling_word_count_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="twc-")
    frame = pq.read_table(_small("sentences")).to_pandas()
    chunks = _late(split_by(frame, ["sent_at", "msg_id"], 5))
    src = os.path.join(root, "src")
    write_chunks(chunks, src, arrow_schema(_small("sentences")))
    stream = read_folder(spark, src, spark.read.parquet(_small("sentences")).schema)
    out = os.path.join(root, "out")
    _drain(jobs.start_tumbling_word_count(stream, out, os.path.join(root, "ck")))
    assert_same_rows(jobs.window_totals(spark, out).toPandas(), words.tumbling_word_count(spark, _folder()).toPandas())


def test_channel_pairs_from_two_streams_equal_batch(spark):
    root = tempfile.mkdtemp(prefix="pairs-")
    frame = pq.read_table(_small("sentences")).to_pandas()
    schema = spark.read.parquet(_small("sentences")).schema
    streams = []
    for channel in ("app", "web"):
        side = frame[frame["channel"] == channel]
        chunks = _late(split_by(side, ["sent_at", "msg_id"], 3))
        src = os.path.join(root, channel)
        write_chunks(chunks, src, arrow_schema(_small("sentences")))
        streams.append(read_folder(spark, src, schema))
    out = os.path.join(root, "out")
    _drain(jobs.start_channel_word_pairs(streams[0], streams[1], out, os.path.join(root, "ck")))
    assert_same_rows(jobs.channel_pairs(spark, out).toPandas(), words.stream_stream_join(spark, _folder()).toPandas())


def test_running_history_stream_equals_batch(spark):
    from keyflow.plans import lines
    root = tempfile.mkdtemp(prefix="hist-")
    frame = pq.read_table(_small("activity_lines")).to_pandas()
    src = os.path.join(root, "src")
    write_chunks(split_by(frame, ["received_at", "line_no"], 4), src, arrow_schema(_small("activity_lines")))
    stream = read_folder(spark, src, spark.read.parquet(_small("activity_lines")).schema)
    out, aside = os.path.join(root, "out"), os.path.join(root, "aside")
    for q in jobs.start_running_history(stream, out, aside, os.path.join(root, "ck")):
        _drain(q)
    assert_same_rows(spark.read.parquet(out).toPandas(), lines.running_history(spark, _folder()).toPandas())
    split = lines.split_lines(load(spark, _folder(), "activity_lines"))
    expected_short = sorted(r.line_no for r in split.where(~F.col("valid")).collect())
    assert sorted(r.line_no for r in spark.read.parquet(aside).collect()) == expected_short

"""More streams against their batch forms: growing-watchlist join, bounded-state counts,
topic reading across restarts, published edit lines, and the two-job consumer monitor."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow.plans import activities as acts
from keyflow.plans import checkins as ck
from keyflow.plans import edits, monitoring
from keyflow.streaming import jobs
from keyflow.streaming.io import read_folder
from keyflow.streaming.stored import latest_messages
from tests.conftest import assert_same_rows, data_dir
from tests.replay import arrow_schema, split_by, write_chunks


def _small(name):
    return os.path.join(data_dir(), "sf0.001", f"{name}.parquet")


def _replayed(spark, name, order, parts, root, start=0, upto=None, late=False):
    """A table as a stream of files, the later half of the rows first if ``late``."""
    chunks = split_by(pq.read_table(_small(name)).to_pandas(), order, parts)
    if late:
        chunks = chunks[parts // 2:] + chunks[:parts // 2]
    src = os.path.join(root, name)
    write_chunks(chunks[start:upto], src, arrow_schema(_small(name)), start=start)
    return read_folder(spark, src, spark.read.parquet(_small(name)).schema)


def _drain(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()


@pytest.mark.parametrize("late_log,late_list", [(False, True), (True, False)])
def test_checkin_matching_stream_equals_batch(spark, late_log, late_list):
    """Each side comes late once, and the job is stopped in between."""
    root = tempfile.mkdtemp(prefix="match-")
    out, ckp = os.path.join(root, "out"), os.path.join(root, "ck")
    for start, upto in ((0, 2), (2, None)):
        log = _replayed(spark, "checkin_log", ["timestamp", "topic", "partition", "offset"], 4, root, start, upto, late_log)
        watch = _replayed(spark, "watchlist", ["listed_at", "listed_seq"], 3, root, start, upto, late_list)
        _drain(jobs.start_checkin_matching(log, watch, out, ckp))
    expected = ck.checkin_matching(spark, os.path.join(data_dir(), "sf0.001")).toPandas()
    assert len(expected) > 0
    assert_same_rows(spark.read.parquet(out + "/matches").drop("batch_id").toPandas(), expected)
    published = spark.read.parquet(out + "/log").select(F.col("value").cast("string").alias("alert")).toPandas()
    assert_same_rows(published, expected[["alert"]])
    table = spark.read.parquet(_small("checkin_log"))
    bad = ck.decode_checkins(table).where(~F.col("valid")).select("topic", "partition", "offset")
    assert_same_rows(spark.read.parquet(out + "/set_aside").select("topic", "partition", "offset").toPandas(), bad.toPandas())


def test_watched_report_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="watched-")
    log = _replayed(spark, "checkin_log", ["timestamp", "topic", "partition", "offset"], 4, root, late=True)
    watch = _replayed(spark, "watchlist", ["listed_at", "listed_seq"], 3, root)
    _drain(jobs.start_watched_report(log, watch, os.path.join(root, "out"), os.path.join(root, "ck")))
    folder = os.path.join(data_dir(), "sf0.001")
    assert_same_rows(jobs.watched_report(spark, os.path.join(root, "out")).toPandas(), ck.watched_checkin_report(spark, folder).toPandas())
    assert spark.read.parquet(os.path.join(root, "out", "log")).count() == ck.enrich_join(spark, folder).count()


def test_capped_count_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="cap-")
    stream = _replayed(spark, "activities", ["arrived_at", "seq"], 5, root)
    out = os.path.join(root, "out")
    _drain(jobs.start_capped_running_count(stream, out, os.path.join(root, "ck")))
    got = spark.read.parquet(out).toPandas()
    expected = acts.capped_running(spark.read.parquet(_small("activities"))).toPandas()
    assert_same_rows(got, expected)


def test_topic_scan_resumes_where_it_stopped(spark):
    root = tempfile.mkdtemp(prefix="scan-")
    out, ckp = os.path.join(root, "out"), os.path.join(root, "ck")
    order = ["timestamp", "topic", "partition", "offset"]
    first = _replayed(spark, "checkin_log", order, 4, root, upto=2)
    _drain(jobs.start_topic_scan(first, out, ckp))
    again = _replayed(spark, "checkin_log", order, 4, root, start=2)
    _drain(jobs.start_topic_scan(again, out, ckp))
    got = spark.read.parquet(out).toPandas()
    expected = ck.topic_scan(spark, os.path.join(data_dir(), "sf0.001")).toPandas()
    assert_same_rows(got, expected)


def test_edit_lines_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="edits-")

    stream = _replayed(spark, "edits", ["edited_at", "edit_id"], 4, root, late=True)
    out = os.path.join(root, "out")
    _drain(jobs.start_edit_lines(stream, out, os.path.join(root, "ck")))
    got = latest_messages(spark.read.parquet(out + "/log")).select(F.col("value").alias("line")).toPandas()
    expected = edits.byte_diff_totals(spark.read.parquet(_small("edits"))).select("line").toPandas()
    assert_same_rows(got, expected)


def test_consumer_monitor_two_jobs_equal_batch(spark):
    root = tempfile.mkdtemp(prefix="mon-")

    samples = _replayed(spark, "offset_samples", ["sample_seq"], 3, root)
    metric_log = os.path.join(root, "metrics")
    _drain(jobs.start_metric_publisher(samples, metric_log, os.path.join(root, "ck1")))
    published = spark.read.parquet(metric_log)
    decoded = monitoring.decode_metric_messages(published)
    batch_samples = spark.read.parquet(_small("offset_samples"))
    # Metric messages carry time in epoch milliseconds.
    expected_metrics = monitoring.progress(batch_samples).withColumn(
        "sampled_at", F.timestamp_millis(F.unix_millis("sampled_at")))
    assert_same_rows(decoded.toPandas(), expected_metrics.toPandas())

    metric_stream = read_folder(spark, metric_log, published.drop("batch_id").schema, None)
    stats_root = os.path.join(root, "stats")
    _drain(jobs.start_consumer_monitor(metric_stream, stats_root, os.path.join(root, "ck2")))
    said = latest_messages(spark.read.parquet(stats_root + "/log")).select(
        F.from_json("value", "group_id string, topic string, total long, lag long, windowStart long, windowEnd long").alias("v"))
    got = said.select("v.group_id", "v.topic", F.timestamp_millis("v.windowStart").alias("window_start"),
                      F.timestamp_millis("v.windowEnd").alias("window_end"), "v.total", "v.lag")
    expected = monitoring.throughput(monitoring.progress(batch_samples))
    assert_same_rows(got.toPandas(), expected.toPandas())

"""Sinks, snapshots, strict decoding, and the remaining stream jobs against their batch forms."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow.functions.json_codec import CHECKIN_FIELDS, decode_strict
from keyflow.plans import checkins as ck
from keyflow.plans import screening, words
from keyflow.sources.keysets import publish_snapshot, upsert, write_snapshot
from keyflow.streaming import jobs
from keyflow.streaming.stored import latest_messages
from keyflow.streaming.io import read_folder
from tests.conftest import assert_same_rows, data_dir
from tests.replay import arrow_schema, split_by, write_chunks


def _small(name):
    return os.path.join(data_dir(), "sf0.001", f"{name}.parquet")


def _drain(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def test_word_count_reports(spark):
    root = tempfile.mkdtemp(prefix="wc-")
    counts = words.word_histogram(spark.read.parquet(_small("sentences")))
    table, report = os.path.join(root, "table"), os.path.join(root, "report")
    words.write_word_count_reports(counts, table, report)
    # An existing report is left alone: writing over it would delete it.
    with pytest.raises(Exception):
        words.write_word_count_reports(counts, os.path.join(root, "table2"), report)
    lines = [r.value for r in spark.read.text(table).collect()]
    expected = {(r.word, r["count"]) for r in counts.collect()}
    assert {(a, int(b)) for a, b in (x.split(" ") for x in lines)} == expected
    rep = {r.value for r in spark.read.text(report).collect()}
    assert rep == {f"Word={w} freq={n}" for w, n in expected}


def test_strict_decoding_stops_at_bad_record(spark):
    # Made-up messages for the test; the second is truncated on purpose.
    df = spark.createDataFrame([('{"sfzhm":"1"}',), ('{"sfzhm":',)], "v string")
    assert df.limit(1).select(decode_strict(F.col("v"), CHECKIN_FIELDS)["sfzhm"]).first()[0] == "1"
    with pytest.raises(Exception):
        df.select(decode_strict(F.col("v"), CHECKIN_FIELDS)).collect()


def test_snapshot_write_keeps_old_readable(spark, sf001):
    root = tempfile.mkdtemp(prefix="ks-")
    old_path, new_path = os.path.join(root, "v1"), os.path.join(root, "v2")
    write_snapshot(screening.load(spark, sf001, "keyset"), old_path)
    new = screening.upsert(spark.read.parquet(old_path), screening.sample_ids(screening.load(spark, sf001, "residents"))
                           .select(F.col("entity_id").alias("key")))
    write_snapshot(new, new_path)
    assert spark.read.parquet(old_path).count() == screening.load(spark, sf001, "keyset").count()
    assert spark.read.parquet(new_path).count() == screening.keyset_refresh(spark, sf001).count()
    with pytest.raises(Exception):
        write_snapshot(new, new_path)


def test_checkin_ingest_stream_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="cing-")
    src, out, bad, ckp = (os.path.join(root, d) for d in ("src", "out", "bad", "ck"))
    frame = pq.read_table(_small("checkin_log")).to_pandas()
    chunks = split_by(frame, ["timestamp", "topic", "partition", "offset"], 4)
    chunks[-1] = pd.concat([chunks[-1], chunks[1].head(40)])
    schema, sch = arrow_schema(_small("checkin_log")), spark.read.parquet(_small("checkin_log")).schema
    write_chunks(chunks[:2], src, schema)
    _drain(jobs.start_checkin_ingest(read_folder(spark, src, sch), out, bad, ckp, trigger="1 second"))
    write_chunks(chunks[2:], src, schema, start=2)
    _drain(jobs.start_checkin_ingest(read_folder(spark, src, sch), out, bad, ckp, trigger="1 second"))
    got = spark.read.parquet(out).drop("batch_id", "day").toPandas()
    expected = ck.checkin_ingest(spark, os.path.join(data_dir(), "sf0.001")).toPandas()
    assert_same_rows(got, expected)
    assert set(spark.read.parquet(bad).toPandas().reason) <= {"not a JSON object", "missing sfzhm", "invalid rzsj"}


def test_export_then_screen_stream(spark, sf001):
    root = tempfile.mkdtemp(prefix="bulk-")
    log_path = os.path.join(root, "export")
    small = os.path.join(data_dir(), "sf0.001")
    jobs.export_to_log(screening.load(spark, small, "residents"), log_path)
    exported = spark.read.parquet(log_path)
    stream = read_folder(spark, log_path, exported.schema, None)
    out = os.path.join(root, "out")
    _drain(jobs.start_bulk_screening(stream, screening.load(spark, small, "keyset"), out, os.path.join(root, "ck")))
    got = spark.read.parquet(out).select(F.col("key").cast("string").alias("entity_id"),
                                         F.col("value").cast("string").alias("payload")).toPandas()
    expected = screening.bulk_screening(spark, small).toPandas()
    assert_same_rows(got, expected)


def test_live_screen_sees_key_set_changes(spark):
    root = tempfile.mkdtemp(prefix="live-")
    keyset_path, src = os.path.join(root, "keyset"), os.path.join(root, "src")
    # Made-up residents and keys for the test.
    first_keys = spark.createDataFrame([("a", "1"), ("b", " "), ("d", "1")], "key string, value string")
    publish_snapshot(first_keys, keyset_path)
    msgs = pd.DataFrame({"value": ['{"entity_id":"a"}', '{"entity_id":"b"}', '{"entity_id":"c"}', '{"entity_id":"d"}']})
    import pyarrow as pa
    schema = pa.schema([("value", pa.string())])
    write_chunks([msgs], src, schema)
    stream = read_folder(spark, src, "value string")
    out = os.path.join(root, "out")
    q = jobs.start_live_screening(stream, keyset_path, out, os.path.join(root, "ck"))
    try:
        q.processAllAvailable()
        # The next version adds c and blanks d; a version still being written doesn't count.
        added = upsert(first_keys, spark.createDataFrame([("c",)], "key string"), "yes")
        publish_snapshot(upsert(added, spark.createDataFrame([("d",)], "key string"), " "), keyset_path)
        os.makedirs(os.path.join(keyset_path, "version=3"))
        write_chunks([msgs], src, schema, start=1)
        q.processAllAvailable()
    finally:
        q.stop()
    got = spark.read.parquet(out).select(F.col("key").cast("string").alias("k"), "batch_id").collect()
    first = sorted(r.k for r in got if r.batch_id == 0)
    second = sorted(r.k for r in got if r.batch_id == 1)
    assert first == ["a", "d"] and second == ["a", "c"]


def test_hot_hotels_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="hh-")
    frame = pq.read_table(_small("checkin_log")).to_pandas()
    chunks = split_by(frame, ["timestamp", "topic", "partition", "offset"], 4)
    src = os.path.join(root, "src")
    write_chunks(chunks[::-1], src, arrow_schema(_small("checkin_log")))
    stream = read_folder(spark, src, spark.read.parquet(_small("checkin_log")).schema)
    out = os.path.join(root, "out")
    _drain(jobs.start_hot_hotels(stream, out, os.path.join(root, "ck")))
    rows, _ = words.decode_leaderboards(latest_messages(spark.read.parquet(out + "/log")))
    got = rows.withColumnRenamed("word", "hotel").toPandas()
    expected = ck.hot_hotels(spark, os.path.join(data_dir(), "sf0.001")).toPandas()
    assert_same_rows(got, expected)


def test_grace_row_re_emits_its_window(spark):
    root = tempfile.mkdtemp(prefix="grace-")
    base = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)

    def row(seq, et):
        return {"seq": seq, "entity_id": "a", "name": None, "event_time": et, "location": None,
                "arrived_at": base + dt.timedelta(seconds=seq)}

    batches = [pd.DataFrame([row(1, "20260302100001")]), pd.DataFrame([row(2, "20260302100018")]),
               pd.DataFrame([row(3, "20260302100003")]), pd.DataFrame([row(4, "20260302100100")])]
    src = os.path.join(root, "src")
    write_chunks(batches, src, arrow_schema(_small("activities")))
    out = os.path.join(root, "out")
    stream = read_folder(spark, src, spark.read.parquet(_small("activities")).schema)
    query = jobs.start_grace_counts(stream, out, os.path.join(root, "ck"))
    try:
        # Spark checks lateness against the watermark of the batch before, so the last row is
        # delivered once the stream has caught up and the jump to 10:00:45 has taken effect.
        query.processAllAvailable()
        write_chunks([pd.DataFrame([row(5, "20260302100004")])], src, arrow_schema(_small("activities")), start=4)
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(out).where(F.col("window_start") == F.lit("2026-03-02 10:00:00").cast("timestamp"))
    counts = sorted(r["count"] for r in got.collect())
    # The first row opens the window; 10:00:03 arrives within the grace and re-emits it with 2;
    # 10:00:04 arrives after the watermark has passed end + grace and is dropped.
    assert counts == [1, 2]


def test_committed_batch_is_not_written_again(spark):
    from keyflow.streaming.io import write_batch
    root = os.path.join(tempfile.mkdtemp(prefix="once-"), "out")
    write_batch(spark.createDataFrame([(1,), (2,)], "x int"), root, 0)
    # A replay of batch 0 finds it committed and leaves it as it was; batch 1 is new.
    write_batch(spark.createDataFrame([(1,), (2,)], "x int"), root, 0)
    write_batch(spark.createDataFrame([(3,)], "x int"), root, 1)
    got = sorted((r.batch_id, r.x) for r in spark.read.parquet(root).collect())
    assert got == [(0, 1), (0, 2), (1, 3)]

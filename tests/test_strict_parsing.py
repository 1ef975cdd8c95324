"""Times, messages and tokens that look right at a glance but are not."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from keyflow.functions.json_codec import decode_object
from keyflow.functions.text import literal_tokens
from keyflow.functions.times import parse_compact_time
from keyflow.plans.activities import ordered_alerts
from keyflow.plans.checkins import validate_checkins
from keyflow.plans.lines import split_lines
from keyflow.streaming import jobs
from keyflow.streaming.io import read_folder


def test_second_sixty_is_no_time(spark):
    rows = spark.createDataFrame([("20260302115960",), ("20260302115959",)], "t string")
    assert [r[0] is None for r in rows.select(parse_compact_time("t")).collect()] == [True, False]


def test_only_one_whole_json_object_is_valid(spark):
    # Deliberately malformed messages, made up for the test.
    bad = ['{"a":"1"} junk', '{"a":"1"}{"b":1}', '{"a":"1"},{"b":1}', "{'a':'1'}", '{"a":NaN}', "[1]", "", None, "7",
           '{"a":"1"}] junk', '{"a":"1"},{"_after":"1"}] junk', "null", "[]", '[{"a":"1"}]', '{"a":']
    good = ['{"a":"1"}', ' {"a":1} \n', "{}"]
    rows = spark.createDataFrame([(t,) for t in bad + good], "t string").select("t", decode_object("t", ("a",)).alias("d"))
    assert {r["t"]: r["d"]["valid"] for r in rows.collect()} == {t: t in good for t in bad + good}


def test_a_final_line_break_belongs_to_the_last_token(spark):
    row = spark.createDataFrame([("a b  \n",)], "t string").select(literal_tokens("t")).first()
    assert row[0] == ["a", "b", "", "\n"]


def test_a_first_delivery_seven_hours_late_is_written_once(spark):
    root = tempfile.mkdtemp(prefix="late-")
    src, *paths = (os.path.join(root, d) for d in ("src", "out", "bad", "ck"))
    at = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    schema = "seq long, entity_id string, name string, event_time string, location string, arrived_at timestamp"
    row = lambda seq, hours: (seq, "e", "n", "20260302100000", "l", at - dt.timedelta(hours=hours))

    def deliver(*rows):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(src)
        query = jobs.start_activity_ingest(read_folder(spark, src, spark.read.parquet(src).schema), *paths, trigger="1 second")
        query.processAllAvailable()
        query.stop()

    deliver(row(1, 0), row(2, 0))
    deliver(row(3, 7), row(1, 0))
    deliver(row(3, 7))
    assert sorted(r["seq"] for r in spark.read.parquet(paths[0]).select(F.col("seq")).collect()) == [1, 2, 3]


def test_a_number_is_no_id_for_the_clean_table(spark):
    rows = [("t", 0, i, v) for i, v in enumerate(['{"sfzhm":"7","rzsj":"20260302100000"}', '{"sfzhm":7,"rzsj":"20260302100000"}'])]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, value string").withColumn("timestamp", F.current_timestamp())
    valid, quarantined = validate_checkins(log)
    assert [r["offset"] for r in valid.collect()] == [0]
    assert [(r["offset"], r["reason"]) for r in quarantined.collect()] == [(1, "sfzhm is not text")]


def test_empty_fields_at_the_end_of_a_line_do_not_count(spark):
    rows = spark.createDataFrame([(i, None, t) for i, t in enumerate(["ann 111 ", "ann  111", "a b 20260302100000   "])],
                                 "line_no long, received_at timestamp, line string")
    assert [r["valid"] for r in split_lines(rows, empty_end=False).collect()] == [False, True, True]
    assert [r["valid"] for r in split_lines(rows).collect()] == [True, True, True]


def test_a_row_without_entity_moves_the_watermark(spark):
    rows = [(1, None, "20260302110000", 0), (2, "late", "20260302100000", 1), (3, "on time", "20260302105900", 2)]
    acts = spark.createDataFrame(rows, "seq long, entity_id string, event_time string, s int").select(
        "*", F.timestamp_seconds("s").alias("arrived_at"), F.lit("n").alias("name"), F.lit("l").alias("location"))
    assert [r["entity_id"] for r in ordered_alerts(acts).collect()] == ["on time"]

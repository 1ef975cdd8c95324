"""Check-in log jobs: decoding edge cases, arrival-order joins, and every job against its SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyflow.plans import checkins as ck
from keyflow.sources.log import replay
from tests.conftest import check_against_sql

LOG_SCHEMA = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
WATCH_SCHEMA = "entity_id string, name string, listed_at timestamp, listed_seq long"
BASE = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)


def _log(spark, values, start=0):
    rows = [("checkins-0", 0, i, BASE + dt.timedelta(seconds=start + i), None,
             None if v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_decode_edge_cases(spark):
    # Made-up messages for the test, including deliberately broken ones.
    values = ['{"sfzhm":"1","rzsj":"20190101080010","lgbh":"L002"}', '{"sfzhm":123}', '{"SFZHM":"x"}',
              '{"sfzhm":"1","rzsj":"2019', "", None, "[1,2]", '{"sfzhm":"\\u00e9"}']
    got = {r.offset: r for r in ck.decode_checkins(_log(spark, values)).collect()}
    assert (got[0].entity_id, got[0].event_time, got[0].location, got[0].valid) == ("1", "20190101080010", "L002", True)
    assert (got[1].entity_id, got[1].valid) == ("123", True)
    assert (got[2].entity_id, got[2].valid) == (None, True)
    assert [got[i].valid for i in (3, 4, 5, 6)] == [False] * 4
    assert got[7].entity_id == "é"


def test_match_example_alert(spark):
    watch = spark.createDataFrame([(k, None, BASE, i) for i, k in enumerate(["111", "222", "333"])], WATCH_SCHEMA)
    log = _log(spark, ['{"sfzhm":"222","rzsj":"20190101080010","lgbh":"L002"}'], start=5)
    rows = ck.alert_message(ck.match_watchlist(log, watch)).collect()
    assert [r.alert for r in rows] == ['{"hddd":"L002","hdfssj":"20190101080010","sfzhm":"222"}']


def test_arrival_order_join_and_snapshots(spark):
    # One key arriving as e1, w1, e2, w2, e3: pairs (w1,e2), (w1,e3), (w2,e3).
    events = _log(spark, ['{"sfzhm":"k"}'] * 3)
    events = events.withColumn("timestamp", F.expr("timestamp_seconds(unix_seconds(timestamp) * 1)"))
    times = {0: 0, 1: 2, 2: 4}
    events = spark.createDataFrame(
        [("t", 0, o, BASE + dt.timedelta(seconds=times[o]), None, b'{"sfzhm":"k"}') for o in range(3)], LOG_SCHEMA)
    watch = spark.createDataFrame([("k", None, BASE + dt.timedelta(seconds=1), 1),
                                   ("k", None, BASE + dt.timedelta(seconds=3), 2)], WATCH_SCHEMA)
    pairs = sorted((r.listed_seq, r.offset) for r in ck.match_watchlist(events, watch).collect())
    assert pairs == [(1, 1), (1, 2), (2, 2)]
    snaps = sorted((r.arrival_time, r.side, list(r.watchlist_seqs)) for r in ck.snapshots(events, watch).collect())
    assert [(s, seqs) for _, s, seqs in snaps] == [
        ("checkin", []), ("watchlist", [1]), ("checkin", [1]), ("watchlist", [1, 2]), ("checkin", [1, 2])]


def test_replay_modes(spark):
    log = _log(spark, ["a", "b", "c", "d"])
    assert replay(log, "earliest").count() == 4
    assert replay(log, "latest").count() == 0
    assert sorted(r.offset for r in replay(log, "offsets", {("checkins-0", 0): 2}).collect()) == [2, 3]
    assert replay(log, "offsets", {}).count() == 4
    at = BASE + dt.timedelta(seconds=1, milliseconds=500)
    assert sorted(r.offset for r in replay(log, "timestamp", at).collect()) == [2, 3]
    assert replay(log, "timestamp", BASE + dt.timedelta(days=1)).count() == 0


@pytest.mark.parametrize("job,sql", [
    (ck.decode_json, ck.DECODE_CHECKINS_SQL),
    (ck.extract_json_field, ck.EXTRACT_FIELD_SQL),
    (ck.topic_scan, ck.TOPIC_SCAN_SQL),
    (ck.topic_replay, ck.TOPIC_REPLAY_SQL),
    (ck.checkin_ingest, ck.CHECKIN_INGEST_SQL),
    (ck.checkin_keyset_alerts, ck.KEYSET_ALERTS_SQL),
    (ck.checkin_matching, ck.MATCH_WATCHLIST_SQL),
    (ck.enrich_join, ck.ENRICH_SQL),
    (ck.cogroup_snapshots, ck.SNAPSHOTS_SQL),
    (ck.hot_hotels, ck.HOT_HOTELS_SQL),
    (ck.match_and_alert, ck.MATCH_AND_ALERT_SQL),
])
def test_checkin_jobs_match_sql(spark, duck, sf001, job, sql):
    check_against_sql(spark, duck, sf001, job, sql)

"""Activity jobs: examples with hand-made rows, and every job against its SQL at sf0.01."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from keyflow.plans import activities as acts
from keyflow.session import materialize
from tests.conftest import check_against_sql

SCHEMA = "seq long, entity_id string, name string, event_time string, location string, arrived_at timestamp"
BASE = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _arrivals(spark, event_times, entity="111"):
    rows = [(i + 1, entity, "n", et, "L1", BASE + dt.timedelta(seconds=i)) for i, et in enumerate(event_times)]
    return _frame(spark, rows)


def test_lateness_example(spark):
    df = _arrivals(spark, ["20190401101030", "20190401101000", "20190401101020", "20190401101040"])
    bounded = {r.seq: r.status for r in acts.lateness_status(df, 5, 10).collect()}
    strict = {r.seq: r.status for r in acts.lateness_status(df, 5, 0).collect()}
    assert bounded == {1: "kept", 2: "dropped", 3: "kept", 4: "kept"}
    assert strict == {1: "kept", 2: "dropped", 3: "dropped", 4: "kept"}


def test_lateness_copies_and_invalid_times(spark):
    # A replayed row (same seq twice), a 13-digit time and a null time take no part.
    rows = [(1, "a", None, "20190401101030", None, BASE), (1, "a", None, "20190401101030", None, BASE),
            (2, "a", None, "2019040110100", None, BASE + dt.timedelta(seconds=1)),
            (3, None, None, None, None, BASE + dt.timedelta(seconds=2)),
            (4, "b", None, "20190401101000", None, BASE + dt.timedelta(seconds=3))]
    got = sorted((r.seq, r.status) for r in acts.lateness_status(_frame(spark, rows), 5, 10).collect())
    assert got == [(1, "kept"), (1, "kept"), (4, "dropped")]


def test_capped_running_count(spark):
    df = _arrivals(spark, ["20190401101030"] * 13)
    got = [r.running_count for r in acts.capped_running(df).orderBy("seq").collect()]
    assert got == list(range(1, 11)) + [11, 11, 11]


def test_evicting_running_count(spark):
    rows = [(1, "111", None, None, None, BASE), (2, "222", None, None, "L", BASE + dt.timedelta(seconds=1)),
            (3, "111", None, None, None, BASE + dt.timedelta(seconds=2)),
            (4, "222", None, None, "L", BASE + dt.timedelta(seconds=3))]
    got = [r.running_count for r in acts.evicting_running(_frame(spark, rows)).orderBy("seq").collect()]
    assert got == [1, 1, 1, 2]


def test_session_example(spark):
    rows = [(i, "a", None, None, None, BASE + dt.timedelta(seconds=s)) for i, s in enumerate([0, 10, 21])]
    got = sorted((r.session_start, r.session_end, r["count"]) for r in acts.sessions(_frame(spark, rows)).collect())
    base = BASE.replace(tzinfo=None)
    assert [(a - base).seconds for a, _, _ in got] == [0, 21]
    assert [(b - base).seconds for _, b, _ in got] == [20, 31]
    assert [c for _, _, c in got] == [2, 1]


def _session_rows(df, gap=10):
    start = BASE.replace(tzinfo=None)
    return sorted((r.entity_id, r.session_start and (r.session_start - start).total_seconds(),
                   r.session_end and (r.session_end - start).total_seconds(), r["count"]) for r in acts.sessions(df, gap).collect())


def test_sessions_across_window_bounds_and_odd_rows(spark):
    # Gaps of exactly 10 s and just above, equal times, a repeated row, and a null id.
    rows = [(i, "a", None, None, None, BASE + dt.timedelta(seconds=s)) for i, s in enumerate([3, 9.5, 19.5, 19.5, 29.500001, 45])]
    rows += [rows[0], (8, None, None, None, None, BASE), (9, "", None, None, None, BASE)]
    df = _frame(spark, rows)
    assert _session_rows(df) == [("", 0, 10, 1), ("a", 3, 29.5, 5), ("a", 29.500001, 39.500001, 1), ("a", 45, 55, 1)]
    assert _session_rows(df, 0) == [("", 0, 0, 1), ("a", 3, 3, 2), ("a", 9.5, 9.5, 1), ("a", 19.5, 19.5, 2),
                                    ("a", 29.500001, 29.500001, 1), ("a", 45, 45, 1)]
    # Rows without a time are a session of their own.
    untimed = _frame(spark, [(1, "a", None, None, None, BASE)]).withColumn("arrived_at", F.lit(None).cast("timestamp"))
    assert _session_rows(df.where("seq = 5").union(untimed).union(untimed).where("arrived_at is null")) == [("a", None, None, 2)]
    assert acts.sessions(df.where("false")).collect() == []


def test_a_busy_entity_needs_no_split(spark, monkeypatch):
    # 30,000 activities in 300 s are at most 33 rows to order, so no range partitioning is needed for them.
    monkeypatch.setattr("keyflow.operators.prefix.split_running_aggregate", None)
    spark.conf.set("keyflow.running.maxGroupRows", "100")
    try:
        busy = spark.range(30_000).select(F.col("id").alias("seq"), F.lit("a").alias("entity_id"),
                                          F.timestamp_millis(F.col("id") * 10).alias("arrived_at"))
        assert [r["count"] for r in acts.sessions(busy).collect()] == [30_000]
    finally:
        spark.conf.unset("keyflow.running.maxGroupRows")


def test_window_sorted_copies_take_consecutive_positions(spark):
    rows = [(1, "a", None, "20190401101030", None, BASE), (1, "a", None, "20190401101030", None, BASE),
            (2, "a", None, "20190401101000", None, BASE + dt.timedelta(seconds=1))]
    got = sorted((r.position, r.seq) for r in acts.sorted_in_windows(_frame(spark, rows)).collect())
    assert got == [(1, 2), (2, 1), (3, 1)]


@pytest.mark.parametrize("size,delay", [(120, 600), (120, 50), (5, 0), (7, 10)])
def test_late_rows_are_dropped_from_ordered_alerts(spark, size, delay):
    # Made-up rows for the test: equal arrival times, rows without an arrival time or entity, a far future time.
    rng = random.Random(size + delay)
    day = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, rng.choice(["a", "b", None]), None, (day + dt.timedelta(seconds=40 * i + rng.randrange(-900, 900))).strftime("%Y%m%d%H%M%S"),
             None, BASE + dt.timedelta(seconds=i // 3)) for i in range(300)]
    rows += [(301, "c", None, "20260302000100", None, None), (302, "c", None, "20260301000000", None, None),
             (303, None, None, "99991231235959", None, BASE + dt.timedelta(seconds=90)), (304, "c", None, "2026", None, BASE)]
    greatest, expected = None, []
    for seq, entity, _, text, _, _ in sorted(rows, key=lambda r: (r[5] is not None, r[5] or BASE, r[0])):
        if len(text) == 14:
            t = int(dt.datetime.strptime(text + "+0000", "%Y%m%d%H%M%S%z").timestamp())
            if entity and (greatest is None or t - t % size + size > greatest - delay):
                expected.append(seq)
            greatest = max(t, greatest or t)
    frame = _frame(spark, rows)
    assert sorted(r.seq for r in acts.ordered_alerts(frame, size, delay).select("seq").collect()) == sorted(expected)
    assert 20 < len(expected) < 260


def test_ordered_alerts_order_no_whole_rows_by_arrival(spark, monkeypatch):
    # Only times are needed to find late rows; names and places used to be sorted by arrival and stored as well.
    stored = []
    monkeypatch.setattr("keyflow.operators.prefix.materialize", lambda df: stored.append(df.columns) or materialize(df))
    spark.conf.set("keyflow.running.maxGroupRows", "3")
    try:
        rows = [(i, f"p{i}", "n", f"202603020{i}0000", "L", BASE + dt.timedelta(seconds=i)) for i in range(8)]
        assert acts.ordered_alerts(_frame(spark, rows)).count() == 8
    finally:
        spark.conf.unset("keyflow.running.maxGroupRows")
    assert stored and not any({"name", "location"} & set(columns) for columns in stored)


def test_activity_json_encoding(spark):
    # Made-up rows for the test: quotes, a backslash, a newline, Unicode and nulls.
    rows = [(1, 'a"b', "Zoë\\", "t\n1", None, BASE), (2, None, None, None, None, BASE)]
    df = _frame(spark, rows)
    got = {r.seq: r.json for r in df.select("seq", acts.activity_json(
        F.col("location"), F.col("event_time"), F.col("entity_id"), F.col("name")).alias("json")).collect()}
    assert got[2] == "{}"
    assert json.loads(got[1]) == {"hdfssj": "t\n1", "sfzhm": 'a"b', "xm": "Zoë\\"}
    assert list(json.loads(got[1]).keys()) == ["hdfssj", "sfzhm", "xm"]
    assert " " not in got[1] and "Zoë" in got[1]


def test_activity_to_json_matches_python(spark, sf001):
    got = acts.activity_to_json(spark, sf001).toPandas()
    src = acts.load(spark, sf001, "activities").select("seq", "location", "event_time", "entity_id", "name").toPandas()
    expected = []
    for r in src.itertuples(index=False):
        obj = {k: v for k, v in (("hddd", r.location), ("hdfssj", r.event_time), ("sfzhm", r.entity_id),
                                 ("xm", r.name)) if v is not None}
        expected.append((r.seq, json.dumps(obj, ensure_ascii=False, separators=(",", ":"))))
    assert sorted(zip(got.seq, got.json)) == sorted(expected)


@pytest.mark.parametrize("job,sql", [
    (acts.bounded_lateness, acts.BOUNDED_LATENESS_SQL),
    (acts.strict_lateness, acts.STRICT_LATENESS_SQL),
    (acts.clock_lag_lateness, acts.CLOCK_LAG_LATENESS_SQL),
    (acts.allowed_lateness, acts.GRACE_STATUS_SQL),
    (acts.late_activity_summary, acts.LATE_SUMMARY_SQL),
    (acts.event_time_collect, acts.EVENT_TIMES_SQL),
    (acts.window_sorted_events, acts.SORTED_IN_WINDOWS_SQL),
    (acts.alert_ordering, acts.ORDERED_ALERTS_SQL),
    (acts.capped_running_count, acts.CAPPED_RUNNING_SQL),
    (acts.evicting_running_count, acts.EVICTING_RUNNING_SQL),
    (acts.session_count, acts.SESSIONS_SQL),
    (acts.tumbling_count, acts.TUMBLING_COUNT_SQL),
    (acts.sliding_count, acts.SLIDING_COUNT_SQL),
    (acts.activity_window_count, acts.ACTIVITY_WINDOW_COUNT_SQL),
    (acts.hot_locations, acts.HOT_LOCATIONS_SQL),
    (acts.watched_activities, acts.WATCHED_ACTIVITIES_SQL),
    (acts.watchlist_hourly_hits, acts.WATCHLIST_HOURLY_HITS_SQL),
    (acts.parse_event_time, acts.PARSE_EVENT_TIME_SQL),
    (acts.activity_ingest, acts.ACTIVITY_INGEST_SQL),
])
def test_activity_jobs_match_sql(spark, duck, sf001, job, sql):
    check_against_sql(spark, duck, sf001, job, sql)

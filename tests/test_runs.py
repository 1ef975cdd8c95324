"""Jobs that follow unbroken runs and a shared clock, against SQL, also with every key split, and by hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyflow.operators.prefix import MAX_GROUP_ROWS_CONF
from keyflow.plans import checkins, edits, monitoring, words
from tests.conftest import check_against_sql

JOBS = [
    (monitoring.consumer_delay, monitoring.OLDEST_UNREAD_SQL),
    (monitoring.consumer_incidents, monitoring.STALLS_AND_REWINDS_SQL),
    (edits.edit_rollbacks, edits.ROLLBACKS_SQL),
    (words.trending_episodes, words.TRENDING_EPISODES_SQL),
    (checkins.watched_checkin_report, checkins.WATCHED_REPORT_SQL),
    (checkins.alert_release, checkins.WINDOW_RELEASES_SQL),
]
SAMPLE = "sample_seq long, s long, group_id string, topic string, partition int, current_offset long, end_offset long"


@pytest.mark.parametrize("job,sql", JOBS)
def test_jobs_match_sql(spark, duck, sf001, job, sql):
    check_against_sql(spark, duck, sf001, job, sql)


@pytest.mark.parametrize("job,sql", [JOBS[0], JOBS[1], JOBS[2], JOBS[5]])
def test_jobs_match_sql_with_keys_split_over_tasks(spark, duck, sf001, job, sql):
    spark.conf.set(MAX_GROUP_ROWS_CONF, "10")
    try:
        check_against_sql(spark, duck, sf001, job, sql)
    finally:
        spark.conf.unset(MAX_GROUP_ROWS_CONF)


def _samples(spark, rows):
    made = [(i, s, "g", "t", 0, current, end) for i, (s, current, end) in enumerate(rows, 1)]
    return spark.createDataFrame(made + made[:2], SAMPLE).withColumn("sampled_at", F.timestamp_seconds("s"))


def test_delay_is_the_age_of_the_oldest_unread_record(spark):
    samples = _samples(spark, [(0, 10, 10), (5, 10, 30), (10, 20, 40), (15, 35, 40)])
    got = {r["window_start"].timestamp(): r["delay_ms"] for r in monitoring.delays(samples, 5, 5).collect()}
    assert got == {0: 0, 5: 0, 10: 5000, 15: 5000}


def test_a_stall_and_a_rewind(spark):
    samples = _samples(spark, [(0, 10, 20), (5, 10, 30), (10, 40, 40), (15, 40, 40), (20, 25, 60)])
    got = sorted((r["kind"], r["first_seq"], r["last_seq"], r["records"]) for r in monitoring.incidents(samples).collect())
    assert got == [("rewind", 4, 5, 15), ("stall", 1, 2, 20)]


def test_rollbacks_take_back_a_whole_run(spark):
    rows = [("a", 5), ("b", 40), ("b", -10), ("c", -30), ("b", 30), (None, 7), ("c", -7), ("a", None), ("b", 0)]
    made = spark.createDataFrame([(i, "t", u, d) for i, (u, d) in enumerate(rows)], "edit_id long, title string, user string, byte_diff int")
    got = edits.rollbacks(made.withColumn("edited_at", F.timestamp_seconds(F.floor(F.col("edit_id") / 3)))).collect()
    assert sorted((r["edit_id"], r["undone_user"], r["undone_edits"], r["undone_bytes"]) for r in got) == [(3, "b", 2, 30), (4, "c", 1, -30)]


def test_windows_are_released_by_progress_or_silence(spark):
    minute = lambda m: f"202603021{m // 60}{m % 60:02d}00"
    # Seconds of arrival and minutes of event time after ten o'clock; made up for the test.
    rows = [(0, 0), (10, 11), (20, 13), (400, 14), (410, 13), (420, 60)]
    alerts = spark.createDataFrame([("t", 0, i, 1, s, minute(m)) for i, (s, m) in enumerate(rows)],
                                   "topic string, partition int, offset long, listed_seq long, s long, event_time string")
    got = checkins.window_releases(alerts.withColumn("timestamp", F.timestamp_seconds("s"))).collect()
    told = {(r["window_start"].minute, r["window_start"].hour): (r["alerts"], r["late"], r["released_at"] and r["released_at"].timestamp(), r["cause"]) for r in got}
    assert told == {(0, 10): (1, 0, 20, "progress"), (10, 10): (1, 0, 200, "idle"), (12, 10): (1, 1, 200, "idle"),
                    (14, 10): (1, 0, 420, "progress"), (0, 11): (1, 0, 600, "idle")}

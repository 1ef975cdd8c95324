"""Order-sensitive jobs give the same rows when every key is split over range partitions."""

from __future__ import annotations

import pytest

from keyflow.operators.prefix import MAX_GROUP_ROWS_CONF
from keyflow.plans import activities as acts
from keyflow.plans import checkins as ck
from keyflow.plans import lines, monitoring, words
from tests.conftest import check_against_sql


@pytest.fixture()
def always_split(spark):
    spark.conf.set(MAX_GROUP_ROWS_CONF, "0")
    yield
    spark.conf.unset(MAX_GROUP_ROWS_CONF)


@pytest.mark.parametrize("job,sql", [
    (acts.bounded_lateness, acts.BOUNDED_LATENESS_SQL),
    (acts.late_activity_summary, acts.LATE_SUMMARY_SQL),
    (acts.event_time_collect, acts.EVENT_TIMES_SQL),
    (acts.window_sorted_events, acts.SORTED_IN_WINDOWS_SQL),
    (acts.alert_ordering, acts.ORDERED_ALERTS_SQL),
    (acts.capped_running_count, acts.CAPPED_RUNNING_SQL),
    (acts.evicting_running_count, acts.EVICTING_RUNNING_SQL),
    (acts.session_count, acts.SESSIONS_SQL),
    (words.running_word_count, words.RUNNING_TOKEN_COUNTS_SQL),
    (ck.cogroup_snapshots, ck.SNAPSHOTS_SQL),
    (ck.match_and_alert, ck.MATCH_AND_ALERT_SQL),
    (lines.running_history, lines.HISTORIES_SQL),
    (monitoring.partition_progress, monitoring.PROGRESS_SQL),
])
def test_split_path_matches_sql(spark, duck, sf001, always_split, job, sql):
    check_against_sql(spark, duck, sf001, job, sql)

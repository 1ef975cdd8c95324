"""Pane-counted sliding windows give the built-in window's rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from keyflow.operators.windows import duration_seconds, pane_window_count, window_aggregate, window_count


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(11)
    base = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 30)}"
        at = None if rng.random() < 0.01 else base + dt.timedelta(microseconds=rng.randint(0, 400_000_000))
        rows.append((key, at))
    return spark.createDataFrame(rows, "k string, at timestamp")


@pytest.mark.parametrize("size,slide", [(30, 5), (5, 3), (10, 4), (60, 60), (7, 2)])
def test_panes_equal_builtin_windows(spark, events, size, slide):
    got = pane_window_count(events, ["k"], "at", size, slide)
    expected = window_aggregate(events, ["k"], "at", f"{size} seconds", f"{slide} seconds")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_window_count_uses_panes_for_sliding_tables(spark, events):
    sliding = window_count(events, ["k"], "at", "30 seconds", "5 seconds")
    assert "Expand" not in sliding._jdf.queryExecution().optimizedPlan().toString()
    tumbling = window_count(events, ["k"], "at", "5 seconds")
    assert sorted(map(tuple, tumbling.collect())) == sorted(
        map(tuple, window_aggregate(events, ["k"], "at", "5 seconds").collect()))


def test_slide_longer_than_window_is_refused(spark, events):
    with pytest.raises(ValueError):
        pane_window_count(events, ["k"], "at", 5, 10)


def test_duration_seconds():
    assert duration_seconds("30 seconds") == 30 and duration_seconds("1 minute") == 60
    assert duration_seconds("2 hours") == 7200 and duration_seconds("500 milliseconds") is None

"""Screening, key sets, consumer monitoring, edits and typed lines against SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow.plans import edits, lines, monitoring, screening
from keyflow.sources.keysets import upsert
from keyflow.streaming import jobs
from tests.conftest import check_against_sql, data_dir

BASE = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
SAMPLES = ("sample_seq long, sampled_at timestamp, group_id string, topic string, partition int, "
           "current_offset long, begin_offset long, end_offset long, poll_count long")


@pytest.mark.parametrize("job,sql", [
    (screening.keyset_load, screening.KEYSET_LOAD_SQL),
    (screening.watchlist_to_keyset, screening.WATCHLIST_TO_KEYSET_SQL),
    (screening.watchlist_db_read, screening.WATCHLIST_DB_READ_SQL),
    (monitoring.partition_progress, monitoring.PROGRESS_SQL),
    (monitoring.consumer_monitor, monitoring.THROUGHPUT_SQL),
    (monitoring.partition_offsets, monitoring.LATEST_POSITIONS_SQL),
    (monitoring.total_lag, monitoring.BACKLOG_SQL),
    (edits.edit_byte_diff, edits.BYTE_DIFF_TOTALS_SQL),
    (lines.decode_activity_lines, lines.SPLIT_LINES_SQL),
    (lines.running_history, lines.HISTORIES_SQL),
])
def test_jobs_match_sql(spark, duck, sf001, job, sql):
    check_against_sql(spark, duck, sf001, job, sql)


@pytest.mark.parametrize("job,sql", [
    (screening.bulk_screening, screening.SCREEN_SQL),
    (screening.bulk_screening_live, screening.SCREEN_LIVE_SQL),
])
def test_screening_ids_and_payloads(spark, duck, sf001, job, sql):
    got = job(spark, sf001).toPandas()
    expected = duck.execute(sql).df()
    assert sorted(got.entity_id) == sorted(expected.entity_id)
    residents = screening.load(spark, sf001, "residents").toPandas().set_index("entity_id")
    for r in got.head(200).itertuples():
        payload = json.loads(r.payload)
        src = residents.loc[r.entity_id]
        assert payload["entity_id"] == r.entity_id
        for col, v in src.items():
            if v is None or (isinstance(v, float) and v != v):
                assert col not in payload
            elif col == "updated_at":
                assert payload[col] == v.tz_convert("UTC").strftime("%Y-%m-%d %H:%M:%S") \
                    if getattr(v, "tzinfo", None) else payload[col] == v.strftime("%Y-%m-%d %H:%M:%S")
            else:
                assert payload[col] == str(v)


def test_live_screen_is_subset(spark, sf001):
    full = {r.entity_id for r in screening.bulk_screening(spark, sf001).collect()}
    live = {r.entity_id for r in screening.bulk_screening_live(spark, sf001).collect()}
    assert live <= full


def test_sample_keys_laws(spark, sf001):
    a = [r.entity_id for r in screening.sample_keys(spark, sf001).collect()]
    b = [r.entity_id for r in screening.sample_keys(spark, sf001).collect()]
    residents = {r.entity_id for r in screening.load(spark, sf001, "residents").collect()}
    assert sorted(a) == sorted(b)
    assert len(a) == len(set(a)) == min(999, len(residents))
    assert set(a) <= residents
    other = screening.sample_ids(screening.load(spark, sf001, "residents"), seed=7)
    assert {r.entity_id for r in other.collect()} != set(a)


def test_keyset_refresh_laws(spark, sf001):
    old = {r.key: r.value for r in screening.load(spark, sf001, "keyset").collect()}
    sample = {r.entity_id for r in screening.sample_keys(spark, sf001).collect()}
    new = {r.key: r.value for r in screening.keyset_refresh(spark, sf001).collect()}
    assert set(old) <= set(new)
    assert len(new) == len(old) + len(sample - set(old))
    assert all(new[k] == "1" for k in sample)
    assert all(new[k] == v for k, v in old.items() if k not in sample)


def test_upsert_twice_is_stable(spark, sf001):
    once = screening.watchlist_to_keyset(spark, sf001)
    ids = screening.load(spark, sf001, "watchlist").select(F.col("entity_id").alias("key"))
    twice = upsert(once, ids)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_progress_example(spark):
    rows = [(1, BASE, "g", "t", 0, 10, 0, 60, 7), (2, BASE + dt.timedelta(seconds=6), "g", "t", 0, 40, 0, 80, 3),
            (2, BASE + dt.timedelta(seconds=6), "g", "t", 0, 40, 0, 80, 3)]
    got = sorted((r.process, r.lag) for r in monitoring.progress(spark.createDataFrame(rows, SAMPLES)).collect())
    assert got == [(7, 50), (30, 40)]


def test_throughput_example(spark):
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 0, 1, 10, 50), (2, 1, 1, 20, 5), (3, 0, 7, 30, 40)]
    metrics = spark.createDataFrame(
        [(s, "g", "t", p, epoch + dt.timedelta(seconds=ts), pr, lg) for s, p, ts, pr, lg in rows],
        "sample_seq long, group_id string, topic string, partition int, sampled_at timestamp, process long, lag long")
    got = {int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()): (r.total, r.lag)
           for r in monitoring.throughput(metrics).collect()}
    assert got[5] == (30, 55)
    assert all(got[e] == (60, 45) for e in range(10, 61, 5))
    assert got[65] == (30, 40)


def test_metric_messages_round_trip(spark, sf001):
    metrics = monitoring.partition_progress(spark, sf001)
    back = monitoring.decode_metric_messages(monitoring.metric_messages(metrics))
    a = sorted(map(tuple, metrics.select("sample_seq", "lag", "process", "current_offset").collect()))
    b = sorted(map(tuple, back.select("sample_seq", "lag", "process", "current_offset").collect()))
    assert a == b


def test_line_split_edges(spark):
    # Made-up typed lines for the test.
    df = spark.createDataFrame([(1, BASE, "ann 111 20190101000000 x"), (2, BASE, "ann 111"),
                                (3, BASE, "a  20190101000000"), (4, BASE, "b\t1 2 3")],
                               "line_no long, received_at timestamp, line string")
    got = {r.line_no: r for r in lines.split_lines(df).collect()}
    assert (got[1].name, got[1].entity_id, got[1].event_time, got[1].valid) == ("ann", "111", "20190101000000", True)
    assert got[1].event_ts is not None
    assert (got[2].valid, got[2].name) == (False, None)
    assert (got[3].entity_id, got[3].event_time) == ("", "20190101000000")
    assert got[4].name == "b\t1"
    with pytest.raises(Exception):
        lines.split_lines(df, strict=True).collect()


def test_table_export_round_trips(spark):
    """Every resident comes back from its message: non-null columns as strings, times in UTC."""
    folder = os.path.join(data_dir(), "odd")
    got = screening.table_export_to_topic(spark, folder).toPandas()
    frame = pq.read_table(os.path.join(folder, "residents.parquet")).to_pandas()
    expected = {}
    for row in frame.to_dict("records"):
        msg = {}
        for k, v in row.items():
            if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
                continue
            msg[k] = v.tz_convert("UTC").strftime("%Y-%m-%d %H:%M:%S") if isinstance(v, pd.Timestamp) else str(v)
        expected[row["entity_id"]] = msg
    assert len(got) == len(frame) and got["entity_id"].is_unique
    for entity_id, value in zip(got["entity_id"], got["value"]):
        assert json.loads(value) == expected[entity_id]


def test_ingestion_stamps_every_row_with_the_clock(spark):
    """Same rows as the input, each stamped with one clock reading taken while the query ran."""
    folder = os.path.join(data_dir(), "odd")
    got = jobs.ingestion_time(spark, folder)
    before = pd.Timestamp.now(tz="UTC").floor("s")
    rows = got.toPandas()
    after = pd.Timestamp.now(tz="UTC").ceil("s")
    source = spark.read.parquet(os.path.join(folder, "sentences.parquet"))
    assert sorted(got.columns) == sorted(source.columns + ["ingested_at"])
    assert len(rows) == source.count()
    stamps = pd.to_datetime(rows["ingested_at"], utc=True)
    assert stamps.notna().all() and stamps.nunique() == 1
    assert before <= stamps.iloc[0] <= after

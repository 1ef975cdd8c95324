"""Keyed stream state kept small: a capped counter per id, the last sample per partition.

Both processors sort each key's rows of a micro-batch into arrival order
before updating state, since a micro-batch hands a key's rows over in
arbitrary order and in several chunks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Ship this module's functions to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPPED_OUTPUT = "seq bigint, entity_id string, running_count bigint"
CAPPED_STATE = "seen bigint"


def _capped_processor(cap: int):
    def process(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = int(state.get[0]) if state.exists else 0
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["arrived_at", "seq"], kind="stable")
        k = seen + pd.Series(range(1, len(rows) + 1), index=rows.index)
        out = pd.DataFrame({"seq": rows["seq"].astype("int64"), "entity_id": key[0],
                            "running_count": k.clip(upper=cap + 1).astype("int64")})
        # Counts above cap + 1 are never reported, so the state stays one small number.
        state.update((min(seen + len(rows), cap + 1),))
        yield out

    return process


def capped_counts(activities: DataFrame, cap: int = 10) -> DataFrame:
    """Streaming capped running count per entity; state is one number per id."""
    rows = activities.where("entity_id IS NOT NULL").select("seq", "entity_id", "arrived_at")
    return rows.groupBy("entity_id").applyInPandasWithState(
        _capped_processor(cap), CAPPED_OUTPUT, CAPPED_STATE, "append", GroupStateTimeout.NoTimeout)


PROGRESS_OUTPUT = ("sample_seq bigint, group_id string, topic string, partition int, sampled_at timestamp, "
                   "current_offset bigint, end_offset bigint, lag bigint, process bigint")
PROGRESS_STATE = "last_seq bigint, last_current bigint"


def _progress(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    last_seq, last_current = state.get if state.exists else (None, None)
    rows = pd.concat(list(batches), ignore_index=True)
    rows = rows.drop_duplicates("sample_seq").sort_values("sample_seq", kind="stable")
    if last_seq is not None:
        rows = rows[rows["sample_seq"] > last_seq]
    if rows.empty:
        return
    prev = rows["current_offset"].shift(1)
    if last_current is not None:
        prev.iloc[0] = last_current
    process = (rows["current_offset"] - prev).fillna(rows["poll_count"])
    group_id, topic, partition = key
    yield pd.DataFrame({
        "sample_seq": rows["sample_seq"].astype("int64"), "group_id": group_id, "topic": topic,
        "partition": int(partition), "sampled_at": rows["sampled_at"],
        "current_offset": rows["current_offset"].astype("int64"), "end_offset": rows["end_offset"].astype("int64"),
        "lag": (rows["end_offset"] - rows["current_offset"]).astype("int64"), "process": process.astype("int64")})
    state.update((int(rows["sample_seq"].iloc[-1]), int(rows["current_offset"].iloc[-1])))


def partition_metrics(samples: DataFrame) -> DataFrame:
    """Streaming per-sample metrics; state is the last sample of each partition."""
    return samples.groupBy("group_id", "topic", "partition").applyInPandasWithState(
        _progress, PROGRESS_OUTPUT, PROGRESS_STATE, "append", GroupStateTimeout.NoTimeout)


HISTORY_OUTPUT = "line_no bigint, entity_id string, name string, count bigint, times array<string>"
HISTORY_STATE = "times array<string>"


def _history(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    times = list(state.get[0]) if state.exists else []
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["received_at", "line_no"], kind="stable")
    counts, lists = [], []
    for t in rows["event_time"]:
        times.append(t)
        counts.append(len(times))
        lists.append(list(times))
    state.update((times,))
    yield pd.DataFrame({"line_no": rows["line_no"].astype("int64"), "entity_id": key[0], "name": rows["name"],
                        "count": pd.Series(counts, index=rows.index, dtype="int64"),
                        "times": pd.Series(lists, index=rows.index, dtype=object)})


def running_histories(lines: DataFrame) -> DataFrame:
    """Streaming per-person line count and times so far, from split lines with a ``valid`` flag.

    The state of a person is the list of their times, which every output row
    reports in full; it grows with that person's history and nothing else.
    """
    valid = lines.where("valid").select("line_no", "received_at", "entity_id", "name", "event_time")
    return valid.groupBy("entity_id").applyInPandasWithState(
        _history, HISTORY_OUTPUT, HISTORY_STATE, "append", GroupStateTimeout.NoTimeout)

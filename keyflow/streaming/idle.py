"""Ordering per key and event-time window, closing windows when input goes idle.

Rows are buffered per key.  A window is emitted, its rows numbered by time,
once the watermark has passed its end.  Because a watermark only moves with
data, the last windows of a quiet key would stay open; a processing-time
timeout flushes every buffered window of a key after it has been idle for
``idle_ms``.  Only the watermark makes a row late: rows that reach a flushed
window before the watermark has passed it are emitted too, numbered after those
already out.  For that, the number of rows flushed is kept for each open window.
Spark's watermark is already the minimum over all input partitions, so no
cross-task exchange of clocks is needed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyflow.functions.times import parse_compact_time

# Ship this module's functions to Python workers by value, so executors need
# only pandas and pyspark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = ("entity_id string, window_start timestamp, position int, seq bigint, "
                 "event_time string, name string, location string")
STATE_SCHEMA = ("buffer array<struct<seq:bigint,t_ms:bigint,event_time:string,name:string,location:string>>, "
                "flushed array<struct<start_ms:bigint,n:bigint>>")
_FIELDS = ["seq", "t_ms", "event_time", "name", "location"]


def _emit(entity: str, rows: pd.DataFrame, flushed: dict[int, int]) -> pd.DataFrame:
    rows = rows.sort_values(["_start", "t_ms", "seq"], kind="stable")
    rows = rows.assign(position=rows.groupby("_start").cumcount() + 1 + rows["_start"].map(lambda s: flushed.get(s, 0)))
    return pd.DataFrame({
        "entity_id": entity,
        "window_start": pd.to_datetime(rows["_start"], unit="ms", utc=True),
        "position": rows["position"].astype("int32"),
        "seq": rows["seq"].astype("int64"),
        "event_time": rows["event_time"], "name": rows["name"], "location": rows["location"]})


def make_processor(size_ms: int, idle_ms: int):
    def process(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        entity = key[0]
        if state.exists:
            buffer_list, flushed = state.get
            buffer = pd.DataFrame([dict(zip(_FIELDS, r)) for r in (buffer_list or [])], columns=_FIELDS)
        else:
            buffer, flushed = pd.DataFrame(columns=_FIELDS), None
        flushed = {int(start): int(n) for start, n in flushed or []}
        if state.hasTimedOut:
            out = buffer
            if len(out):
                out = out.assign(_start=out["t_ms"] - out["t_ms"] % size_ms)
                yield _emit(entity, out, flushed)
                for start, n in out["_start"].value_counts().items():
                    flushed[int(start)] = flushed.get(int(start), 0) + int(n)
            state.update(([], list(flushed.items())))
            return
        incoming = pd.concat(list(batches), ignore_index=True)[_FIELDS]
        watermark = state.getCurrentWatermarkMs()
        rows = pd.concat([buffer, incoming], ignore_index=True) if len(buffer) else incoming
        starts = rows["t_ms"] - rows["t_ms"] % size_ms
        ends = starts + size_ms
        # New rows for windows that the watermark has closed are late.
        is_new = pd.Series([False] * len(buffer) + [True] * len(incoming), index=rows.index)
        late = is_new & (ends <= watermark)
        rows, starts, ends = rows[~late], starts[~late], ends[~late]
        ready = ends <= watermark
        if ready.any():
            done = rows[ready].assign(_start=starts[ready])
            yield _emit(entity, done, flushed)
        keep = rows[~ready]
        state.update(([tuple(None if pd.isna(v) else v for v in r) for r in
                       keep[_FIELDS].itertuples(index=False, name=None)],
                      [(start, n) for start, n in flushed.items() if start + size_ms > watermark]))
        state.setTimeoutDuration(idle_ms)

    return process


def ordered_with_idle_flush(activities: DataFrame, size_seconds: int = 120, delay: str = "10 minutes",
                            idle_ms: int = 180_000) -> DataFrame:
    """Streaming: rows re-emitted per entity and window in time order, flushed when idle."""
    timed = (activities.withColumn("t", parse_compact_time("event_time"))
             .where(F.col("t").isNotNull() & F.col("entity_id").isNotNull())
             .withWatermark("t", delay)
             .select("entity_id", "seq", F.unix_millis("t").alias("t_ms"), "t", "event_time", "name", "location"))
    return timed.groupBy("entity_id").applyInPandasWithState(
        make_processor(size_seconds * 1000, idle_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.ProcessingTimeTimeout)

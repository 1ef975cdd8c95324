"""Jobs over decoded activity messages: windows, late data, ordering, running counts.

Arrival order is ``arrived_at`` then ``seq``; rows with equal ``seq`` are
redelivered copies of one record.  Order-sensitive jobs collapse copies to one
record with a count, work in a total order with the hot-key-safe running
aggregate, and expand the copies back at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.json_codec import activity_json
from keyflow.functions.render import key_count_line
from keyflow.functions.times import format_compact_time, parse_compact_time
from keyflow.operators.copies import COPIES, collapse_copies, copies_bound, expand_copies, most_copies
from keyflow.operators.joins import keep_keys
from keyflow.operators.lateness import is_late, most_windows, seconds, window_end, window_start, with_prior_max
from keyflow.operators.prefix import SIZE_BUCKETS, largest_group, running_aggregate
from keyflow.operators.ranking import top_n
from keyflow.operators.running import capped_count, evicting_count, running_position
from keyflow.operators.windows import end_millis, window_count
from keyflow.session import materialize
from keyflow.sources.tables import load, load_spread

ARRIVAL = ["arrived_at", "seq"]


def _acts(spark: SparkSession, folder: str) -> DataFrame:
    return load_spread(spark, folder, "activities")


def timed_records(activities: DataFrame, cols: tuple[str, ...] = (),
                  require_entity: bool = False) -> DataFrame:
    """Records (copies collapsed) with a valid event time ``t``."""
    base = activities.select("seq", "arrived_at", *cols, parse_compact_time("event_time").alias("t"))
    base = base.where(F.col("t").isNotNull())
    if require_entity:
        base = base.where(F.col("entity_id").isNotNull())
    return collapse_copies(base, ["seq"])


def entity_window_bound(activities: DataFrame, size_seconds: int) -> DataFrame:
    """Raw rows keyed like the per-entity window jobs: a cheap bound on their group sizes.

    Copies are not collapsed and late rows not dropped, so every group is at
    least as large as the records the job orders; measuring it reads two
    columns and combines counts map-side.
    """
    t = parse_compact_time("event_time")
    return (activities.where(F.col("entity_id").isNotNull() & t.isNotNull())
            .select("entity_id", window_start(t, size_seconds).alias("window_start")))


def entity_bound(activities: DataFrame) -> DataFrame:
    """Raw rows with an entity, keyed by it: a cheap bound on per-entity group sizes."""
    return activities.where(F.col("entity_id").isNotNull()).select("entity_id")


# ------------------------------------------------------------- late data


def lateness_status(activities: DataFrame, size_seconds: int = 120,
                    delay_seconds: int = 10) -> DataFrame:
    """Per row with a valid time: seq, window_start, status ``kept`` or ``dropped``."""
    recs = with_prior_max(timed_records(activities), ARRIVAL, "t", bound=activities)
    ws = window_start("t", size_seconds)
    late = is_late(window_end(ws, size_seconds), F.col("prior_max"), delay_seconds)
    flagged = recs.select("seq", ws.alias("window_start"),
                          F.when(late, "dropped").otherwise("kept").alias("status"), COPIES)
    return expand_copies(flagged, most=most_copies(activities, ["seq"])).select("seq", "window_start", "status")


def grace_status(activities: DataFrame, size_seconds: int = 5, delay_seconds: int = 10,
                 grace_seconds: int = 5) -> DataFrame:
    """Per row: ``on_time``, ``in_grace`` (re-opens its window) or ``dropped``."""
    recs = with_prior_max(timed_records(activities), ARRIVAL, "t", bound=activities)
    ws = window_start("t", size_seconds)
    end = window_end(ws, size_seconds)
    mark = F.col("prior_max") - seconds(delay_seconds)
    status = (F.when(mark.isNull() | (end > mark), "on_time")
               .when(end + seconds(grace_seconds) > mark, "in_grace")
               .otherwise("dropped"))
    flagged = recs.select("seq", ws.alias("window_start"), status.alias("status"), COPIES)
    return expand_copies(flagged, most=most_copies(activities, ["seq"])).select("seq", "window_start", "status")


def clock_lag_status(activities: DataFrame, size_seconds: int = 120, lag_seconds: int = 0) -> DataFrame:
    """Kept when the row's window ends after its arrival time less ``lag``; stateless."""
    t = parse_compact_time("event_time")
    timed = activities.select("seq", "arrived_at", t.alias("t")).where(F.col("t").isNotNull())
    ws = window_start("t", size_seconds)
    kept = window_end(ws, size_seconds) > F.col("arrived_at") - seconds(lag_seconds)
    return timed.select("seq", ws.alias("window_start"),
                        F.when(kept, "kept").otherwise("dropped").alias("status"))


def late_summary(activities: DataFrame, size_seconds: int = 120) -> DataFrame:
    """Per window: rows, and rows dropped under 10 s, 10 min and zero watermark delays."""
    recs = with_prior_max(timed_records(activities), ARRIVAL, "t", bound=activities)
    ws = window_start("t", size_seconds)
    end = window_end(ws, size_seconds)
    pm = F.col("prior_max")

    def dropped(delay: int) -> Column:
        return F.sum(F.when(is_late(end, pm, delay), F.col(COPIES)).otherwise(F.lit(0)))

    return (recs.groupBy(ws.alias("window_start"))
                .agg(F.sum(COPIES).alias("row_count"), dropped(10).alias("dropped_10s"),
                     dropped(600).alias("dropped_10min"), dropped(0).alias("dropped_strict")))


def collect_event_times(activities: DataFrame, size_seconds: int = 5, delay_seconds: int = 10) -> DataFrame:
    """Per entity and event-time window, the kept rows' times in arrival order."""
    recs = with_prior_max(timed_records(activities, ("entity_id",)), ARRIVAL, "t", bound=activities)
    ws = window_start("t", size_seconds)
    kept = recs.where(~is_late(window_end(ws, size_seconds), F.col("prior_max"), delay_seconds)
                      & F.col("entity_id").isNotNull())
    grouped = kept.groupBy("entity_id", ws.alias("window_start")).agg(
        F.array_sort(F.collect_list(F.struct("arrived_at", "seq", "t", COPIES))).alias("_e"),
        F.sum(COPIES).alias("count"))
    times = F.flatten(F.transform("_e", lambda e: F.array_repeat(e["t"], e[COPIES].cast("int"))))
    return grouped.select("entity_id", "window_start",
                          window_end(F.col("window_start"), size_seconds).alias("window_end"),
                          times.alias("times"), "count")


# -------------------------------------------------------------- ordering


def sorted_in_windows(activities: DataFrame, size_seconds: int = 120) -> DataFrame:
    """Every row with an id and valid time, numbered within its entity and window by time."""
    recs = timed_records(activities, ("entity_id", "event_time", "location"), require_entity=True)
    recs = recs.withColumn("window_start", window_start("t", size_seconds))
    # Copies of a record share its entity and window, so the group bound may settle their count too.
    largest = largest_group(entity_window_bound(activities, size_seconds), ["entity_id", "window_start"])
    numbered = running_position(recs, ["entity_id", "window_start"], ["t", "arrived_at", "seq"],
                                bound=largest, most=copies_bound(activities, ["seq"], largest))
    return numbered.select("entity_id", "window_start", F.col("position").cast("int"), "seq",
                           "event_time", "location")


def earliness() -> Column:
    """Greater the earlier a row arrived; rows without an arrival time come first."""
    return F.struct(F.coalesce(-F.unix_micros("arrived_at"), F.lit(2**63 - 1)), -F.col("seq"))


def window_closings(activities: DataFrame, size_seconds: int, delay_seconds: int) -> DataFrame:
    """Per event-time window, the :func:`earliness` of the row that closes it as ``closed``.

    That is the first row to arrive whose time is ``delay`` or more past the
    window's end; windows without one are left out.  First arrivals per slice of
    event time tell it, so next to nothing is shuffled.  The result is stored: a
    join with it is planned by its measured size.
    """
    times = activities.select(parse_compact_time("event_time").alias("t"), earliness().alias("early")).where(F.col("t").isNotNull())
    # Windows end, and are closed, at bounds of slices.
    slices = materialize(times.groupBy(window_start("t", math.gcd(size_seconds, delay_seconds)).alias("t")).agg(F.max("early").alias("early")))
    ends = slices.select(window_start("t", size_seconds).alias("window_start")).distinct().withColumn(
        "t", window_end("window_start", size_seconds) + seconds(delay_seconds))
    # From the latest time back, a window's end stands behind all slices that close it.
    marks = slices.unionByName(ends, allowMissingColumns=True).select(
        "window_start", "early", (-F.unix_micros("t")).alias("back"), F.col("window_start").isNotNull().alias("is_end"))
    told = with_prior_max(marks, ["back", "is_end"], "early", out="closed")
    return materialize(told.where(F.col("is_end") & F.col("closed").isNotNull()).select("window_start", "closed"))


def ordered_alerts(activities: DataFrame, size_seconds: int = 120, delay_seconds: int = 600) -> DataFrame:
    """Rows re-emitted per entity and window in time order, late rows dropped.

    Rows without an entity move the watermark like all others, and are left out then.
    """
    closings = window_closings(activities, size_seconds, delay_seconds)
    recs = timed_records(activities, ("entity_id", "event_time", "name", "location"), require_entity=True)
    recs = recs.withColumn("window_start", window_start("t", size_seconds)).join(closings, "window_start", "left")
    kept = recs.where(F.col("closed").isNull() | (earliness() >= F.col("closed")))
    largest = largest_group(entity_window_bound(activities, size_seconds), ["entity_id", "window_start"], SIZE_BUCKETS)
    numbered = running_position(kept.drop("closed"), ["entity_id", "window_start"], ["t", "seq"],
                                bound=largest, most=copies_bound(activities, ["seq"], largest))
    return numbered.select("entity_id", "window_start", F.col("position").cast("int"), "seq",
                           "event_time", "name", "location")


# -------------------------------------------------------- running counts


def _entity_records(activities: DataFrame, cols: tuple[str, ...] = ()) -> DataFrame:
    rows = activities.where(F.col("entity_id").isNotNull()).select("seq", "arrived_at", "entity_id", *cols)
    return collapse_copies(rows, ["seq"])


def capped_running(activities: DataFrame, cap: int = 10) -> DataFrame:
    """Per row: the size of its entity's evicting buffer, 1..cap then cap + 1."""
    largest = largest_group(entity_bound(activities), ["entity_id"])
    numbered = running_position(_entity_records(activities), ["entity_id"], ARRIVAL, out="k",
                                bound=largest, most=copies_bound(activities, ["seq"], largest))
    return numbered.select("seq", "entity_id", capped_count(F.col("k"), cap).cast("long").alias("running_count"))


def evicting_running(activities: DataFrame, evicted: Column | None = None) -> DataFrame:
    """Running count where rows matching ``evicted`` (default: no location) count once."""
    evicted = evicted if evicted is not None else F.col("location").isNull()
    recs = _entity_records(activities, ("location",)).withColumn("_evicted", evicted)
    largest = largest_group(entity_bound(activities), ["entity_id"])
    out = evicting_count(recs, ["entity_id"], ARRIVAL, F.col("_evicted"), bound=largest,
                         most=copies_bound(activities, ["seq"], largest))
    return out.select("seq", "entity_id", "running_count")


def sessions(activities: DataFrame, gap_seconds: int = 10) -> DataFrame:
    """Sessions of arrival times per entity; rows at most ``gap`` apart share one.

    An entity's rows within one window as long as the gap always share a session,
    so they are counted first: a busy entity has as many rows to put in order as
    there are such windows, however many activities.
    """
    window = window_start("arrived_at", gap_seconds) if gap_seconds else F.col("arrived_at")
    points = (activities.where(F.col("entity_id").isNotNull()).groupBy("entity_id", window.alias("_window"))
              .agg(F.min("arrived_at").alias("arrived_at"), F.max("arrived_at").alias("_until"), F.count(F.lit(1)).alias("_n"))
              .drop("_window"))
    # Both passes below are keyed by entity: bound their groups once, by rows and by time.
    largest = min(largest_group(entity_bound(activities), ["entity_id"], SIZE_BUCKETS),
                  most_windows(activities, "arrived_at", gap_seconds))
    prev = running_aggregate(points, ["entity_id"], ["arrived_at"], F.col("_until"), "max",
                             "_prev", inclusive=False, bound=largest)
    # A session is known by its first time, which the rows after it take over.
    first = F.when(F.col("_prev").isNull() | (F.col("arrived_at") > F.col("_prev") + seconds(gap_seconds)), F.col("arrived_at"))
    labelled = running_aggregate(prev, ["entity_id"], ["arrived_at"], first, "max", "session_start", bound=largest)
    return labelled.groupBy("entity_id", "session_start").agg(
        (F.max("_until") + seconds(gap_seconds)).alias("session_end"), F.sum("_n").alias("count"))


# ------------------------------------------------------------------ jobs


def bounded_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Kept or dropped under a watermark 10 s behind the greatest event time, 2 min windows."""
    return lateness_status(_acts(spark, folder), 120, 10)


def strict_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Kept or dropped when every row moves the watermark to its own time."""
    return lateness_status(_acts(spark, folder), 120, 0)


def clock_lag_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Kept or dropped against the arrival clock, 2 min windows, no lag."""
    return clock_lag_status(_acts(spark, folder))


def allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """On time, within a 5 s grace, or dropped; 5 s windows, 10 s delay."""
    return grace_status(_acts(spark, folder))


def late_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per 2 min window: rows and drops under three watermark policies."""
    return late_summary(_acts(spark, folder))


def event_time_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity and 5 s window, kept event times in arrival order (10 s watermark)."""
    return collect_event_times(_acts(spark, folder))


def window_sorted_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every activity numbered by time within its entity and 2 min window."""
    return sorted_in_windows(_acts(spark, folder))


def alert_ordering(spark: SparkSession, folder: str) -> DataFrame:
    """Activities re-emitted per entity and 2 min window in time order, late ones dropped."""
    return ordered_alerts(_acts(spark, folder))


def capped_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity, its entity's buffer size capped as a 10-row evictor does."""
    return capped_running(_acts(spark, folder))


def evicting_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity, a running count where rows without a location are evicted."""
    return evicting_running(_acts(spark, folder))


def session_count(spark: SparkSession, folder: str) -> DataFrame:
    """Activities per entity and session of arrival times, 10 s gap."""
    return sessions(_acts(spark, folder))


def tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    """Activities per entity in 5 s windows of arrival time."""
    acts = _acts(spark, folder).where(F.col("entity_id").isNotNull())
    return window_count(acts, ["entity_id"], "arrived_at", "5 seconds")


def sliding_count(spark: SparkSession, folder: str) -> DataFrame:
    """Activities per entity in 5 s windows starting every 3 s."""
    acts = _acts(spark, folder).where(F.col("entity_id").isNotNull())
    return window_count(acts, ["entity_id"], "arrived_at", "5 seconds", "3 seconds")


def activity_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Activities per entity in 10 s windows, with a ``(id):n`` report line."""
    acts = _acts(spark, folder).where(F.col("entity_id").isNotNull())
    counts = window_count(acts, ["entity_id"], "arrived_at", "10 seconds")
    return counts.withColumn("line", key_count_line("entity_id", "count"))


def hot_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Every 5 s, the three places with most arrivals in the last 30 s."""
    acts = _acts(spark, folder).where(F.col("location").isNotNull())
    counts = window_count(acts, ["location"], "arrived_at", "30 seconds", "5 seconds")
    counts = counts.select(end_millis("window_end").alias("window_end"), "location", "count")
    ranked = top_n(counts, ["window_end"], [F.col("count").desc(), F.col("location")], 3)
    return ranked.select("window_end", F.col("rank").cast("int"), "location", "count")


def watched_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Activities of persons in the key set."""
    acts = _acts(spark, folder).select("seq", "entity_id", "event_time", "location", "arrived_at")
    return keep_keys(acts, F.col("entity_id"), load(spark, folder, "keyset"), "key")


def watchlist_hourly_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Activities per watchlisted person and hour of event time."""
    acts = _acts(spark, folder).select("entity_id", parse_compact_time("event_time").alias("t"))
    acts = acts.where(F.col("t").isNotNull())
    watched = keep_keys(acts, F.col("entity_id"), load(spark, folder, "watchlist"), "entity_id")
    return (watched.groupBy("entity_id", window_start("t", 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("activities")))


def activity_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every activity as a compact JSON message with sorted keys and no nulls."""
    acts = _acts(spark, folder)
    return acts.select("seq", activity_json(F.col("location"), F.col("event_time"),
                                            F.col("entity_id"), F.col("name")).alias("json"))


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly parsed event times, in epoch milliseconds and formatted back."""
    acts = _acts(spark, folder).select("seq", "event_time")
    ts = parse_compact_time("event_time")
    return acts.select("seq", "event_time", ts.alias("event_ts"),
                       F.unix_millis(ts).alias("epoch_ms"), format_compact_time(ts).alias("formatted"))


def validate_activities(activities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into clean records and quarantined rows with a reason."""
    t = parse_compact_time("event_time")
    reason = (F.when(F.col("entity_id").isNull(), "missing entity_id")
               .when(t.isNull(), "invalid event_time"))
    tagged = activities.withColumn("event_ts", t).withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).select(
        "seq", "entity_id", "name", "location", "event_ts", "arrived_at")
    invalid = tagged.where(F.col("reason").isNotNull()).drop("event_ts")
    return valid, invalid


def activity_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean activity records, once per log position (batch form of the ingest stream)."""
    valid, _ = validate_activities(_acts(spark, folder))
    return valid.dropDuplicates(["seq"])


# ------------------------------------------------------- reference SQL (DuckDB)


def _t(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{14}}') AND "
            f"strftime(try_strptime({col}, '%Y%m%d%H%M%S'), '%Y%m%d%H%M%S') = {col} "
            f"THEN timezone('UTC', try_strptime({col}, '%Y%m%d%H%M%S')) END")


def _ws(col: str, size: int) -> str:
    return f"to_timestamp((epoch_us({col}) // {size * 1_000_000}) * {size})"


_TIMED = f"""timed AS (
  SELECT *, {_t('event_time')} AS t FROM activities),
valid AS (
  SELECT *, max(t) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM timed WHERE t IS NOT NULL)"""


def _lateness_sql(size: int, delay: int) -> str:
    return f"""
WITH {_TIMED}
SELECT seq, {_ws('t', size)} AS window_start,
       CASE WHEN {_ws('t', size)} + INTERVAL {size} SECOND <= pm - INTERVAL {delay} SECOND
            THEN 'dropped' ELSE 'kept' END AS status
FROM valid
"""


BOUNDED_LATENESS_SQL = _lateness_sql(120, 10)
STRICT_LATENESS_SQL = _lateness_sql(120, 0)

CLOCK_LAG_LATENESS_SQL = f"""
WITH timed AS (SELECT seq, arrived_at, {_t('event_time')} AS t FROM activities)
SELECT seq, {_ws('t', 120)} AS window_start,
       CASE WHEN {_ws('t', 120)} + INTERVAL 120 SECOND > arrived_at THEN 'kept' ELSE 'dropped' END AS status
FROM timed WHERE t IS NOT NULL
"""

GRACE_STATUS_SQL = f"""
WITH {_TIMED}
SELECT seq, {_ws('t', 5)} AS window_start,
       CASE WHEN pm IS NULL OR {_ws('t', 5)} + INTERVAL 5 SECOND > pm - INTERVAL 10 SECOND THEN 'on_time'
            WHEN {_ws('t', 5)} + INTERVAL 10 SECOND > pm - INTERVAL 10 SECOND THEN 'in_grace'
            ELSE 'dropped' END AS status
FROM valid
"""

LATE_SUMMARY_SQL = f"""
WITH {_TIMED}, w AS (SELECT {_ws('t', 120)} AS window_start, pm FROM valid)
SELECT window_start, count(*)::BIGINT AS row_count,
  count(*) FILTER (WHERE window_start + INTERVAL 120 SECOND <= pm - INTERVAL 10 SECOND)::BIGINT AS dropped_10s,
  count(*) FILTER (WHERE window_start + INTERVAL 120 SECOND <= pm - INTERVAL 600 SECOND)::BIGINT AS dropped_10min,
  count(*) FILTER (WHERE window_start + INTERVAL 120 SECOND <= pm)::BIGINT AS dropped_strict
FROM w GROUP BY window_start
"""

EVENT_TIMES_SQL = f"""
WITH {_TIMED}, kept AS (
  SELECT entity_id, {_ws('t', 5)} AS window_start, arrived_at, seq, t FROM valid
  WHERE entity_id IS NOT NULL
    AND NOT coalesce({_ws('t', 5)} + INTERVAL 5 SECOND <= pm - INTERVAL 10 SECOND, false))
SELECT entity_id, window_start, window_start + INTERVAL 5 SECOND AS window_end,
       list(t ORDER BY arrived_at, seq) AS times, count(*)::BIGINT AS count
FROM kept GROUP BY entity_id, window_start
"""

SORTED_IN_WINDOWS_SQL = f"""
WITH timed AS (SELECT *, {_t('event_time')} AS t FROM activities WHERE entity_id IS NOT NULL)
SELECT entity_id, {_ws('t', 120)} AS window_start,
       row_number() OVER (PARTITION BY entity_id, {_ws('t', 120)} ORDER BY t, arrived_at, seq)::INTEGER AS position,
       seq, event_time, location
FROM timed WHERE t IS NOT NULL
"""

ORDERED_ALERTS_SQL = f"""
WITH timed AS (SELECT *, {_t('event_time')} AS t FROM activities),
valid AS (
  SELECT *, max(t) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM timed WHERE t IS NOT NULL),
kept AS (
  SELECT *, {_ws('t', 120)} AS window_start FROM valid
  WHERE entity_id IS NOT NULL AND NOT coalesce({_ws('t', 120)} + INTERVAL 120 SECOND <= pm - INTERVAL 600 SECOND, false))
SELECT entity_id, window_start,
       row_number() OVER (PARTITION BY entity_id, window_start ORDER BY t, seq)::INTEGER AS position,
       seq, event_time, name, location
FROM kept
"""

CAPPED_RUNNING_SQL = """
SELECT seq, entity_id,
       least(row_number() OVER (PARTITION BY entity_id ORDER BY arrived_at, seq), 11)::BIGINT AS running_count
FROM activities WHERE entity_id IS NOT NULL
"""

EVICTING_RUNNING_SQL = """
SELECT seq, entity_id,
       (1 + coalesce(count(*) FILTER (WHERE location IS NOT NULL) OVER (
            PARTITION BY entity_id ORDER BY arrived_at, seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS running_count
FROM activities WHERE entity_id IS NOT NULL
"""

SESSIONS_SQL = """
WITH a AS (SELECT entity_id, arrived_at FROM activities WHERE entity_id IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(arrived_at) OVER w IS NULL OR arrived_at > lag(arrived_at) OVER w + INTERVAL 10 SECOND
                 THEN 1 ELSE 0 END AS s
  FROM a WINDOW w AS (PARTITION BY entity_id ORDER BY arrived_at)),
n AS (SELECT *, sum(s) OVER (PARTITION BY entity_id ORDER BY arrived_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT entity_id, min(arrived_at) AS session_start, max(arrived_at) + INTERVAL 10 SECOND AS session_end,
       count(*)::BIGINT AS count
FROM n GROUP BY entity_id, sid
"""

TUMBLING_COUNT_SQL = f"""
SELECT entity_id, {_ws('arrived_at', 5)} AS window_start, {_ws('arrived_at', 5)} + INTERVAL 5 SECOND AS window_end,
       count(*)::BIGINT AS count
FROM activities WHERE entity_id IS NOT NULL GROUP BY ALL
"""

SLIDING_COUNT_SQL = """
WITH a AS (SELECT entity_id, epoch_us(arrived_at) AS us FROM activities WHERE entity_id IS NOT NULL),
w AS (SELECT entity_id, (us // 3000000 - k) * 3 AS s, us FROM a, range(0, 2) r(k))
SELECT entity_id, to_timestamp(s) AS window_start, to_timestamp(s + 5) AS window_end, count(*)::BIGINT AS count
FROM w WHERE us < (s + 5) * 1000000 GROUP BY entity_id, s
"""

ACTIVITY_WINDOW_COUNT_SQL = f"""
SELECT entity_id, {_ws('arrived_at', 10)} AS window_start,
       {_ws('arrived_at', 10)} + INTERVAL 10 SECOND AS window_end, count(*)::BIGINT AS count,
       '(' || entity_id || '):' || count(*)::VARCHAR AS line
FROM activities WHERE entity_id IS NOT NULL GROUP BY entity_id, window_start
"""

HOT_LOCATIONS_SQL = """
WITH a AS (SELECT location, epoch_us(arrived_at) AS us FROM activities WHERE location IS NOT NULL),
w AS (SELECT (us // 5000000 + 1) * 5000 + 5000 * k AS window_end, location FROM a, range(0, 6) r(k)),
c AS (SELECT window_end, location, count(*)::BIGINT AS count FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, location) AS rank FROM c)
SELECT window_end::BIGINT AS window_end, rank::INTEGER AS rank, location, count FROM r WHERE rank <= 3
"""

WATCHED_ACTIVITIES_SQL = """
SELECT seq, entity_id, event_time, location, arrived_at FROM activities
WHERE entity_id IN (SELECT key FROM keyset)
"""

WATCHLIST_HOURLY_HITS_SQL = f"""
WITH a AS (SELECT entity_id, {_t('event_time')} AS t FROM activities
           WHERE entity_id IN (SELECT entity_id FROM watchlist))
SELECT entity_id, {_ws('t', 3600)} AS hour_start, count(*)::BIGINT AS activities
FROM a WHERE t IS NOT NULL GROUP BY ALL
"""

PARSE_EVENT_TIME_SQL = f"""
WITH p AS (SELECT seq, event_time, {_t('event_time')} AS event_ts FROM activities)
SELECT seq, event_time, event_ts, epoch_ms(event_ts) AS epoch_ms,
       strftime(event_ts AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS formatted
FROM p
"""

ACTIVITY_INGEST_SQL = f"""
SELECT DISTINCT seq, entity_id, name, location, {_t('event_time')} AS event_ts, arrived_at
FROM activities WHERE entity_id IS NOT NULL AND {_t('event_time')} IS NOT NULL
"""

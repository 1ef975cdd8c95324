"""Jobs over the check-in log: decoding, screening, watchlist matching and ordering.

Check-in values are JSON objects ``{"sfzhm": id, "rzsj": time, "lgbh": hotel}``.
Records with equal topic, partition and offset are redeliveries of one record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.json_codec import CHECKIN_FIELDS, activity_json, decode_object
from keyflow.functions.times import parse_compact_time
from keyflow.operators.copies import COPIES, collapse_copies, expand_copies, most_copies
from keyflow.operators.joins import keep_keys
from keyflow.operators.lateness import is_late, seconds, window_end, window_start, with_prior_max
from keyflow.operators.prefix import running_aggregate
from keyflow.operators.ranking import top_n
from keyflow.operators.running import running_position
from keyflow.operators.windows import end_millis, window_aggregate, window_count
from keyflow.session import materialize
from keyflow.sources.log import as_text, replay, scan_topics
from keyflow.sources.tables import load, load_spread

RECORD = ["topic", "partition", "offset"]

# Default topic selection: the numbered check-in topics, not their retry topics.
CHECKIN_TOPIC_PATTERN = "checkins-[0-9]+"

# Default replay start: the first record at or after this instant.
DEFAULT_REPLAY_FROM = dt.datetime(2026, 3, 2, 11, 0, 0, tzinfo=dt.timezone.utc)


def decode_checkins(log: DataFrame, *more: Column) -> DataFrame:
    """Every log row with its decoded fields, a ``valid`` flag and what ``more`` adds."""
    d = decode_object(as_text("value"), CHECKIN_FIELDS)
    return log.select(*RECORD, "timestamp", d["sfzhm"].alias("entity_id"),
                      d["rzsj"].alias("event_time"), d["lgbh"].alias("location"),
                      d["valid"].alias("valid"), *more)


def checkins(log: DataFrame) -> DataFrame:
    """Decodable check-ins only (undecodable records are set aside)."""
    return decode_checkins(log).where("valid").drop("valid")


def alert_message(df: DataFrame) -> DataFrame:
    return df.withColumn("alert", activity_json(F.col("location"), F.col("event_time"), F.col("entity_id")))


def pair_listed_before(cs: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each decoded check-in paired with every entry of its id listed strictly before it."""
    entries = watchlist.select(F.col("entity_id").alias("_wid"), "listed_at", "listed_seq")
    pairs = cs.join(entries, (F.col("entity_id") == F.col("_wid"))
                    & (F.col("listed_at") < F.col("timestamp")))
    return pairs.select(*RECORD, "timestamp", "listed_seq", "entity_id", "event_time", "location")


def match_watchlist(log: DataFrame, watchlist: DataFrame) -> DataFrame:
    """:func:`pair_listed_before` on the log's check-ins."""
    return pair_listed_before(checkins(log).where(F.col("entity_id").isNotNull()), watchlist)


def enrich(log: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each check-in paired with every entry of its id, whatever the times, with the name."""
    entries = watchlist.select(F.col("entity_id").alias("_wid"), "listed_seq", "name")
    cs = checkins(log).where(F.col("entity_id").isNotNull())
    pairs = cs.join(entries, F.col("entity_id") == F.col("_wid"))
    return pairs.select(*RECORD, "listed_seq", "entity_id", "name", "event_time", "location")


def snapshots(log: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per arrival of an entry or a check-in, the id's entries so far.

    Both sides are tagged and unioned; per id, arrivals are ordered by time,
    check-ins before entries at equal times.  The running list of entry
    sequence numbers is a hot-key-safe running ``collect``.
    """
    cs = checkins(log).where(F.col("entity_id").isNotNull())
    cs = collapse_copies(cs.select(*RECORD, "entity_id", F.col("timestamp").alias("arrival_time")), RECORD)
    side_cols = ["entity_id", "side", "arrival_time", "_rank", "listed_seq", *RECORD]
    c_side = cs.select("entity_id", F.lit("checkin").alias("side"), "arrival_time", F.lit(0).alias("_rank"),
                       F.lit(None).cast("long").alias("listed_seq"), *RECORD, COPIES)
    w_side = watchlist.select("entity_id", F.lit("watchlist").alias("side"),
                              F.col("listed_at").alias("arrival_time"), F.lit(1).alias("_rank"),
                              "listed_seq", F.lit(None).cast("string").alias("topic"),
                              F.lit(None).cast("int").alias("partition"),
                              F.lit(None).cast("long").alias("offset"), F.lit(1).cast("long").alias(COPIES))
    arrivals = c_side.unionByName(w_side)
    # Decoded check-ins, copies included, and the watchlist bound the per-id groups without the collapse.
    bound = checkins(log).where(F.col("entity_id").isNotNull()).select("entity_id").unionByName(
        watchlist.select("entity_id"))
    listed = running_aggregate(arrivals, ["entity_id"], ["arrival_time", "_rank", "listed_seq", *RECORD],
                               F.col("listed_seq"), "collect", "watchlist_seqs", bound=bound)
    most = most_copies(log, RECORD)
    return expand_copies(listed, most=most).select(*[c for c in side_cols if c != "_rank"], "watchlist_seqs")


def ordered_matches(matches: DataFrame, size_seconds: int = 120, delay_seconds: int = 600,
                    most: int | None = None) -> DataFrame:
    """Matches re-emitted per id and 2 min window of check-in time, late ones dropped.

    ``most`` bounds the copies of any match (the copies of its check-in in the log).
    """
    arrival = ["timestamp", *RECORD, "listed_seq"]
    timed = matches.withColumn("t", parse_compact_time("event_time")).where(F.col("t").isNotNull())
    recs = collapse_copies(timed, arrival)
    recs = with_prior_max(recs, arrival, "t").withColumn("window_start", window_start("t", size_seconds))
    kept = recs.where(~is_late(window_end("window_start", size_seconds), F.col("prior_max"), delay_seconds))
    numbered = running_position(kept.drop("prior_max"), ["entity_id", "window_start"], ["t", *arrival],
                                most=most)
    return numbered.select("entity_id", "window_start", F.col("position").cast("int"), *RECORD,
                           "listed_seq", "event_time", "location")


def window_releases(alerts: DataFrame, size_seconds: int = 120, delay_seconds: int = 600, idle_seconds: int = 180) -> DataFrame:
    """Per event-time window, when a live run would have released its alerts, and why.

    One clock serves all persons.  It trails the greatest event time by ``delay_seconds``, and jumps to the end of the
    latest window once no alert has come for ``idle_seconds``; it never goes back.  Alerts whose window it
    had reached before they came are late.
    """
    order = ["timestamp", *RECORD, "listed_seq"]
    timed = alerts.withColumn("t", parse_compact_time("event_time")).where("t is not null")
    recs = materialize(collapse_copies(timed.select(*order, "t"), order))
    n = recs.count()
    recs = with_prior_max(recs, order, "t", bound=n)
    recs = running_aggregate(recs, [], order, F.col("timestamp"), "max", "prior_at", inclusive=False, bound=n)
    end_of = lambda t: window_end(window_start(t, size_seconds), size_seconds)
    silent = F.col("timestamp") > F.col("prior_at") + seconds(idle_seconds)
    recs = recs.withColumn("jump", F.when(silent, end_of(F.col("prior_max"))))
    recs = materialize(running_aggregate(recs, [], order, F.col("jump"), "max", "jumped", bound=n))
    late = F.coalesce(end_of(F.col("t")) <= F.greatest(F.col("prior_max") - seconds(delay_seconds), F.col("jumped")), F.lit(False))
    windows = recs.groupBy(window_start("t", size_seconds).alias("window_start")).agg(
        F.sum(F.when(late, 0).otherwise(F.col(COPIES))).alias("alerts"), F.sum(F.when(late, F.col(COPIES)).otherwise(0)).alias("late"))
    # Every move of the clock, as the number of the last window that it closed.
    closed = lambda mark: F.floor(F.unix_micros(mark) / (size_seconds * 1_000_000))
    moves = recs.select("timestamp", closed(F.greatest("prior_max", "t") - seconds(delay_seconds)), F.lit("progress")).union(
        recs.where("jump is not null").select(F.col("prior_at") + seconds(idle_seconds), closed(F.col("jump")), F.lit("idle"))).union(
        recs.agg(F.max("timestamp").alias("at"), F.max("t").alias("t")).where("t is not null").select(
            F.col("at") + seconds(idle_seconds), closed(end_of(F.col("t"))), F.lit("idle")))
    moves = moves.toDF("at", "closed", "cause").groupBy("closed").agg(F.min(F.struct("at", "cause")).alias("m"))
    # From the latest window back, the earliest move so far is the one that closed a window.
    events = moves.select((-F.col("closed")).alias("place"), F.lit(0).alias("side"),
                          F.struct((-F.unix_micros("m.at")).alias("at"), "m.cause").alias("m"), F.lit(None).cast("timestamp").alias("window_start"),
                          F.lit(None).cast("long").alias("alerts"), F.lit(None).cast("long").alias("late"))
    asked = windows.select((-closed(window_end("window_start", size_seconds))).alias("place"), F.lit(1).alias("side"),
                           F.lit(None).cast("struct<at: bigint, cause: string>").alias("m"), "window_start", "alerts", "late")
    found = running_aggregate(events.unionByName(asked), [], ["place", "side"], F.col("m"), "max", "first", bound=4 * n + 1).where("side = 1")
    released = F.col("alerts") > 0
    return found.select("window_start", "alerts", "late", F.when(released, F.timestamp_micros(-F.col("first.at"))).alias("released_at"),
                        F.when(released, F.col("first.cause")).alias("cause"))


def timed_pairs(cs: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Check-ins with every entry of their person, at the time by which both had come: ``paired_at``."""
    entries = watchlist.select(F.col("entity_id").alias("_wid"), "listed_at", "listed_seq", "name")
    pairs = cs.join(entries, F.col("entity_id") == F.col("_wid")).drop("_wid")
    return pairs.withColumn("paired_at", F.greatest("listed_at", "timestamp"))


def match_report(pairs: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Per person and window: the pairs, the name on the latest entry among them, and what orders that entry."""
    return window_aggregate(pairs, ["entity_id"], "paired_at", size, None, [
        F.max(F.struct("listed_at", "listed_seq", "name")).alias("entry"), F.count(F.lit(1)).alias("count")])


def named_report(report: DataFrame) -> DataFrame:
    """Reports added up, so that parts of a window count together, with ``id:count`` lines."""
    whole = report.groupBy("entity_id", "window_start", "window_end").agg(F.max("entry").alias("entry"), F.sum("count").alias("count"))
    return whole.select("entity_id", "window_start", "window_end", F.col("entry.name").alias("name"), "count",
                        F.concat("entity_id", F.lit(":"), F.col("count").cast("string")).alias("line"))


def validate_checkins(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into clean typed check-ins and quarantined rows with a reason."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(as_text("value")), "$.sfzhm", "variant"))
    d = decode_checkins(log, kind.alias("kind"))
    t = parse_compact_time("event_time")
    reason = (F.when(~F.col("valid"), "not a JSON object")
               .when(F.col("entity_id").isNull(), "missing sfzhm")
               .when(F.col("kind") != "STRING", "sfzhm is not text")
               .when(t.isNull(), "invalid rzsj"))
    tagged = d.withColumn("checkin_time", t).withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).select(
        *RECORD, "entity_id", "checkin_time", F.col("location").alias("hotel"),
        F.col("timestamp").alias("received_at"))
    quarantine = (tagged.where(F.col("reason").isNotNull())
                  .join(log.select(*RECORD, as_text("value").alias("raw_value")).dropDuplicates(RECORD), RECORD)
                  .select(*RECORD, "timestamp", "raw_value", "reason").dropDuplicates(RECORD))
    return valid, quarantine


# ------------------------------------------------------------------ jobs


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return load_spread(spark, folder, "checkin_log")


def decode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row decoded as a check-in, with a validity flag."""
    return decode_checkins(_log(spark, folder)).drop("timestamp")


def extract_json_field(spark: SparkSession, folder: str, field: str = "sfzhm") -> DataFrame:
    """One top-level field of each JSON value as text, with the raw payload."""
    log = _log(spark, folder)
    d = decode_object(as_text("value"), (field,))
    return log.select(*RECORD, d[field].alias("field_value"), as_text("value").alias("payload"))


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the numbered check-in topics, key and value as text."""
    return scan_topics(_log(spark, folder), pattern=CHECKIN_TOPIC_PATTERN)


def topic_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The log replayed from the first record at or after 11:00 UTC of each partition."""
    return replay(_log(spark, folder), "timestamp", DEFAULT_REPLAY_FROM)


def checkin_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean typed check-ins, once per record (batch form of the ingest stream)."""
    valid, _ = validate_checkins(_log(spark, folder))
    return valid.dropDuplicates(RECORD)


def checkin_keyset_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert messages for every check-in of a person in the key set."""
    cs = checkins(_log(spark, folder))
    matched = keep_keys(cs, F.col("entity_id"), load(spark, folder, "keyset"), "key")
    return alert_message(matched.select(*RECORD, "entity_id", "event_time", "location"))


def checkin_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins paired with watchlist entries listed before them, as alerts."""
    pairs = match_watchlist(_log(spark, folder), load(spark, folder, "watchlist"))
    return alert_message(pairs.drop("timestamp"))


def enrich_join(spark: SparkSession, folder: str) -> DataFrame:
    """Watchlist names attached to check-ins of watchlisted persons."""
    return enrich(_log(spark, folder), load(spark, folder, "watchlist"))


def cogroup_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival of an entry or check-in, the person's watchlist entries so far."""
    return snapshots(_log(spark, folder), load(spark, folder, "watchlist"))


def alert_release(spark: SparkSession, folder: str) -> DataFrame:
    """When each window of watchlist alerts is released, and whether time moved on or the input fell silent."""
    return window_releases(match_watchlist(_log(spark, folder), load(spark, folder, "watchlist")))


def watched_checkin_report(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of each listed person per 5 s window, with the person's name."""
    return named_report(match_report(timed_pairs(checkins(_log(spark, folder)), load(spark, folder, "watchlist"))))


def hot_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Every 5 s, the three hotels with most check-ins in the last 30 s."""
    cs = checkins(_log(spark, folder)).where(F.col("location").isNotNull())
    counts = window_count(cs.withColumnRenamed("location", "hotel"), ["hotel"], "timestamp",
                          "30 seconds", "5 seconds")
    counts = counts.select(end_millis("window_end").alias("window_end"), "hotel", "count")
    ranked = top_n(counts, ["window_end"], [F.col("count").desc(), F.col("hotel")], 3)
    return ranked.select("window_end", F.col("rank").cast("int"), "hotel", "count")


def match_and_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Watchlist matches, then each person's matches per 2 min window in time order."""
    log = _log(spark, folder)
    matches = match_watchlist(log, load(spark, folder, "watchlist"))
    return ordered_matches(matches, most=most_copies(log, RECORD))


# ------------------------------------------------------- reference SQL (DuckDB)

_DECODED = """raw AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS v FROM checkin_log),
decoded AS (
  SELECT *, CASE WHEN json_valid(v) THEN v END AS jv FROM raw),
cs AS (
  SELECT topic, "partition", "offset", "timestamp",
         coalesce(json_type(jv) = 'OBJECT', false) AS valid, json_type(jv, '$.sfzhm') AS id_type,
         CASE WHEN json_type(jv) = 'OBJECT' THEN json_extract_string(jv, '$.sfzhm') END AS entity_id,
         CASE WHEN json_type(jv) = 'OBJECT' THEN json_extract_string(jv, '$.rzsj') END AS event_time,
         CASE WHEN json_type(jv) = 'OBJECT' THEN json_extract_string(jv, '$.lgbh') END AS location
  FROM decoded)"""

DECODE_CHECKINS_SQL = f"""
WITH {_DECODED}
SELECT topic, "partition", "offset", entity_id, event_time, location, valid FROM cs
"""

EXTRACT_FIELD_SQL = """
WITH d AS (SELECT topic, "partition", "offset", decode(value) AS v FROM checkin_log),
j AS (SELECT *, CASE WHEN json_valid(v) THEN v END AS jv FROM d)
SELECT topic, "partition", "offset",
       CASE WHEN json_type(jv) = 'OBJECT' THEN json_extract_string(jv, '$.sfzhm') END AS field_value,
       v AS payload
FROM j
"""

TOPIC_SCAN_SQL = """
SELECT topic, "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value
FROM checkin_log WHERE regexp_full_match(topic, 'checkins-[0-9]+')
"""

TOPIC_REPLAY_SQL = """
WITH s AS (
  SELECT topic, "partition", min("offset") AS start FROM checkin_log
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 11:00:00+00' GROUP BY ALL)
SELECT l.topic, l."partition", l."offset", l."timestamp", decode(l.value) AS value
FROM checkin_log l JOIN s USING (topic, "partition") WHERE l."offset" >= s.start
"""

_T = ("CASE WHEN regexp_full_match(event_time, '[0-9]{14}') AND "
      "strftime(try_strptime(event_time, '%Y%m%d%H%M%S'), '%Y%m%d%H%M%S') = event_time "
      "THEN timezone('UTC', try_strptime(event_time, '%Y%m%d%H%M%S')) END")

CHECKIN_INGEST_SQL = f"""
WITH {_DECODED}
SELECT DISTINCT topic, "partition", "offset", entity_id, {_T} AS checkin_time, location AS hotel,
       "timestamp" AS received_at
FROM cs WHERE valid AND id_type = 'VARCHAR' AND {_T} IS NOT NULL
"""

_ALERT = """CASE WHEN location IS NULL AND event_time IS NULL THEN '{"sfzhm":' || to_json(entity_id) || '}'
  ELSE '{' || concat_ws(',', CASE WHEN location IS NOT NULL THEN '"hddd":' || to_json(location) END,
                     CASE WHEN event_time IS NOT NULL THEN '"hdfssj":' || to_json(event_time) END,
                     '"sfzhm":' || to_json(entity_id)) || '}' END"""

KEYSET_ALERTS_SQL = f"""
WITH {_DECODED}
SELECT topic, "partition", "offset", entity_id, event_time, location, {_ALERT} AS alert
FROM cs WHERE valid AND entity_id IN (SELECT key FROM keyset)
"""

MATCH_WATCHLIST_SQL = f"""
WITH {_DECODED},
m AS (
  SELECT c.topic, c."partition", c."offset", w.listed_seq, c.entity_id, c.event_time, c.location
  FROM cs c JOIN watchlist w ON w.entity_id = c.entity_id AND w.listed_at < c."timestamp"
  WHERE c.valid)
SELECT *, {_ALERT} AS alert FROM m
"""

ENRICH_SQL = f"""
WITH {_DECODED}
SELECT c.topic, c."partition", c."offset", w.listed_seq, c.entity_id, w.name, c.event_time, c.location
FROM cs c JOIN watchlist w ON w.entity_id = c.entity_id
WHERE c.valid
"""

SNAPSHOTS_SQL = f"""
WITH {_DECODED},
arr AS (
  SELECT entity_id, 'checkin' AS side, "timestamp" AS arrival_time, 0 AS rnk, NULL::BIGINT AS listed_seq,
         topic, "partition", "offset" FROM cs WHERE valid AND entity_id IS NOT NULL
  UNION ALL
  SELECT entity_id, 'watchlist', listed_at, 1, listed_seq, NULL, NULL, NULL FROM watchlist)
SELECT entity_id, side, arrival_time, listed_seq, topic, "partition", "offset",
       coalesce(list(listed_seq) FILTER (WHERE listed_seq IS NOT NULL) OVER (
         PARTITION BY entity_id ORDER BY arrival_time, rnk, listed_seq NULLS FIRST
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), []) AS watchlist_seqs
FROM arr
"""

HOT_HOTELS_SQL = f"""
WITH {_DECODED},
a AS (SELECT location AS hotel, epoch_us("timestamp") AS us FROM cs WHERE valid AND location IS NOT NULL),
w AS (SELECT (us // 5000000 + 1) * 5000 + 5000 * k AS window_end, hotel FROM a, range(0, 6) r(k)),
c AS (SELECT window_end, hotel, count(*)::BIGINT AS count FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, hotel) AS rank FROM c)
SELECT window_end::BIGINT AS window_end, rank::INTEGER AS rank, hotel, count FROM r WHERE rank <= 3
"""

MATCH_AND_ALERT_SQL = f"""
WITH {_DECODED},
m AS (
  SELECT c.topic, c."partition", c."offset", c."timestamp", w.listed_seq, c.entity_id, c.event_time, c.location
  FROM cs c JOIN watchlist w ON w.entity_id = c.entity_id AND w.listed_at < c."timestamp" WHERE c.valid),
timed AS (SELECT *, {_T} AS t FROM m),
valid_m AS (
  SELECT *, max(t) OVER (ORDER BY "timestamp", topic, "partition", "offset", listed_seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM timed WHERE t IS NOT NULL),
kept AS (
  SELECT *, to_timestamp((epoch_us(t) // 120000000) * 120) AS window_start FROM valid_m
  WHERE NOT coalesce(to_timestamp((epoch_us(t) // 120000000) * 120) + INTERVAL 120 SECOND
                     <= pm - INTERVAL 600 SECOND, false))
SELECT entity_id, window_start,
       row_number() OVER (PARTITION BY entity_id, window_start
                          ORDER BY t, "timestamp", topic, "partition", "offset", listed_seq)::INTEGER AS position,
       topic, "partition", "offset", listed_seq, event_time, location
FROM kept
"""

WATCHED_REPORT_SQL = f"""
WITH {_DECODED},
p AS (
  SELECT c.entity_id, w.name, w.listed_at, w.listed_seq, epoch_us(greatest(w.listed_at, c."timestamp")) // 5000000 * 5 AS ws
  FROM cs c JOIN watchlist w ON w.entity_id = c.entity_id WHERE c.valid),
g AS (
  SELECT entity_id, ws, first(name ORDER BY listed_at DESC, listed_seq DESC) AS name, count(*)::BIGINT AS count
  FROM p GROUP BY entity_id, ws)
SELECT entity_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 5) AS window_end, name, count,
       entity_id || ':' || count AS line
FROM g
"""

WINDOW_RELEASES_SQL = f"""
WITH {_DECODED},
m AS (
  SELECT c."timestamp" AS came, {_T.replace('event_time', 'c.event_time')} AS t, c.topic, c."partition", c."offset", w.listed_seq
  FROM cs c JOIN watchlist w ON w.entity_id = c.entity_id AND w.listed_at < c."timestamp" WHERE c.valid),
a AS (
  SELECT epoch_us(came) AS came, epoch_us(t) AS t, (epoch_us(t) // 120000000 + 1) * 120000000 AS e,
         row_number() OVER (ORDER BY came, topic, "partition", "offset", listed_seq) AS i
  FROM m WHERE t IS NOT NULL),
b AS (
  SELECT *, max(t) OVER (ORDER BY i) AS top, lead(came) OVER (ORDER BY i) AS next_at FROM a),
moves AS (
  SELECT i, came, top - 600000000 AS mark, 'progress' AS cause FROM b
  UNION ALL
  SELECT i, came + 180000000, (top // 120000000 + 1) * 120000000, 'idle' FROM b WHERE next_at IS NULL OR next_at - came > 180000000),
w AS (
  SELECT b.*, coalesce(e <= max(mark) OVER (ORDER BY i RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
  FROM b LEFT JOIN (SELECT i, max(mark) AS mark FROM moves GROUP BY i) USING (i)),
g AS (SELECT e, count(*) FILTER (WHERE NOT late) AS alerts, count(*) FILTER (WHERE late) AS late FROM w GROUP BY e),
r AS (SELECT g.e, min(came) AS came, arg_min(cause, came) AS cause FROM g JOIN moves ON mark >= g.e GROUP BY g.e)
SELECT to_timestamp(e // 1000000 - 120) AS window_start, alerts, late,
       CASE WHEN alerts > 0 THEN make_timestamptz(came) END AS released_at, CASE WHEN alerts > 0 THEN cause END AS cause
FROM g JOIN r USING (e)
"""

"""Consumer monitoring from offset samples: progress, positions, backlog, throughput.

A series is one group, topic and partition ordered by ``sample_seq``; equal
``sample_seq`` rows are one sample.  The previous sample of a series is found
with the hot-key-safe running aggregate (the greatest ``(sample_seq,
current_offset)`` before a sample is the previous one), so a series holding
most samples is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.prefix import running_aggregate
from keyflow.operators.runs import label_runs
from keyflow.operators.windows import window_aggregate
from keyflow.sources.tables import load

SERIES = ["group_id", "topic", "partition"]


def distinct_samples(samples: DataFrame) -> DataFrame:
    return samples.dropDuplicates(["sample_seq"])


def progress(samples: DataFrame) -> DataFrame:
    """Per sample: lag = end - current, process = current - previous current (first: poll count)."""
    s = distinct_samples(samples)
    # Raw samples, copies included, bound the per-series groups without the de-duplication.
    prev = running_aggregate(s, SERIES, ["sample_seq"], F.struct("sample_seq", "current_offset"),
                             "max", "_prev", inclusive=False, bound=samples.select(*SERIES))
    process = F.coalesce(F.col("current_offset") - F.col("_prev.current_offset"), F.col("poll_count"))
    return prev.select("sample_seq", *SERIES, "sampled_at", "current_offset", "end_offset",
                       (F.col("end_offset") - F.col("current_offset")).alias("lag"), process.alias("process"))


def latest_positions(samples: DataFrame) -> DataFrame:
    """Per series, the offsets of its sample with the greatest ``sample_seq``."""
    last = F.max_by(F.struct("sampled_at", "current_offset", "begin_offset", "end_offset"), F.col("sample_seq"))
    return (samples.groupBy(*SERIES).agg(last.alias("_l"))
            .select(*SERIES, "_l.sampled_at", "_l.current_offset", "_l.begin_offset", "_l.end_offset"))


def backlog(samples: DataFrame) -> DataFrame:
    """Per group and topic: partitions and the summed backlog of their latest samples."""
    pos = latest_positions(samples)
    return pos.groupBy("group_id", "topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum((F.col("end_offset") - F.col("current_offset")).cast("long")).alias("lag"))


def partition_throughput(metrics: DataFrame, size: str = "60 seconds", slide: str = "5 seconds") -> DataFrame:
    """Per series and sliding window: records processed and the last metric's backlog; parts of a window can be added up."""
    return window_aggregate(metrics, SERIES, "sampled_at", size, slide, [
        F.sum("process").alias("total"), F.max(F.struct("sample_seq", "lag")).alias("last")])


def topic_throughput(parts: DataFrame) -> DataFrame:
    """Per group, topic and window: processed records, and the backlog summed over partitions."""
    window = ["window_start", "window_end"]
    whole = parts.groupBy(*SERIES, *window).agg(F.sum("total").alias("total"), F.max("last").alias("last"))
    return whole.groupBy("group_id", "topic", *window).agg(
        F.sum("total").cast("long").alias("total"), F.sum("last.lag").cast("long").alias("lag"))


def throughput(metrics: DataFrame, size: str = "60 seconds", slide: str = "5 seconds") -> DataFrame:
    """Per group, topic and sliding window: processed records and backlog.

    The backlog sums, over partitions, the lag of each partition's last metric
    in the window.  Both steps are partial aggregates.
    """
    return topic_throughput(partition_throughput(metrics, size, slide))


def delays(samples: DataFrame, size_seconds: int = 60, slide_seconds: int = 5) -> DataFrame:
    """Per group, topic and sliding window: the greatest age of a consumer's oldest unread record.

    A record is known to exist since the earliest sample, of any group, whose end offset lies
    behind it.  Samples and end offsets of a partition are put in one falling order of offsets, where a running
    minimum of times answers all of them at once, without pairing samples.
    """
    s = distinct_samples(samples)
    late = s.where("current_offset < end_offset")
    ends = s.groupBy("topic", "partition", "end_offset").agg(F.min(F.unix_micros("sampled_at")).alias("us"))
    # At equal offsets the samples come first: a record they wait for lies beyond their position.
    events = late.select("topic", "partition", (-F.col("current_offset")).alias("place"), "sample_seq", "group_id", "sampled_at",
                         F.lit(None).cast("long").alias("us")).unionByName(
        ends.select("topic", "partition", (-F.col("end_offset")).alias("place"), F.lit(2**63 - 1).alias("sample_seq"),
                    F.lit(None).cast("string").alias("group_id"), F.lit(None).cast("timestamp").alias("sampled_at"), "us"))
    twice = samples.select("topic", "partition").unionByName(samples.select("topic", "partition"))
    known = running_aggregate(events, ["topic", "partition"], ["place", "sample_seq"], -F.col("us"), "max", "since", bound=twice)
    unread = known.where("us is null").select("sample_seq", (F.unix_micros("sampled_at") + F.col("since")).alias("age"))
    aged = s.select("sample_seq", *SERIES, "sampled_at").join(unread, "sample_seq", "left")
    # The greatest delay of each slice of time first, then of the windows that hold it.
    worst = F.struct(F.floor(F.coalesce("age", F.lit(0)) / 1000).alias("delay_ms"), (-F.col("partition")).alias("partition"))
    slices = aged.groupBy("group_id", "topic", F.floor(F.unix_micros("sampled_at") / (slide_seconds * 1_000_000)).alias("slice")).agg(
        F.max(worst).alias("worst"))
    starts = F.sequence(F.col("slice") - (size_seconds // slide_seconds - 1), F.col("slice"))
    windows = slices.withColumn("start", F.explode(F.transform(starts, lambda k: k * slide_seconds))).groupBy(
        "group_id", "topic", "start").agg(F.max("worst").alias("worst"))
    return windows.select("group_id", "topic", F.timestamp_seconds("start").alias("window_start"),
                          F.timestamp_seconds(F.col("start") + size_seconds).alias("window_end"),
                          "worst.delay_ms", (-F.col("worst.partition")).alias("partition"))


def incidents(samples: DataFrame) -> DataFrame:
    """Stalls (same position over several samples, with records left to read) and rewinds (position fell) of each series."""
    s = distinct_samples(samples).select(*SERIES, "sample_seq", "sampled_at", "current_offset", "end_offset")
    unread = lambda end, current: F.col(end) > F.col(current)
    stands = (F.col("current_offset") == F.col("previous.current_offset")) & unread("end_offset", "current_offset") & unread(
        "previous.end_offset", "previous.current_offset")
    rows = label_runs(s, SERIES, ["sample_seq"], ["sampled_at", "current_offset", "end_offset"], stands, bound=samples.select(*SERIES))
    last = F.max(F.struct("sample_seq", "sampled_at", (F.col("end_offset") - F.col("current_offset")).alias("records")))
    stalls = rows.groupBy(*SERIES, "run").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("sample_seq", "sampled_at")).alias("first"),
                                              last.alias("last")).where("n > 1")
    rewinds = rows.where("current_offset < previous.current_offset")
    return stalls.select(
        *SERIES, F.lit("stall").alias("kind"), F.col("first.sample_seq").alias("first_seq"), F.col("last.sample_seq").alias("last_seq"),
        F.col("first.sampled_at").alias("started_at"), F.col("last.sampled_at").alias("ended_at"), "last.records").unionByName(
        rewinds.select(*SERIES, F.lit("rewind").alias("kind"), F.col("previous.sample_seq").alias("first_seq"),
                       F.col("sample_seq").alias("last_seq"), F.col("previous.sampled_at").alias("started_at"),
                       F.col("sampled_at").alias("ended_at"),
                       (F.col("previous.current_offset") - F.col("current_offset")).alias("records")))


def metric_messages(metrics: DataFrame) -> DataFrame:
    """Per-partition metrics as JSON messages keyed ``topic-partition``."""
    value = F.to_json(F.struct(
        F.col("current_offset").alias("current"), F.col("end_offset").alias("end"), "group_id", "lag",
        "partition", "process", "sample_seq", F.unix_millis("sampled_at").alias("time"), "topic"))
    return metrics.select(F.concat_ws("-", "topic", F.col("partition").cast("string")).alias("key"),
                          value.alias("value"))


METRIC_SCHEMA = ("current bigint, end bigint, group_id string, lag bigint, partition int, process bigint, "
                 "sample_seq bigint, time bigint, topic string")


def decode_metric_messages(messages: DataFrame) -> DataFrame:
    """Metric messages back to metric rows (``sampled_at`` from the epoch-ms ``time``)."""
    m = F.from_json(F.col("value").cast("string"), METRIC_SCHEMA)
    return messages.select(m.alias("m")).select(
        "m.sample_seq", "m.group_id", "m.topic", "m.partition",
        F.timestamp_millis("m.time").alias("sampled_at"), F.col("m.current").alias("current_offset"),
        F.col("m.end").alias("end_offset"), "m.lag", "m.process")


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "offset_samples")


def partition_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, the partition's backlog and records processed since the previous sample."""
    return progress(_samples(spark, folder))


def consumer_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Throughput and backlog per group and topic, 60 s windows every 5 s."""
    return throughput(progress(_samples(spark, folder)))


def partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Latest position, begin and end offset of every consumed partition."""
    return latest_positions(_samples(spark, folder))


def total_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog per group and topic from the latest samples."""
    return backlog(_samples(spark, folder))


def consumer_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How far behind in time each group runs per topic, 60 s windows every 5 s."""
    return delays(_samples(spark, folder))


def consumer_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """When a consumer stood still with records left to read, or jumped back."""
    return incidents(_samples(spark, folder))


# ------------------------------------------------------- reference SQL (DuckDB)

_PROGRESS = """d AS (
  SELECT DISTINCT ON (sample_seq) * FROM offset_samples ORDER BY sample_seq),
p AS (
  SELECT sample_seq, group_id, topic, "partition", sampled_at, current_offset, end_offset,
         end_offset - current_offset AS lag,
         coalesce(current_offset - lag(current_offset) OVER (
           PARTITION BY group_id, topic, "partition" ORDER BY sample_seq), poll_count) AS process
  FROM d)"""

PROGRESS_SQL = f"WITH {_PROGRESS} SELECT * FROM p"

THROUGHPUT_SQL = f"""
WITH {_PROGRESS},
w AS (
  SELECT *, (epoch_us(sampled_at) // 5000000 - k) * 5 AS ws FROM p, range(0, 12) r(k)),
pp AS (
  SELECT group_id, topic, "partition", ws, sum(process) AS tp, arg_max(lag, sample_seq) AS l
  FROM w GROUP BY ALL)
SELECT group_id, topic, to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end,
       sum(tp)::BIGINT AS total, sum(l)::BIGINT AS lag
FROM pp GROUP BY group_id, topic, ws
"""

LATEST_POSITIONS_SQL = """
SELECT group_id, topic, "partition", arg_max(sampled_at, sample_seq) AS sampled_at,
       arg_max(current_offset, sample_seq) AS current_offset, arg_max(begin_offset, sample_seq) AS begin_offset,
       arg_max(end_offset, sample_seq) AS end_offset
FROM offset_samples GROUP BY ALL
"""

BACKLOG_SQL = """
WITH l AS (
  SELECT group_id, topic, "partition", arg_max(end_offset - current_offset, sample_seq) AS lag
  FROM offset_samples GROUP BY ALL)
SELECT group_id, topic, count(*)::BIGINT AS partitions, sum(lag)::BIGINT AS lag FROM l GROUP BY ALL
"""

OLDEST_UNREAD_SQL = """
WITH d AS (SELECT DISTINCT ON (sample_seq) * FROM offset_samples ORDER BY sample_seq),
a AS (
  SELECT group_id, topic, "partition", sampled_at,
         CASE WHEN current_offset >= end_offset THEN 0 ELSE (epoch_us(sampled_at) - (
           SELECT min(epoch_us(e.sampled_at)) FROM d e
           WHERE e.topic = d.topic AND e."partition" = d."partition" AND e.end_offset > d.current_offset)) // 1000 END AS ms
  FROM d),
w AS (SELECT *, (epoch_us(sampled_at) // 5000000 - k) * 5 AS ws FROM a, range(0, 12) r(k))
SELECT group_id, topic, to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end,
       max(ms)::BIGINT AS delay_ms, arg_max("partition", (ms, -"partition"))::INTEGER AS "partition"
FROM w GROUP BY group_id, topic, ws
"""

STALLS_AND_REWINDS_SQL = """
WITH d AS (SELECT DISTINCT ON (sample_seq) * FROM offset_samples ORDER BY sample_seq),
p AS (
  SELECT *, lag(current_offset) OVER s AS pc, lag(end_offset) OVER s AS pe, lag(sample_seq) OVER s AS ps, lag(sampled_at) OVER s AS pt
  FROM d WINDOW s AS (PARTITION BY group_id, topic, "partition" ORDER BY sample_seq)),
r AS (
  SELECT *, count(*) FILTER (WHERE NOT coalesce(pc = current_offset AND pe > pc AND end_offset > current_offset, false)) OVER (
    PARTITION BY group_id, topic, "partition" ORDER BY sample_seq) AS run FROM p)
SELECT group_id, topic, "partition", 'stall' AS kind, min(sample_seq) AS first_seq, max(sample_seq) AS last_seq,
       arg_min(sampled_at, sample_seq) AS started_at, arg_max(sampled_at, sample_seq) AS ended_at,
       arg_max(end_offset - current_offset, sample_seq) AS records
FROM r GROUP BY group_id, topic, "partition", run HAVING count(*) > 1
UNION ALL
SELECT group_id, topic, "partition", 'rewind', ps, sample_seq, pt, sampled_at, pc - current_offset FROM p WHERE current_offset < pc
"""

"""Streaming jobs, and the batch forms registered for the two stream-only jobs.

Every ``start_*`` function takes a streaming DataFrame (from a folder of
files, a log table or Kafka) plus output and checkpoint locations, and
returns the running ``StreamingQuery``.  Checkpoints hold offsets and state;
a stopped job resumes from its checkpoint with nothing lost or counted twice,
because every sink here is either Spark's exactly-once file sink or a
``foreachBatch`` writer that skips a replayed batch it already committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.json_codec import activity_json
from keyflow.functions.render import key_count_line
from keyflow.functions.text import literal_tokens
from keyflow.functions.times import parse_compact_time
from keyflow.operators.joins import keep_keys
from keyflow.operators.ranking import top_n
from keyflow.operators.windows import merge_sessions, session_aggregate, window_aggregate, window_count
from keyflow.plans import activities as activity_jobs
from keyflow.plans import checkins as checkin_jobs
from keyflow.plans import words as word_jobs
from keyflow.sources.keysets import newest_snapshot
from keyflow.sources.log import as_text, to_log_records
from keyflow.session import scratch_folder
from keyflow.sources.tables import load, table_path
from keyflow.streaming.idle import ordered_with_idle_flush
from keyflow.streaming.io import not_yet_written, read_folder, write_batch
from keyflow.streaming.stored import (Publisher, latest_messages, message_key, start_corrected, start_matching, start_parts, stored_before,
                                      to_log)

# ------------------------------------------------------------ batch forms


def stamp_ingestion(df: DataFrame, column: str = "ingested_at", delay: str = "2 seconds") -> DataFrame:
    """Stamp rows with the wall clock at ingestion; on a stream the watermark trails it by ``delay``."""
    stamped = df.withColumn(column, F.current_timestamp())
    return stamped.withWatermark(column, delay) if df.isStreaming else stamped


def ingestion_time(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences stamped with their ingestion time."""
    return stamp_ingestion(load(spark, folder, "sentences"))


def idle_flush(spark: SparkSession, folder: str) -> DataFrame:
    """What the idle-flushing stream emits once every key has gone idle.

    Rows per entity and 2 min event-time window in time order, rows behind a
    10 min watermark dropped, every window eventually emitted.
    """
    return activity_jobs.ordered_alerts(load(spark, folder, "activities"))


def finish(query: StreamingQuery) -> None:
    """Let a stream read all that is there, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table, one file or a folder of them, as a stream."""
    # As a pattern, since a plain path has to be a folder.
    return read_folder(spark, table_path(folder, name)[:-1] + "[t]", load(spark, folder, name).schema, None)


def checkin_matching_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on listed persons' check-ins, with the log and the watchlist read as streams."""
    root = scratch_folder(spark)
    finish(start_checkin_matching(table_stream(spark, folder, "checkin_log"), table_stream(spark, folder, "watchlist"), root, f"{root}/ck"))
    return spark.read.parquet(f"{root}/matches").drop("batch_id")


def hot_words_by_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Trending words by the time at which this run reads them."""
    root = scratch_folder(spark)
    finish(start_hot_words_by_ingestion(table_stream(spark, folder, "sentences"), root, f"{root}/ck"))
    return word_jobs.decode_leaderboards(latest_messages(spark.read.parquet(f"{root}/log")))[0]


# ---------------------------------------------------------------- streams


def _start_ingest(stream: DataFrame, keys: list[str], received: str, validate, out_root: str, quarantine_root: str,
                  checkpoint: str, trigger: str) -> StreamingQuery:
    """Write each record once, however late it is first delivered and however often it comes again.

    A redelivery repeats the whole row, so only what was written for the same
    dates is compared; both tables are partitioned by that date (``day``).
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        dated = batch.dropDuplicates(keys).withColumn("day", F.to_date(received))
        new = not_yet_written(dated, keys, [out_root, quarantine_root], batch_id).persist()
        days = new.select(*keys, "day")
        for rows, root in zip(validate(new.drop("day")), (out_root, quarantine_root), strict=True):
            write_batch(rows.join(days, keys), root, batch_id, partition_by=["day"])
        new.unpersist()

    return (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(processingTime=trigger).start())


def start_activity_ingest(activities: DataFrame, out_root: str, quarantine_root: str,
                          checkpoint: str, trigger: str = "5 seconds") -> StreamingQuery:
    """Clean activities to ``out_root`` once per ``seq``; invalid rows to ``quarantine_root``."""
    return _start_ingest(activities, ["seq"], "arrived_at", activity_jobs.validate_activities,
                         out_root, quarantine_root, checkpoint, trigger)


def start_checkin_ingest(log: DataFrame, out_root: str, quarantine_root: str, checkpoint: str,
                         trigger: str = "5 seconds") -> StreamingQuery:
    """Clean check-ins once per (topic, partition, offset); undecodable ones quarantined."""
    return _start_ingest(log, ["topic", "partition", "offset"], "timestamp", checkin_jobs.validate_checkins,
                         out_root, quarantine_root, checkpoint, trigger)


def start_resumable_word_count(sentences: DataFrame, out_root: str, checkpoint: str,
                               trigger: str = "5 seconds") -> StreamingQuery:
    """Running totals per word; each batch writes the new totals of the words it touched."""
    tokens = sentences.select(F.explode(word_jobs.literal_tokens("text")).alias("word"))
    totals = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_root, batch_id)

    return (totals.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start())


def final_word_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Each word's total as of the latest batch that touched it."""
    updates = spark.read.parquet(out_root)
    return updates.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


def start_leaderboard(items: DataFrame, time_col: str, item: str, log_root: str, checkpoint: str,
                      size: str = "30 seconds", slide: str = "5 seconds",
                      n: int = 3, topic: str = "leaderboard", trigger: str | None = None) -> StreamingQuery:
    """Top ``n`` items per sliding window, as leaderboard messages keyed by window end.

    Each batch publishes the windows that it changed; the last message of a
    window (:func:`~keyflow.streaming.stored.latest_messages`) counts every row, however late.
    """
    def board(parts: DataFrame) -> DataFrame:
        counts = parts.groupBy(F.unix_millis("window_end").alias("window_end"), F.col(item).alias("word")).agg(F.sum("count").alias("count"))
        ranked = top_n(counts, ["window_end"], [F.col("count").desc(), F.col("word")], n)
        return word_jobs.leaderboard_messages(ranked.withColumn("rank", F.col("rank").cast("int")))

    return start_corrected(items, lambda batch: window_count(batch, [item], time_col, size, slide), board,
                           to_log(log_root + "/log", topic), log_root + "/parts", checkpoint, trigger)


def start_hot_words(sentences: DataFrame, log_root: str, checkpoint: str, size: str = "30 seconds", slide: str = "5 seconds", n: int = 3,
                    topic: str = "hot-words", trigger: str | None = None) -> StreamingQuery:
    """Trending-word leaderboards published as log records."""
    tokens = sentences.select("sent_at", F.explode(word_jobs.literal_tokens("text")).alias("word"))
    return start_leaderboard(tokens, "sent_at", "word", log_root, checkpoint, size, slide, n, topic, trigger)


def start_hot_words_by_ingestion(sentences: DataFrame, log_root: str, checkpoint: str, topic: str = "hot-words",
                                 trigger: str | None = None) -> StreamingQuery:
    """Trending words on the clock of reading: each batch counts at the time it is read."""
    return start_hot_words(sentences.withColumn("sent_at", F.current_timestamp()), log_root, checkpoint, topic=topic, trigger=trigger)


def start_hot_locations(activities: DataFrame, log_root: str, checkpoint: str, topic: str = "hot-locations") -> StreamingQuery:
    """Every 5 s, the three places with most arrivals in the last 30 s, as leaderboard messages."""
    places = activities.where(F.col("location").isNotNull())
    return start_leaderboard(places, "arrived_at", "location", log_root, checkpoint, topic=topic)


def start_hot_hotels(log: DataFrame, log_root: str, checkpoint: str, topic: str = "hot-hotels") -> StreamingQuery:
    """Every 5 s, the three hotels with most check-ins in the last 30 s, as leaderboard messages."""
    hotels = checkin_jobs.checkins(log).where(F.col("location").isNotNull()).withColumnRenamed("location", "hotel")
    return start_leaderboard(hotels, "timestamp", "hotel", log_root, checkpoint, topic=topic)


def grace_window_counts(activities: DataFrame, size: str = "5 seconds", delay: str = "10 seconds",
                        grace: str = "5 seconds") -> DataFrame:
    """Event-time counts per entity that accept rows up to ``grace`` past the watermark.

    Run in update mode: a window's count is emitted when it changes, so a row
    arriving within the grace period re-emits its window with the new count.
    Spark drops a row as late against the watermark of the previous micro-batch,
    so a row in the very batch after a watermark jump is still counted; the
    batch form ``allowed_lateness`` classifies every row exactly.
    """
    timed = activities.withColumn("t", parse_compact_time("event_time")).where(
        F.col("t").isNotNull() & F.col("entity_id").isNotNull())
    total = _add_durations(delay, grace)
    return window_count(timed.withWatermark("t", total), ["entity_id"], "t", size)


def _add_durations(a: str, b: str) -> str:
    def secs(x: str) -> int:
        n, unit = x.split()
        return int(n) * {"second": 1, "seconds": 1, "minute": 60, "minutes": 60}[unit]
    return f"{secs(a) + secs(b)} seconds"


def start_grace_counts(activities: DataFrame, out_root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Write every emitted (and re-emitted) window count, per batch."""
    counts = grace_window_counts(activities, **kw)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_root, batch_id)

    return counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint).start()


def start_checkin_alerts(log: DataFrame, keyset: DataFrame, log_root: str, checkpoint: str,
                         topic: str = "alerts") -> StreamingQuery:
    """Alerts for check-ins of key-set persons; the key set is read once, at start."""
    cs = checkin_jobs.checkins(log)
    keys = keyset.select(F.col("key").alias("_k")).distinct()
    matched = cs.join(keys, F.col("entity_id") == F.col("_k"), "left_semi")
    alerts = matched.select("entity_id", activity_json(F.col("location"), F.col("event_time"),
                                                       F.col("entity_id")).alias("alert"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(to_log_records(batch, topic, F.col("entity_id"), F.col("alert")), log_root, batch_id)

    return alerts.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).start()


def start_live_screening(messages: DataFrame, keyset_root: str, log_root: str, checkpoint: str,
                         topic: str = "screened") -> StreamingQuery:
    """Screen exported messages against the key set as it stands at each micro-batch.

    ``keyset_root`` holds its versions, written by :func:`~keyflow.sources.keysets.publish_snapshot`.
    A key whose value has become blank no longer counts.
    """
    from keyflow.operators.joins import non_blank_keys
    from keyflow.plans.screening import screen

    def sink(batch: DataFrame, batch_id: int) -> None:
        kept = screen(batch, non_blank_keys(newest_snapshot(batch.sparkSession, keyset_root)))
        write_batch(to_log_records(kept, topic, F.col("entity_id"), F.col("payload")), log_root, batch_id)

    return messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).start()


def start_idle_flush(activities: DataFrame, out_root: str, checkpoint: str, idle_ms: int = 180_000,
                     delay: str = "10 minutes", trigger: str = "5 seconds") -> StreamingQuery:
    """Ordered per-entity windows, flushed when a key goes idle, written exactly once."""
    ordered = ordered_with_idle_flush(activities, delay=delay, idle_ms=idle_ms)
    return (ordered.writeStream.format("parquet").option("path", out_root)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(processingTime=trigger).start())


def _decodable(root: str):
    """Keep check-ins that decode; store the other records, with their raw value, under ``root``."""
    def prepare(log: DataFrame, batch_id: int) -> DataFrame:
        decoded = checkin_jobs.decode_checkins(log, as_text("value").alias("value"))
        write_batch(decoded.where(~F.col("valid")).select(*checkin_jobs.RECORD, "timestamp", "value"), root, batch_id)
        return decoded.where("valid").drop("valid", "value")

    return prepare


def start_checkin_matching(log: DataFrame, watchlist: DataFrame, root: str, checkpoint: str, publish: Publisher | None = None,
                           topic: str = "alerts", trigger: str | None = None) -> StreamingQuery:
    """Alerts for check-ins paired with watchlist entries listed before them, both sides streams.

    Only the times of the rows decide, not which side is read first or how late a row comes.  Pairs go to ``matches``
    under ``root``, records that don't decode to ``set_aside``, and alerts to ``publish``: a log folder (``log``) by default,
    or :func:`~keyflow.streaming.io.kafka_publisher`.
    """
    publish = publish or to_log(f"{root}/log", topic)

    def alert(pairs: DataFrame, batch_id: int) -> None:
        write_batch(checkin_jobs.alert_message(pairs.drop("timestamp")), f"{root}/matches", batch_id)
        own = stored_before(pairs.sparkSession, f"{root}/matches", batch_id).where(F.col("batch_id") == batch_id)
        publish(own.select(F.col("entity_id").alias("key"), F.col("alert").alias("value")), batch_id)

    return start_matching(log, watchlist, checkin_jobs.pair_listed_before, f"{root}/sides", checkpoint, alert,
                          _decodable(f"{root}/set_aside"), trigger)


def start_watched_report(log: DataFrame, watchlist: DataFrame, root: str, checkpoint: str, publish: Publisher | None = None,
                         topic: str = "named-checkins", trigger: str | None = None) -> StreamingQuery:
    """Pairs of check-ins and watchlist entries, whichever came first, and their number per person and 5 s window.

    Each pair is published with the name on its entry, keyed by person.  The report's parts go to ``report``;
    :func:`watched_report` adds them up, late pairs included.
    """
    publish = publish or to_log(f"{root}/log", topic)

    def report(pairs: DataFrame, batch_id: int) -> None:
        write_batch(pairs, f"{root}/pairs", batch_id)
        own = stored_before(pairs.sparkSession, f"{root}/pairs", batch_id).where(F.col("batch_id") == batch_id)
        write_batch(checkin_jobs.match_report(own), f"{root}/report", batch_id)
        publish(own.select(F.col("entity_id").alias("key"), F.to_json(F.struct(
            "entity_id", "event_time", "listed_seq", "location", "name")).alias("value")), batch_id)

    return start_matching(log, watchlist, checkin_jobs.timed_pairs, f"{root}/sides", checkpoint, report,
                          _decodable(f"{root}/set_aside"), trigger)


def watched_report(spark: SparkSession, root: str) -> DataFrame:
    """The report that :func:`start_watched_report` has made so far."""
    return checkin_jobs.named_report(spark.read.parquet(f"{root}/report"))


def start_capped_running_count(activities: DataFrame, out_root: str, checkpoint: str,
                               cap: int = 10) -> StreamingQuery:
    """Capped running counts per entity; per-id state is one number."""
    from keyflow.streaming.stateful import capped_counts
    return (capped_counts(activities, cap).writeStream.format("parquet").option("path", out_root)
            .option("checkpointLocation", checkpoint).outputMode("append").start())


def start_topic_scan(log: DataFrame, out_root: str, checkpoint: str, topics: list[str] | None = None,
                     pattern: str | None = checkin_jobs.CHECKIN_TOPIC_PATTERN) -> StreamingQuery:
    """Copy chosen topics as text records; read positions live in the checkpoint."""
    from keyflow.sources.log import scan_topics
    return (scan_topics(log, topics, pattern).writeStream.format("parquet").option("path", out_root)
            .option("checkpointLocation", checkpoint).start())


def start_edit_lines(edits: DataFrame, log_root: str, checkpoint: str, topic: str = "edit-totals") -> StreamingQuery:
    """Net byte change per user and 5 s window, as ``(user,n)`` messages that are published again when late edits change them."""
    from keyflow.functions.render import key_total_line
    from keyflow.plans.edits import byte_diff_totals

    def lines(parts: DataFrame) -> DataFrame:
        totals = parts.groupBy("user", "window_end").agg(F.sum("total").alias("total"))
        return totals.select(message_key("user", F.unix_millis("window_end").cast("string")).alias("key"),
                             key_total_line("user", "total").alias("value"))

    return start_corrected(edits, lambda batch: byte_diff_totals(batch).drop("line"), lines,
                           to_log(log_root + "/log", topic), log_root + "/parts", checkpoint)


def start_metric_publisher(samples: DataFrame, log_root: str, checkpoint: str,
                           topic: str = "partition-metrics") -> StreamingQuery:
    """First monitoring job: per-partition metrics as JSON messages keyed ``topic-partition``."""
    from keyflow.plans.monitoring import metric_messages
    from keyflow.streaming.stateful import partition_metrics
    messages = metric_messages(partition_metrics(samples))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(to_log_records(batch, topic, F.col("key"), F.col("value")), log_root, batch_id)

    return messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).start()


def start_consumer_monitor(metric_log: DataFrame, log_root: str, checkpoint: str, topic: str = "consumer-stats") -> StreamingQuery:
    """Second monitoring job: decode metric messages, publish throughput and backlog of each window that changed."""
    from keyflow.plans.monitoring import decode_metric_messages, partition_throughput, topic_throughput

    def stats(parts: DataFrame) -> DataFrame:
        value = F.to_json(F.struct("group_id", "lag", "topic", "total", F.unix_millis("window_end").alias("windowEnd"),
                                   F.unix_millis("window_start").alias("windowStart")))
        key = message_key("group_id", "topic", F.unix_millis("window_end").cast("string"))
        return topic_throughput(parts).select(key.alias("key"), value.alias("value"))

    return start_corrected(decode_metric_messages(metric_log), partition_throughput, stats,
                           to_log(log_root + "/log", topic), log_root + "/parts", checkpoint)


def start_bulk_screening(messages: DataFrame, keyset: DataFrame, log_root: str, checkpoint: str,
                         topic: str = "screened") -> StreamingQuery:
    """Screen exported messages against a key set read once, at start; publish kept payloads."""
    from keyflow.plans.screening import screen
    keys = keyset.select("key").distinct().cache()
    keys.count()
    kept = screen(messages.select(F.col("value").cast("string").alias("value")), keys)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(to_log_records(batch, topic, F.col("entity_id"), F.col("payload")), log_root, batch_id)

    return kept.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).start()


def export_to_log(residents: DataFrame, path: str, topic: str = "residents") -> None:
    """Write every resident row as a JSON message of strings to a log folder (append)."""
    from keyflow.plans.screening import export_messages
    records = to_log_records(export_messages(residents), topic, F.col("entity_id"), F.col("value"))
    records.withColumn("timestamp", F.current_timestamp()).write.mode("append").parquet(path)


# ------------------------------------------------- windowed activity streams


def _append_to(df: DataFrame, out_root: str, checkpoint: str, fmt: str = "parquet") -> StreamingQuery:
    """Spark's exactly-once file sink, in append mode."""
    return (df.writeStream.format(fmt).option("path", out_root).option("checkpointLocation", checkpoint)
            .outputMode("append").start())


def window_totals(spark: SparkSession, root: str) -> DataFrame:
    """What a windowed count stream has counted so far, late rows included."""
    parts = spark.read.parquet(root).drop("batch_id")
    keys = [c for c in parts.columns if c != "count"]
    return parts.groupBy(*keys).agg(F.sum("count").alias("count"))


def start_tumbling_count(activities: DataFrame, out_root: str, checkpoint: str, size: str = "5 seconds") -> StreamingQuery:
    """Activities per entity in tumbling windows of arrival time; read them with :func:`window_totals`."""
    return start_sliding_count(activities, out_root, checkpoint, size, None)


def start_sliding_count(activities: DataFrame, out_root: str, checkpoint: str, size: str = "5 seconds",
                        slide: str | None = "3 seconds") -> StreamingQuery:
    """Activities per entity in sliding windows of arrival time; read them with :func:`window_totals`."""
    return start_parts(activities.where("entity_id is not null"),
                       lambda batch: window_count(batch, ["entity_id"], "arrived_at", size, slide), out_root, checkpoint)


def start_session_count(activities: DataFrame, out_root: str, checkpoint: str, gap: str = "10 seconds") -> StreamingQuery:
    """Activities per entity and session of arrival times; read them with :func:`session_totals`."""
    return start_parts(activities.where("entity_id is not null"),
                       lambda batch: session_aggregate(batch, ["entity_id"], "arrived_at", gap), out_root, checkpoint)


def session_totals(spark: SparkSession, root: str) -> DataFrame:
    """The sessions so far; rows that came late may have joined two of them."""
    return merge_sessions(spark.read.parquet(root), ["entity_id"])


def start_activity_report(activities: DataFrame, out_root: str, checkpoint: str, size: str = "10 seconds",
                          topic: str = "activity-report") -> StreamingQuery:
    """One ``(id):n`` line per entity and window of arrival time, published again when late rows change it.

    ``activities`` may come from JSON-line files added to a folder
    (``read_folder(..., fmt="json")``) or from activity messages on a log
    (:func:`alert_activities`, whose broker time is the arrival time).
    """
    def lines(parts: DataFrame) -> DataFrame:
        totals = parts.groupBy("entity_id", "window_end").agg(F.sum("count").alias("count"))
        return totals.select(message_key("entity_id", F.unix_millis("window_end").cast("string")).alias("key"),
                             key_count_line("entity_id", "count").alias("value"))

    return start_corrected(activities.where("entity_id is not null"),
                           lambda batch: window_count(batch, ["entity_id"], "arrived_at", size), lines,
                           to_log(out_root + "/log", topic), out_root + "/parts", checkpoint)


def start_watched_activities(activities: DataFrame, keyset: DataFrame, out_root: str,
                             checkpoint: str) -> StreamingQuery:
    """Activities of persons in the key set; the key set is read once, when the job starts."""
    rows = activities.select("seq", "entity_id", "event_time", "location", "arrived_at")
    return _append_to(keep_keys(rows, F.col("entity_id"), keyset, "key"), out_root, checkpoint)


def start_event_time_collect(activities: DataFrame, out_root: str, set_aside_root: str, checkpoint: str,
                             size: str = "5 seconds", delay: str = "10 seconds") -> list[StreamingQuery]:
    """Per entity and event-time window, the event times in arrival order; late rows dropped.

    Rows without an entity or a valid time are set aside by a second query.
    Returns both queries: ``[collected, set_aside]``.
    """
    timed = activities.withColumn("t", parse_compact_time("event_time"))
    usable = F.col("t").isNotNull() & F.col("entity_id").isNotNull()
    ordered = F.array_sort(F.collect_list(F.struct("arrived_at", "seq", "t")))
    collected = window_aggregate(timed.where(usable).withWatermark("t", delay), ["entity_id"], "t", size,
                                 aggs=[ordered.alias("_e"), F.count(F.lit(1)).alias("count")])
    collected = collected.select("entity_id", "window_start", "window_end",
                                 F.transform("_e", lambda e: e["t"]).alias("times"), "count")
    set_aside = timed.where(~usable).drop("t")
    return [_append_to(collected, out_root, checkpoint + "/collected"),
            _append_to(set_aside, set_aside_root, checkpoint + "/set_aside")]


# ------------------------------------------------------------ word streams


def start_tumbling_word_count(sentences: DataFrame, out_root: str, checkpoint: str, size: str = "5 seconds") -> StreamingQuery:
    """Whitespace-token counts per tumbling window of ``sent_at``; read them with :func:`window_totals`."""
    return start_parts(sentences, lambda batch: word_jobs.tumbling_token_counts(batch, size), out_root, checkpoint)


def start_channel_word_pairs(left: DataFrame, right: DataFrame, out_root: str, checkpoint: str,
                             size: str = "5 seconds") -> StreamingQuery:
    """Equal literal tokens from two sentence streams within the same window; read them with :func:`channel_pairs`.

    Each side's tokens are counted per window and word, so no pair is ever materialised.
    """
    def side(stream: DataFrame, tag: str) -> DataFrame:
        return stream.select("sent_at", F.explode(literal_tokens("text")).alias("word"), F.lit(tag).alias("side")).where("word != ''")

    return start_parts(side(left, "l").unionByName(side(right, "r")),
                       lambda batch: window_count(batch, ["word", "side"], "sent_at", size), out_root, checkpoint)


def channel_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs so far: the product of both sides' counts in a window."""
    of = lambda side: F.sum(F.when(F.col("side") == side, F.col("count")))
    pairs = spark.read.parquet(root).groupBy("window_start", "word").agg((of("l") * of("r")).alias("pairs"))
    return pairs.where("pairs is not null")


# ------------------------------------------------------------ typed lines


def start_running_history(lines: DataFrame, out_root: str, set_aside_root: str,
                          checkpoint: str) -> list[StreamingQuery]:
    """Per typed line, the person's count and times so far; short lines are set aside.

    Returns both queries: ``[histories, set_aside]``.
    """
    from keyflow.plans.lines import split_lines
    from keyflow.streaming.stateful import running_histories
    split = split_lines(lines)
    short = split.where(~F.col("valid")).select("line_no", "received_at")
    return [_append_to(running_histories(split), out_root, checkpoint + "/histories"),
            _append_to(short, set_aside_root, checkpoint + "/set_aside")]


# ------------------------------------------------------- ordered alert streams


def alert_activities(alert_log: DataFrame) -> DataFrame:
    """Activity rows decoded from alert messages on a log: the log offset is the arrival order.

    Undecodable messages keep their position with every field null, so they
    are set aside downstream like any row without an id or a valid time.
    """
    from keyflow.functions.json_codec import ACTIVITY_FIELDS, decode_object
    d = decode_object(as_text("value"), ACTIVITY_FIELDS)
    return alert_log.select(F.col("offset").alias("seq"), d["sfzhm"].alias("entity_id"), d["xm"].alias("name"),
                            d["hdfssj"].alias("event_time"), d["hddd"].alias("location"),
                            F.col("timestamp").alias("arrived_at"))


def start_alert_ordering(activities: DataFrame, out_root: str, set_aside_root: str, checkpoint: str,
                         idle_ms: int = 180_000, delay: str = "10 minutes",
                         trigger: str = "5 seconds") -> list[StreamingQuery]:
    """Ordered per-entity windows flushed when idle, and a second query setting aside rows
    without an id or a valid time.  Returns ``[ordered, set_aside]``."""
    usable = parse_compact_time("event_time").isNotNull() & F.col("entity_id").isNotNull()
    ordered = start_idle_flush(activities, out_root, checkpoint + "/ordered", idle_ms, delay, trigger)
    return [ordered, _append_to(activities.where(~usable), set_aside_root, checkpoint + "/set_aside")]


def start_alert_log_ordering(alert_log: DataFrame, out_root: str, set_aside_root: str, checkpoint: str,
                             **kw) -> list[StreamingQuery]:
    """Second job of match-then-alert: read the alert topic as a stream and order it per person."""
    return start_alert_ordering(alert_activities(alert_log), out_root, set_aside_root, checkpoint, **kw)

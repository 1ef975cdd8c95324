"""Word jobs: tokenizers on hand-made edge cases, and every job against its SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyflow.functions.text import literal_tokens, normalized_tokens, whitespace_tokens
from keyflow.plans import words
from tests.conftest import check_against_sql


def _tokens(spark, fn, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r[0] for r in df.select(fn("text")).collect()]


def test_literal_tokens_edges(spark):
    got = _tokens(spark, literal_tokens, ["a  b ", " a", "", "  ", None, "x\ty z"])
    assert got == [["a", "", "b"], ["", "a"], [""], [], [], ["x\ty", "z"]]


def test_whitespace_tokens_edges(spark):
    got = _tokens(spark, whitespace_tokens, ["a\t\tb\n", "", " \t", None, "a b"])
    assert got == [["a", "", "b"], [""], [], [], ["a", "b"]]


def test_normalized_tokens_edges(spark):
    got = _tokens(spark, normalized_tokens, ["Café wish'd a_b", None, "!!", "The THE the"])
    assert got == [["caf", "wish", "d", "a_b"], [], [], ["the", "the", "the"]]


def test_trending_words_tie_break(spark):
    # a@1, a@2, b@2, c@3 with a 30 s window every 5 s and N = 2: six windows, each a then b.
    base = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
    rows = [(1, base + dt.timedelta(seconds=1), "app", "a"),
            (2, base + dt.timedelta(seconds=2), "app", "a b"),
            (3, base + dt.timedelta(seconds=3), "app", "c")]
    df = spark.createDataFrame(rows, "msg_id long, sent_at timestamp, channel string, text string")
    got = words.trending_words(df, n=2).orderBy("window_end", "rank").collect()
    assert len(got) == 12
    assert [r.word for r in got] == ["a", "b"] * 6
    assert [r["count"] for r in got][:2] == [2, 1]


@pytest.mark.parametrize("job,sql", [
    (words.hot_words, words.TOP_WORDS_PER_WINDOW_SQL),
    (words.sliding_word_count, words.SLIDING_WORD_COUNTS_SQL),
    (words.tokenize_literal, words.LITERAL_TOKENS_SQL),
    (words.tokenize_normalized, words.NORMALIZED_TOKENS_SQL),
    (words.batch_word_count, words.WORD_HISTOGRAM_SQL),
    (words.tumbling_word_count, words.TUMBLING_WORD_COUNTS_SQL),
    (words.stream_stream_join, words.CHANNEL_WORD_PAIRS_SQL),
    (words.leaderboard_decode, words.TOP_WORDS_PER_WINDOW_SQL),
    (words.resumable_word_count, words.LITERAL_WORD_TOTALS_SQL),
    (words.running_word_count, words.RUNNING_TOKEN_COUNTS_SQL),
    (words.related_words, words.RELATED_WORDS_SQL),
])
def test_word_jobs_match_sql(spark, duck, sf001, job, sql):
    check_against_sql(spark, duck, sf001, job, sql)


def test_related_terms(spark):
    # Message 1 is delivered twice and continued; case, order and repeats don't matter; "alone" has no relative.
    rows = [(1, "Tea cup tea"), (1, "Tea cup tea"), (1, "pot"), (2, "cup TEA"), (3, "pot"), (4, "alone"), (5, None), (6, "")]
    got = words.related_terms(spark.createDataFrame(rows, "msg_id long, text string"), n=1).collect()
    assert sorted(map(tuple, got)) == [("cup", 1, "tea", 2, 1.0), ("pot", 1, "cup", 1, 1 / 3), ("tea", 1, "cup", 2, 1.0)]


def test_pairs_of_a_word_are_counted_together(spark):
    # Every task used to meet nearly all pairs of the corpus, and to hold a count of each.
    words_of = F.array(*(F.struct(F.lit(n).alias("n"), F.lit(f"w{n}").alias("word")) for n in range(30)))
    messages = spark.range(0, 200, 1, 8).select(F.col("id").alias("msg_id"), words_of.alias("words"))
    pairs = words.term_pairs(messages).select("a.word", F.spark_partition_id().alias("task")).groupBy("word").agg(
        F.count("*").alias("pairs"), F.countDistinct("task").alias("tasks")).collect()
    assert {r["word"]: r["pairs"] for r in pairs} == {f"w{n}": 200 * (29 - n) for n in range(29)}
    assert {r["tasks"] for r in pairs} == {1}


def test_related_terms_on_many_partitions(spark, duck, sf001):
    # Forty partitions are more than the shares of the vocabulary: messages are dealt by id as well.
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        check_against_sql(spark, duck, sf001, words.related_words, words.RELATED_WORDS_SQL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_related_terms_without_ids_or_texts(spark):
    # Rows without an id are one message; null and empty texts hold no word.
    rows = [(None, "b a"), (None, "c"), (1, "a b"), (2, None), (None, None), (3, " ")]
    got = words.related_terms(spark.createDataFrame(rows, "msg_id long, text string"), n=1).collect()
    assert sorted(map(tuple, got)) == [("a", 1, "b", 2, 1.0), ("b", 1, "a", 2, 1.0), ("c", 1, "a", 1, 0.5)]


def test_leaderboard_round_trip(spark, sf001):
    ranked = words.hot_words(spark, sf001)
    messages = words.leaderboard_messages(ranked)
    rows, rejected = words.decode_leaderboards(messages)
    assert rejected.count() == 0
    again = words.leaderboard_messages(rows)
    joined = messages.join(again.withColumnRenamed("value", "v2"), "key")
    assert joined.where(F.col("value") != F.col("v2")).count() == 0
    assert joined.count() == messages.count()


def test_leaderboard_rejects_bad_messages(spark):
    # Made-up messages for the test: one good board, one truncated, one not an array.
    df = spark.createDataFrame([("1", '[{"count":2,"windowEnd":5,"word":"a"}]'), ("2", '[{"count":'),
                                ("3", '{"a":1}')], "key string, value string")
    rows, rejected = words.decode_leaderboards(df)
    assert [tuple(r) for r in rows.collect()] == [(5, 1, "a", 2)]
    assert sorted(r.key for r in rejected.collect()) == ["2", "3"]

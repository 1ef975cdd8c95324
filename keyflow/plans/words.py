"""Word jobs over chat sentences: tokenizing, counting and trending-word boards.

The flagship is :func:`hot_words`: every 5 s, the three most frequent
literal tokens of the last 30 s of sentences.  Counting uses the built-in
sliding ``window`` (rows are expanded into their six windows and combined
map-side), and the top three per window use a ``WindowGroupLimit`` so each
task forwards at most three rows per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.render import word_freq_line
from keyflow.functions.text import (explode_tokens, literal_tokens, normalized_tokens,
                                    whitespace_tokens)
from keyflow.operators.copies import COPIES, collapse_copies, most_copies
from keyflow.operators.ranking import ranked_array, top_n
from keyflow.operators.running import running_position
from keyflow.operators.runs import label_runs
from keyflow.operators.windows import end_millis, window_count
from keyflow.session import materialize, shuffle_partitions
from keyflow.sources.tables import load, load_spread

# Parts of the vocabulary whose pairs of words are counted apart.
WORD_SHARES = 16

# ---------------------------------------------------------------- operators


def literal_token_rows(sentences: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """One row per literal token: ``keep`` columns, position, token."""
    return explode_tokens(sentences, literal_tokens("text"), list(keep))


def normalized_token_rows(sentences: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """One row per lower-cased word token: ``keep`` columns, position, token."""
    return explode_tokens(sentences, normalized_tokens("text"), list(keep))


def sliding_token_counts(sentences: DataFrame, size: str = "30 seconds",
                         slide: str = "5 seconds") -> DataFrame:
    """Literal-token counts per sliding window of ``sent_at``: window_end (ms), word, count."""
    tokens = sentences.select("sent_at", F.explode(literal_tokens("text")).alias("word"))
    counts = window_count(tokens, ["word"], "sent_at", size, slide)
    return counts.select(end_millis("window_end").alias("window_end"), "word", "count")


def trending_words(sentences: DataFrame, size: str = "30 seconds", slide: str = "5 seconds",
                   n: int = 3) -> DataFrame:
    """Top ``n`` tokens per sliding window: window_end, rank, word, count.

    Ties break by word in code point order, so the result is fully determined.
    """
    counts = sliding_token_counts(sentences, size, slide)
    ranked = top_n(counts, ["window_end"], [F.col("count").desc(), F.col("word")], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "word", "count")


def episodes(ranked: DataFrame, slide_ms: int = 5000) -> DataFrame:
    """Unbroken stays of a word on consecutive leaderboards, with its best rank and first peak.

    ``ranked`` is read more than once, so pass a stored table.
    """
    stays = F.col("window_end") - F.col("previous.window_end") == slide_ms
    rows = label_runs(ranked, ["word"], ["window_end"], [], stays)
    peak = F.max(F.struct("count", (-F.col("window_end")).alias("at")))
    return rows.groupBy("word", "run").agg(
        F.min("window_end").alias("first_end"), F.max("window_end").alias("last_end"), F.count(F.lit(1)).alias("windows"),
        F.min("rank").alias("best_rank"), peak.alias("peak")).select(
        "word", "first_end", "last_end", "windows", "best_rank", F.col("peak.count").alias("peak_count"),
        (-F.col("peak.at")).alias("peak_end"))


def leaderboard_messages(ranked: DataFrame) -> DataFrame:
    """One message per window: key = window end (ms) as text, value = JSON array.

    The array holds ``{count, windowEnd, word}`` objects in rank order.
    """
    boards = ranked.groupBy("window_end").agg(ranked_array(
        F.col("rank"), [F.col("count"), F.col("window_end").alias("windowEnd"), F.col("word")]
    ).alias("board"))
    return boards.select(F.col("window_end").cast("string").alias("key"),
                         F.to_json("board").alias("value"))


LEADERBOARD_SCHEMA = "array<struct<count:bigint,windowEnd:bigint,word:string>>"


def decode_leaderboards(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaderboard messages back to ranked rows; returns ``(rows, rejected)``.

    A message is rejected when its value does not parse as an array of
    ``{count, windowEnd, word}`` objects.
    """
    parsed = messages.withColumn("_board", F.from_json("value", LEADERBOARD_SCHEMA))
    complete = F.forall("_board", lambda e: e.isNotNull() & e["count"].isNotNull()
                        & e["windowEnd"].isNotNull() & e["word"].isNotNull())
    ok = F.ltrim(F.col("value")).startswith("[") & parsed["_board"].isNotNull() & complete
    rows = (parsed.where(ok)
            .select(F.posexplode("_board").alias("_pos", "_e"))
            .select(F.col("_e.windowEnd").alias("window_end"),
                    (F.col("_pos") + 1).cast("int").alias("rank"),
                    F.col("_e.word").alias("word"), F.col("_e.count").alias("count")))
    rejected = parsed.where(~F.coalesce(ok, F.lit(False))).drop("_board")
    return rows, rejected


def tumbling_token_counts(sentences: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Whitespace-token counts per tumbling window of ``sent_at``."""
    tokens = sentences.select("sent_at", F.explode(whitespace_tokens("text")).alias("word"))
    return window_count(tokens, ["word"], "sent_at", size).select(
        "window_start", "window_end", "word", "count")


def word_histogram(sentences: DataFrame) -> DataFrame:
    """Normalized-token histogram over the whole table: word, count."""
    tokens = sentences.select(F.explode(normalized_tokens("text")).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def literal_word_totals(sentences: DataFrame) -> DataFrame:
    """Unwindowed literal-token totals: word, count."""
    tokens = sentences.select(F.explode(literal_tokens("text")).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def channel_word_pairs(sentences: DataFrame, left: str = "app", right: str = "web",
                       size: str = "5 seconds") -> DataFrame:
    """Pairs of equal literal tokens from two channels within the same window.

    Each side is counted per window and word first, so the join multiplies
    two counts instead of materialising every pair.
    """
    tokens = (sentences.where(F.col("channel").isin(left, right))
              .select("channel", "sent_at", F.explode(literal_tokens("text")).alias("word"))
              .where(F.col("word") != ""))
    counts = window_count(tokens, ["channel", "word"], "sent_at", size)
    lhs = counts.where(F.col("channel") == left).select("window_start", "word", F.col("count").alias("l"))
    rhs = counts.where(F.col("channel") == right).select("window_start", "word", F.col("count").alias("r"))
    return (lhs.join(rhs, ["window_start", "word"])
            .select("window_start", "word", (F.col("l") * F.col("r")).alias("pairs")))


def running_token_counts(sentences: DataFrame) -> DataFrame:
    """Per literal token, the running total of its word in arrival order.

    Arrival order is sent_at, msg_id, token position.  Redelivered messages
    (equal msg_id) are collapsed and their copies take consecutive counts; the
    running count per word is hot-key safe, so a very frequent word is spread
    over many tasks.
    """
    recs = collapse_copies(sentences.select("msg_id", "sent_at", "text"), ["msg_id"])
    tokens = recs.select("msg_id", "sent_at", COPIES,
                         F.posexplode(literal_tokens("text")).alias("position", "word"))
    # Tokens of the raw messages, copies included, bound the per-word groups without the collapse.
    bound = sentences.select(F.explode(literal_tokens("text")).alias("word"))
    numbered = running_position(tokens, ["word"], ["sent_at", "msg_id", "position"], out="running_count",
                                bound=bound, most=most_copies(sentences, ["msg_id"]))
    return numbered.select("msg_id", F.col("position").cast("int"), "word", "running_count")


def term_pairs(messages: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of each message's array ``words``, ``a`` standing first, dealt out by the share of ``a``.

    ``words`` holds structs with a field ``word``.  A task gets the pairs of one
    share of the vocabulary, so it meets few different ones and can count them
    in little memory before they are shuffled.  A message goes once to each
    share it has words of, from the first of them on.  Messages are dealt by id
    as well, so pairs that very many of them have are counted by several tasks.
    """
    n = shuffle_partitions(messages.sparkSession)
    shares = min(WORD_SHARES, n)
    parts = n // shares

    def share_of(term: Column) -> Column:
        return F.pmod(F.xxhash64(term["word"]), F.lit(shares))

    part = F.pmod(F.xxhash64("msg_id"), F.lit(parts))
    sent = messages.select("words", part.alias("part"), F.transform("words", share_of).alias("shares"))
    sent = sent.select("*", F.explode(F.array_distinct("shares")).alias("share"))
    rest = F.slice("words", F.array_position("shares", F.col("share")), F.size("words"))
    dealt = sent.select("share", "part", rest.alias("words")).where(F.size("words") > 1).repartitionById(
        shares * parts, (F.col("share") * parts + F.col("part")).cast("int"))
    firsts = dealt.select("share", "words", F.posexplode("words").alias("i", "a")).where(share_of(F.col("a")) == F.col("share"))
    return firsts.select("a", F.explode(F.slice("words", F.col("i") + 2, F.size("words"))).alias("b"))


def related_terms(sentences: DataFrame, n: int = 3) -> DataFrame:
    """For each word, the ``n`` others most bound to it by standing in the same messages.

    The likeness of two words is the number of messages with both, divided by
    that of messages with either.  Rows with one ``msg_id`` are one message, and
    a word counts once in it.  Each pair is counted in one direction, from its
    rarer word so that no word has most of the pairs, with both words' totals at hand.
    Ties break by word in code point order; a word that is always alone has no row.
    """
    held = sentences.select("msg_id", F.explode(F.array_distinct(normalized_tokens("text"))).alias("word")).distinct()
    totals = held.groupBy("word").agg(F.count("*").alias("n"))
    messages = held.join(totals, "word").groupBy("msg_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "word"))).alias("words"))
    counts = term_pairs(messages).groupBy("a", "b").agg(F.count("*").alias("together"))
    likeness = F.col("together") / (F.col("a.n") + F.col("b.n") - F.col("together"))
    both = F.array(*(F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("related")) for x, y in ("ab", "ba")))
    sides = counts.select("together", likeness.alias("likeness"), F.inline(both))
    ranked = top_n(sides, ["word"], [F.col("likeness").desc(), F.col("related")], n)
    return ranked.select("word", F.col("rank").cast("int"), "related", "together", "likeness")


def write_word_count_reports(counts: DataFrame, table_path: str, report_path: str) -> None:
    """Write ``word count`` lines (one space, no header) and a ``Word=w freq=n`` report.

    Both paths must be new: a report is never written over an existing
    folder, because that would delete it; each run writes to a path of its own.
    """
    lines = counts.select(F.concat_ws(" ", "word", F.col("count").cast("string")).alias("value"))
    lines.write.mode("errorifexists").text(table_path)
    counts.select(word_freq_line("word", "count").alias("value")).write.mode("errorifexists").text(report_path)


# --------------------------------------------------------------------- jobs


def hot_words(spark: SparkSession, folder: str) -> DataFrame:
    """Trending words: every 5 s, the top 3 literal tokens of the last 30 s."""
    return trending_words(load_spread(spark, folder, "sentences"))


def trending_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """What trended and for how long: each unbroken stay of a word among the top 3."""
    return episodes(materialize(hot_words(spark, folder)))


def related_words(spark: SparkSession, folder: str) -> DataFrame:
    """What a word is about: the three words most bound to it by the same messages."""
    return related_terms(load_spread(spark, folder, "sentences"))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per token, the running total of its word so far in arrival order."""
    return running_token_counts(load_spread(spark, folder, "sentences"))


def sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every token's count per 30 s window sliding by 5 s, labelled by window end."""
    return sliding_token_counts(load_spread(spark, folder, "sentences"))


def tumbling_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace-token counts per 5 s tumbling window of sent time."""
    return tumbling_token_counts(load_spread(spark, folder, "sentences"))


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized word histogram of the sentence corpus."""
    return word_histogram(load_spread(spark, folder, "sentences"))


def tokenize_literal(spark: SparkSession, folder: str) -> DataFrame:
    """One row per literal token of every sentence: msg_id, position, token."""
    return literal_token_rows(load_spread(spark, folder, "sentences")).select(
        "msg_id", F.col("position").cast("int"), "token")


def tokenize_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """One row per normalized word token of every sentence: msg_id, position, token."""
    return normalized_token_rows(load_spread(spark, folder, "sentences")).select(
        "msg_id", F.col("position").cast("int"), "token")


def resumable_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final per-word totals of the sentence stream (batch form of the resumable job)."""
    return literal_word_totals(load_spread(spark, folder, "sentences"))


def stream_stream_join(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-word pairs between the app and web channels per 5 s window."""
    return channel_word_pairs(load_spread(spark, folder, "sentences"))


def leaderboard_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Trending-word boards encoded as messages, then decoded back into ranked rows."""
    rows, _ = decode_leaderboards(leaderboard_messages(hot_words(spark, folder)))
    return rows


# ------------------------------------------------------- reference SQL (DuckDB)

_LITERAL_TOKENS = """CASE WHEN text IS NULL THEN []::VARCHAR[]
            WHEN rtrim(text, ' ') = '' AND text <> '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(text, ' '), ' ') END"""

# Six 5 s-aligned window ends follow every token's time.
SLIDING_WORD_COUNTS_SQL = f"""
WITH toks AS (
  SELECT epoch_us(sent_at) AS us, unnest({_LITERAL_TOKENS}) AS word FROM sentences),
win AS (
  SELECT (us // 5000000 + 1) * 5000 + 5000 * k AS window_end, word
  FROM toks, range(0, 6) r(k))
SELECT window_end::BIGINT AS window_end, word, count(*)::BIGINT AS count
FROM win GROUP BY window_end, word
"""

TOP_WORDS_PER_WINDOW_SQL = f"""
WITH counts AS ({SLIDING_WORD_COUNTS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, word) AS rank
  FROM counts)
SELECT window_end, rank::INTEGER AS rank, word, count FROM ranked WHERE rank <= 3
"""

TRENDING_EPISODES_SQL = f"""
WITH top AS ({TOP_WORDS_PER_WINDOW_SQL}),
r AS (SELECT *, window_end - 5000 * row_number() OVER (PARTITION BY word ORDER BY window_end) AS run FROM top)
SELECT word, min(window_end) AS first_end, max(window_end) AS last_end, count(*)::BIGINT AS windows, min(rank) AS best_rank,
       max(count) AS peak_count, arg_min(window_end, (-count, window_end)) AS peak_end
FROM r GROUP BY word, run
"""

LITERAL_TOKENS_SQL = f"""
WITH t AS (SELECT msg_id, {_LITERAL_TOKENS} AS toks FROM sentences)
SELECT msg_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS position, unnest(toks) AS token FROM t
"""

NORMALIZED_TOKENS_SQL = """
WITH t AS (
  SELECT msg_id, list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS toks
  FROM sentences WHERE text IS NOT NULL)
SELECT msg_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS position, unnest(toks) AS token FROM t
"""

WORD_HISTOGRAM_SQL = """
WITH t AS (
  SELECT unnest(list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS word
  FROM sentences WHERE text IS NOT NULL)
SELECT word, count(*)::BIGINT AS count FROM t GROUP BY word
"""

RELATED_WORDS_SQL = """
WITH t AS (
  SELECT DISTINCT msg_id, unnest(list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS word
  FROM sentences WHERE text IS NOT NULL),
n AS (SELECT word, count(*) AS n FROM t GROUP BY word),
p AS (
  SELECT x.word, y.word AS related, count(*) AS together
  FROM t x JOIN t y ON x.msg_id IS NOT DISTINCT FROM y.msg_id AND x.word <> y.word GROUP BY ALL),
l AS (
  SELECT p.*, together::DOUBLE / (a.n + b.n - together) AS likeness
  FROM p JOIN n a ON a.word = p.word JOIN n b ON b.word = p.related),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY likeness DESC, related) AS rank FROM l)
SELECT word, rank::INTEGER AS rank, related, together::BIGINT AS together, likeness FROM r WHERE rank <= 3
"""

LITERAL_WORD_TOTALS_SQL = f"""
WITH t AS (SELECT unnest({_LITERAL_TOKENS}) AS word FROM sentences)
SELECT word, count(*)::BIGINT AS count FROM t GROUP BY word
"""

TUMBLING_WORD_COUNTS_SQL = """
WITH s AS (
  SELECT sent_at, text, regexp_replace(text, '[ \\t\\n\\v\\f\\r]+$', '') AS stripped FROM sentences),
t AS (
  SELECT sent_at, unnest(CASE WHEN text IS NULL THEN []::VARCHAR[]
                              WHEN stripped = '' AND text <> '' THEN []::VARCHAR[]
                              ELSE regexp_split_to_array(stripped, '[ \\t\\n\\v\\f\\r]') END) AS word
  FROM s)
SELECT to_timestamp((epoch_us(sent_at) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(sent_at) // 5000000) * 5 + 5) AS window_end,
       word, count(*)::BIGINT AS count
FROM t GROUP BY ALL
"""

RUNNING_TOKEN_COUNTS_SQL = f"""
WITH t AS (SELECT msg_id, sent_at, {_LITERAL_TOKENS} AS toks FROM sentences),
p AS (SELECT msg_id, sent_at, (generate_subscripts(toks, 1) - 1)::INTEGER AS position, unnest(toks) AS word FROM t)
SELECT msg_id, position, word,
       row_number() OVER (PARTITION BY word ORDER BY sent_at, msg_id, position)::BIGINT AS running_count
FROM p
"""

CHANNEL_WORD_PAIRS_SQL = f"""
WITH t AS (
  SELECT channel, epoch_us(sent_at) // 5000000 AS slot, unnest({_LITERAL_TOKENS}) AS word
  FROM sentences WHERE channel IN ('app', 'web')),
c AS (
  SELECT slot, word, count(*) FILTER (WHERE channel = 'app') AS l,
         count(*) FILTER (WHERE channel = 'web') AS r
  FROM t WHERE word <> '' GROUP BY slot, word)
SELECT to_timestamp(slot * 5) AS window_start, word, (l * r)::BIGINT AS pairs
FROM c WHERE l > 0 AND r > 0
"""

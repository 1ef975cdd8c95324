"""Benchmark decontamination: find benchmark passages in documents by a prefix-filtered join of word windows.

A document that holds a window holds each of its words.  So it is enough to join
the documents' words with the one word of each window that is rarest in the
corpus, and to compare the full window only where that word stands, at the
position that the window gives it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.words import NOT_ALPHANUMERIC, lower_ascii, words_of
from keyflow.session import materialize
from keyflow.sources.tables import load

WINDOW = 10
# Windows of one block; a block is a few MB, and larger benchmarks are searched block by block.
BLOCK = 50_000


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of ``size`` consecutive words (``grams``) with the ids of their items (``items``).

    An item with fewer words is one window; one without words or with a null
    id has none.
    """
    words = items.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("string").alias("item"), words_of(lower_ascii(F.col("text")), NOT_ALPHANUMERIC).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    grams = words.where(F.size("words") > 0).select("item", F.explode(
        F.transform(starts, lambda i: F.slice("words", i, size))).alias("grams"))
    return grams.groupBy("grams").agg(F.collect_set("item").alias("items"))


def _rarest_words(windows: DataFrame, words: DataFrame) -> DataFrame:
    """Add each window's rarest word in the corpus and its place: the prefix that a match can't lack."""
    vocabulary = windows.select(F.explode("grams").alias("word")).distinct()
    counts = words.select(F.explode("words").alias("word")).join(F.broadcast(vocabulary), "word").groupBy("word").count()
    placed = windows.select("id", F.posexplode("grams").alias("place", "word")).join(counts, "word", "left")
    rarest = placed.groupBy("id").agg(F.min(F.struct(
        F.coalesce("count", F.lit(0)).alias("n"), "place", "word")).alias("r"))
    return windows.join(rarest, "id").where(F.col("r.n") > 0).select(
        "id", "grams", F.col("r.word").alias("word"), F.col("r.place").alias("place"))


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; ``items`` needs ``item_id`` and
    ``text``.  A word is hit if it lies in any occurrence of a window;
    ``items`` lists the ids, as sorted strings, of items with such windows.
    Null and empty texts have no words and no hits.  Repeated rows are judged
    alike, each by its own text.  Columns with result names are replaced.
    """
    own = docs.drop("n_words", "n_hit", "items", "contaminated")
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text"))
    words = own.select(key.alias("doc"), words_of(lower_ascii(F.col("text")), NOT_ALPHANUMERIC).alias("words"))
    windows = item_windows(items, size)
    windows = materialize(windows.withColumn("id", F.xxhash64("grams")))
    n = windows.count()
    blocks = -(-n // BLOCK)
    hits = []
    for b in range(blocks):
        block = windows.where(F.pmod("id", F.lit(blocks)) == b)
        prefixes = materialize(_rarest_words(block, words))
        tokens = words.select("doc", "words", F.posexplode("words").alias("at", "word"))
        start = F.col("at") - F.col("place")
        found = tokens.join(F.broadcast(prefixes), "word").where(
            (start >= 0) & (start + F.size("grams") <= F.size("words")))
        found = found.where(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("grams")) == F.col("grams"))
        hits.append(found.select("doc", "id", start.alias("start"), (start + F.size("grams")).alias("end")))
    counted = own.withColumn("n_words", F.size(words_of(lower_ascii(F.col("text")), NOT_ALPHANUMERIC)).cast("long"))
    if not hits:
        return counted.withColumns({"n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>"),
                                    "contaminated": F.lit(False)})
    found = materialize(reduce(DataFrame.unionAll, hits).distinct())
    before = F.max("end").over(Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    covered = F.greatest(F.col("end") - F.greatest(F.col("start"), F.coalesce(before, F.lit(0))), F.lit(0))
    n_hit = found.select("doc", covered.alias("n")).groupBy("doc").agg(F.sum("n").cast("long").alias("n_hit"))
    named = found.select("doc", "id").distinct().join(windows.select("id", "items"), "id").select(
        "doc", F.explode("items").alias("item")).groupBy("doc").agg(F.array_sort(F.collect_set("item")).alias("items"))
    judged = n_hit.join(named, "doc").select(F.col("doc.doc_id").alias("_id"), F.col("doc.text").alias("_text"), "n_hit", "items")
    out = counted.withColumn("_hash", F.xxhash64("text")).join(
        judged, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text")), "left")
    return out.drop("_id", "_text", "_hash").withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0).cast("long")),
        "items": F.coalesce("items", F.array().cast("array<string>")),
        "contaminated": F.col("n_hit").isNotNull() & (F.coalesce("n_hit", F.lit(0)) > 0)})


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat benchmark passages, and a digest of the items concerned."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, load(spark, folder, "benchmark").select("item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")

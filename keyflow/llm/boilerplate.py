"""Line deduplication: remove boilerplate lines that spread over many sites.

The lines of a document that many sites copied are spread just as widely, but
belong to that document.  Copies are therefore told by their whole texts: texts
with lines on many sites are compared by sketches of their 5-word shingles, and
each group of near copies counts as one document, on the site of its first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.near_duplicates import connect
from keyflow.llm.words import SPACES, words_of
from keyflow.session import materialize
from keyflow.sources.tables import load

# Sketches of 2^12 registers have a standard error of 1.6 %.
SKETCH_BITS = 12
NEAR = 0.05
# Least shingle hashes kept of each text, and how many of them look for partners.
KEPT = 64
POSTED = 16


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its document, site, place and 96-bit hash."""
    lines = F.split("text", "\n")
    rows = docs.select(F.struct(F.col("doc_id"), F.xxhash64("text").alias("text")).alias("doc"),
                       F.coalesce(F.col("source").cast("string"), F.lit("")).alias("site"), lines.alias("lines"))
    rows = rows.select("doc", "site", F.explode(F.transform("lines", lambda x, i: F.struct(
        i.alias("place"), F.xxhash64(x).alias("a"), F.hash(x, F.lit(1)).alias("b"), x.rlike(r"\S").alias("real")))).alias("l"))
    return rows.where("l.real").select("doc", "site", "l.place", "l.a", "l.b")


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes (``a``, ``b``) of lines that may stand on ``min_sites`` sites in as many different texts.

    Sketches merge per task before the shuffle; 5 % are allowed for their error.
    """
    count = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_BITS))
    least = min_sites * (1 - NEAR)
    return lines.groupBy("a", "b").agg(count("site").alias("sites"), count("doc.text").alias("texts")).where(
        (F.col("sites") >= least) & (F.col("texts") >= least)).select("a", "b")


def copy_groups(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The group (``root``) of each ``wanted`` node whose ``text`` has near copies, with about 75 % of all shingles in common.

    Texts are sketched where they are read, so only their sketches are shuffled.

    A sketch is compared with one other, drawn anew, for each of its least
    shingle hashes, so the pairs grow with the number of texts and not with the
    size of a group.
    """
    words = texts.select("node", words_of(F.col("text"), SPACES).alias("words"))
    grams = F.transform("words", lambda x, i: F.xxhash64(x, *[F.get("words", i + k) for k in range(1, 5)]))
    sketches = words.select("node", F.slice(F.sort_array(F.array_distinct(grams)), 1, KEPT).alias("kept"))
    # An inner join, since a semi-join would be moved below the sketches, to the texts.
    kept = materialize(sketches.join(wanted.distinct().hint("merge"), "node").dropDuplicates(["node"]))
    posts = kept.select("node", F.explode(F.slice("kept", 1, POSTED)).alias("v"))
    drawn = posts.groupBy("v").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(
        F.xxhash64("v", "node").alias("order"), "node")).alias("other")).where("n > 1")
    pairs = posts.join(drawn, "v").where("node != other.node").select(
        F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")).distinct()
    pairs = pairs.join(kept.select(F.col("node").alias("a"), F.col("kept").alias("x")), "a").join(
        kept.select(F.col("node").alias("b"), F.col("kept").alias("y")), "b")
    # Both sketches are complete up to the lower of their ends; a short one is complete as a whole.
    end = lambda c: F.when(F.size(c) == KEPT, F.element_at(c, -1)).otherwise(F.lit(2**63 - 1))
    size = lambda c: F.size(F.filter(c, lambda h: h <= F.col("end")))
    counted = pairs.withColumn("end", F.least(end("x"), end("y"))).withColumn("both", size(F.array_intersect("x", "y")))
    return connect(counted.where(100 * F.col("both") >= 75 * (size("x") + size("y") - F.col("both"))).select("a", "b"))


def boilerplate_lines(hits: DataFrame, groups: DataFrame, min_sites: int) -> DataFrame:
    """Hashes (``a``, ``b``) of lines on at least ``min_sites`` sites, each group of copies counted once."""
    texts = hits.groupBy("a", "b", F.col("doc.text").alias("node")).agg(F.min(F.struct("doc.doc_id", "site")).alias("first"))
    grouped = texts.join(groups, "node", "left").groupBy("a", "b", F.coalesce("root", "node").alias("root")).agg(
        F.min("first").alias("first"))
    sites = grouped.select("a", "b", "first.site").distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("sites"))
    return sites.where(F.col("sites") >= min_sites).select("a", "b")


def remove_boilerplate(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add ``n_removed_lines``; every row stays.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, the site.  A line is
    boilerplate if it stands on ``min_sites`` sites or more when each group of
    near copies counts once, so the lines of documents that are copied as a
    whole stay for document deduplication.  Null and empty
    texts and blank lines are left as they are; a null source is a site of its
    own; repeated rows are treated alike.
    """
    own = docs.drop("n_removed_lines")
    lines = _lines(own)
    spread = materialize(lines.join(materialize(widespread_lines(lines, min_sites)), ["a", "b"], "left_semi"))
    groups = copy_groups(own.select(F.xxhash64("text").alias("node"), "text"), spread.select(F.col("doc.text").alias("node")))
    found = materialize(boilerplate_lines(spread, groups, min_sites))
    hits = spread.join(found, ["a", "b"], "left_semi").groupBy("doc").agg(F.collect_set("place").alias("_places"))
    hits = hits.select(F.col("doc.doc_id").alias("_id"), F.col("doc.text").alias("_hash"), "_places")
    # Merged at any size: the marked lines grow with the texts, so they don't fit a broadcast for long.
    joined = own.join(hits.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    rest = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_places", i))
    text = F.when(F.col("_places").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    return joined.withColumns({"text": text, "n_removed_lines": F.coalesce(F.size("_places"), F.lit(0))}).select(
        *[F.col(f"`{c}`") for c in own.columns], F.greatest("n_removed_lines", F.lit(0)).cast("long").alias("n_removed_lines"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return remove_boilerplate(load(spark, folder, "documents").select("doc_id", "source", "text"))

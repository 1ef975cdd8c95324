"""Near-duplicate documents: MinHash signatures joined through an inverted index of their coordinates.

Documents with equal shingle sets are one node from the start.  Nodes are posted
under each value of each coordinate of their signature.  Two sets with a
similarity of 0.75 agree in 32 of 64 coordinates but for a few pairs in a
million; a node therefore skips its 31 most frequent postings, and one with
fewer than 32 shared values has no partner.  Large groups are
never paired off: each posting first proposes its members to one hub; confirmed
links join nodes into components; only members of different components are
compared further.  What is left of large postings, such as many copies of one
text that each differ from it too much, is compared through rare shingles: a
text that has too many shingles to itself needs no partner to be ruled out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.words import LOWERED, coded_words, pieces
from keyflow.session import materialize
from keyflow.sources.tables import load

SHINGLE = 5
COORDINATES = 64
MATCHES = 32
# Members of a posting that may be paired directly.
FEW = 20


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct 5-word shingles of each text as 64-bit hashes.

    A text of fewer words is one shingle; one without words has none.
    """
    counts, codes, dictionary = coded_words(texts, LOWERED)
    hashes = pd.util.hash_array(dictionary.to_numpy(zero_copy_only=False).astype(object)) if len(dictionary) else np.zeros(1, np.uint64)
    words = hashes[codes] if len(codes) else np.zeros(0, np.uint64)
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    grams = np.zeros(len(words), np.uint64)
    for i in range(SHINGLE):
        grams = _mix(grams + padded[i:len(words) + i] + np.uint64(i + 1))
    ends = np.cumsum(counts)
    for end, n in zip(ends.tolist(), counts.tolist(), strict=True):
        if n >= SHINGLE:
            yield np.unique(grams[end - n:end - SHINGLE + 1])
        elif n:
            whole = np.uint64(n)
            for w in words[end - n:end]:
                whole = _mix(np.array([whole]) + w)[0]
            yield np.array([whole])
        else:
            yield np.zeros(0, np.uint64)


def _name(grams: np.ndarray) -> int | None:
    """The node of a shingle set; an empty one has none."""
    return int.from_bytes(md5(grams.tobytes()).digest()[:8], "little", signed=True) if len(grams) else None


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    odd = np.random.default_rng(5).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for piece in pieces(batches, "text", 4 << 20):
        sizes, nodes, signatures = [], [], []
        for grams in shingle_sets(piece.column("text")):
            sizes.append(len(grams))
            nodes.append(_name(grams))
            signatures.append([int(((grams * a) >> np.uint64(33)).min()) for a in odd] if len(grams) else None)
        yield pa.record_batch({"doc_id": piece.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                               "node": pa.array(nodes, pa.int64()),
                               "signature": pa.array(signatures, pa.list_(pa.int32()))})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each ``node``; other texts with the same document id are passed over."""
    for piece in pieces(batches, "text", 4 << 20):
        named = zip(piece.column("node").to_pylist(), shingle_sets(piece.column("text")), strict=True)
        sets = [(node, grams) for node, grams in named if node == _name(grams)]
        ends = np.cumsum([0, *(len(grams) for _, grams in sets)], dtype=np.int32)
        flat = np.concatenate([np.zeros(0, np.uint64), *(grams for _, grams in sets)]).view(np.int64)
        yield pa.record_batch({"node": pa.array([node for node, _ in sets], pa.int64()),
                               "grams": pa.ListArray.from_arrays(ends, pa.array(flat))})


def posted_nodes(nodes: DataFrame) -> DataFrame:
    """Post nodes under the coordinate values that they share, without each one's most frequent postings.

    ``weight``, how often a node's values occur in all, is largest at the centre of a group.
    """
    posts = nodes.select("node", F.posexplode("signature").alias("c", "v"))
    shared = posts.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = posts.join(shared, ["c", "v"]).groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "c", "v"))).alias("p"))
    prefix = own.where(F.size("p") >= MATCHES).select(
        "node", F.aggregate("p", F.lit(0).cast("long"), lambda s, x: s + x["n"]).alias("weight"),
        F.explode(F.slice("p", F.lit(1), F.size("p") - (MATCHES - 1))).alias("p"))
    # Seven bits of each coordinate are enough to rule out most partners.
    short = F.transform("signature", lambda v: (v % 128).cast("tinyint")).alias("signature")
    return prefix.select("node", "weight", "p.c", "p.v").join(nodes.select("node", short, "n_shingles"), "node")


def connect(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each linked ``node`` can reach, by alternating star contractions."""
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of nodes whose whole shingle sets are similar enough."""
    pairs = materialize(pairs)
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = materialize(texts.join(wanted, "node", "left_semi").mapInArrow(_sets, "node long, grams array<long>"))
    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a")
    joined = joined.join(sets.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b")
    both = F.size(F.array_intersect("x", "y"))
    return materialize(joined.withColumn("both", both).where(
        100 * F.col("both") >= 75 * (F.size("x") + F.size("y") - F.col("both"))).select("a", "b"))


def rare_shingle_pairs(sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of ``node`` with different ``root`` whose ``grams`` may be similar enough.

    Shingles are put in one order for all: first those within one component,
    then from rare to frequent.  If the first common shingle of sets of sizes
    ``n`` and ``m`` has ``i`` others before it in the first set, they have
    ``n - i`` in common at most, so ``m <= (4 n - 7 i) / 3``, and likewise the
    other way round.  Postings are split by size class, so that sets which
    these bounds keep apart never meet.
    """
    rows = sets.select("node", "root", F.size("grams").alias("n"), F.explode("grams").alias("g"))
    shared = rows.groupBy("g").agg(F.count(F.lit(1)).alias("f"), F.min("root").alias("r"), F.max("root").alias("s"))
    own = rows.join(shared.where("r != s").select("g", "f"), "g").groupBy("node", "root", "n").agg(
        F.sort_array(F.collect_list(F.struct("f", "g"))).alias("p"))
    placed = materialize(own.select("node", "root", "n", (F.col("n") - F.size("p")).alias("alone"), F.posexplode("p").alias("i", "p")).select(
        "node", "root", "n", (F.col("alone") + F.col("i")).alias("i"), "p.g").where("4 * i <= n"))
    size_class = lambda n: F.floor(25 * F.log(n)).cast("int")
    # The smaller set of a pair is posted, the larger one asks.
    posted = placed.where("7 * i <= n").select(
        F.col("node").alias("b"), F.col("root").alias("other"), F.col("n").alias("m"), "g", size_class("n").alias("k"))
    most = F.least(F.col("n"), (4 * F.col("n") - 7 * F.col("i")) / 3)
    asking = placed.select(F.col("node").alias("a"), "root", "n", most.alias("most"), "g", F.explode(
        F.sequence(size_class(0.75 * F.col("n")), size_class(most))).alias("k"))
    held = posted.groupBy("g", "k").agg(F.min("other").alias("r"), F.max("other").alias("s"))
    asking = asking.join(held, ["g", "k"]).where("r != root or s != root").drop("r", "s")
    met = asking.join(posted, ["g", "k"]).where("root != other and m <= most and 4 * m >= 3 * n")
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``n_shingles``, ``component_id`` and ``kept`` in every row of ``docs``.

    Documents are linked when the sets of their 5-word shingles (A-Z lower-cased)
    have a Jaccard similarity of at least 0.75.  ``component_id`` is the smallest
    ``doc_id`` that links lead to, and ``kept`` marks that document.  Null,
    empty and blank texts have no shingles and are linked with nothing.
    Repeated rows belong to one component, and all rows with its id are kept.
    """
    own = docs.select("doc_id", "text")
    signed = materialize(own.mapInArrow(_signatures, "doc_id long, n_shingles long, node long, signature array<int>"))
    nodes = materialize(signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")))
    posts = materialize(posted_nodes(nodes))
    texts = own.join(posts.select("node").distinct().join(nodes.select("node", "doc_id"), "node"), "doc_id").select("node", "text")
    near = lambda x, y: (F.size(F.filter(F.zip_with(x, y, lambda a, b: a == b), lambda s: s)) >= MATCHES)
    sized = lambda x, y: (4 * F.least(x, y) >= 3 * F.greatest(x, y))
    links = None
    roots = nodes.select("node", F.col("node").alias("root")).limit(0)
    for last in (False, True):
        placed = posts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        # Postings within one component have nothing left to tell.
        open_ = placed.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("r"), F.max("root").alias("s"),
                                             F.max_by(F.struct("node", "root", "signature", "n_shingles"),
                                                      F.struct("weight", "node")).alias("hub")).where("r != s")
        placed = materialize(placed.join(open_.select("c", "v", "n", "hub"), ["c", "v"]))
        if last:
            crowd = materialize(placed.where(F.col("n") > FEW).select("node", "root").distinct())
            placed = placed.where(F.col("n") <= FEW)
            other = placed.select("c", "v", F.struct("node", "root", "signature", "n_shingles").alias("hub"))
            placed = placed.drop("hub").join(other, ["c", "v"]).where(F.col("node") < F.col("hub.node"))
        pairs = placed.where((F.col("root") != F.col("hub.root")) & sized(F.col("n_shingles"), F.col("hub.n_shingles"))
                             & near(F.col("signature"), F.col("hub.signature")))
        pairs = pairs.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b"))
        if last:
            sets = texts.join(crowd.select("node"), "node", "left_semi").mapInArrow(_sets, "node long, grams array<long>")
            pairs = pairs.unionByName(rare_shingle_pairs(materialize(sets.join(crowd, "node").dropDuplicates(["node"]))))
        found = _confirmed(pairs.distinct(), texts)
        links = found if links is None else links.unionByName(found)
        roots = connect(links)
    whole = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = whole.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = whole.join(names, "root").select("node", "component_id")
    out = signed.select("doc_id", "n_shingles", "node").join(named, "node", "left").drop("node")
    return out.withColumn("component_id", F.coalesce("component_id", "doc_id")).withColumn(
        "kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, and which document of each stays."""
    return group_near_duplicates(load(spark, folder, "documents"))

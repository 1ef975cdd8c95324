"""Mixing sources to target weights by Pfair scheduling.

Each source is cut into blocks.  With weight ``w``, block ``j`` (from 1) may
start at slot ``floor((j - 1) / w)`` and must be done by slot ``ceil(j / w)``.
Taking the released block with the earliest deadline keeps every source within
one block of its share after any number of slots.  Times are exact fractions of
the weights, so nothing is rounded however long the order gets.
"""

from __future__ import annotations

import heapq
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sources.tables import load

MAX_SOURCES = 100_000


def slots_per_block(weights: dict[str, float]) -> dict[str, Fraction]:
    """How many slots each source has per block, exactly; sources of weight 0 are left out."""
    exact = {k: Fraction(w) for k, w in weights.items() if w}
    total = sum(exact.values())
    return {k: total / w for k, w in exact.items()}


def plan_blocks(gaps: dict[str, Fraction], blocks: dict[str, int]) -> dict[str, list[int]]:
    """The slot of every block of each source, by earliest deadline among released blocks.

    Sources without a gap follow after all others.
    """
    plan: dict[str, list[int]] = {k: [] for k in blocks}
    ratios = {k: gap.as_integer_ratio() for k, gap in gaps.items()}
    later = [(0, k) for k in sorted(ratios)]
    ready: list[tuple[int, str]] = []
    slot = 0
    while later or ready:
        if not ready:
            slot = max(slot, later[0][0])
        while later and later[0][0] <= slot:
            k = heapq.heappop(later)[1]
            p, q = ratios[k]
            heapq.heappush(ready, (-(-(len(plan[k]) + 1) * p // q), k))
        k = heapq.heappop(ready)[1]
        plan[k].append(slot)
        slot += 1
        if len(plan[k]) < blocks[k]:
            p, q = ratios[k]
            heapq.heappush(later, (len(plan[k]) * p // q, k))
    for k in sorted(blocks.keys() - ratios.keys()):
        plan[k] = list(range(slot, slot + blocks[k]))
        slot += blocks[k]
    return plan


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_bytes: int = 1 << 20,
                exponent: float = 0.5, seed: int = 0) -> DataFrame:
    """All rows of ``docs`` in mixed order, with ``slot`` and ``on_target``.

    ``weights`` maps each ``source`` to its target weight; by default it is the
    source's size to the power ``exponent``, which favours small sources.
    Sources without a weight get the smallest one given, those of weight 0 come
    last; null is a source of its own (key ``""``).  Rows are dealt to blocks of about ``block_bytes`` by
    hash, so equal rows share a block.  ``on_target`` holds until the first
    source has run out; later slots of a source that has run out stay empty.
    """
    own = docs.drop("slot", "on_target")
    name = F.coalesce(F.col("source").cast("string"), F.lit(""))
    sizes = {r["s"]: r["n"] for r in own.groupBy(name.alias("s")).agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("n")).limit(MAX_SOURCES + 1).collect()}
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"over {MAX_SOURCES} sources; group them first")
    if not sizes:
        return own.withColumns({"slot": F.lit(0).cast("long"), "on_target": F.lit(True)})
    least = min(weights.values()) if weights else 0
    gaps = slots_per_block({k: weights.get(k, least) if weights else n ** exponent for k, n in sizes.items()})
    blocks = {k: -(-n // block_bytes) for k, n in sizes.items()}
    plan = plan_blocks(gaps, blocks)
    end = min((int(blocks[k] * gap) for k, gap in gaps.items()), default=0)
    table = docs.sparkSession.createDataFrame([(k, blocks[k], plan[k]) for k in sizes],
                                              "_source string, _blocks long, _plan array<long>")
    dealt = own.withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "text")).join(
        F.broadcast(table), name == F.col("_source"))
    slot = F.get("_plan", F.pmod("_key", F.col("_blocks")).cast("int"))
    dealt = dealt.withColumn("slot", slot).withColumn("on_target", F.col("slot") < end).drop("_source", "_blocks", "_plan")
    return dealt.repartitionByRange("slot").sortWithinPartitions("slot", "_key").drop("_key")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in the order in which a training run should read them."""
    return mix_sources(load(spark, folder, "documents").select("doc_id", "source", "text"))

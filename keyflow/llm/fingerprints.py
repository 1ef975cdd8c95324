"""Document fingerprints that stay alike under edits: randomised edit embedding and bit sampling.

A walk copies a text character by character.  At each step a shared random bit,
which depends on the step and on the character, decides whether it goes on to the next
character or copies this one again.  Walks over two texts meet again soon after
an inserted, deleted or changed character, so a small edit distance becomes a small
Hamming distance between the copies.  Bits let the walk go on less often at white space, and least often at the end
of a sentence: walks that are further apart meet there.  A fingerprint keeps what stands
around 128 fixed steps of the copy.  Texts are found through bands of these samples and verified on all of them.
"""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.near_duplicates import connect
from keyflow.session import materialize

PHASES = 2048  # the random bits repeat after so many steps
CLASSES = 64
SAMPLES = 128
SHORTEST = 6  # copies of up to 2^6 steps share one scale
BANDS, BAND_WIDTH = 24, 8
LIKE = 0.7
# A text fills at least half of its own scale, so one that says less than this on the next scale is like none there.
LEAST_SAID = int(LIKE * SAMPLES / 2)
END = ord("-")
SYMBOLS = np.frombuffer((string.ascii_letters + string.digits + "+").encode(), np.uint8)
WIDTH = 2 + 2 * SAMPLES

# How often the walk goes on: at white space, at the end of a sentence or clause, at other characters.
SPACE, STOP, OTHER = 1 / 8, 1 / 128, 0.8
CLASS_OF = np.array([0 if chr(c).isspace() and c != 10 else 1 if chr(c) in "\n.,;:!?" else 2 + c % (CLASSES - 2) for c in range(256)], np.uint8)

_random = np.random.default_rng(11)
# Sampled steps, as shares of the longest copy of a scale.
STEPS = (np.arange(SAMPLES) + _random.random(SAMPLES)) / SAMPLES
_orders = np.stack([_random.permutation(SAMPLES) for _ in range(BANDS)])
BAND_PLACES = _orders[:, :BAND_WIDTH]
# The places of each band in a text that ends after so many samples: the first ones of the band's order that it reaches.
PLACES_BEFORE = np.stack([np.stack([o[o < end][:BAND_WIDTH] if end >= BAND_WIDTH else o[:BAND_WIDTH] for o in _orders]) for end in range(SAMPLES + 1)])
# A sample is a character with three before and two after it: shorter pieces often agree in texts that have nothing in common.
BEFORE, AFTER = 3, 2
WEIGHTS = _random.integers(1, 2**63, BEFORE + 1 + AFTER, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Each sample has its own hash, so texts that stand still for many steps agree by chance in few of them, not in all.
HASHES = np.tile(_random.integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1), 2)


@cache
def next_phases() -> list[list[int]]:
    """The phase at which the walk leaves a character, by phase at arrival and class of the character."""
    goes_on = np.random.default_rng(12).random((PHASES, CLASSES)) < [SPACE, STOP, *[OTHER] * (CLASSES - 2)]
    steps = np.where(np.concatenate([goes_on, goes_on]), np.arange(2 * PHASES)[:, None], 2 * PHASES)
    leaves = np.minimum.accumulate(steps[::-1])[::-1][:PHASES] + 1
    phases = list(range(PHASES))
    return [[phases[x % PHASES] for x in row] for row in leaves.tolist()]


def _walk(classes: np.ndarray) -> np.ndarray:
    """The step at which the walk leaves each character."""
    after, phase, parts = next_phases(), 0, [np.zeros(1, np.uint16)]
    for low in range(0, len(classes), 1 << 20):
        block = classes[low:low + (1 << 20)].tobytes()
        parts.append(np.frombuffer(array("H", [phase := after[phase][c] for c in block]), np.uint16))
    spent = np.diff(np.concatenate(parts).astype(np.int64)) % PHASES
    return np.cumsum(np.where(spent, spent, PHASES))


def fingerprint_of(text: str) -> str:
    """Two hex digits for the scale of the copy's length, then the samples on this scale and on the next."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    characters = (points ^ (points >> 8) ^ (points >> 16)).astype(np.uint8)
    leaves = _walk(CLASS_OF[characters])
    scale = max(SHORTEST, int(leaves[-1]).bit_length() if len(leaves) else 0)
    steps = np.concatenate([STEPS * 2**scale, STEPS * 2**(scale + 1)]).astype(np.int64)
    at = np.searchsorted(leaves, steps, "right")
    around = np.pad(characters, (BEFORE, AFTER + 1))[at[:, None] + np.arange(len(WEIGHTS))].astype(np.uint64) @ WEIGHTS
    symbols = SYMBOLS[(around * HASHES >> np.uint64(32)) % np.uint64(len(SYMBOLS))]
    return f"{scale:02x}" + np.where(at < len(characters), symbols, np.uint8(END)).tobytes().decode()


def _matrix(prints: pa.Array) -> np.ndarray:
    column = pa.concat_arrays([prints.cast(pa.binary(WIDTH))])
    return np.frombuffer(column.buffers()[1], np.uint8)[column.offset * WIDTH:][:len(column) * WIDTH].reshape(-1, WIDTH)


def _scales(prints: np.ndarray) -> np.ndarray:
    digits = np.where(prints[:, :2] >= ord("a"), prints[:, :2] - ord("a") + 10, prints[:, :2] - ord("0")).astype(int)
    return digits @ [16, 1]


def likeness_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples on the scale that both have; past the end of both texts nothing counts."""
    apart = _scales(b) - _scales(a)
    own, next_ = slice(2, 2 + SAMPLES), slice(2 + SAMPLES, WIDTH)
    x = np.where((apart == 1)[:, None], a[:, next_], a[:, own])
    y = np.where((apart == -1)[:, None], b[:, next_], b[:, own])
    counted = (x != END) | (y != END)
    return np.where(np.abs(apart) > 1, 0.0, np.where(counted.any(1), ((x == y) & counted).sum(1) / np.maximum(counted.sum(1), 1), 1.0))


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text.  Equal texts have equal ones; null counts as the empty text."""
    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or "") for t in texts], pa.string())

    return prints(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; null if one is null.

    Texts whose lengths differ by more than four times have 0.  Two empty texts have 1.
    The distance that edits add grows up to the square of their number: a few leave texts alike, but a
    hundred scattered ones in 20,000 characters can bring the likeness down to 0.2.
    """
    @F.arrow_udf("double")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        missing = np.asarray(pc.or_(pc.is_null(a), pc.is_null(b)).cast(pa.uint8())).astype(bool)
        blank = "00" + "-" * (WIDTH - 2)
        return pa.array(likeness_of(_matrix(pc.fill_null(a, blank)), _matrix(pc.fill_null(b, blank))), mask=missing)

    return alike(a, b)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = _matrix(batch.column("fingerprint"))
        scales = _scales(rows)
        for half in (0, 1):
            samples = rows[:, 2 + half * SAMPLES:][:, :SAMPLES]
            ends = (samples != END).sum(1)
            said = np.flatnonzero(ends >= (LEAST_SAID if half else BAND_WIDTH))
            for band in range(BANDS):
                own = np.ascontiguousarray(samples[said[:, None], PLACES_BEFORE[ends[said], band]]).view(np.uint64)[:, 0]
                # 48 bits for band, scale and samples: shorter rows to shuffle, and chance meetings are verified like others.
                key = (own + ((scales[said] + half) * BANDS + band).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                yield pa.record_batch({"node": batch.column("node").take(pa.array(said)),
                                       "key": pa.array(((key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(16)).astype(np.int64))})


def _linked(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes whose fingerprints are alike."""
    known = pairs.join(nodes.select(F.col("node").alias("a"), "fingerprint"), "a").join(
        nodes.select(F.col("node").alias("b"), F.col("fingerprint").alias("other")), "b")
    return materialize(known.where(likeness(F.col("fingerprint"), F.col("other")) >= LIKE).select("a", "b"))


def group_alike(prints: DataFrame) -> DataFrame:
    """Add ``group_id`` to rows with ``doc_id`` and ``fingerprint``: the smallest ``doc_id`` that links lead to.

    Documents with one fingerprint are one node.  Nodes that share a band are linked if they are at
    least 0.7 alike on all samples.  Each node is first compared with the first node of each of its bands, which
    joins large groups without pairing them off; then all nodes of a band that are still apart are compared.
    The fingerprint of a text without characters is linked with its equals only.  Rows without a fingerprint
    are groups of their own.  Other columns stay, except one named ``group_id``.
    """
    prints = prints.drop("group_id")
    nodes = materialize(prints.where("fingerprint is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"))
    posts = nodes.select("node", "fingerprint").mapInArrow(_bands, "node long, key long")
    first = posts.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").drop("last")
    met = materialize(posts.join(first, "key"))
    links = _linked(met.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(), nodes)
    later = met.where("node != hub").join(connect(links), "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    pairs = later.select("key", F.col("node").alias("a"), F.col("root").alias("r")).join(
        later.select("key", F.col("node").alias("b"), F.col("root").alias("s")), "key").where("a < b and r != s").select("a", "b").distinct()
    links = links.unionByName(_linked(pairs, nodes))
    named = nodes.join(connect(links), "node", "left").select("fingerprint", F.coalesce("root", "node").alias("group_id"))
    return prints.join(named, "fingerprint", "left").withColumn("group_id", F.coalesce("group_id", "doc_id"))

"""Removal of repeated passages: every 50-byte string that an earlier document holds.

Equal strings share a bucket, named by a polynomial hash of their bytes.  The
hash of a longer string is put together from those of its parts (1, 2, 4, ...
bytes), so nothing is sorted and every task gives the same names.

Naming all strings of 50 bytes would move many times the text.  So each string
is first represented by the least of the 24-byte buckets within it, of which
neighbouring strings mostly share one.  Such a stretch of neighbours is settled
as a whole if an earlier document holds the same one, which is most of a near
copy.  Only where stretches differ around a common bucket is that bucket refined
to single strings, and only in the first document of each stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.words import pieces, text_bytes
from keyflow.session import materialize
from keyflow.sources.tables import load

LENGTH = 50
SEED = 24
PIECE = 2 << 20
# With more stretches in one piece, a key is known to be refined and goes no further.
CROWD = 16
# Text whose buckets are resolved in one group.
GROUP_BYTES = 16 << 20
NAMES = np.random.default_rng(3).integers(0, 2**64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15


def _pair(first: np.ndarray, offset: int, second: np.ndarray) -> np.ndarray:
    """Name the buckets of strings made of a ``first`` part and a ``second`` one ``offset`` bytes later."""
    n = min(len(first), len(second) - offset)
    return first[:max(n, 0)] * np.uint64(pow(BASE, offset, 2**64) | 1) + second[offset:offset + max(n, 0)]


def _strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, text offsets, and of each 50-byte string its start, representative and full bucket."""
    data, offsets = text_bytes(texts)
    one = NAMES[data]
    four = _pair(two := _pair(one, 1, one), 2, two)
    sixteen = _pair(eight := _pair(four, 4, four), 8, eight)
    least = _pair(sixteen, 16, eight)
    least ^= least >> np.uint64(29)
    least *= np.uint64(0xBF58476D1CE4E5B9)
    whole = _pair(longer := _pair(sixteen, 16, sixteen), 18, longer)
    whole ^= whole >> np.uint64(31)
    span = 1
    while 2 * span <= LENGTH - SEED + 1:
        least = np.minimum(least[:-span], least[span:]) if len(least) > span else least[:0]
        span *= 2
    rest = LENGTH - SEED + 1 - span
    least = np.minimum(least[:len(least) - rest], least[rest:]) if len(least) > rest else least[:0]
    inside = np.zeros(len(data) + 1, np.int32)
    short = np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1])
    np.add.at(inside, offsets[:-1], 1)
    np.add.at(inside, short, -1)
    starts = np.flatnonzero(np.cumsum(inside)[:-1])
    return data, offsets, starts, least[starts], whole[starts]


def _stretches(offsets: np.ndarray, starts: np.ndarray, least: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First string of each stretch of neighbours with one representative, and a bucket for all strings of the stretch."""
    new = np.append(True, least[1:] != least[:-1]) if len(least) else np.zeros(0, bool)
    heads = np.searchsorted(starts, offsets[:-1])
    new[heads[heads < len(new)]] = True
    first = np.flatnonzero(new)
    return first, np.add.reduceat(whole, first) if len(first) else whole


def _seeds(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Representative, bucket and row of all stretches."""
    _, offsets, starts, least, whole = _strings(piece.column("text"))
    first, stretch = _stretches(offsets, starts, least, whole)
    return least[first], stretch, np.searchsorted(offsets, starts[first], "right") - 1


def _refined(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Full buckets, and row, of the strings in those stretches that the row lists as ``unsettled``."""
    _, offsets, starts, least, whole = _strings(piece.column("text"))
    row = np.searchsorted(offsets, starts, "right") - 1
    keep = _in_stretches(piece.column("unsettled"), offsets, starts, least, whole)
    return whole[keep], whole[keep], row[keep]


def _in_stretches(keys: pa.ListArray, offsets: np.ndarray, starts: np.ndarray, least: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Whether each string belongs to a stretch that its row lists in ``keys``."""
    first, stretch = _stretches(offsets, starts, least, whole)
    listed = _listed(keys, stretch, np.searchsorted(offsets, starts[first], "right") - 1)
    return np.repeat(listed, np.diff(np.append(first, len(starts))))


def _listed(keys: pa.ListArray, values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Whether each value is in the list of its row; ``row`` ascends."""
    out = np.zeros(len(values), bool)
    cuts = np.searchsorted(row, np.arange(len(keys) + 1))
    for i in range(len(keys)):
        if keys[i].is_valid:
            wanted = np.asarray(keys[i].values).view(np.uint64)
            out[cuts[i]:cuts[i + 1]] = np.isin(values[cuts[i]:cuts[i + 1]], wanted)
    return out


def _packed(group: np.ndarray, **columns: np.ndarray) -> Iterator[dict]:
    """Entries of each ``group`` as one row, with their columns as bytes."""
    order = np.argsort(group, kind="stable")
    for some in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        if len(some):
            yield {"home": int(group[some[0]])} | {name: x[some].tobytes() for name, x in columns.items()}


def _by_document(home: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document of a ``home`` group with its lists of ``held`` and ``unsettled`` buckets."""
    parts = [(np.frombuffer(r["docs"], np.int64), np.frombuffer(r["buckets"], np.int64), r["held"])
             for batch in batches for r in batch.to_pylist()]
    docs = np.unique(np.concatenate([d for d, _, _ in parts]))
    lists = {}
    for name, kind in (("held", True), ("unsettled", False)):
        doc, buckets = (np.concatenate([np.zeros(0, np.int64), *(p[i] for p in parts if p[2] == kind)]) for i in (0, 1))
        order = np.argsort(doc, kind="stable")
        cuts = np.append(np.searchsorted(doc[order], docs), len(doc)).astype(np.int32)
        lists[name] = pa.ListArray.from_arrays(cuts, pa.array(buckets[order]))
    yield pa.record_batch({"doc_id": pa.array(docs)} | lists)


def _compared(keys: np.ndarray, buckets: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Entries in order without repetition; of each, whether an earlier document has its bucket, and its rank and number among its key's buckets."""
    order = np.lexsort((doc, buckets, keys))
    keys, buckets, doc = keys[order], buckets[order], doc[order]
    other_key = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    other = other_key | np.append(True, buckets[1:] != buckets[:-1])[:len(keys)]
    new = other | np.append(True, doc[1:] != doc[:-1])[:len(keys)]
    of_key, rank = np.cumsum(other_key) - 1, np.cumsum(other)
    rank -= rank[other_key][of_key]
    number = np.bincount(of_key[other])[of_key]
    return keys[new], buckets[new], doc[new], ~other[new], rank[new], number[new]


def _compare(docs: DataFrame, buckets_of: Callable, groups: int, keyed: bool) -> DataFrame:
    """Per ``doc_id``, the buckets ``held`` by a document with a smaller id too, and the ``unsettled`` ones.

    ``buckets_of`` gives a key with each bucket (not ``keyed``: the bucket
    itself).  A bucket is unsettled in its first document if its key has others.
    Within a piece of the table, buckets held earlier are found at once, and only
    the first document of each is sent on.  Of a key with over ``CROWD`` buckets
    in a piece, two are sent to tell the others and all are unsettled.  So
    however common a key is, its group gets ``CROWD`` entries from a piece at most.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE):
            keys, buckets, row = buckets_of(piece)
            keys, buckets, doc, held, rank, number = _compared(keys, buckets, np.asarray(piece.column("doc_id"))[row])
            crowded = ~held & (number > CROWD)
            # Answers go to groups of their own, dealt by document.
            home = doc.view(np.uint64) % np.uint64(groups)
            group = np.where(held, np.uint64(groups) + home, np.where(crowded, np.uint64(2 * groups) + home,
                                                                      (keys >> np.uint64(20)) % np.uint64(groups)))
            told = np.flatnonzero(crowded & (rank < 2))
            entry = np.append(np.arange(len(doc)), told)
            group = np.append(group, (keys[told] >> np.uint64(20)) % np.uint64(groups))
            order = np.lexsort((doc[entry], group))
            cuts = np.searchsorted(group[order], np.arange(3 * groups + 1, dtype=np.uint64))
            some = np.flatnonzero(np.diff(cuts))
            parts = [entry[order[cuts[i]:cuts[i + 1]]] for i in some]
            yield pa.record_batch({
                "g": pa.array(some, pa.int64()),
                "keys": pa.array([keys[x].tobytes() if keyed and i < groups else b"" for i, x in zip(some, parts, strict=True)], pa.binary()),
                "buckets": pa.array([buckets[x].tobytes() for x in parts], pa.binary()),
                "docs": pa.array([doc[x].tobytes() for x in parts], pa.binary())})

    def answer(group: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = lambda b: [np.frombuffer(b"".join(b.column(c).to_pylist()), t)
                          for c, t in (("keys", np.uint64), ("buckets", np.uint64), ("docs", np.int64))]
        keys, buckets, doc = (np.concatenate(x) for x in zip(*map(rows, batches), strict=True))
        if (kind := group[0].as_py() // groups) > 0:
            answers = [(kind == 1, buckets, doc)]
        else:
            _, buckets, doc, held, _, number = _compared(keys if keyed else buckets, buckets, doc)
            answers = [(known, buckets[x], doc[x]) for known, x in ((True, held), (False, ~held & (number > 1)))]
        sent = [row | {"held": known} for known, buckets, doc in answers
                for row in _packed(doc.view(np.uint64) % np.uint64(groups), buckets=buckets, docs=doc)]
        yield pa.RecordBatch.from_pylist(sent, pa.schema([("home", pa.int64()), ("held", pa.bool_()),
                                                          ("buckets", pa.binary()), ("docs", pa.binary())]))

    asked = docs.mapInArrow(ask, "g long, keys binary, buckets binary, docs binary")
    answers = asked.groupBy("g").applyInArrow(answer, "home long, held boolean, buckets binary, docs binary")
    return answers.groupBy("home").applyInArrow(_by_document, "doc_id long, held array<long>, unsettled array<long>")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the stretches in ``held`` and the strings in ``strings`` out of each text."""
    for piece in pieces(batches, "text", PIECE):
        data, offsets, starts, least, whole = _strings(piece.column("text"))
        hit = starts[_in_stretches(piece.column("held"), offsets, starts, least, whole)
                     | _listed(piece.column("strings"), whole, np.searchsorted(offsets, starts, "right") - 1)]
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, hit, 1)
        np.add.at(change, hit + LENGTH, -1)
        gone = np.cumsum(change)[:-1] > 0
        bounds = list(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
        yield pa.record_batch({
            "doc_id": piece.column("doc_id"), "n_bytes": pa.array(np.diff(offsets)),
            "n_removed": pa.array([int(gone[a:b].sum()) for a, b in bounds], pa.int64()),
            "n_spans": pa.array([int(np.count_nonzero(np.diff(gone[a:b].astype(np.int8), prepend=0) == 1)) for a, b in bounds], pa.int64()),
            "kept": pa.array([data[a:b][~gone[a:b]].tobytes() for a, b in bounds], pa.binary())})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``), what is left without strings that earlier documents hold.

    Texts are UTF-8 bytes.  Each byte inside a 50-byte string that also stands
    in a text with a smaller ``doc_id`` is removed; overlaps count, and strings
    are judged on the input.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept`` (the bytes left).  Null counts as
    empty; texts under 50 bytes and rows without an id lose nothing; rows with
    the same id don't affect each other.
    """
    own = docs.select("doc_id", "text")
    total = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-total // GROUP_BYTES))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    whole = (size >= LENGTH) & F.col("doc_id").isNotNull()
    # Of equal texts, all but the first go whole, and only the first can be the earlier document of others.
    hashed = own.where(whole).select("doc_id", F.md5("text").alias("h"), size.alias("n_bytes"))
    first = hashed.groupBy("h").agg(F.min("doc_id").alias("first"))
    copies = materialize(hashed.join(first, "h").where("doc_id > first").select("doc_id", "h", "n_bytes"))
    known = copies.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("h").alias("_h"))
    # Stretches are compared where the texts lie; after that, texts are dealt by document once.
    leading = own.where(whole).join(known, (F.col("doc_id") == F.col("_id")) & F.array_contains("_h", F.md5("text")), "left_anti")
    stretches = materialize(_compare(own.where(whole), _seeds, groups, keyed=True))
    unsettled = stretches.where(F.size("unsettled") > 0).select("doc_id", "unsettled")
    strings = _compare(leading.join(unsettled, "doc_id"), _refined, groups, keyed=False).select("doc_id", F.col("held").alias("strings"))
    cut = leading.join(stretches.select("doc_id", "held"), "doc_id", "left").join(strings, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    none = F.lit(0).cast("long")
    short = own.where(~whole).select("doc_id", size.alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"),
                                     F.coalesce("text", F.lit("")).cast("binary").alias("kept"))
    return cut.unionByName(short).unionByName(copies.select(
        "doc_id", "n_bytes", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
        F.lit("").cast("binary").alias("kept")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier ones hold already, and a digest of what is left."""
    cut = remove_repeats(load(spark, folder, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")

"""Language identification by prediction by partial matching (PPM) over bytes.

Every language has a context tree of variable order.  A byte is predicted from
the longest context seen in training; where the byte never followed it, the
escape probability is paid and the next shorter context is asked.  The language
under which a whole text has the shortest code is its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.words import pieces, text_bytes
from keyflow.sources.tables import load

# Bytes of context; codes of a context and its byte fit 32 bits.
ORDER = 3
STEP = 1 << 21


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes of each byte with the three before it, and the number of the text, a few million bytes at a time.

    A text is read as if blanks stood before it.
    """
    blanks, nothing = (pa.scalar(x, pa.large_string()) for x in (" " * ORDER, ""))
    padded = pc.binary_join_element_wise(blanks, pc.fill_null(texts, "").cast(pa.large_string()), nothing)
    data, offsets = text_bytes(padded)
    for a in range(0, len(data), STEP):
        b = min(a + STEP, len(data))
        part = data[max(a - ORDER, 0):b].astype(np.uint32)
        part = np.concatenate([np.full(max(ORDER - a, 0), 32, np.uint32), part])
        codes = part[ORDER:].copy()
        for k in range(1, ORDER + 1):
            codes |= part[ORDER - k:-k] << np.uint32(8 * k)
        place = np.arange(a, b)
        doc = np.searchsorted(offsets, place[[0, -1]], "right") - 1
        sizes = np.diff(np.clip(offsets[doc[0]:doc[1] + 2], a, b))
        of = np.repeat(np.arange(doc[0], doc[1] + 1), sizes)
        real = place - offsets[of] >= ORDER
        yield codes[real], of[real]


class ContextTrees:
    """Frozen counts of all languages, ready to price codes of a context and its byte."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` has columns ``lang``, ``code`` and ``n``."""
        self.languages = sorted(counts["lang"].unique())
        which = {x: i for i, x in enumerate(self.languages)}
        lang = counts["lang"].map(which).to_numpy(np.int64)
        self.orders = []
        for k in range(ORDER + 1):
            code = counts["code"].to_numpy(np.int64) & ((1 << (8 * (k + 1))) - 1)
            keys, place = np.unique(code, return_inverse=True)
            n = np.zeros((len(keys), len(self.languages)), np.float32)
            np.add.at(n, (place, lang), counts["n"].to_numpy(np.float32))
            contexts, parent = np.unique(keys >> 8, return_inverse=True)
            total = np.zeros((len(contexts), len(self.languages)), np.float32)
            kinds = total.copy()
            np.add.at(total, parent, n)
            np.add.at(kinds, parent, n > 0)
            self.orders.append((keys, n, contexts, total, kinds))

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Code length of each code's last byte after its context, for every language.

        A context the language never had costs nothing to leave.  After the
        empty context all 256 bytes are alike.
        """
        codes = codes.astype(np.int64)
        cost = np.zeros((len(codes), len(self.languages)), np.float32)
        open_ = np.ones_like(cost, dtype=bool)
        for k in reversed(range(ORDER + 1)):
            keys, n, contexts, total, kinds = self.orders[k]
            code = codes & ((1 << (8 * (k + 1))) - 1)
            at = np.minimum(np.searchsorted(keys, code), len(keys) - 1)
            seen = np.where((keys[at] == code)[:, None], n[at], 0)
            above = np.minimum(np.searchsorted(contexts, code >> 8), len(contexts) - 1)
            known = (contexts[above] == code >> 8)[:, None] & (total[above] > 0)
            mass = total[above] + kinds[above]
            chosen = np.where(seen > 0, seen, kinds[above])
            cost -= np.where(open_ & known, np.log2(np.maximum(chosen, 1) / np.maximum(mass, 1)), 0)
            open_ &= seen == 0
        return cost + 8 * open_


def train_trees(labelled: DataFrame, max_bytes: int = 4_000_000, seed: int = 7) -> ContextTrees | None:
    """Count contexts over a sample of ``labelled`` (``text``, ``lang``); None if nothing is labelled.

    Of each language, whole texts are drawn at the rate that gives about
    ``max_bytes`` bytes, all of them where there are fewer; this bounds the model.
    """
    texts = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("text", "lang")
    sizes = {r["lang"]: r["n"] for r in texts.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("n")).collect()}
    if not sizes:
        return None
    rate = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, max_bytes / n))) for k, n in sizes.items()])
    drawn = texts.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < rate * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            langs = piece.column("lang").dictionary_encode()
            of = np.asarray(langs.indices, dtype=np.int64)
            for codes, doc in _grams(piece.column("text")):
                keys, n = np.unique(codes.astype(np.int64) | of[doc] << 32, return_counts=True)
                yield pa.record_batch({"lang": langs.dictionary.take(pa.array(keys >> 32)),
                                       "code": pa.array(keys & 0xFFFFFFFF), "n": pa.array(n)})

    counted = drawn.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    counts = counted.toPandas()
    return ContextTrees(counts) if len(counts) else None


def identify_language(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score`` in every row of ``docs``.

    ``score`` is the posterior probability of the language from the code
    lengths per byte over 16 bytes, each language being equally likely
    beforehand.  Texts that are null or have no letter, and all texts if
    nothing was learned, are ``und`` with score 0.  Ties go to the first name.
    """
    own = docs.drop("lang_pred", "score").withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    kept = [c for c in own.columns if c not in ("text", "_letters")]
    if trees is None:
        return own.select(*kept, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast(trees)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema if f.name in kept]
                       + ["lang_pred string, score double"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = model.value
        names = np.array([*trees.languages, "und"], dtype=object)
        for piece in pieces(batches, "text"):
            total = np.zeros((piece.num_rows, len(trees.languages)))
            size = np.zeros(piece.num_rows)
            for codes, doc in _grams(piece.column("text")):
                place, kinds = pd.factorize(codes)
                bits = trees.bits(kinds)
                size += np.bincount(doc, minlength=len(size))
                for i in range(len(trees.languages)):
                    total[:, i] += np.bincount(doc, bits[:, i][place], minlength=len(size))
            best = total.argmin(1)
            gap = (total - total.min(1, keepdims=True)) / np.maximum(size, 1)[:, None] * np.minimum(size, 16)[:, None]
            sure = 1 / np.exp2(-gap).sum(1)
            letters = np.asarray(piece.column("_letters").cast(pa.uint8())) > 0
            yield pa.record_batch({c: piece.column(c) for c in kept} | {
                "lang_pred": pa.array(names[np.where(letters, best, len(names) - 1)], pa.string()),
                "score": pa.array(np.where(letters, sure, 0.0))})

    return own.mapInArrow(score, schema)


def fold(key: Column, folds: int) -> Column:
    """A fixed fold number from the CRC-32 of the key as text."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from trees trained on the four fifths outside fold 0."""
    docs = load(spark, folder, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    trees = train_trees(docs.where(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), trees)

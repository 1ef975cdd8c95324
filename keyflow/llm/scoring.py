"""Language-model scores from a hierarchical Pitman-Yor model.

Words are dishes served in restaurants.  There is one restaurant for each
previous word, and all share one parent, which has no context.  A restaurant's
tables are the customers of its parent, so how customers are seated decides how
much each context trusts its own counts.  Seatings are drawn by Gibbs sampling:
a sweep draws the tables of every pair of words anew, given the sizes that the
last sweep left.  The first sweeps are not used; the predictive probabilities
of later ones are averaged.

Texts are read into blocks.  A block keeps its words and pairs of words in order of their hashes
and asks for them by ranges of hashes, packed into one value a range, so an answer needs no keys.
The tables of a pair follow from its count, the state of its two words and a number
drawn from its hash: each block that holds a pair finds the same tables without being told.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.language import fold
from keyflow.llm.words import LOWERED, coded_words, pieces
from keyflow.session import materialize
from keyflow.sources.tables import load

DISCOUNT, STRENGTH = 0.8, 10.0  # of the contexts
ROOT_DISCOUNT, ROOT_STRENGTH = 0.5, 100.0  # of their parent
UNUSED = 2  # sweeps before the first that counts
END = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 8 << 20
RANGE_TOKENS = 1 << 20  # training and other tokens for each range of hashes
EXACT = 200


def _pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, the lowest byte of each first."""
    rows = np.ascontiguousarray(values).astype(np.int64, copy=False).view(np.uint8).reshape(-1, 8)
    return len(rows).to_bytes(8, "little") + pa.compress(rows.T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: pa.Scalar) -> np.ndarray:
    data = packed.as_py()
    size = int.from_bytes(data[:8], "little")
    rows = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd", asbytes=True), np.uint8).reshape(8, size)
    return np.ascontiguousarray(rows.T).view(np.int64).reshape(-1)


def _pack_rising(values: np.ndarray) -> bytes:
    return _pack(np.diff(values.view(np.int64), prepend=np.int64(0)))


def _unpack_rising(packed: pa.Scalar) -> np.ndarray:
    return np.cumsum(_unpack(packed))


def _joined(table: pa.Table, column: str) -> np.ndarray:
    """All values of a packed column, by range."""
    return np.concatenate([_unpack(x) for x in table.sort_by("range").column(column)])


def _cuts(hashes: np.ndarray, ranges: int) -> list[tuple[int, int, int]]:
    """The ranges that ascending ``hashes`` fall into, and where each starts and ends."""
    found, starts = np.unique((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), return_index=True)
    return list(zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(hashes)], strict=True))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    """Rows of integers and packed values; columns are named in ``schema`` as for Spark."""
    fields = [f.split() for f in schema.split(", ")]
    types = {"long": pa.int64(), "binary": pa.binary()}
    return pa.table({name: pa.array([r[i] for r in rows], types[kind]) for i, (name, kind) in enumerate(fields)})


def _read_blocks(batches: Iterator[pa.RecordBatch], kept: list[str]) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts: its other columns, its words and, for each token, which of them it is."""
    block = TaskContext.get().partitionId() << 32
    for piece in pieces(batches, "text", BLOCK_BYTES):
        counts, codes, dictionary = coded_words(piece.column("text"), LOWERED)
        words = dictionary.to_numpy(zero_copy_only=False).astype(object)
        hashes, place = np.unique(np.append(pd.util.hash_array(words) if len(words) else np.zeros(0, np.uint64), END), return_inverse=True)
        sizes = counts + 1
        inner = np.ones(int(sizes.sum()), bool)
        inner[np.cumsum(sizes) - 1] = False
        token = np.full(len(inner), place[-1])
        token[inner] = place[codes]
        # Frequent words get small numbers, which pack well; the bits of each count are enough to find them again.
        bits = np.frexp(np.bincount(token).astype(float))[1]
        number = np.argsort(np.argsort(-bits, kind="stable"))
        rows = pa.StructArray.from_arrays([piece.column(c) for c in kept], kept)
        yield pa.record_batch({
            "block": pa.array([block]), "n_tokens": pa.array([len(token)]), "rows": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
            "sizes": pa.array([_pack(sizes)]), "learn": pa.array([_pack(np.asarray(piece.column("_learn").cast(pa.int64())))]),
            "tokens": pa.array([_pack(number[token])]), "bits": pa.array([_pack(bits)]), "words": pa.array([_pack_rising(hashes)])})
        block += 1


class _Block:
    """The tokens of a block and its distinct pairs, by ascending hash."""

    def __init__(self, table: pa.Table | pa.RecordBatch, i: int = 0):
        row = {c: table.column(c)[i] for c in TEXTS}
        self.words = _unpack_rising(row["words"]).view(np.uint64)
        self.sizes, self.token = _unpack(row["sizes"]), np.argsort(-_unpack(row["bits"]), kind="stable")[_unpack(row["tokens"])]
        self.learn = np.repeat(_unpack(row["learn"]), self.sizes)
        # Texts begin after an end, and the last token of a block is one.
        pairs, place = np.unique(np.append(self.token[-1], self.token[:-1]) * len(self.words) + self.token, return_inverse=True)
        context, word = np.divmod(pairs, len(self.words))
        hashes = _mixed(_mixed(self.words[context]) + self.words[word])
        order = np.argsort(hashes)
        self.hashes, self.context, self.word = hashes[order], context[order], word[order]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        self.pair = back[place]


TEXTS = ["sizes", "learn", "tokens", "bits", "words"]
PAIRS = "block long, range long, hashes binary, n binary"
COUNTS = "block long, range long, n binary"
HELD = "block long, range long, hashes binary"
PARTS = "block long, range long, hashes binary, n binary, left binary, right binary"
WORDS = "block long, range long, place binary, n binary, left binary, right binary, tokens long, known long"
MORE = "block long, range long, left binary, right binary"
STATE = "block long, range long, beyond binary, shared binary, tables binary, all_guests long, all_shared long"


def _ask_pairs(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            block = _Block(batch, i)
            n = np.bincount(block.pair, block.learn, len(block.hashes)).astype(np.int64)
            yield from _table(PAIRS, [(batch.column("block")[i].as_py(), r, _pack_rising(block.hashes[a:b]), _pack(n[a:b]))
                                      for r, a, b in _cuts(block.hashes, ranges)]).to_batches()


def _ask_words(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, packed in zip(batch.column("block").to_pylist(), batch.column("words"), strict=True):
            words = _unpack_rising(packed).view(np.uint64)
            yield from _table(HELD, [(block, r, _pack_rising(words[a:b])) for r, a, b in _cuts(words, ranges)]).to_batches()


def _count_pairs(asked: pa.Table) -> pa.Table:
    """Twice the count of each pair in all training texts, and one more in the first block that asks."""
    hashes = [_unpack_rising(x) for x in asked.column("hashes")]
    ends = np.cumsum([len(x) for x in hashes])
    _, first, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    n = 2 * np.bincount(place, np.concatenate([_unpack(x) for x in asked.column("n")])).astype(np.int64)[place]
    n[first] += 1
    return _table(COUNTS, [(b, r, _pack(x)) for b, r, x in zip(
        asked.column("block").to_pylist(), asked.column("range").to_pylist(), np.split(n, ends[:-1]), strict=True)])


def _split_block(texts: pa.Table, counts: pa.Table, ranges: int) -> pa.Table:
    """What a block adds to the model: each pair is left to one block.

    Rows with a range hold, for its words, their count and the number of pairs that they begin (``left``) and end (``right``).
    The row without one holds the pairs seen more than once: half their hash, their count and their words.
    """
    block, name = _Block(texts), texts.column("block")[0].as_py()
    n, first = np.divmod(_joined(counts, "n"), 2)
    own = (first > 0) & (n > 0)
    add = lambda codes, weight=None: np.bincount(codes, weight, len(block.words)).astype(np.int64)
    count, left, right = add(block.token, block.learn), add(block.context[own]), add(block.word[own])
    own &= n > 1
    return _table(PARTS, [(name, r, None, *(_pack(x[a:b]) for x in (count, left, right))) for r, a, b in _cuts(block.words, ranges)]
                  + [(name, None, _pack_rising(block.hashes[own] >> np.uint64(32)), *(_pack(x[own]) for x in (n, block.context, block.word)))])


def _count_words(words: pa.Table, parts: pa.Table) -> pa.Table:
    """Totals of the words of a range, in a row without a block; for each block, which of them it holds and their counts."""
    words, parts = words.sort_by("block"), parts.sort_by("block")
    held = [_unpack_rising(x).view(np.uint64) for x in words.column("hashes")]
    ends = np.cumsum([len(x) for x in held])[:-1]
    _, place = np.unique(np.concatenate(held), return_inverse=True)
    n, left, right = (np.bincount(place, np.concatenate([_unpack(x) for x in parts.column(c)])).astype(np.int64) for c in ("n", "left", "right"))
    r = parts.column("range")[0].as_py()
    return _table(WORDS, [(None, r, None, None, _pack(left), _pack(right), int(n.sum()), int((n > 0).sum()))] + [
        (b, r, _pack_rising(x), _pack(n[x]), None, None, 0, 0) for b, x in zip(parts.column("block").to_pylist(), np.split(place, ends), strict=True)])


@cache
def _arrangements(discount: float) -> np.ndarray:
    """Logarithm of the weight of all ways to seat ``n`` customers (row) at ``t`` tables (column)."""
    out = np.full((EXACT + 1, EXACT + 1), -np.inf)
    out[1, 1] = 0
    for n in range(1, EXACT):
        t = np.arange(1, n + 1)
        out[n + 1, 1:n + 1] = out[n, 1:n + 1] + np.log(n - t * discount)
        out[n + 1, 1:n + 2] = np.logaddexp(out[n + 1, 1:n + 2], out[n, :n + 1])
    return out


def draw_tables(rng: np.random.Generator, n: np.ndarray, opening: np.ndarray, discount: float) -> np.ndarray:
    """Draw how many tables ``n`` customers of a dish take, if a new table weighs ``opening``.

    Up to 200 customers the law is exact; above, it is close to a normal one.
    """
    return _tables_at(rng.random(len(n)), n, opening, discount)


def _tables_at(chance: np.ndarray, n: np.ndarray, opening: np.ndarray, discount: float) -> np.ndarray:
    """The tables drawn by numbers evenly spread between 0 and 1."""
    tables = np.ones(len(n), np.int64)
    order = np.argsort(n, kind="stable")
    sizes, starts = np.unique(n[order], return_index=True)
    for size, at in zip(sizes.tolist(), np.split(order, starts[1:])[:len(sizes)], strict=True):
        if 1 < size <= EXACT:
            weight = _arrangements(discount)[size, 1:size + 1] + np.log(opening[at])[:, None] * np.arange(1, size + 1)
            summed = np.cumsum(np.exp(weight - weight.max(1, keepdims=True)), 1)
            tables[at] = 1 + (summed < chance[at, None] * summed[:, -1:]).sum(1)
    many = np.flatnonzero(n > EXACT)
    if len(many):
        # Tables come as a Poisson process with heavy-tailed sizes, tilted by 1 - y so that n customers are expected.
        n, opening = n[many].astype(float), opening[many]
        low, high = np.full(len(n), -500.0), np.zeros(len(n))
        for _ in range(60):
            y = np.exp((low + high) / 2)
            more = opening * (1 - y) * y**(discount - 1) > n
            low, high = np.where(more, (low + high) / 2, low), np.where(more, high, (low + high) / 2)
        mean = opening / discount * (1 - y**discount)
        spread = mean - n**2 / (n + opening * (1 - discount) * (1 - y)**2 * y**(discount - 2))
        # A normal number from the higher and the lower bits of an even one.
        normal = np.sqrt(-2 * np.log1p(-chance[many])) * np.cos(2 * np.pi * (chance[many] * 2**26 % 1))
        tables[many] = np.clip(np.rint(mean + 1 - mean / n + normal * np.sqrt(np.maximum(spread, 0))), 1, n)
    return tables


def _seat_words(opening: float, sweep: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Draw the tables that the words of a range take at the parent, and tell each block the state of its words."""
    def seat(words: pa.Table, more: pa.Table) -> pa.Table:
        total = words.filter(pc.is_null(words.column("block")))
        held = words.filter(pc.is_valid(words.column("block")))
        tables, guests = _unpack(total.column("left")[0]), _unpack(total.column("right")[0])
        places = dict(zip(held.column("block").to_pylist(), map(_unpack_rising, held.column("place")), strict=True))
        for block, left, right in zip(more.column("block").to_pylist(), more.column("left"), more.column("right"), strict=True):
            tables[places[block]] += _unpack(left)
            guests[places[block]] += _unpack(right)
        r = total.column("range")[0].as_py()
        shared = np.where(guests > 0, draw_tables(np.random.default_rng([sweep, r]), guests, np.full(len(guests), opening), ROOT_DISCOUNT), 0)
        rows = [(b, r, _pack((guests - shared)[x]), _pack(shared[x]), _pack(tables[x]), 0, 0) for b, x in places.items()]
        return _table(STATE, [(*rows[0][:5], int(guests.sum()), int(shared.sum())), *rows[1:]])

    return seat


def _weights(state: pa.Table, new: float, guests: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a block, its probability at the parent and the weight of a new table in its own restaurant."""
    parents = (_joined(state, "beyond") + (1 - ROOT_DISCOUNT) * _joined(state, "shared") + new) / (ROOT_STRENGTH + guests)
    return parents, STRENGTH + DISCOUNT * _joined(state, "tables")


def _seat_pairs(halves: np.ndarray, n: np.ndarray, opening: np.ndarray, sweep: int) -> np.ndarray:
    """The tables of pairs; half the hash of a pair decides, so they are the same wherever they are drawn."""
    chance = (_mixed(halves.view(np.uint64) + (np.uint64(sweep + 1) << np.uint64(32))) >> np.uint64(11)) * 2.0**-53
    return _tables_at(chance, n, opening, DISCOUNT)


def _add_tables(new: float, guests: int, sweep: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Tables beyond the first of each pair of a block, added up by its first and by its second word."""
    def add(pairs: pa.Table, state: pa.Table) -> pa.Table:
        parents, opening = _weights(state, new, guests)
        n, context, word = (_unpack(pairs.column(c)[0]) for c in ("n", "left", "right"))
        more = _seat_pairs(_unpack_rising(pairs.column("hashes")[0]), n, parents[word] * opening[context], sweep) - 1
        left, right = (np.bincount(x, more, len(parents)).astype(np.int64) for x in (context, word))
        rows, start = [], 0
        ordered = state.sort_by("range")
        for r, size in zip(ordered.column("range").to_pylist(), (len(_unpack(x)) for x in ordered.column("shared")), strict=True):
            rows.append((pairs.column("block")[0].as_py(), r, _pack(left[start:start + size]), _pack(right[start:start + size])))
            start += size
        return _table(MORE, rows)

    return add


def score_texts(docs: DataFrame, learn: Column, draws: int = 2) -> DataFrame:
    """Replace ``text`` by token counts and log10 probabilities in every row of ``docs``.

    Rows where ``learn`` holds train the model.  Tokens are the words between
    white space, A-Z lower-cased, and one end per text, so a null or empty text
    has one token.  ``n_known`` counts tokens seen in training, ``train_tokens``
    the training tokens, ``base_score`` is a smoothed unigram score and
    ``score`` the model's.  Words, and pairs of words, are told apart by 64-bit hashes.  Without
    training rows every token has probability 1.  Repeated rows score alike.
    """
    own = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [f for f in own.schema if f.name != "text"]
    names = [f.name for f in kept]
    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in kept)
    blocks = materialize(own.withColumn("_learn", F.coalesce(learn, F.lit(False))).mapInArrow(
        lambda batches: _read_blocks(batches, names),
        f"block long, n_tokens long, rows array<struct<{fields}>>, " + ", ".join(f"{c} binary" for c in TEXTS)))
    ranges = 1 + (blocks.agg(F.sum("n_tokens")).first()[0] or 0) // RANGE_TOKENS
    texts = blocks.select("block", *TEXTS)
    counts = materialize(texts.mapInArrow(lambda batches: _ask_pairs(batches, ranges), PAIRS).groupBy("range").applyInArrow(_count_pairs, COUNTS))
    parts = materialize(texts.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        lambda left, right: _split_block(left, right, ranges), PARTS))
    pairs = parts.where("range is null")
    held = blocks.select("block", "words").mapInArrow(lambda batches: _ask_words(batches, ranges), HELD)
    words = materialize(held.groupBy("range").cogroup(parts.where("range is not null").groupBy("range")).applyInArrow(_count_words, WORDS))
    n_train, vocabulary = (x or 0 for x in words.agg(F.sum("tokens"), F.sum("known")).first())

    more = docs.sparkSession.createDataFrame([], MORE)
    new = (ROOT_STRENGTH + ROOT_DISCOUNT * vocabulary) / (vocabulary + 1)
    states, levels = [], []
    for sweep in range(UNUSED + draws + 1):
        state = materialize(words.groupBy("range").cogroup(more.groupBy("range")).applyInArrow(_seat_words(new, sweep), STATE))
        guests, shared = (x or 0 for x in state.agg(F.sum("all_guests"), F.sum("all_shared")).first())
        new = (ROOT_STRENGTH + ROOT_DISCOUNT * shared) / (vocabulary + 1)
        states.append(state.select("block", "range", "beyond", "shared", "tables", F.lit(sweep).alias("sweep")))
        levels.append((new, guests))
        more = pairs.groupBy("block").cogroup(state.groupBy("block")).applyInArrow(_add_tables(new, guests, sweep), MORE)

    answers = counts.withColumn("sweep", F.lit(-2)).unionByName(
        words.where("block is not null").select("block", "range", "n", F.lit(-1).alias("sweep")))
    for state in states[UNUSED:]:
        answers = answers.unionByName(state, allowMissingColumns=True)

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        block = _Block(texts)
        told = lambda sweep: found.filter(pc.equal(found.column("sweep"), sweep))
        n, count = _joined(told(-2), "n") // 2, _joined(told(-1), "n")
        seated, parent = n.astype(float), np.zeros(len(n))
        often = np.flatnonzero(n > 1)
        seated[n == 1] -= DISCOUNT
        for sweep in range(UNUSED, UNUSED + draws + 1):
            parents, opening = _weights(told(sweep), *levels[sweep])
            if sweep > UNUSED:
                parent += (opening / (STRENGTH + count))[block.context] * parents[block.word] / draws
            if sweep < UNUSED + draws:
                chosen = parents[block.word[often]] * opening[block.context[often]]
                seated[often] -= DISCOUNT / draws * _seat_pairs((block.hashes[often] >> np.uint64(32)).view(np.int64), n[often], chosen, sweep)
        p = (seated / (STRENGTH + count[block.context]) + parent)[block.pair]
        text = np.repeat(np.arange(len(block.sizes)), block.sizes)
        add = lambda x: np.bincount(text, x, len(block.sizes))
        nothing = np.zeros(len(block.sizes))
        rows = texts.column("rows").combine_chunks().flatten()
        return pa.table({c: rows.field(c) for c in names} | {
            "n_tokens": pa.array(block.sizes), "n_known": pa.array(add(count[block.token] > 0).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(block.sizes), n_train)),
            "base_score": pa.array(add(np.log10((count[block.token] + 1) / (n_train + vocabulary + 1))) if n_train else nothing),
            "score": pa.array(add(np.log10(p)) if n_train else nothing)})

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + ["n_tokens long, n_known long, train_tokens long, base_score double, score double"])
    return blocks.drop("n_tokens").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model trained on those outside fold 2 of 7."""
    docs = load(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), ~F.col("held_out"))

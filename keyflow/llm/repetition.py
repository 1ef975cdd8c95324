"""Periodic runs: stretches in which a text repeats the same words over and over.

Two places of a text are compared by their longest common extension (LCE).  Only
suffixes that start at places of a difference cover are sorted: any two places
reach two such starts after the same few words, so a query compares those few
words and looks up the rest as a range minimum over the common prefixes of
neighbours in sorted order.  A run of period ``p`` holds at least four periods,
so one of its places is a multiple of ``3 * p``; extending from this grid finds every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from keyflow.llm.words import SPACED, coded_words, pieces

# Any difference modulo 13 is one between two of these.
MODULUS, COVER = 13, (0, 1, 3, 9)
REPEATS = 4
SHORTEST = 6
# Grid places that are looked at together.
BLOCK = 1 << 20

FIELDS = ("n_runs long, start long, length long, period long, exponent_milli long, "
          "runs_sha256 string, collapsed_sha256 string, collapsed string")


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of rows that are ordered by ``keys``, the first counting most."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


class CommonExtensions:
    """Answers how many words two places of ``codes`` have in common from there on."""

    def __init__(self, codes: np.ndarray):
        n = self.n = len(codes)
        self.codes = np.concatenate([codes, -1 - np.arange(2 * MODULUS)])  # what follows the end matches nothing
        starts = np.arange(n + MODULUS)
        starts = starts[np.isin(starts % MODULUS, COVER)]
        self.at = np.full(n + 2 * MODULUS, -1)
        self.at[starts] = np.arange(len(starts))
        ranks = _ranks(*(self.codes[starts + i] for i in range(MODULUS)))
        levels, step = [ranks], MODULUS
        while ranks.max() + 1 < len(starts):
            # A suffix is ordered by the bucket of its beginning, then by the one ``step`` words later.
            later = np.full(len(starts), -1)
            inside = starts + step < n + MODULUS
            later[inside] = ranks[self.at[starts[inside] + step]]
            ranks = _ranks(ranks, later)
            levels.append(ranks)
            step *= 2
        self.rank = ranks
        sorted_starts = starts[np.argsort(ranks)]
        self.minima = [self._neighbours(sorted_starts, levels)]
        while 2 << (len(self.minima) - 1) <= len(starts) - 1:
            last, half = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _neighbours(self, starts: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common prefixes of suffixes that are next to each other in sorted order."""
        a, b = starts[:-1].copy(), starts[1:].copy()
        for k in reversed(range(len(levels))):
            inside = np.maximum(a, b) < self.n
            same = np.zeros(len(a), bool)
            same[inside] = levels[k][self.at[a[inside]]] == levels[k][self.at[b[inside]]]
            a[same] += MODULUS << k
            b[same] += MODULUS << k
        more = np.ones(len(a), bool)
        for _ in range(MODULUS):
            more &= self.codes[a] == self.codes[b]
            a[more] += 1
            b[more] += 1
        return (a - starts[:-1]).astype(np.int32)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The lengths for pairs of different places."""
        found = np.zeros(len(a), np.int64)
        open_ = np.arange(len(a))
        for _ in range(MODULUS):
            x, y = a[open_] + found[open_], b[open_] + found[open_]
            same = self.codes[x] == self.codes[y]
            open_, x, y = open_[same], x[same], y[same]
            synchronised = (self.at[x] >= 0) & (self.at[y] >= 0)
            if synchronised.any():
                i, j = self.rank[self.at[x[synchronised]]], self.rank[self.at[y[synchronised]]]
                found[open_[synchronised]] += self._least(np.minimum(i, j), np.maximum(i, j))
                open_ = open_[~synchronised]
            found[open_] += 1
        return found

    def _least(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        level = np.frexp(j - i)[1] - 1
        out = np.zeros(len(i), np.int64)
        for k in np.unique(level):
            own = level == k
            row = self.minima[k]
            out[own] = np.minimum(row[i[own]], row[j[own] - (1 << k)])
        return out


def grid(n: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of places and periods: for each period up to ``longest``, every multiple of ``3 * period``."""
    periods = np.arange(1, longest + 1)
    counts = np.maximum(0, -(-(n - periods) // ((REPEATS - 1) * periods)))
    ends = np.cumsum(counts)
    for low in range(0, int(ends[-1]) if len(ends) else 0, BLOCK):
        k = np.arange(low, min(low + BLOCK, int(ends[-1])))
        at = np.searchsorted(ends, k, "right")
        yield (k - ends[at] + counts[at]) * (REPEATS - 1) * periods[at], periods[at]


def _least_length(periods: np.ndarray) -> np.ndarray:
    return np.maximum(SHORTEST, REPEATS * periods)


def _repeating(codes: np.ndarray, longest: int) -> np.ndarray:
    """Grid places around which a few words repeat; every run shows at one of them."""
    found = [np.zeros(0, np.int64)]
    padded = np.concatenate([np.full(MODULUS, -1), codes, np.full(MODULUS + 1, -2)])
    for places, periods in grid(len(codes), longest):
        same = codes[places] == codes[places + periods]
        places, periods = places[same], periods[same]
        a, b = places + MODULUS, places + periods + MODULUS
        ahead, behind = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        forward, backward = np.ones(len(a), bool), np.ones(len(a), bool)
        for i in range(MODULUS):
            forward &= padded[a + i] == padded[np.minimum(b + i, len(padded) - 1)]
            backward &= padded[a - i - 1] == padded[b - i - 1]
            ahead += forward
            behind += backward
        found.append(places[forward | backward | (ahead + behind + periods >= _least_length(periods))])
    return np.unique(np.concatenate(found))


def find_runs(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs with periods up to ``longest``, by start and period."""
    n = len(codes)
    ahead, behind = CommonExtensions(codes), CommonExtensions(codes[::-1])
    found = [np.zeros((3, 0), np.int64)]
    for places, periods in grid(n, longest):
        same = codes[places] == codes[places + periods]
        places, periods = places[same], periods[same]
        back = behind(n - places, n - places - periods)
        length = back + ahead(places, places + periods) + periods
        long = length >= _least_length(periods)
        found.append(np.stack([(places - back)[long], length[long], periods[long]]))
    start, length, period = np.unique(np.concatenate(found, 1), axis=1)
    # A stretch that also has a shorter period comes up under each multiple of it.
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def runs_of_texts(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`find_runs` over texts that lie one after another in ``codes``; no run crosses from one to the next."""
    text = np.repeat(np.arange(len(counts)), counts)
    gaps = np.arange(len(codes)) + text  # a word of its own stands after each text
    spaced = -3 - np.arange(len(codes) + len(counts))
    spaced[gaps] = codes
    longest = int(counts.max(initial=0)) // REPEATS
    texts = np.unique(np.repeat(np.arange(len(counts)), counts + 1)[_repeating(spaced, longest)])
    if not len(texts):
        return (np.zeros(0, np.int64),) * 3
    # Most texts repeat nothing; only the others are sorted.
    chosen = np.repeat(np.isin(np.arange(len(counts)), texts), counts + 1)
    start, length, period = find_runs(spaced[chosen], int(counts[texts].max()) // REPEATS)
    start = np.flatnonzero(chosen)[start]
    return start - np.repeat(np.arange(len(counts)), counts + 1)[start], length, period


def _described(texts: pa.Array) -> pa.RecordBatch:
    counts, codes, dictionary = coded_words(texts, SPACED)
    codes = codes.astype(np.int64)
    start, length, period = runs_of_texts(codes, counts)
    # +1 where the repeated part of a run begins, -1 after its end: what sums to 0 is kept.
    marks = np.bincount(start + period, minlength=len(codes) + 1) - np.bincount(start + length, minlength=len(codes) + 1)
    kept = np.cumsum(marks[:len(codes)]) == 0
    before = np.concatenate([[0], np.cumsum(kept)])
    ends = np.concatenate([[0], np.cumsum(counts)])
    lists = pa.ListArray.from_arrays(pa.array(before[ends], pa.int32()), dictionary.cast(pa.string()).take(pa.array(codes[kept])))
    collapsed = pc.binary_join(lists, " ")
    rows = {name: [] for name in ("n_runs", "start", "length", "period", "exponent_milli", "runs_sha256")}
    bounds = np.searchsorted(start, ends)
    for text, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        own = [(int(s) - int(ends[text]), int(n), int(p)) for s, n, p in zip(start[a:b], length[a:b], period[a:b], strict=True)]
        best = min(own, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        for name, value in zip(rows, (len(own), *best, 1000 * best[1] // best[2] if own else None,
                                      sha256("".join(f"{s},{n},{p}\n" for s, n, p in own).encode()).hexdigest()), strict=True):
            rows[name].append(value)
    hashed = [sha256(memoryview(text.as_buffer())).hexdigest() for text in collapsed]
    return pa.record_batch({name: pa.array(values, pa.string() if name.endswith("256") else pa.int64()) for name, values in rows.items()}
                           | {"collapsed_sha256": pa.array(hashed, pa.string()), "collapsed": collapsed})


def collapse_runs(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Find the runs of every ``text`` and return ``doc_id`` with what they are and the text ``collapsed`` without them.

    A run is a stretch of words with smallest period ``period`` that lasts for four periods and
    six words at least, and that no neighbouring word continues.  Words are what
    stands between ASCII white space.  ``start``, ``length`` and ``period`` (in words) and
    ``exponent_milli`` describe the longest run, ``runs_sha256`` all of them, as lines ``start,length,period``.
    ``collapsed`` keeps the first period of each run, with single spaces between words
    (left out without ``keep_text``; ``collapsed_sha256`` is always there).

    Null, empty and blank texts have no run and collapse to the empty text.  Every row of ``docs``
    gives one row, repeated ones too; an empty table gives none.  Other columns are passed over.
    """
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", 4 << 20):
            found = _described(piece.column("text"))
            found = found if keep_text else found.drop_columns(["collapsed"])
            yield pa.record_batch({"doc_id": piece.column("doc_id")} | dict(zip(found.schema.names, found.columns, strict=True)))

    fields = FIELDS if keep_text else FIELDS.removesuffix(", collapsed string")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(described, f"doc_id {kind}, {fields}")

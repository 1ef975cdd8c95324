"""Licence detection: fixed phrases, and notices found through a positional index of their rarest words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.words import ALPHANUMERIC, coded_words, pieces
from keyflow.sources.tables import load

# Phrase and label; every place counts.
LICENCE_PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
# Label, the words of the notice, and the phrase without which it is not that licence.
LICENCE_NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)
RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def _codes(dictionary: pa.Array, words: list[str]) -> np.ndarray:
    """The code of each word in ``dictionary``; -1 where it has none."""
    found = pa.compute.index_in(pa.array(words, dictionary.type), dictionary)
    return np.asarray(pa.compute.fill_null(found, -1), dtype=np.int64)


def _document_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many texts each of ``words`` stands."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for piece in pieces(batches, "text"):
            counts, codes, dictionary = coded_words(piece.column("text"), ALPHANUMERIC)
            place = np.full(len(dictionary) + 1, -1)
            known = _codes(dictionary, words)
            place[known[known >= 0]] = np.flatnonzero(known >= 0)
            hit = place[codes]
            docs_of = np.repeat(np.arange(len(counts)), counts)[hit >= 0]
            total += np.bincount(np.unique(docs_of * len(words) + hit[hit >= 0]) % len(words), minlength=len(words))
        yield pa.record_batch({"word": pa.array(words), "n": pa.array(total)})

    rows = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in rows.collect()}


def _scan(texts: pa.Array, rare: dict[str, list[tuple[int, int]]], phrases, notices) -> dict[str, list]:
    """Result columns for one piece of texts; ``rare`` is the index: word to (notice, place in it)."""
    counts, codes, dictionary = coded_words(texts, ALPHANUMERIC)
    ends = np.cumsum(counts)
    padded = np.concatenate([codes, np.full(64, -2)])

    def at(phrase: str) -> np.ndarray:
        """Places in the piece where the words of ``phrase`` stand consecutively within one text."""
        wanted = _codes(dictionary, phrase.split())
        if (wanted < 0).any():
            return np.zeros(0, np.int64)
        starts = np.flatnonzero(codes == wanted[0])
        for i, code in enumerate(wanted[1:], 1):
            starts = starts[padded[starts + i] == code]
        return starts[starts + len(wanted) <= ends[np.searchsorted(ends, starts, "right")]]

    n = len(counts)
    begin = ends - counts
    base, found = [set() for _ in range(n)], [set() for _ in range(n)]
    n_base, score = np.zeros(n, np.int64), np.zeros(n)
    first, last = np.full(n, -1), np.full(n, -1)
    for phrase, label in phrases:
        for place in at(phrase).tolist():
            d = int(np.searchsorted(ends, place, "right"))
            w = place - int(begin[d])
            n_base[d] += 1
            base[d].add(label)
            first[d] = w if first[d] < 0 else min(first[d], w)
            last[d] = max(last[d], w)
            score[d] = 1.0
    votes = []
    for word, code in zip(rare, _codes(dictionary, list(rare)), strict=True):
        places = np.flatnonzero(codes == code) if code >= 0 else np.zeros(0, np.int64)
        d = np.searchsorted(ends, places, "right")
        for notice, offset in rare[word]:
            votes.append(np.stack([d, np.full(len(d), notice), places - offset], 1))
    aligned, n_votes = np.unique(np.concatenate(votes), axis=0, return_counts=True) if votes else (np.zeros((0, 3)), [])
    keys = {i: at(notices[i][2]) for i in {int(a[1]) for a in aligned}}
    for (d, notice, start), _ in filter(lambda x: x[1] >= 2, zip(aligned.astype(int).tolist(), n_votes, strict=True)):
        label, text, _ = notices[notice]
        words = text.split()
        key = keys[notice]
        lo, hi = max(start, int(begin[d])), min(start + len(words), int(ends[d]))
        if np.searchsorted(key, hi) == np.searchsorted(key, lo):
            continue
        here = _codes(dictionary, words)[lo - start:hi - start]
        share = float((codes[lo:hi] == here).sum()) / len(words)
        if share >= 0.6:
            found[d].add(label)
            score[d] = max(score[d], share)
    text_of = lambda labels: ",".join(sorted(labels))
    return {"n_words": counts, "n_base": n_base,
            "first_word": pa.array(first, mask=first < 0), "last_word": pa.array(last, mask=last < 0),
            "base_labels": [text_of(b) for b in base],
            "labels": [text_of(b | f) for b, f in zip(base, found, strict=True)], "score": score}


def scan_licenses(docs: DataFrame, phrases=LICENCE_PHRASES, notices=LICENCE_NOTICES, n_rare: int = 4) -> DataFrame:
    """Count licence phrases in every whole ``text`` and name the licences whose notices it holds.

    Each notice is indexed by its ``n_rare`` rarest words, judged over all of
    ``docs``.  Where at least two of them stand in a text at the same distance
    as in the notice, that alignment is checked word by word (60 % must agree)
    and for the notice's key phrase.  ``score`` is the best share of agreeing
    words, 1 for a phrase, 0 where nothing is found.  Null and empty texts
    have no words, no labels (empty strings) and null places.  All rows are
    returned with all columns but ``text``; columns with result names are replaced.
    """
    words = sorted({w for _, text, _ in notices for w in text.split()})
    seen = _document_frequencies(docs, words)
    rare: dict[str, list[tuple[int, int]]] = {}
    for i, (_, text, _) in enumerate(notices):
        placed = sorted(enumerate(text.split()), key=lambda x: (seen.get(x[1], 0), x[0]))
        for offset, word in placed[:n_rare]:
            rare.setdefault(word, []).append((i, offset))
    names = {x.split()[0] for x in RESULT.split(", ")}
    own = docs.select([F.col(f"`{c}`") for c in docs.columns if c not in names])
    kept = [c for c in own.columns if c != "text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema if f.name != "text"] + [RESULT])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = _scan(piece.column("text"), rare, phrases, notices)
            yield pa.record_batch({c: piece.column(c) for c in kept} | {k: pa.array(v) for k, v in found.items()})

    return own.mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(load(spark, folder, "documents").select("doc_id", "text"))

"""Periodic runs against a brute-force search over small alphabets, and odd texts."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np

from keyflow.llm.repetition import CommonExtensions, collapse_runs, find_runs, runs_of_texts


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Try every period at every place; a stretch that also has a shorter period is left out."""
    n, found = len(words), {}
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(6, 4 * p):
                found.setdefault((i, j + p - i), p)
            i = max(j, i + 1)
    return sorted((s, length, p) for (s, length), p in found.items())


def plain_row(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words)
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
    collapsed = " ".join(w for i, w in enumerate(words) if i not in dropped)
    return (len(runs), *best, best[0] if best[0] is None else 1000 * best[1] // best[2],
            sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(), sha256(collapsed.encode()).hexdigest(), collapsed)


def repetitive(rng: random.Random, size: int, letters: int) -> list[int]:
    words = []
    while len(words) < size:
        unit = [rng.randrange(letters) for _ in range(rng.randint(1, 9))]
        words += (unit * rng.randint(1, 9))[:rng.randint(1, 60)]
    return words


def test_common_extensions_equal_direct_comparison():
    rng = random.Random(1)
    for size in (1, 2, 13, 40, 300):
        words = repetitive(rng, size, 2)
        ask = [(i, j) for i in range(len(words)) for j in range(len(words)) if i != j][::7]
        if not ask:
            continue
        a, b = map(np.array, zip(*ask, strict=True))
        expected = [next((k for k in range(len(words)) if max(i, j) + k >= len(words) or words[i + k] != words[j + k])) for i, j in ask]
        assert CommonExtensions(np.array(words))(a, b).tolist() == expected


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(2)
    for k in range(150):
        words = repetitive(rng, rng.randint(1, 250), rng.choice([1, 2, 3, 8]))
        got = list(zip(*(x.tolist() for x in find_runs(np.array(words), len(words) // 4)), strict=True))
        assert got == plain_runs(words), (k, words)


def test_texts_beside_each_other_do_not_mix():
    rng = random.Random(3)
    texts = [repetitive(rng, rng.randint(0, 90), 2) if i % 3 else [7] * (i % 8) for i in range(120)]
    counts = np.array([len(t) for t in texts])
    got = list(zip(*(x.tolist() for x in runs_of_texts(np.array(sum(texts, [])), counts)), strict=True))
    ends = np.cumsum(counts) - counts
    assert got == [(s + int(e), n, p) for t, e in zip(texts, ends, strict=True) for s, n, p in plain_runs(t)]


def test_odd_texts(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "one", "na " * 6, "Na na " * 4, "x y " * 7, "あ い\n" * 9, "a b c " * 3,
             " ".join(map(str, repetitive(rng, 400, 3))), "na " * 6, " ".join(f"w{i}" for i in range(3000))]
    rows = [(i % 11, text, "kept out") for i, text in enumerate(texts)]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, n_runs string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, *plain_row(text)) for i, text, _ in rows), key=str)
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_text_of_several_megabytes():
    words = np.arange(600_000) % 150_001
    words[100:400] = np.arange(300) % 3 + 900_000
    start, length, period = find_runs(words[:450_000], 450_000 // 4)
    assert (start.tolist(), length.tolist(), period.tolist()) == ([100], [300], [3])
    whole = np.arange(600_000) % 140_000
    assert [x.tolist() for x in find_runs(whole, 150_000)] == [[0], [600_000], [140_000]]

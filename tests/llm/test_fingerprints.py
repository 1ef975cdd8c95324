"""Fingerprints: likeness under edits, against edit distance on made-up texts, and groups of copies."""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import functions as F

from keyflow.llm.fingerprints import BAND_PLACES, SAMPLES, WIDTH, _bands, _matrix, fingerprint, fingerprint_of, group_alike, likeness, likeness_of

WORDS = "the of a river stone light under walks green seven house paper winter quickly brother market".split()


def made_up(rng: random.Random, size: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed"]) + rng.choice([""] * 9 + [".", ",\n"]) for _ in range(size))


def edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "x", "yz"]) + text[i + rng.randint(0, 2):]
    return text


def alike(a: str, b: str) -> float:
    return float(likeness_of(*(_matrix(pa.array([fingerprint_of(t)])) for t in (a, b)))[0])


def test_few_edits_keep_texts_alike():
    """Edits far fewer than the square root of the length stay small with high probability, not always."""
    rng = random.Random(1)
    for size in (20, 200, 3000):
        texts = [made_up(rng, size) for _ in range(60)]
        near = [alike(t, edited(rng, t, int(len(t) ** 0.5 / 8) + 1)) for t in texts]
        far = [alike(a, b) for a, b in zip(texts, texts[1:], strict=False)]
        assert sum(near) / len(near) > 0.8 and sum(x > 0.5 for x in near) >= 54 and max(far) < 0.5, (size, near, far)


def test_a_replaced_end_counts_by_its_share():
    rng = random.Random(2)
    found = [alike(a, a[:len(a) * 2 // 3] + b[:len(a) - len(a) * 2 // 3])
             for a, b in ((made_up(rng, 300), made_up(rng, 300)) for _ in range(20))]
    assert 0.6 < sum(found) / 20 < 0.8


def test_fingerprints_depend_on_the_end_of_long_texts():
    text = made_up(random.Random(3), 400_000)
    assert fingerprint_of(text) != fingerprint_of(text[:-len(text) // 20] + "#" * (len(text) // 20))
    assert len(fingerprint_of(text)) == WIDTH


def test_groups_hold_copies_and_nothing_else(spark):
    rng = random.Random(4)
    rows, family = [], {}
    for k in range(30):
        text = made_up(rng, rng.choice([60, 300, 900]))
        for _ in range(1 + (k % 3) + 60 * (k == 7)):  # one group is large
            family[len(rows)] = k
            rows.append((len(rows), edited(rng, text, 2), k))
    docs = spark.createDataFrame(rows, "doc_id long, text string, group_id int")
    got = {r["doc_id"]: r["group_id"] for r in group_alike(docs.withColumn("fingerprint", fingerprint(F.col("text")))).collect()}
    assert all(family[i] == family[group] for i, group in got.items())
    first = {k: min(i for i in family if family[i] == k) for k in set(family.values())}
    assert sum(got[i] == first[k] for i, k in family.items()) >= 0.95 * len(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, ""), (4, "a"), (5, "a"), (5, "a"), (None, "a"), (7, "é漢🙂"), (8, "é漢🙂" * 90_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", fingerprint(F.col("text")))
    got = group_alike(docs).collect()
    assert sorted((r["doc_id"] or 0, r["group_id"]) for r in got) == [(0, 4), (1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (5, 4), (7, 7), (8, 8)]
    pairs = docs.select(likeness(F.col("fingerprint"), F.lit(fingerprint_of(""))).alias("x"), likeness(F.col("fingerprint"), F.lit(None).cast("string")).alias("y"))
    assert {r["x"] for r in pairs.collect()} == {0.0, 1.0} and {r["y"] for r in pairs.collect()} == {None}
    assert group_alike(docs.limit(0)).count() == 0


def test_texts_that_meet_behind_the_first_of_a_band_are_linked(spark):
    """Made-up fingerprints: two are alike but share one band only, whose first text is unlike both."""
    shared = set(BAND_PLACES[0].tolist())
    changed = {next(i for i in band.tolist() if i not in shared) for band in BAND_PLACES[1:]}
    rng = random.Random(5)
    draw = lambda: "".join(rng.choices(string.ascii_lowercase, k=SAMPLES))
    second, other = draw(), draw().upper()
    first = "".join(c if i in shared else other[i] for i, c in enumerate(second)) + draw()
    third = "".join(c.upper() if i in changed else c for i, c in enumerate(second)) + draw()
    second += draw()
    docs = spark.createDataFrame([(i, "0a" + x) for i, x in enumerate([first, second, third])], "doc_id long, fingerprint string")
    assert {r["doc_id"]: r["group_id"] for r in group_alike(docs).collect()} == {0: 0, 1: 1, 2: 1}


def test_only_texts_with_common_passages_are_compared():
    """Made-up texts: unrelated ones of one style share no band, though they pause at the same marks; edited copies do."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices(string.ascii_uppercase, k=rng.randint(2, 9)))
    texts = ["!! ".join(word() for _ in range(rng.randint(60, 90))) + "!!" for _ in range(300)]
    texts += [" ".join(word().lower() for _ in range(4)) + "." for _ in range(300)]
    copies = [edited(rng, t, 1) for t in texts[:300]]
    prints = pa.array([fingerprint_of(t) for t in texts + copies])
    posts = pa.Table.from_batches(_bands([pa.record_batch({"node": pa.array(range(len(prints)), pa.int64()), "fingerprint": prints})]))
    members = {}
    for node, key in zip(posts["node"].to_pylist(), posts["key"].to_pylist(), strict=True):
        members.setdefault(key, set()).add(node)
    met = {(a, b) for group in members.values() for a in group for b in group if a < b}
    assert sum((i, i + 600) in met for i in range(300)) >= 290
    assert sum(b - a != 600 for a, b in met) < len(texts)

"""Each corpus operator against plain Python on small rows made up for the test, odd rows and empty tables included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import (boilerplate, decontaminate, language, licenses, mixing, near_duplicates, quality, repeats,
                         scoring, url_filter)
from keyflow.session import checkpoint_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
rng = random.Random(4)
VOCABULARY = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def rows():
    """Ordinary texts, copies, near copies, shared passages, a repeated row, nulls and odd characters."""
    texts = [prose(rng.randint(25, 120)) for _ in range(40)]
    passage = prose(20)
    texts += [texts[0], texts[1].upper(), texts[2] + " tail", prose(30) + "\n" + passage, passage + "\n" + prose(30)]
    texts += [None, "", " \t\n", "word", "É é ß 漢字 über", prose(5000), "a b c d", "a b c d"]
    out = [(i, t, ["en", "de", None][i % 3], ["s1", "s2", None][i % 3], "clash") for i, t in enumerate(texts)]
    return [*out, out[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def letters(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    held = F.lit(True)
    for out in (repeats.remove_repeats(empty), scoring.score_texts(empty.select("doc_id", "text"), held),
                language.identify_language(empty, language.train_trees(empty)), boilerplate.remove_boilerplate(empty),
                licenses.scan_licenses(empty), near_duplicates.group_near_duplicates(empty),
                decontaminate.find_passages(empty, items), quality.judge_quality(empty), mixing.mix_sources(empty),
                url_filter.filter_urls(empty.withColumn("url", F.lit("http://a.net/")))):
        assert out.count() == 0


def test_repeats_match_a_scan_of_all_strings(docs, rows):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    seen, expected = set(), {}
    for i, data in sorted(texts.items()):
        gone = bytearray(len(data))
        strings = [data[j:j + 50] for j in range(len(data) - 49)]
        for j, s in enumerate(strings):
            if s in seen:
                gone[j:j + 50] = b"\1" * 50
        seen.update(strings)
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(data, gone, strict=True) if not g))
    found = repeats.remove_repeats(docs).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected


def test_url_rules_and_listed_hosts(spark):
    urls = ["http://A.Example.NET/en/x?q", "https://example.net/fr", "x://example.com/de/", "x://example.com/de", None, "no scheme",
            "http://org/fr/1", "http://net", "http://bad.io/", "://", "http://a.net/?/en/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("bad.io",), ("bad.io",), (None,)], "key string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages, blocked_hosts=listed).collect()}
    assert found == {0: ("example.net/en/", "allow"), 1: ("net/", "block"), 2: ("example.com/de/", "block"), 3: (None, "allow"),
                     4: (None, "allow"), 5: (None, "allow"), 6: ("org/fr/", "allow"), 7: (None, "allow"), 8: (None, "block"),
                     9: (None, "allow"), 10: ("net/", "block")}


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20000).select(F.col("id").cast("string").alias("key"))
    cascade = url_filter.build_cascade(universe.where("key % 7 = 0"), universe)
    assert len(cascade.levels) > 1
    assert universe.where(cascade.contains(F.col("key")) != (F.col("key") % 7 == 0)).count() == 0


def test_repeats_around_a_common_string(spark):
    """A string with hundreds of surroundings, some of which repeat, and near copies of whole texts."""
    rng = random.Random(2)
    noise = lambda most: "".join(rng.choice("abcdefgh ") for _ in range(rng.randint(0, most)))
    line = noise(40) + "=" * 40
    texts = [noise(40) + rng.choice(["=" * 60, line, line + noise(3) + line]) + noise(40) for _ in range(300)]
    texts += [t[:20] + "X" + t[20:] for t in texts[:40]]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        own = [text[j:j + 50] for j in range(len(text) - 49)]
        gone = {k for j, part in enumerate(own) if part in seen for k in range(j, j + 50)}
        expected[i] = "".join(c for k, c in enumerate(text) if k not in gone)
        seen.update(own)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in repeats.remove_repeats(docs).collect()} == expected


def test_scores(docs, rows):
    counts = Counter(w for i, t, *_ in rows if i % 4 for w in [*plain_words(t), None])
    n, v = sum(counts.values()), len(counts)
    found = scoring.score_texts(docs.select("doc_id", "text"), F.col("doc_id") % 4 != 0).collect()
    assert len(found) == len(rows)
    texts = {i: t for i, t, *_ in rows}
    for r in found:
        tokens = [*plain_words(texts[r["doc_id"]]), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), n)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens), rel_tol=1e-9)
        assert r["score"] < 0


def test_language_of_held_out_texts(spark):
    words = {"aa": ["kato", "piro", "lamu", "sete"], "bb": ["schr", "wolt", "ger", "umpf"]}  # made-up languages
    made = [(i, " ".join(rng.choices(words[k], k=12)), k) for i, k in enumerate(["aa", "bb"] * 30)]
    labelled = spark.createDataFrame(made, "doc_id long, text string, lang string")
    trees = language.train_trees(labelled.where("doc_id < 40"))
    odd = spark.createDataFrame([(98, None, "aa"), (99, "12 34", "aa")], labelled.schema)
    found = language.identify_language(labelled.where("doc_id >= 40").union(odd), trees).collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 90 else "und") and 0 <= r["score"] <= 1 for r in found)


def test_boilerplate_goes_and_copies_stay(spark):
    made = [(i, f"{prose(9)}\nshared footer\n{prose(9)}", f"s{i}") for i in range(12)]
    copy = f"{prose(9)}\n{prose(9)}"
    made += [(50 + i, copy, f"s{i}") for i in range(12)] + [(90, None, None), (91, "", "s1")]
    found = boilerplate.remove_boilerplate(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()
    expected = {i: t.replace("shared footer\n", "") if t else t for i, t, _ in made}
    assert {r["doc_id"]: r["text"] for r in found} == expected


def test_long_footers_go_beside_a_large_group_of_copies(spark):
    """A three-line footer stands in unrelated texts and in many near copies of one text."""
    footer = "\nall rights reserved\nwrite to us\nback to top"
    made = [(i, prose(40), f"s{i}") for i in range(12)]
    story = [prose(30) for _ in range(8)]
    made += [(100 + i, "\n".join([*story, f"copy {i}"]), f"s{i % 12}") for i in range(200)]
    found = boilerplate.remove_boilerplate(spark.createDataFrame(
        [(i, t + footer, s) for i, t, s in made], "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {i: t for i, t, _ in made}
    assert {r["n_removed_lines"] for r in found} == {3}


def test_licences(spark):
    texts = ["Licensed under CC BY-NC 4.0. x", "This is LICENSED, under the Apache License version 2.0!", "cc, by cc by", None, "the license",
             "GNU General Public License"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"])
             for r in licenses.scan_licenses(made).collect()}
    assert found == {0: (8, 1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0"), 1: (10, 0, None, None, "", "apache-2.0"),
                     2: (4, 2, 0, 2, "cc-by", "cc-by"), 3: (0, 0, None, None, "", ""), 4: (2, 0, None, None, "", ""),
                     5: (4, 1, 1, 1, "gpl", "gpl")}


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, t, *_ in rows:
        w = plain_words(t)
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(len(w) - 4, 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.group_near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), root[i]) for i, s in sets.items()}


def test_passages_match_a_scan(spark, docs, rows):
    words = letters(rows[3][1])
    items = [(1, " ".join(words[4:18])), (2, "A b, C!"), (3, None), (4, "é ß"), (1, " ".join(words[4:18])), (None, "a b")]
    windows = {}
    for i, t in items:
        w = letters(t)
        for j in range(max(len(w) - 9, 1) if w and i else 0):
            windows.setdefault(tuple(w[j:j + 10]), set()).add(str(i))
    expected = {}
    for i, t, *_ in rows:
        w, hit, found = letters(t), set(), set()
        for window, ids in windows.items():
            for j in range(len(w) - len(window) + 1):
                if tuple(w[j:j + len(window)]) == window:
                    hit.update(range(j, j + len(window)))
                    found |= ids
        expected[i] = (len(w), len(hit), sorted(found), bool(hit))
    got = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in got} == expected


@pytest.mark.parametrize("few_groups", [quality.FEW_GROUPS, 0])
def test_quality_statistics_and_outliers(spark, few_groups):
    line = "one two three four five six seven eight nine ten"
    made = [(i, prose(60), "en", "s") for i in range(300)]
    made += [(900, " ".join(f"{w}###$$$" for w in prose(60).split()), "en", "s"), (901, "\n".join([line] * 3), None, None),
             (902, None, "en", "s"), (903, "a|b\n\n \n", "en", "s")]
    found = {r["doc_id"]: r for r in quality.judge_quality(spark.createDataFrame(
        made, "doc_id long, text string, lang string, source string"), few_groups=few_groups).collect()}
    assert sum(found[i]["kept"] for i in range(300)) >= 298
    assert not found[900]["base_failed"] and not found[900]["kept"]
    r = found[901]
    assert (r["n_words"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"], r["kept"]) == (30, 2, 30, True, False)
    assert found[902]["n_words"] == 0 and found[903]["n_symbols"] == 1


def test_junk_does_not_hide_itself(spark):
    """Two in five texts of a source have a symbol in every five characters; they are made up for the test."""
    made = [(i, prose(60), "en", "s") for i in range(300)]
    made += [(1000 + i, re.sub("(....)", r"\1#", prose(60)), "en", "s") for i in range(200)]
    found = quality.judge_quality(spark.createDataFrame(made, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r["kept"] for r in found if r["doc_id"] >= 1000)
    assert sum(r["kept"] for r in found if r["doc_id"] < 1000) >= 298


def test_mixing_stays_within_one_block_of_the_target(docs, rows):
    for weights in ({"a": 5.0, "b": 3.0, "c": 0.1}, {"a": 9.5, "rare": 0.0019} | {f"s{i}": 0.25 for i in range(19)}):
        total = sum(weights.values())
        plan = mixing.plan_blocks(mixing.slots_per_block(weights), {k: int(20_000 * w / total) + 2 for k, w in weights.items()})
        order = sorted((s, k) for k, slots in plan.items() for s in slots)[:20_000]
        assert [s for s, _ in order] == list(range(20_000))
        seen = Counter()
        for s, k in order:
            seen[k] += 1
            assert s % 97 or all(abs(seen[k] - (s + 1) * w / total) < 1 + 1e-9 for k, w in weights.items())
    assert mixing.plan_blocks(mixing.slots_per_block({"a": 1, "b": 0}), {"a": 2, "b": 2}) == {"a": [0, 1], "b": [2, 3]}
    assert mixing.mix_sources(docs, block_bytes=500).count() == len(rows)


def test_crowded_shingle_sets_lose_no_pair(spark):
    """Variants of one set, some with shingles of their own or left out, against all pairs."""
    rng = random.Random(4)
    base = list(range(1000, 1060))
    sets = []
    for i in range(120):
        own = [x if rng.random() > rng.choice([0.02, 0.1, 0.3]) else 5000 + 100 * (i % 50) + j for j, x in enumerate(base)]
        sets.append(sorted(set(own[:rng.choice([60, 60, 50, 44])])))
    rows = [(i, i % 7, s) for i, s in enumerate(sets)]
    pairs = near_duplicates.rare_shingle_pairs(spark.createDataFrame(rows, "node long, root long, grams array<long>"))
    found = {(r["a"], r["b"]) for r in pairs.collect()}
    similar = {(i, j) for i, r, s in rows for j, q, t in rows
               if i < j and r != q and 100 * len({*s} & {*t}) >= 75 * len({*s} | {*t})}
    apart = sum(r != q for i, r, _ in rows for j, q, _ in rows if i < j)
    assert similar and similar <= found and len(found) < apart / 2


def test_model_prefers_words_in_their_context(spark):
    """Made-up texts where ``x`` follows words in ``a`` and ``y`` words in ``b``."""
    rows = [(i, " ".join(rng.choice(["ka x", "la x", "kb y", "lb y"]) for _ in range(30)), True) for i in range(40)]
    rows += [(100, "ka x lb y", False), (101, "ka y lb x", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = {r["doc_id"]: r for r in scoring.score_texts(docs, F.col("learn")).collect()}
    assert math.isclose(found[100]["base_score"], found[101]["base_score"])
    assert found[100]["score"] > found[101]["score"] + 2
    assert found[100]["score"] > found[100]["base_score"]


def test_scores_tell_previous_words_with_one_ending_apart(spark):
    """Made-up texts in which the last letter of a word says nothing about the next word."""
    rows = [(i, " ".join(rng.choice(["ka x", "la y"]) for _ in range(30)), True) for i in range(40)]
    rows += [(100, "ka x la y", False), (101, "ka y la x", False)]
    found = {r["doc_id"]: r for r in scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn")).collect()}
    assert found[100]["score"] > found[101]["score"] + 2


def test_pairs_seen_once_count_alike_in_every_block(spark, monkeypatch):
    """Made-up texts, each in a block of its own: a training text, a copy that is held out, and its words in another order."""
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 1)
    rows = [(1, "ka la mo ne", True), (2, "pi ro su ta", True), (3, "ka la mo ne", False), (4, "la ka ne mo", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = {r["doc_id"]: r["score"] for r in scoring.score_texts(docs, F.col("learn")).collect()}
    assert math.isclose(found[1], found[3]) and math.isclose(found[1], found[2]) and found[3] > found[4] + 0.1


def test_table_counts_follow_their_law():
    """Up to 200 customers the law is exact; just above, the normal one must continue it."""
    draw = lambda n, opening: scoring.draw_tables(np.random.default_rng(1), np.full(20000, n), np.full(20000, opening), 0.8)
    # Two customers share a table with weight 1 - 0.8 and sit apart with the weight of the new table.
    assert math.isclose((draw(2, 0.3) == 2).mean(), 0.3 / 0.5, abs_tol=0.02)
    for opening in (5.0, 50.0):
        assert math.isclose(draw(200, opening).mean(), draw(201, opening).mean(), rel_tol=0.05, abs_tol=1)


def test_scoring_keeps_its_tables_small(spark):
    """Made-up texts in which most pairs of words are seen once: tables written on the way hold less than the texts."""
    rng = random.Random(6)
    rows = [(i, " ".join(f"w{int(5000 * rng.random() ** 2)}" for _ in range(1000)), i % 7 > 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").coalesce(1)
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    before = size()
    scoring.score_texts(docs, F.col("learn"))
    assert 0 < size() - before < sum(len(t) for _, t, _ in rows)

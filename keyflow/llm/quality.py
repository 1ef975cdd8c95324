"""Document quality rules: fixed limits on length and repetition, and robust outlier detection for the rest.

Statistics are compared within a language and source, because what is normal
differs between them.  Location and scatter are minimum-covariance-determinant
estimates, so that junk, which may be a good part of a source, does not hide
itself by widening them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.words import SPACES, words_of
from keyflow.session import materialize
from keyflow.sources.tables import load

WINDOW = 8
FEATURES = ("f_length", "f_symbols", "f_lines", "f_repeats")
# Standard deviation that each feature has at least: below it, a difference means nothing.
FLOORS = (0.06, 0.05, 0.12, 0.12)
# Groups whose estimates, some 200 bytes each, are sent to all rows; of more, rows and estimates are shuffled.
FEW_GROUPS = 10_000


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of each whole ``text``.

    ``n_words`` counts pieces between white space; ``word_chars`` their code
    points; ``n_symbols`` the characters ``#*$%&|<>``; ``n_dup_lines`` lines
    with a word that equal an earlier line; ``n_repeat_words`` the words inside
    8-word windows found twice or more in the text.  A null text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumns({"_words": words_of(F.col("text"), SPACES), "_lines": lines})
    counted = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(F.size("_words") > WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))),
    }).drop("_words", "_lines")
    # Only texts that repeat a window have their windows sorted with their places.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = counted.withColumn("_sorted", F.when(repeats, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda h, i: F.get("_sorted", i)["h"] == h
    starts = placed.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: F.coalesce(same(x["h"], i - 1), F.lit(False))
                 | F.coalesce(same(x["h"], i + 1), F.lit(False))), lambda x: x["i"])))
    covered = F.aggregate(F.transform("_starts", lambda x, i: F.coalesce(
        F.least(F.get("_starts", i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))), F.lit(0), lambda a, b: a + b)
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_windows", "_sorted", "_starts")


def _features() -> dict[str, Column]:
    """Transformed statistics: roughly normal among ordinary texts, and steady for short ones."""
    n = F.col("n_words")
    share = lambda part, whole: F.asin(F.sqrt(F.least(part / F.greatest(whole, F.lit(1)), F.lit(1.0))))
    return {"f_length": F.log((F.col("word_chars") + 250) / (n + 50)),
            "f_symbols": share(F.col("n_symbols"), F.col("word_chars") + 50),
            "f_lines": share(F.col("n_dup_lines"), F.col("n_dup_lines") + 10),
            "f_repeats": share(F.col("n_repeat_words"), n + 50)}


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and inverse-ready scatter (lower Cholesky factor) of each group, with floors on the variances."""
    p = len(FEATURES)
    sums = [F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)]
    sums += [F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"s{i}{j}") for i in range(p) for j in range(i + 1)]
    out = rows.groupBy(*keys).agg(*sums)
    for j in range(p):
        rest = reduce(lambda a, k: a - F.col(f"l{j}{k}") ** 2, range(j), F.col(f"s{j}{j}") + FLOORS[j] ** 2)
        out = out.withColumn(f"l{j}{j}", F.sqrt(F.greatest(rest, F.lit(FLOORS[j] ** 2 / 4))))
        if j < p - 1:
            out = out.withColumns({f"l{i}{j}": reduce(
                lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.col(f"s{i}{j}"))
                / F.col(f"l{j}{j}") for i in range(j + 1, p)})
    return out.drop(*[f"s{i}{j}" for i in range(p) for j in range(i + 1)])


def _join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], few: bool) -> DataFrame:
    """Add the figures of its group to each row; ``few`` groups go to the rows, so that a common key needs no task of its own."""
    return rows.join(F.broadcast(groups) if few else groups, keys)


def _with_distance(rows: DataFrame, moments: DataFrame, keys: list[str], few: bool) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of each row from its group's centre."""
    p = len(FEATURES)
    out = _join_groups(rows, moments, keys, few)
    for i in range(p):
        gap = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"z{k}"), range(i), F.col(FEATURES[i]) - F.col(f"m{i}"))
        out = out.withColumn(f"z{i}", gap / F.col(f"l{i}{i}"))
    total = reduce(lambda a, b: a + b, [F.col(f"z{i}") ** 2 for i in range(p)])
    names = [c for c in moments.columns if c not in keys] + [f"z{i}" for i in range(p)]
    return out.withColumn("distance", total).drop(*names)


def _robust_moments(features: DataFrame, keys: list[str], share: float, steps: int, few: bool) -> DataFrame:
    """Minimum-covariance-determinant estimate of each group by concentration steps.

    The first subset is the ``share`` of rows nearest to the coordinate-wise
    medians; each step keeps the ``share`` nearest to the last estimate, which
    never raises the determinant.
    """
    medians = features.groupBy(*keys).agg(*[F.percentile_approx(f, 0.5, 1000).alias(f"c_{f}") for f in FEATURES])
    near = reduce(lambda a, b: a + b, [((F.col(f) - F.col(f"c_{f}")) / s) ** 2
                                       for f, s in zip(FEATURES, FLOORS, strict=True)])
    rows = _join_groups(features, medians, keys, few).withColumn("distance", near).drop(*[f"c_{f}" for f in FEATURES])
    for step in range(steps + 1):
        cut = rows.groupBy(*keys).agg(F.percentile_approx("distance", share, 1000).alias("cut"))
        inner = _join_groups(rows, cut, keys, few).where(F.col("distance") <= F.col("cut"))
        moments = materialize(_moments(inner, keys))
        if step < steps:
            rows = _with_distance(features, moments, keys, few)
    return moments


def judge_quality(docs: DataFrame, share: float = 0.5, steps: int = 2, cutoff: float = 30.0,
                  min_group: int = 200, few_groups: int = FEW_GROUPS) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``distance`` and ``kept`` to every row of ``docs``.

    ``docs`` needs ``text``, ``lang`` and ``source``; other columns pass
    through.  A text fails the fixed rules with fewer than 20 words, or with
    over 30 % of its words in repeated 8-word windows.  Of the others, a text is
    rejected when its squared Mahalanobis distance from the robust centre of
    its language and source exceeds ``cutoff``; languages stand in for sources
    with fewer than ``min_group`` texts.  Up to ``few_groups`` languages and
    sources are sent to the rows instead of shuffling these.  Null languages
    and sources form groups of their own.  Null and empty texts fail the fixed
    rules.  Equal rows get equal verdicts; an empty table gives an empty one.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    own = docs.select([F.col(f"`{c}`") for c in docs.columns if c not in {*names, "base_failed", "distance", "kept"}])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = materialize(text_statistics(own).withColumn("base_failed", failed))
    keyed = judged.withColumns({"_lang": F.coalesce("lang", F.lit("")), "_source": F.coalesce("source", F.lit(""))})
    passed = keyed.where(~F.col("base_failed")).select("_lang", "_source", *[c.alias(f) for f, c in _features().items()])
    sizes = materialize(passed.groupBy("_lang", "_source").agg(F.count(F.lit(1)).alias("_n")))
    few = sizes.count() <= few_groups
    large = sizes.where(F.col("_n") >= min_group).select("_lang", "_source")
    in_large = passed.join(F.broadcast(large) if few else large, ["_lang", "_source"], "left_semi")
    by_source = _robust_moments(in_large, ["_lang", "_source"], share, steps, few)
    by_lang = _robust_moments(passed, ["_lang"], share, steps, few)
    others = sizes.select("_lang", "_source").join(large, ["_lang", "_source"], "left_anti").join(by_lang, "_lang")
    moments = materialize(by_source.unionByName(others))
    rest = keyed.where(F.col("base_failed")).withColumn("distance", F.lit(None).cast("double"))
    scored = _with_distance(keyed.where(~F.col("base_failed")).withColumns(_features()), moments, ["_lang", "_source"], few)
    out = scored.drop(*FEATURES).unionByName(rest).drop("_lang", "_source")
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document."""
    docs = load(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).drop("text", "lang", "source")

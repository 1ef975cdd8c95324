"""URL filtering by a cascade of Bloom filters.

The first filter encodes the listed keys; the next encodes those other keys of
the corpus that the first one lets through by mistake; the next the listed keys
caught by the second, and so on until no key of the corpus is misjudged.  As the
cascade is built over the complete set of keys that can be asked for, its answers
are exact, and each row is judged by expressions alone, without a join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.words import lower_ascii
from keyflow.session import materialize
from keyflow.sources.tables import load

BITS_PER_KEY = 8
HASHES = 5
# Bits of one filter, which every task receives: 64 MB.
MAX_BITS = 1 << 29

# (verdict, host, path): a rule fits its host and all subdomains, under its path.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
             ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def _places(key: Column, level: int, bits: int) -> list[Column]:
    first = F.pmod(F.xxhash64(F.lit(level), key), F.lit(bits))
    step = F.pmod(F.xxhash64(key, F.lit(level)), F.lit(bits - 1)) + 1
    return [F.pmod(first + i * step, F.lit(bits)) for i in range(HASHES)]


@dataclass
class BloomCascade:
    """Filters of alternating meaning: listed keys, then false positives of the filter before."""

    levels: list[np.ndarray] = field(default_factory=list)

    def _in_level(self, key: Column, level: int) -> Column:
        words = self.levels[level]
        held = F.lit(True)
        for place in _places(key, level, 64 * len(words)):
            held = held & (F.getbit(F.get(F.lit(words), F.shiftright(place, 6).cast("int")),
                                    F.pmod(place, F.lit(64)).cast("int")) == 1)
        return held

    def contains(self, key: Column) -> Column:
        """Whether ``key``, which must belong to the universe of the cascade, is listed; null is not."""
        answer = F.lit(False)
        for level in reversed(range(len(self.levels))):
            answer = self._in_level(key, level) & ~answer
        return F.coalesce(answer, F.lit(False))


def build_cascade(listed: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build the cascade for the ``key`` column of ``listed`` over all keys in ``universe``.

    Repeated and null keys count once and not at all.  Only the filters reach
    the driver; a level that needs over ``MAX_BITS`` is refused.
    """
    key = F.col("key")
    inside = listed.select(key).where(key.isNotNull()).distinct().withColumn("listed", F.lit(True))
    keys = universe.select(key).where(key.isNotNull()).withColumn("listed", F.lit(False)).unionByName(inside)
    keys = materialize(keys.groupBy("key").agg(F.max("listed").alias("listed")))
    cascade = BloomCascade()
    encode = True
    rest = keys
    while n := rest.where(F.col("listed") == encode).count():
        level = len(cascade.levels)
        size = max(1, -(-n * BITS_PER_KEY // 64))
        if 64 * size > MAX_BITS:
            raise ValueError(f"{n} keys need a filter of {64 * size} bits; the bound is {MAX_BITS}")
        place = F.explode(F.array(*_places(key, level, 64 * size)))
        found = (rest.where(F.col("listed") == encode).select(place.alias("place"))
                 .groupBy(F.shiftright("place", 6).alias("word"))
                 .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"),
                                               F.pmod("place", F.lit(64)).cast("int"))).alias("bits")).toPandas())
        words = np.zeros(size, np.int64)
        words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
        cascade.levels.append(words)
        # What the new filter holds by right stays to be told from what it holds by mistake.
        rest = rest.where(cascade._in_level(key, level))
        encode = not encode
    return cascade


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1), F.lit(""))
    return (lower_ascii(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)),
            F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1))


def _rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every key by which a rule could fit: each domain above the host, with each path start of a rule's length."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array_compact(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(keys)


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = URL_RULES,
                blocked_hosts: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages`` by its ``url``.

    The longest fitting rule decides.  Where none fits, a host listed in
    ``blocked_hosts.key`` is blocked and any other allowed.  Null urls, urls
    without ``://`` and empty hosts fit nothing and are allowed.  Columns of
    ``pages`` with the names of results are replaced.
    """
    spark = pages.sparkSession
    names = ("host", "path", "rule", "verdict")
    host, path = url_parts(F.col("url"))
    parts = pages.drop(*names).withColumns({"host": host, "path": path})
    parts = parts.withColumn("_keys", _rule_keys(F.col("host"), F.col("path"), sorted({len(p) for _, _, p in rules})))
    universe = materialize(parts.select(F.explode("_keys").alias("key")).distinct())
    held = {v: build_cascade(spark.createDataFrame([(h + p,) for w, h, p in rules if w == v], "key string"), universe)
            for v in ("allow", "block")}
    fits = F.filter("_keys", lambda k: held["allow"].contains(k) | held["block"].contains(k))
    longest = F.reduce(fits, F.lit(None).cast("string"),
                       lambda a, k: F.when(F.length(k) > F.coalesce(F.length(a), F.lit(0)), k).otherwise(a))
    other = F.lit("allow")
    if blocked_hosts is not None:
        hosts = build_cascade(blocked_hosts, parts.select(F.col("host").alias("key")))
        other = F.when(hosts.contains(F.col("host")), "block").otherwise("allow")
    judged = parts.withColumn("rule", longest).drop("_keys")
    return judged.withColumn("verdict", F.when(F.col("rule").isNull(), other)
                             .when(held["allow"].contains(F.col("rule")), "allow").otherwise("block"))


def mirror_hosts(pages: DataFrame, min_pages: int = 2) -> DataFrame:
    """Hosts (``key``) of which at least half of the pages, and ``min_pages``, copy a page first seen on another host."""
    host = url_parts(F.col("url"))[0]
    seen = pages.where(F.length("html") > 0).select(host.alias("key"), F.md5("html").alias("body"), "page_id")
    first = seen.groupBy("body").agg(F.min_by("key", "page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = seen.join(first.where(F.col("n") > 1), "body", "left").groupBy("key").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("first") != F.col("key")).alias("copies"))
    return copies.where((F.col("key") != "") & (F.col("copies") >= min_pages)
                        & (2 * F.col("copies") >= F.col("pages"))).select("key")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every crawled page's url by the fixed rules and, where none fits, by whether its host is a mirror."""
    pages = load(spark, folder, "pages")
    return filter_urls(pages.select("page_id", "url"), URL_RULES, mirror_hosts(pages)).drop("url")

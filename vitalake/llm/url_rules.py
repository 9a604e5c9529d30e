"""Allow and block rules for URLs, looked up in cascades of Bloom filters.

A Bloom filter finds all listed keys but some others too. Every key that the corpus
could ask for is known, so the others can be found and put into a second filter, the
listed keys that the second one finds by mistake into a third, and so on until none is
left. For the keys of the corpus the cascade then answers exactly. It is a few bits a
listed key and goes to the tasks with the query, so no URL is joined with the rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.tables import stored

HASHES = 4
LEAST_BITS_PER_KEY = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash sign."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """All rules that could fit: the host and its parent domains, each with the first
    ``lengths`` characters of the path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.char_length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda p: p.isNotNull())
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))


def bit_places(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level), F.lit(i), key), F.lit(bits)) for i in range(HASHES)]


class Cascade:
    """Bloom filters that in turn hold keys of the list and keys found by mistake."""

    def __init__(self, filters: list[np.ndarray]):
        self.filters = filters

    @staticmethod
    def in_filter(key: Column, level: int, words: np.ndarray) -> Column:
        found = F.lit(True)
        for place in bit_places(key, level, 64 * len(words)):
            word = F.get(F.lit(words), F.shiftright(place, 6).cast("int"))
            found = found & (F.getbit(word, place % 64) == 1)
        return found

    def holds(self, key: Column) -> Column:
        """Whether a key of the corpus is listed."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            answer = F.when(self.in_filter(key, level, self.filters[level]), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def fill_filter(keys: DataFrame, level: int, bits: int) -> np.ndarray:
    """Set the bits of ``keys``; only the filter's own words reach the driver."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
    words = (
        keys.select(F.explode(F.array(*bit_places(F.col("key"), level, bits))).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
    )
    held = np.zeros(bits // 64, np.int64)
    for r in words:
        held[r["word"]] = r["bits"]
    return held


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """``listed`` and ``universe`` have distinct ``key`` values; all asked keys are in
    ``universe``. The first filter grows with the logarithm of the universe's size, so
    that the later ones hold no more keys than the list."""
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    filters: list[np.ndarray] = []
    holding, other = inside.count(), outside.count()
    while holding:
        per_key = max(LEAST_BITS_PER_KEY, math.ceil(3 * math.log2(max(2, other / holding))))
        bits = 64 * math.ceil(holding * per_key / 64)
        level = len(filters)
        filters.append(fill_filter(inside, level, bits))
        inside, outside = outside.where(Cascade.in_filter(F.col("key"), level, filters[-1])), inside
        holding, other = inside.count(), holding
    return Cascade(filters)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Per page: ``page_id, host, path, rule, verdict``.

    ``rules`` are tuples of host, start of path and verdict. A rule fits its host and all
    subdomains; of several that fit, the longest wins, and a repeated rule's last verdict
    counts. Pages that no rule fits get a null ``rule`` and the ``default`` verdict, also
    those with a null URL or one without ``://``, whose host and path are empty.
    """
    spark = pages.sparkSession
    verdicts = {host.lower() + path: verdict for host, path, verdict in rules}
    lengths = sorted({len(path) for _, path, _ in rules})
    url = F.coalesce("url", F.lit(""))
    split = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    if not verdicts:
        return split.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    keyed = split.withColumn("keys", rule_keys(F.col("host"), F.col("path"), lengths))
    universe = stored(keyed.select(F.explode("keys").alias("key")).distinct(), "url-keys")
    cascades = {
        verdict: build_cascade(spark.createDataFrame([(k,) for k, v in verdicts.items() if v == verdict], "key string"), universe)
        for verdict in sorted(set(verdicts.values()))
    }

    def longest(verdict: str, cascade: Cascade) -> Column:
        fits = F.filter("keys", lambda k: cascade.holds(k))
        return F.array_max(F.transform(fits, lambda k: F.struct(F.char_length(k).alias("length"), k.alias("rule"), F.lit(verdict).alias("verdict"))))

    best = F.array_max(F.array(*[longest(v, c) for v, c in cascades.items()]))
    return keyed.withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )

"""Exact host filters without joins: a cascade of Bloom filters, built and read by Spark SQL.

A single Bloom filter would also reject some hosts that are not listed. The cascade knows every
host of the corpus in advance, so it can store its own mistakes: level 0 holds the listed hosts,
level 1 the unlisted ones that level 0 lets through, level 2 the listed ones that level 1 lets
through, and so on until no mistake is left. The first level that misses a host then tells
exactly whether it is listed. Each level is an array of 64-bit words in a scalar subquery, or
several arrays, dealt by a hash of the host, when one would grow too long.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

BITS_PER_KEY = 10
PROBES = 4
#: Longest single array: 8 MB, for some 6.7 million hosts. A level with more hosts gets several.
MAX_FILTER_BITS = 1 << 26


@dataclass(frozen=True)
class UrlRule:
    """An explicit decision for a host, its subdomains and every path with the given start."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    ordered = sorted(rules, key=lambda rule: (-len(rule.text), rule.text))
    fits = [
        F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
               F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")))
        for rule in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def thin_hosts(pages: DataFrame, min_bytes: int, share: float) -> DataFrame:
    """Every host of the corpus, with ``listed`` set where at least ``share`` of its pages are thin.

    ``pages`` needs ``host`` and ``html``; a page is thin when its HTML (null: empty) is below
    ``min_bytes``.
    """
    thin = F.coalesce(F.octet_length("html"), F.lit(0)) < min_bytes
    return (pages.groupBy("host").agg(F.avg(thin.cast("int")).alias("_share"))
            .select("host", ((F.col("_share") >= share) & (F.col("host") != "")).alias("listed")))


def _probes(key: Column, level: int, n_bits: int) -> list[Column]:
    first, step = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(n_bits)) for seed in (level, -1 - level))
    return [F.pmod(first + step * i, F.lit(n_bits)) for i in range(PROBES)]


def _slice(key: Column, slices: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("slice"), key), F.lit(slices))


def _words(keys: DataFrame, level: int, n_bits: int, slices: int) -> DataFrame:
    """``slice, words``: the bits of each slice of the level as an array of 64-bit words."""
    bits = keys.select(_slice(F.col("host"), slices).alias("slice"),
                       F.explode(F.array(*_probes(F.col("host"), level, n_bits))).alias("bit")).select(
        "slice", F.expr("bit div 64").alias("word"),
        F.expr("shiftleft(1L, cast(bit % 64 as int))").alias("bits"))
    blank = keys.sparkSession.range(slices * (n_bits // 64)).select(
        F.expr(f"id div {n_bits // 64}").alias("slice"), (F.col("id") % (n_bits // 64)).alias("word"),
        F.lit(0).cast("long").alias("bits"))
    dense = bits.unionByName(blank).groupBy("slice", "word").agg(F.bit_or("bits").alias("bits"))
    return dense.groupBy("slice").agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))),
                                                  lambda entry: entry["bits"]).alias("words"))


class BloomCascade:
    """Exact membership of a corpus's own hosts in a list, as one SQL expression.

    ``hosts`` has unique ``host`` values and a boolean ``listed``. The bits of a level are
    proportional to the hosts that it stores, and no array of them exceeds ``MAX_FILTER_BITS``.
    """

    def __init__(self, hosts: DataFrame):
        self.levels: list[tuple[DataFrame, int, int]] = []
        hosts = cut_lineage(hosts)
        stored = hosts.where("listed")
        others = hosts.where("not listed")
        count = stored.count()
        while count:
            level = len(self.levels)
            slices = math.ceil(count * BITS_PER_KEY / MAX_FILTER_BITS)
            n_bits = 64 * math.ceil(count * BITS_PER_KEY / slices / 64)
            self.levels.append((cut_lineage(_words(stored, level, n_bits, slices)), n_bits, slices))
            # What this level lets through by mistake is what the next one has to store.
            stored, others = others.where(self._has(F.col("host"), level)), stored
            count = stored.count()

    def _has(self, key: Column, level: int) -> Column:
        words, n_bits, slices = self.levels[level]
        *others, bits = (words.where(F.col("slice") == i).select("words").scalar() for i in range(slices))
        if others:
            own = _slice(key, slices)
            cases = F.when(own == 0, others[0])
            for i, other in enumerate(others[1:], 1):
                cases = cases.when(own == i, other)
            bits = cases.otherwise(bits)
        return reduce(and_, [F.getbit(F.get(bits, F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")) == 1
                             for bit in _probes(key, level, n_bits)])

    def lists(self, key: Column) -> Column:
        """Whether the key is listed; exact for every host the cascade was built over."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._has(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, hosts: DataFrame,
               rules: tuple[UrlRule, ...] = DEFAULT_RULES) -> DataFrame:
    """Allow or block every page: by the longest fitting rule, else by the list of hosts.

    ``pages`` needs ``page_id`` and ``url``; ``hosts`` holds every host of ``pages`` with
    ``listed``. Returns ``page_id, host, path, rule, verdict, listed``, one row per page. A null
    URL or one without ``://`` has an empty host and path and is allowed, as no list can name it.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("listed", BloomCascade(hosts).lists(F.col("host")))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule["rule"].alias("rule"),
                         F.coalesce(rule["verdict"], by_list).alias("verdict"), "listed")

"""License detection by an ordered list of signatures, in Spark expressions only.

A text is reduced to its lower-case words. Every signature begins with a keyword, and patterns are tried
only where their keyword stands, on the few words that follow: most texts hold no keyword and cost no
more than splitting them. Where detections overlap, one that lies within another is dropped, as "GNU
General Public License" within "GNU General Public License version 2"; of two at the same place the
signature that comes first in the list stays.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import license_rules

#: Everything but ASCII digits, small letters and non-ASCII characters parts words.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words that a pattern may look at, its keyword included.
REACH = 16
#: How sure a kind of signature makes it that the license applies.
WEIGHTS = {"notice": 1.0, "identifier": 0.95, "name": 0.8, "hint": 0.4}


class Signature(NamedTuple):
    label: str
    weight: float
    pattern: str
    #: Always reported, also within a longer detection.
    is_base: bool = False

    @property
    def keyword(self) -> str:
        return re.match("[^ (]+", self.pattern)[0]


BASE = tuple(Signature(label, WEIGHTS["name"], words, True) for words, label in {
    "gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}.items())


def _parse(lines: str, kind: str) -> list[Signature]:
    entries = (line.split(": ", 1) for line in lines.strip().splitlines())
    return [Signature(label, WEIGHTS[kind], pattern) for label, pattern in entries]


def default_signatures() -> tuple[Signature, ...]:
    """Base signatures, then full notices, identifiers, names and hints."""
    short = [Signature(name, WEIGHTS["identifier"], "spdx license identifier " + name.replace("-", " ").replace(".", " "))
             for name in license_rules.SHORT_IDS.split()]
    return (*BASE, *_parse(license_rules.NOTICES, "notice"), *short, *_parse(license_rules.NAMES, "name"),
            *_parse(license_rules.HINTS, "hint"))


def _by_keyword(signatures: tuple[Signature, ...]) -> Column:
    """A constant map from keyword to its signatures, each with its place in the list."""
    groups: dict[str, list[Column]] = {}
    for place, signature in enumerate(signatures):
        groups.setdefault(signature.keyword, []).append(F.struct(
            F.lit(place).alias("place"), F.lit(signature.label).alias("label"), F.lit(signature.weight).alias("weight"),
            F.lit(signature.is_base).alias("is_base"), F.lit(f"^{signature.pattern}(?![^ ])").alias("pattern")))
    return F.map_from_arrays(F.array(*map(F.lit, groups)), F.array(*[F.array(*group) for group in groups.values()]))


def words_of(text: Column) -> Column:
    """The lower-case words of a text (only A to Z change their case); null has none."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), capitals, capitals.lower()), NO_WORD), "")


def _detections(words: Column, signatures: tuple[Signature, ...]) -> Column:
    """All places where a signature fits: ``start, before_end, place, stop, label, weight, is_base``."""
    keywords, rules = sorted({signature.keyword for signature in signatures}), _by_keyword(signatures)
    hits = F.filter(F.transform(words, lambda word, at: F.struct(at.alias("at"), word.alias("word"))),
                    lambda hit: hit["word"].isin(keywords))

    def fits(hit: Column) -> Column:
        window = F.array_join(F.slice(words, hit["at"] + 1, REACH), " ")

        def fit(rule: Column) -> Column:
            found = F.call_function("regexp_extract", window, rule["pattern"], F.lit(0))
            size = F.when(found == "", 0).otherwise(F.length(found) - F.length(F.replace(found, F.lit(" "), F.lit(""))) + 1)
            return F.struct(hit["at"].alias("start"), (-size).alias("minus_size"), rule["place"].alias("place"),
                            (hit["at"] + size).alias("stop"), rule["label"].alias("label"),
                            rule["weight"].alias("weight"), rule["is_base"].alias("is_base"))

        return F.filter(F.transform(F.try_element_at(rules, hit["word"]), fit), lambda found: found["minus_size"] < 0)

    found = F.array_sort(F.flatten(F.transform(hits, fits)))
    return F.when(F.arrays_overlap(words, F.array(*map(F.lit, keywords))), found)


def _resolve(found: Column) -> Column:
    """The labels and the highest weight of detections that lie in no other one.

    They are sorted by start, longer ones first, so one that ends no later than any before it lies within
    that one. A single pass keeps only the furthest end and the labels, however many there are.
    """
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def step(state: Column, one: Column) -> Column:
        stays = (one["stop"] > state["end"]) | one["is_base"]
        new = stays & ~F.array_contains(state["labels"], one["label"])
        return F.struct(F.greatest(state["end"], one["stop"]).alias("end"),
                        F.when(new, F.array_append(state["labels"], one["label"])).otherwise(state["labels"]).alias("labels"),
                        F.when(stays, F.greatest(state["score"], one["weight"])).otherwise(state["score"]).alias("score"))

    return F.aggregate(found, start, step)


def find_licenses(docs: DataFrame, signatures: tuple[Signature, ...] | None = None) -> DataFrame:
    """The licenses that each document names or grants, one row per row of ``docs``.

    Returns ``doc_id, n_words, base_places, base_labels, labels, score``: the first words (from 0) of all
    base signatures in ascending order, their labels and all labels by name, and how sure the surest
    detection is, from 0 to 1. Null and empty texts, and those without a signature, have empty arrays and a score of
    0. Whole texts are read, however long; the work grows in line with their words. Repeated rows are judged
    alike, an empty table gives none, and columns other than ``doc_id`` and ``text`` are not looked at.
    """
    signatures = default_signatures() if signatures is None else signatures
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    found = words.select("doc_id", F.size("words").cast("long").alias("n_words"),
                         F.coalesce(_detections(F.col("words"), signatures), F.array()).alias("found"))
    solved = found.withColumn("solved", _resolve(F.col("found")))
    base = F.filter("found", lambda one: one["is_base"])
    return solved.select("doc_id", "n_words", base["start"].alias("base_places"),
                         F.array_sort(F.array_distinct(base["label"])).alias("base_labels"),
                         F.array_sort("solved.labels").alias("labels"), F.col("solved.score").alias("score"))

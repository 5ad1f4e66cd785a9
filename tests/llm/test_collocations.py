"""Phrase counts and scores against counting every phrase in memory. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import collocations, queries

SCHEMA = "doc_id long, lang string, text string, count long"


def _texts(rows: int) -> list[tuple]:
    dice = random.Random(1)
    words = ["New", "york", "city", "the", "of", "a\x01", "é", "hall", "#", "b"]
    marks = [" ", " ", " ", " ", "\t", "  ", ", ", ".\n", "!"]
    texts = ["".join(dice.choice(words) + dice.choice(marks) for _ in range(60)) for _ in range(rows)]
    texts += ["new york city hall"] * 40 + ["spam " * 300, "", None, ".", "z" * 9000]
    return [(i, (None, "en", "de")[i % 3], text, 1) for i, text in enumerate(texts)]


def _expected(rows, least: int, top: int):
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        frequent = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        inner = {longer[i:i + k] for longer, a in frequent.items() for k in range(2, len(longer))
                 for i in range(len(longer) - k + 1) if a >= count[longer[i:i + k]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inner:
                parts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("least, top, block", [(5, 2000, 1000), (20, 7, 1_000_000)])
def test_collocations(spark, monkeypatch, least, top, block):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block)
    monkeypatch.setattr(collocations, "COUNTED_WORDS", 3 * block)
    monkeypatch.setattr(collocations, "RANGE_WORDS", max(1, block // 1000))
    rows = _texts(120)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(tuple(r) for r in collocations.collocations(docs, least, top).collect()) == _expected(rows, least, top)


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    everything = spark.sparkContext.broadcast(np.full((1 << collocations.FILTER_BITS) // 8, 255, np.uint8))
    monkeypatch.setattr(collocations, "_frequent_hashes", lambda *_: everything)
    rows = _texts(60)
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in collocations.collocations(docs, 5, 50).collect()) == _expected(rows, 5, 50)


def test_scores_of_huge_counts_are_exact(spark):
    a = l = r = 3_000_000_019
    row = spark.createDataFrame([(a, l, r, 10 ** 15 + 7)], "a long, l long, r long, n long")
    assert row.select(collocations.attraction()).first()[0] == 1000 * a * (10 ** 15 + 7) // (l * r)


def test_empty_and_query(spark, tmp_path):
    docs = spark.createDataFrame(_texts(300), SCHEMA)
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs.withColumn("text", F.lit(None).cast("string"))).count() == 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.phrase_collocations(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == _expected(_texts(300), 100, 2000) and len(found) > 3

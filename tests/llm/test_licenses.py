"""License signatures against plain searches, and how overlapping ones are resolved. Texts are made up."""

from __future__ import annotations

import re

import pytest

from shelfwise.llm import licenses, queries

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def _words(text: str | None) -> list[str]:
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text: str | None) -> tuple:
    """Base places and labels, and the labels of all detections that lie in no other, by brute force."""
    words, found = _words(text), []
    for place, rule in enumerate(licenses.default_signatures()):
        for at in range(len(words)):
            window = " ".join(words[at:at + licenses.REACH])
            if match := re.match(rf"{rule.pattern}(?![^ ])", window):
                found.append((at, -len(match[0].split(" ")), place, rule))
    found.sort(key=lambda one: one[:3])
    labels = {rule.label for at, size, place, rule in found if rule.is_base or not any(
        a <= at and a - s >= at - size and (a, s, p) < (at, size, place) for a, s, p, _ in found)}
    base = [(at, rule.label) for at, _, _, rule in found if rule.is_base]
    return len(words), [at for at, _ in base], sorted({label for _, label in base}), sorted(labels)


TEXTS = [
    None, "", "no word of it", "The GNU General Public License, version 2 or later", "MIT License. mit-license; MIT LICENSE",
    "CC BY-SA 4.0 and cc/by", "https://creativecommons.org/licenses/by-nc/4.0/", "SPDX-License-Identifier: Apache-2.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy", "gnu general public licenses", "Wir gehen mit",
    "Neither the name of the Example University nor the names of its contributors may", "ends with apache license",
    "Licensed under the Apache License, Version 2.0 (the \"License\")", "é mit license mit license", "all rights reserved " * 300,
    "apache license " * 40, "word " * 30_000 + "mit license",
]


def test_licenses(spark):
    rows = [(i, text, 1, 2) for i, text in enumerate(TEXTS)] + [(None, "mit license", 1, 2), (4, TEXTS[4], 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words int, found int")
    got = licenses.find_licenses(docs).collect()
    assert len(got) == len(rows)
    texts = {i: text for i, text, _, _ in rows}
    for r in got:
        expected = _expected(texts[r["doc_id"]])
        assert (r["n_words"], r["base_places"], r["base_labels"], r["labels"]) == expected, texts[r["doc_id"]]
        assert (r["score"] > 0) == bool(r["labels"]) and r["score"] <= 1
    assert licenses.find_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("GNU General Public License version 3", ["gpl", "gpl-3.0"]), ("gnu lesser general public license v2.1", ["lgpl-2.1"]),
    ("Creative Commons Attribution-ShareAlike", ["cc-by-sa"]), ("Mozilla Public License 2.0; Apache 2.0 license", ["apache-2.0", "mpl-2.0"])])
def test_the_longest_signature_counts(spark, text, labels):
    assert licenses.find_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()["labels"] == labels


def test_no_python_worker(spark):
    docs = spark.range(9).selectExpr("id as doc_id", "'mit license' as text")
    plan = licenses.find_licenses(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_signatures_can_be_found():
    rules = licenses.default_signatures()
    assert len(rules) > 250 and all(re.fullmatch(r"[a-z0-9]+", rule.keyword) for rule in rules)


def test_query_over_a_table(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in queries.document_licenses(spark, str(tmp_path)).collect():
        n_words, places, base, labels = _expected(TEXTS[r["doc_id"]])
        assert tuple(r)[1:7] == (n_words, len(places), places[0] if places else None, places[-1] if places else None,
                                 ",".join(base), ",".join(labels))

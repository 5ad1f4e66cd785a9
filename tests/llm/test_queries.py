"""The queries over a folder of tables, whole results against plain versions of what they state.

All texts, addresses and credentials are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import language, quality_model, queries
from shelfwise.llm.quality_rules import Text
from tests.llm.conftest import words


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    """``documents`` with secrets in every third text, and ``pages``."""
    path = str(tmp_path_factory.mktemp("tables"))
    dice = random.Random(11)
    bits = ["password: hunter22", "API-KEY=", "api_key='abc", "token = short secret=longer/1", "AKIA" + "A1" * 8, "AKIA" + "Z" * 15,
            "0123456789abcdef" * 2, "ABCDEF0123456789" * 2, "passwd:secret=password=abcdef", "é", "\n\n", "user=anna", "Ü"]
    rows = [(200 + i, "".join(dice.choice(bits) + dice.choice([" ", "", "\n", "x"]) for _ in range(12)), "en", "b", 1, 1, "p")
            for i in range(150)]
    docs.unionByName(docs.sparkSession.createDataFrame(rows, docs.schema)).write.parquet(f"{path}/documents.parquet")
    hosts = ["example.org", "A.Example.ORG", "xexample.org", "org", "shop.com", "com", "fr.com", "x.net", "", "y.net:80"]
    paths = ["", "/", "/es", "/es/", "/es/a", "/en/1", "/en/12", "/fr/", "/de/x", "/de", "/fr/de/"]
    urls = [dice.choice(["http://", "ftp://", "", "a://b/://"]) + dice.choice(hosts) + dice.choice(paths)
            + dice.choice(["", "?q=/es/", "#x", "?a://b"]) for _ in range(600)]
    pages = [(i, url, "x" * dice.choice([10, 3000])) for i, url in enumerate([None, *urls])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


RULES = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block",
         ("com", "/fr/"): "allow", ("com", "/de/"): "block"}


def test_url_verdicts(spark, folder):
    thin, found = defaultdict(list), {}
    for r in spark.read.parquet(f"{folder}/pages.parquet").collect():
        rest = (r["url"] or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [rule for rule in RULES if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])]
        found[r["page_id"]] = (host, path, max(fitting, key=lambda rule: len("".join(rule)), default=None))
        thin[host].append(len(r["html"]) < 1500)
    for r in queries.url_verdicts(spark, folder).collect():
        host, path, rule = found.pop(r["page_id"])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule and "".join(rule))
        if rule:
            assert r["verdict"] == RULES[rule]
        elif not host:
            assert r["verdict"] == "allow"
    assert not found


def _plain_secrets(text: str) -> list[tuple[int, int, int]]:
    names = ["password", "passwd", "secret", "token", "apikey", "api_key"]
    value = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")
    spans, at = [], 0
    while at < len(text):
        end = None
        for name in names:
            if text[at:at + len(name)].lower() != name:
                continue
            i = at + len(name)
            i += text[i:i + 1] in ("'", '"') and text[i:i + 1] != ""
            while text[i:i + 1] == " ":
                i += 1
            if text[i:i + 1] not in (":", "="):
                continue
            i += 1
            while text[i:i + 1] == " ":
                i += 1
            i += text[i:i + 1] in ("'", '"') and text[i:i + 1] != ""
            end = i
            while text[end:end + 1] in value and end < len(text):
                end += 1
            if end == i:
                end = None
                continue
            if end - i >= 6:
                spans.append((at, 0, end))
            break
        at = end or at + 1
    for kind, start, letters, least in ((1, "AKIA", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 20), (2, "", "0123456789abcdef", 24)):
        at = 0
        while at < len(text):
            end = at + len(start)
            if text[at:end] == start:
                while end < len(text) and text[end] in letters:
                    end += 1
            if text[at:at + len(start)] == start and end > at + len(start):
                if end - at >= least:
                    spans.append((at, kind, end))
                at = end
            else:
                at += 1
    return sorted(spans)


def test_document_secrets(spark, folder):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    some = 0
    for r in queries.document_secrets(spark, folder).collect():
        spans = _plain_secrets(texts.pop(r["doc_id"]))
        listed = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in spans]
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[1] == kind for s in spans) for kind in range(3)]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(","))
        some += bool(listed)
    assert not texts and some > 100


def test_sources_come_near_their_targets(spark, tmp_path):
    dice = random.Random(3)
    rows = [(i, words(i, dice.randint(1, 60)), dice.choice(["a", "b", "b", "b", "c", None])) for i in range(3000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    mix = queries.source_mix(spark, str(tmp_path))
    assert mix.where("taken > 2 * size or taken < 0").isEmpty() and mix.count() == 3000
    for r in mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.min("target").alias("target"),
                                       F.sum("size").alias("size"), F.min("source_size").alias("stated")).collect():
        assert r["size"] == r["stated"] and abs(r["taken"] - r["target"]) <= 0.01 * r["target"] + 60


def test_language_scores_are_the_average_of_their_subwords(docs):
    model = language.train(language.training_sample(docs))
    for r in language.identify_languages(docs.where("doc_id < 12"), model).join(docs.select("doc_id", "text"), "doc_id").collect():
        rows = [int(row) for part in language.subwords(r["text"]) for row in part]
        logits = [sum(model.table[row][i] for row in rows) / len(rows) + model.bias[i] for i in range(len(model.languages))]
        powers = [math.exp(x / model.temperature) for x in logits]
        best = max(range(len(powers)), key=powers.__getitem__)
        assert r["lang_pred"] == model.languages[best]
        assert r["score"] == pytest.approx(powers[best] / sum(powers))


def test_quality_scores_are_sums_of_table_entries(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    model = quality_model.train_on(docs, labels)
    assert model.pairs

    def bin_of(value: float, cuts) -> int:
        return sum(cut < value for cut in cuts)

    for r in quality_model.score_quality(docs, model).join(docs.select("doc_id", "text"), "doc_id").collect():
        values = quality_model.describe((r["text"] or "").encode())
        total = model.start + sum(table[bin_of(x, cuts)] for x, cuts, table in zip(values, model.edges, model.tables, strict=True))
        total += sum(table[bin_of(values[i], model.pair_edges[i])][bin_of(values[j], model.pair_edges[j])]
                     for (i, j), table in model.pairs.items())
        assert r["score"] == pytest.approx(1 / (1 + math.exp(-total)))
    assert quality_model.describe(None) == quality_model.describe(b" ") and Text(None).n_words == 0

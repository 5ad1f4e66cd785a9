"""URL filter, secret scan, quality rules and source mix against plain versions of their rules."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import mixing, quality_rules, secret_scan, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_url_filter(spark, monkeypatch):
    urls = [None, "", "no scheme", "https://A.Example.org/es/1", "http://example.org/en/12?q#f", "http://x.org",
            "http://x.org/a", "http://shop.com/de/1", "http://com/fr/2", "http://xcom/fr/2", "a://b?c://d/e"]
    urls += [f"http://h{i}.net/p" for i in range(300)]
    pages = spark.createDataFrame([(i, url, "x" * (10 if i % 3 else 2000)) for i, url in enumerate(urls)],
                                  "page_id long, url string, html string")
    hosts = url_filter.thin_hosts(pages.select(url_filter.url_host(F.col("url")).alias("host"), "html"), 1000, 0.5)
    listed = {r["host"] for r in hosts.where("listed").collect()}
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, hosts).collect()}
    rules = {3: "example.org/es/", 4: "example.org/en/1", 6: "org/", 7: "com/de/", 8: "com/fr/"}
    assert {i: r["rule"] for i, r in got.items() if r["rule"]} == rules
    assert (got[3]["host"], got[4]["path"], got[10]["host"], got[10]["path"]) == ("a.example.org", "/en/12", "b", "")
    assert [got[i]["verdict"] for i in (0, 1, 2, 3, 4, 6, 7, 8)] == ["allow"] * 3 + ["block"] * 2 + ["allow", "block", "allow"]
    assert {r["host"] for r in got.values() if r["listed"]} == listed and len(listed) > 100
    monkeypatch.setattr(url_filter, "MAX_FILTER_BITS", 64)  # too long a list is split, and still not joined
    split = url_filter.judge_urls(pages, hosts)
    assert {tuple(r) for r in split.collect()} == {tuple(r) for r in got.values()}
    assert "Join" not in split._jdf.queryExecution().toString()
    assert url_filter.judge_urls(pages.limit(0), hosts.limit(0)).count() == 0


# The credentials below are made up for this test.
KEY = "AKIA" + "Q" * 16
TOKEN = "Zk8Qw3Lm9Xp2" * 25


@pytest.mark.parametrize("text, spans", [
    (None, ""), ("", ""), ("API_KEY = 'abc123' token:short", "assign:0:17"),
    ("secret: token: abcdefgh", ""), (f"é {KEY}", "access:2:22"), ("f" * 24 + " " + "f" * 23, "hex:0:24"),
    # A random string alone means nothing; beside a user name it is reported, unless far away.
    ("Zk8Qw3Lm9Xp2Rt7V", ""), ("user=anna Zk8Qw3Lm9Xp2Rt7V", "identifier:5:9,credential:10:26"),
    ("user=anna" + " x" * 300 + " Zk8Qw3Lm9Xp2Rt7V", ""), ("user=anna\n\nZk8Qw3Lm9Xp2Rt7V", ""),
    ("https://db.example/x password=hunter22", "endpoint:0:20,assign:21:38"),
    (f"https://db.example/{'x' * 600} password=hunter22", "endpoint:0:619,assign:620:637"),
    # A long one is reported whole if it begins or ends at most 200 characters away.
    (f"user=anna {TOKEN}", "identifier:5:9,credential:10:310"), (f"{TOKEN} user=anna", "credential:0:300,identifier:306:310"),
    ("user=anna" + " " * 200 + TOKEN, "identifier:5:9,credential:209:509"), ("user=anna" + " " * 201 + TOKEN, ""),
    (TOKEN + " " * 195 + "user=anna", "credential:0:300,identifier:500:504"), (TOKEN + " " * 196 + "user=anna", ""),
    # Secrets inside an address, with any number of user names beside them.
    *((f"https://db.example/x?{'user=anna&' * n}k=Zk8Qw3Lm9Xp2Rt7V user=anna",
       ",".join(["endpoint:0:{}".format(39 + 10 * n), *(f"identifier:{26 + 10 * i}:{30 + 10 * i}" for i in range(n)),
                 f"credential:{23 + 10 * n}:{39 + 10 * n}", f"identifier:{45 + 10 * n}:{49 + 10 * n}"])) for n in range(5)),
    ("https://anna:Zk8Qw3Lm9Xp2Rt7V@db.example/x", "endpoint:0:42,identifier:8:12,credential:13:29"),
])
def test_secret_spans(text, spans):
    assert ",".join(map(str, secret_scan.all_spans(text)[1])) == spans


def test_secrets_are_masked_and_nothing_else(spark, docs, no_docs, texts):
    assert secret_scan.mask("a password=hunter22 b") == "a <assign> b"
    assert secret_scan.mask(f"user=anna {TOKEN} b") == "user=<identifier> <credential> b"
    assert secret_scan.mask("https://anna:Zk8Qw3Lm9Xp2Rt7V@db.example/x") == "https://<identifier>:<credential>@db.example/x"
    rows = secret_scan.mask_secrets(docs)
    assert {r["doc_id"]: r["text"] for r in rows.collect()} == texts and rows.schema == docs.schema
    assert secret_scan.find_secrets(docs).where("spans = ''").count() == len(texts)
    assert secret_scan.find_secrets(no_docs).count() == 0


def test_quality_counts_and_verdicts(docs, no_docs, texts):
    got = {r["doc_id"]: r for r in quality_rules.quality_report(docs).collect()}
    for i, text in texts.items():
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, run in enumerate(runs) if Counter(runs)[run] > 1 for j in range(8)} if len(words) < 999 else set()
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                    len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i])[1:6] == expected
        assert got[i]["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert all(got[i]["kept"] for i in range(40)) and not got[109]["kept"] and not got[106]["kept"]
    kept = quality_rules.keep_good(docs)
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if r["kept"]} and kept.schema == docs.schema
    assert quality_rules.keep_good(no_docs).count() == quality_rules.quality_report(no_docs).count() == 0


@pytest.mark.parametrize("word, odd", [
    ("我们今天在图书馆里读了一本关于历史的书。", False), ("わたしたちはきょうとしょかんでほんをよみました。", False),
    ("วันนี้เราอ่านหนังสือประวัติศาสตร์ที่ห้องสมุด", False), ("abcdefghijklmnopqrst", True), ("12345678901234567890", True),
    ("слово", False), ("словословословослово", True), ("书", True)])
def test_long_words_are_odd_only_where_spaces_part_them(word, odd):
    assert quality_rules.odd_word_length(quality_rules.Text(" ".join([word] * 30).encode())) == odd


@pytest.mark.parametrize("line, good", [
    ("我们今天在图书馆里读了一本关于历史的书。", {3, 15}), ("わたしたちはきょうとしょかんでほんをよみました。", {3, 15}),
    ("วันนี้เราอ่านหนังสือประวัติศาสตร์", {3, 15}), ("short text", {15})])
def test_few_words_in_any_script(spark, line, good):
    """Lines that differ in a number only, so that no other rule has a say."""
    rows = [(n, "\n".join(f"{line}{i}" for i in range(n))) for n in (1, 3, 15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r["doc_id"] for r in quality_rules.keep_good(docs).collect()}
    assert kept == good
    assert quality_rules.quality_report(docs).where("base_failed != (n_words < 20)").count() == 0


def test_source_mix(docs, no_docs, texts, monkeypatch):
    monkeypatch.setattr(mixing, "PART_ROWS", 4)  # several parts and passes
    rows = mixing.mix_sources(docs).collect()
    sizes = {i: len(WORD.findall(text or "")) for i, text in texts.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    total = {s: sum(r["size"] for r in rows if r["source"] == s) for s in ("a", "b", "c", None)}
    open_sources, left, targets = dict(zip(total, (5, 2, 1, 5), strict=True)), 1.5 * sum(total.values()), {}
    while full := [s for s, w in open_sources.items() if left * w / sum(open_sources.values()) > 2 * total[s]]:
        for s in full:
            targets[s] = 2 * total[s]
            open_sources.pop(s)
        left = 1.5 * sum(total.values()) - sum(targets.values())
    targets |= {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
    for source in total:
        mine = [r for r in rows if r["source"] == source]
        assert mine[0]["target"] == pytest.approx(targets[source])
        assert all(0 <= r["copies"] <= 2 for r in mine)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    taken = mixing.take_mix(docs)
    assert Counter(r["doc_id"] for r in taken.collect()) == {r["doc_id"]: r["copies"] for r in rows if r["copies"]}
    assert taken.columns == docs.columns and mixing.mix_sources(no_docs).count() == 0


def test_rows_without_an_id_are_dealt_to_several_parts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PART_ROWS", 20)
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 30)
    plain = mixing._decide

    def bounded(seed):
        decide = plain(seed)

        def run(rows):
            assert len(rows) <= 60
            return decide(rows)
        return run

    monkeypatch.setattr(mixing, "_decide", bounded)
    rows = [(None, "a", "one two" if i % 2 else "word " * i) for i in range(400)] + [(1, "b", "x y z")] * 100
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == 500
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))

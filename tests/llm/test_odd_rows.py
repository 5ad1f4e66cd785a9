"""Repeated rows, rows without an id and null columns, for every operator. All texts are made up."""

from __future__ import annotations

import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import (
    language,
    mixing,
    neighbours,
    packing,
    quality_model,
    quality_rules,
    secret_scan,
    simhash,
    token_files,
    url_filter,
)
from tests.llm.conftest import SCHEMA, words

LARGE_ID = 2 ** 60 + 1  # more digits than a double holds


@pytest.fixture(scope="module")
def odd(spark):
    texts = [(LARGE_ID, words(1, 60)), (LARGE_ID, words(1, 60)), (3, words(3, 80)), (3, words(4, 90)),
             (None, words(5, 70)), (None, words(1, 60)), (None, None), (7, None)]
    rows = [(i, text, None, None, None, None, None) for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


def _ids(rows) -> Counter:
    return Counter(r["doc_id"] for r in rows.collect())


def test_one_row_per_document_row(spark, odd):
    folder = f"{tempfile.mkdtemp(prefix='tokens-')}/files"
    token_files.write_token_files(odd, folder)
    labels = spark.createDataFrame([(3, 1), (3, None), (None, 1), (LARGE_ID, 0)], "doc_id long, label int")
    for found in (quality_rules.quality_report(odd), secret_scan.find_secrets(odd), secret_scan.mask_secrets(odd),
                  simhash.near_duplicates(odd), mixing.mix_sources(odd), packing.pack_documents(odd, 4096).where("start = 0"),
                  token_files.read_token_files(spark, folder),
                  language.identify_languages(odd, language.train(language.training_sample(odd))),
                  quality_model.score_quality(odd, quality_model.train_on(odd, labels))):
        assert _ids(found) == _ids(odd)


def test_stages_choose_among_rows_not_ids(odd):
    assert _ids(quality_rules.keep_good(odd)) == {LARGE_ID: 2, 3: 2, None: 2}
    # Of the three copies one stays, of the two texts without words that with an id.
    assert _ids(simhash.keep_one_of_each(odd)) == {LARGE_ID: 1, 3: 2, None: 1, 7: 1}
    copies = Counter()
    for r in mixing.mix_sources(odd).collect():
        copies[r["doc_id"]] += r["copies"]
    assert _ids(mixing.take_mix(odd)) == {i: n for i, n in copies.items() if n}


def test_vectors_and_pages(spark):
    dice = np.random.default_rng(1)
    rows = [(i, dice.normal(size=4).tolist()) for i in (0, 0, 1, 2, LARGE_ID, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 2).collect()
    assert sorted(r["vec_id"] for r in found) == [0, 0, 1, LARGE_ID]
    pages = spark.createDataFrame([(None, None, None), (1, "http://a.net", None), (1, "http://a.net", None)],
                                  "page_id long, url string, html string")
    hosts = url_filter.thin_hosts(pages.select(url_filter.url_host(F.col("url")).alias("host"), "html"), 9, 0.5)
    assert Counter(r["verdict"] for r in url_filter.judge_urls(pages, hosts).collect()) == {"allow": 1, "block": 2}

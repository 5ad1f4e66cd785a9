"""What travels through shuffles: row addresses instead of payloads, founders' places instead of captions."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import freshness, variants
from shelfwise.plans import listings
from shelfwise.plans.inputs import catalog_of, responses_of
from shelfwise.sources.landed import decode_responses, first_copies, usable
from tests.test_large_and_late import _page, _responses


def _shuffled(df) -> list[str]:
    """The columns that each shuffle of a plan carries, without those of any nested subplan."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    nodes = [re.sub(r"^[\s:+*|-]*(\(\d+\) )?", "", line) for line in plan]
    return [nodes[i + 1] for i, node in enumerate(nodes) if node.startswith("Exchange")]


@pytest.mark.parametrize("kind", ["listing", "detail", "sku", "recheck"])
def test_copies_are_dropped_without_shuffling_payloads(spark, data_root, kind):
    responses = responses_of(spark, f"{data_root}/sf0.01").where(F.col("kind") == kind)
    decoded = decode_responses(responses, kind)
    shuffles = _shuffled(decoded)
    assert shuffles and not any("body" in node or "doc" in node for node in shuffles)
    got = sorted(r["seq"] for r in decoded.select("seq").collect())
    assert got == sorted(r["seq"] for r in responses.select("seq").distinct().collect())
    assert len(got) <= responses.count()


def test_copies_without_files_and_within_one_file(spark):
    rows = _responses(spark, [_page(1, "a", "A"), _page(1, "a", "A"), _page(2, "b", "B")])
    assert sorted(r["seq"] for r in first_copies(rows).collect()) == [1, 2]
    folder = tempfile.mkdtemp(prefix="copies-")
    for _ in range(2):
        rows.coalesce(1).write.mode("append").parquet(folder)
    assert sorted(r["seq"] for r in first_copies(spark.read.parquet(folder)).collect()) == [1, 2]


def test_founders_are_chosen_by_place(spark, data_root):
    folder = f"{data_root}/sf0.001"
    entries = listings.listing_entries(responses_of(spark, folder))
    catalog = catalog_of(spark, folder)
    groups = variants.variant_groups(entries, catalog.product, catalog.product_category)
    plan = variants.group_variants(entries, catalog.product, catalog.product_category)
    for df in (groups, plan):
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        assert not [line for line in lines if "Aggregate" in line and re.search("item_caption|medium_images", line)]
    assert usable(responses_of(spark, folder), "listing").count() > 0


@pytest.mark.parametrize("offset", [0, 990, 1995, 5000])
def test_a_deep_page_reads_its_own_range(spark, offset):
    ids = spark.range(2000).select(F.format_string("market_%05d", "id").alias("id"))
    page = freshness.stale_page(ids, 20, offset)
    assert [tuple(r) for r in page.collect()] == [(i, f"market_{i:05d}") for i in range(offset, min(2000, offset + 20))]
    pushed = page._jdf.queryExecution().executedPlan().toString()
    assert "_part" in pushed or offset == 5000

"""Estimates against their exact counterparts, and job results against the queries they apply.

The exact counterparts (stale counts, subtree counts, SKU offers) are themselves checked
elsewhere against reference SQL or a brute-force version, so these tests tie the estimates and
the jobs to already verified answers.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import catalog, jobs, listings, products, runs
from shelfwise.plans.inputs import catalog_of

SCALES = ["sf0.01", "odd"]


def _within(estimate: float, exact: int, tolerance: float = 0.02) -> bool:
    if exact == 0:
        return estimate == 0
    return abs(estimate - exact) <= tolerance * exact


@pytest.mark.parametrize("scale", SCALES)
def test_approx_stale_counts(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = catalog.stale_counts(spark, folder).first()
    approx = catalog.approx_stale_counts(spark, folder).first()
    assert approx["link_rows"] == exact["link_rows"]
    assert _within(approx["products_estimate"], exact["products"])


@pytest.mark.parametrize("scale", SCALES)
def test_approx_category_product_counts(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    tops = {r["id"] for r in catalog_of(spark, folder).category
            .filter(F.col("level") == 1).select("id").collect()}
    exact = {r["category_id"]: r["products"]
             for r in catalog.category_subtree_counts(spark, folder).collect()
             if r["category_id"] in tops and r["products"] > 0}
    approx = {r["category_id"]: r["products_estimate"]
              for r in catalog.approx_category_product_counts(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(_within(approx[k], exact[k]) for k in exact)


@pytest.mark.parametrize("scale", SCALES)
def test_apparel_job_keeps_other_offers_and_applies_sku_offers(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    stored = catalog_of(spark, folder).offer
    fresh = products.sku_offers(spark, folder)
    expected = {tuple(r) for r in stored.join(fresh.select("id"), "id", "left_anti")
                .unionByName(fresh.select(*stored.columns)).collect()}
    got = [tuple(r) for r in runs.apparel_product_ingest_job(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_refresh_runs_every_job_in_dependency_order(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = runs.catalog_refresh_run(spark, folder).collect()
    assert [r["job"] for r in rows] == list(jobs.REFRESH_ORDER)
    assert [r["version"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(r["categories"] > 0 and r["offers"] > 0 for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_variant_group_sizes_count_grouped_offers(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    expected = Counter((r["category_id"], r["product_id"])
                       for r in listings.group_variants(spark, folder).collect())
    rows = listings.variant_group_sizes(spark, folder).collect()
    assert {(r["category_id"], r["product_id"]): r["offers"] for r in rows} == dict(expected)
    assert [r["offers"] for r in rows] == sorted((r["offers"] for r in rows), reverse=True)

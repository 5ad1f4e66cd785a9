"""The versioned catalog store, and the partitioned layout of landed responses."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import jobs, listings
from shelfwise.plans.inputs import responses_of
from shelfwise.session import new_run_dir, shared_dir
from shelfwise.sources.landed import decode_responses, write_responses


@pytest.fixture()
def store(spark, data_root):
    return jobs.open_store(spark, new_run_dir(spark, "store-tests"), f"{data_root}/sf0.001")


def test_failed_commit_publishes_nothing(spark, store):
    before = store.latest()
    # The category rows fail while they are written, after the tag table has been written.
    failing = F.when(F.col("id").isNotNull(), F.raise_error(F.lit("failed on purpose")))
    broken = before.category.withColumn("name", failing.cast("string"))
    with pytest.raises(Exception):
        store.commit({"catalog_tag": before.tag, "catalog_category": broken})
    assert store.versions() == []
    assert store.latest().version == before.version
    assert store.latest().paths == before.paths


def test_unchanged_tables_are_not_copied_and_appends_add_a_folder(spark, store):
    base = store.latest()
    extra = base.pending.limit(3)
    version = store.commit({"catalog_tag": base.tag}, appended={"pending_tag_links": extra})
    assert version.version == 1
    assert version.paths["catalog_offer"] == base.paths["catalog_offer"]
    assert version.paths["catalog_tag"] != base.paths["catalog_tag"]
    folders = version.paths["pending_tag_links"].split(",")
    assert folders[0] == base.paths["pending_tag_links"] and len(folders) == 2
    assert store.latest().pending.count() == base.pending.count() + 3


def test_commits_number_versions_in_order(spark, store):
    base = store.latest()
    first = store.commit({"catalog_tag": base.tag}, meta={"job": "a"})
    second = store.commit({"catalog_tag": first.tag}, meta={"job": "b"})
    assert store.versions() == [1, 2]
    assert store.find("job", "a").version == 1
    assert second.version == store.latest().version == 2


def test_partitioned_landing_prunes_kinds_and_keeps_results(spark, data_root):
    flat = f"{data_root}/sf0.001"
    folder = new_run_dir(spark, "partitioned-landing")
    write_responses(responses_of(spark, flat), f"{folder}/responses.parquet")
    # The stored catalog tables are read from the same folder as the landed responses.
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(flat):
        if name.startswith(("catalog_", "pending_")):
            shutil.copy(f"{flat}/{name}", f"{folder}/{name}")
    plan = (decode_responses(responses_of(spark, folder), "listing")
            ._jdf.queryExecution().executedPlan().toString())
    assert "PartitionFilters: [isnotnull(site" in plan and "(kind" in plan
    expected = sorted(tuple(r) for r in listings.listing_offers(spark, flat).collect())
    assert sorted(tuple(r) for r in listings.listing_offers(spark, folder).collect()) == expected


def _lineage_tables(spark) -> set[str]:
    folder = f"{shared_dir(spark)}/shelfwise/lineage"
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_jobs_leave_no_lineage_tables_behind(spark, data_root, store):
    before = _lineage_tables(spark)
    version = jobs.run_job(store, "market_listing_ingest",
                           responses_of(spark, f"{data_root}/sf0.001"))
    assert _lineage_tables(spark) == before
    assert version.offer.count() > 0 and version.product_category.count() > 0

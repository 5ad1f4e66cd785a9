"""Properties that hold for any input: idempotent upserts, partition-independent results,
unique keys after a job, no new dangling references, and namespaced ids that round-trip."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions.keys import namespaced, native_id, site_of
from shelfwise.operators import apparel, merge, variants
from shelfwise.plans import catalog as catalog_plans
from shelfwise.plans import jobs, listings
from shelfwise.plans.inputs import catalog_of, responses_of
from shelfwise.schemas import CATALOG_TABLES, PRODUCT
from shelfwise.session import new_run_dir
from shelfwise.sources.landed import usable

SCALES = ["sf0.01", "odd"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_upserting_twice_equals_upserting_once(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = (apparel.detail_products(usable(responses_of(spark, folder), "detail"))
            .withColumn("modified_at", F.col("fetched_at")).withColumn("pos", F.lit(0)))
    cols = [c for c in PRODUCT.columns if c not in ("id", "is_active", "catch_copy")]
    latest = merge.latest_values(rows, ["id"], cols)
    defaults = {"is_active": F.lit(True)}
    once = merge.upsert_rows(catalog_of(spark, folder).product, latest, PRODUCT, defaults)
    twice = merge.upsert_rows(once, latest, PRODUCT, defaults)
    assert _rows(twice) == _rows(once)


@pytest.mark.parametrize("scale", SCALES)
def test_variant_grouping_does_not_depend_on_partitioning(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    stored = catalog_of(spark, folder)
    entries = listings.listing_entries(responses_of(spark, folder))
    results = [_rows(variants.group_variants(entries.repartition(n), stored.product,
                                             stored.product_category)) for n in (1, 7, 23)]
    assert results[0] == results[1] == results[2]


def test_keys_stay_unique_and_no_dangling_offer_is_added(spark, data_root):
    folder = f"{data_root}/odd"
    before = catalog_of(spark, folder)
    store = jobs.open_store(spark, new_run_dir(spark, "property-tests"), folder)
    after = jobs.run_job(store, "market_listing_ingest", responses_of(spark, folder))
    for spec in CATALOG_TABLES:
        if not spec.keys:
            continue
        table = after.table(spec.name)
        stored = before.table(spec.name)
        duplicates = table.groupBy(*spec.keys).count().filter(F.col("count") > 1).count()
        stored_duplicates = stored.groupBy(*spec.keys).count().filter(F.col("count") > 1).count()
        assert duplicates <= stored_duplicates, spec.name

    def dangling(cat):
        products = cat.product.select(F.col("id").alias("product_id"))
        return {r["id"] for r in cat.offer.join(products, "product_id", "left_anti").collect()}

    assert dangling(after) <= dangling(before)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=40))
def test_namespaced_ids_round_trip(spark, natives):
    df = spark.createDataFrame([(n,) for n in natives], "native string")
    out = df.select("native", namespaced("market", "native").alias("id")).select(
        "native", site_of("id").alias("site"), native_id("id", "market").alias("back"),
        native_id("id").alias("any_back"))
    for r in out.collect():
        assert r["site"] == "market"
        assert r["back"] == r["native"] and r["any_back"] == r["native"]


def test_namespace_keys_recover_native_ids(spark, data_root):
    rows = catalog_plans.namespace_keys(spark, f"{data_root}/sf0.01").collect()
    assert rows and all(f"{r['site']}_{r['native_id']}" == r["id"] for r in rows)

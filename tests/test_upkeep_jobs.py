"""Jobs that keep the stored catalog in order: their laws, and small made-up cases of each rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.changes import row_changes
from shelfwise.operators.retirement import reachable
from shelfwise.operators.withdrawal import listing_outcomes
from shelfwise.plans import jobs, runs
from shelfwise.plans.inputs import responses_of
from shelfwise.schemas import OFFER, PRODUCT, PRODUCT_CATEGORY, RESPONSES_DDL
from shelfwise.session import new_run_dir
from shelfwise.sources.catalog import Catalog


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", ["catalog_repair", "category_retirement"])
def test_second_run_changes_nothing(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    store = jobs.open_store(spark, new_run_dir(spark, name), folder, part_rows=200)
    responses, before = responses_of(spark, folder), store.latest()
    first, second = jobs.run_job(store, name, responses), jobs.run_job(store, name, responses)
    tables = ["catalog_category"] if name == "category_retirement" else [
        "catalog_product", "catalog_offer", "catalog_product_category", "catalog_offer_tag", "pending_tag_links"]
    assert any(_rows(before[table]) != _rows(first[table]) for table in tables)
    assert all(_rows(first[table]) == _rows(second[table]) for table in tables)
    if name == "catalog_repair":
        assert spark.read.parquet(second.paths["report"]).isEmpty()
        links = first.product_category
        assert links.count() == links.distinct().count()


def test_change_feed_leads_to_the_new_offers(spark, data_root):
    folder = f"{data_root}/sf0.001"
    feed = {row["id"]: row for row in runs.offer_change_feed_job(spark, folder).collect()}
    store = jobs.open_store(spark, new_run_dir(spark, "feed_test"), folder)
    before = {row["id"]: row for row in store.latest().offer.collect()}
    for name in ("market_listing_ingest", "apparel_product_ingest", "delist_products"):
        after = jobs.run_job(store, name, responses_of(spark, folder))
    state = dict(before)
    for key, row in feed.items():
        old = before.get(key)
        assert (old is None) == (row["change"] == "added")
        assert row["old_price"] == (old and old["site_price"])
        if row["change"] == "removed":
            del state[key]
            continue
        state[key] = tuple(row[column] for column in after.offer.columns)
        differing = [c for c in after.offer.columns if old and old[c] != row[c]]
        assert row["changed_columns"] == sorted(differing) and (differing or not old)
    assert {k: tuple(v) for k, v in state.items()} == {row["id"]: tuple(row) for row in after.offer.collect()}
    assert {row["change"] for row in feed.values()} == {"added", "removed", "changed"}


def test_delisting_reads_the_rechecks_once(spark):
    """Products, offers, images and links are changed from written ids, not from the responses again."""
    def recheck(seq, product, body):
        return seq, "market", "recheck", dt.datetime(2026, 1, 1), 200, {"product_id": product}, body

    # Made-up rechecks: a copy, a later answer that lists the product again, no product id, a broken body.
    rows = [recheck(1, "market_a", '{"Items": []}'), recheck(1, "market_a", '{"Items": []}'),
            recheck(2, "market_b", '{"Items": []}'), recheck(3, "market_b", '{"Items": [{"itemCode": "b"}]}'),
            recheck(4, None, '{"Items": []}'), recheck(5, "market_c", '{"Items"')]
    folder = new_run_dir(spark, "recheck_test")
    spark.createDataFrame(rows, RESPONSES_DDL).write.parquet(f"{folder}/responses.parquet")
    offers = spark.createDataFrame([(x, f"market_{x[0]}", x) for x in ("a1", "a2", "b1", "c1")],
                                   "id string, product_id string, item_code string")
    offers = offers.select(*[c if c in offers.columns else F.lit(None).cast(OFFER.schema[c].dataType).alias(c)
                             for c in OFFER.columns])
    catalog = Catalog(spark, {}).with_tables({"catalog_offer": offers})
    responses = responses_of(spark, folder)
    result = jobs.compute_delist_products(responses, catalog)
    assert _rows(result.output) == [("b1", "market_b"), ("c1", "market_c")]
    assert _rows(result.extra["delisted_ids"]) == [("market_a",)]
    assert len(result.changed) == 6
    for change in result.changed.values():
        assert change.keys.inputFiles() and not set(change.keys.inputFiles()) & set(responses.inputFiles())


def test_nulls_in_changes(spark):
    ddl = "id string, a int, b int"
    before = spark.createDataFrame([("same", None, 1), ("set", None, 1), ("gone", 3, 4)], ddl)
    after = spark.createDataFrame([("same", None, 1), ("set", 2, None), ("new", 5, None)], ddl)
    assert _rows(row_changes(before, after, "id", {"a": "old_a"})) == [
        ("gone", "removed", [], 3, 3, 4), ("new", "added", [], None, 5, None), ("set", "changed", ["a", "b"], None, 2, None)]


def test_reachable_ends_on_cycles(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("x", "y"), ("c", None)], "parent_id string, id string")
    roots = spark.createDataFrame([("a",), (None,)], "id string")
    assert _rows(reachable(roots, edges)) == [("a",), ("b",), ("c",)]


def test_only_complete_crawls_withdraw(spark):
    pages = spark.createDataFrame([
        ("full", 1, True, 0, 40, ["apparel_old"]),  # an earlier crawl
        ("full", 2, True, 0, 40, ["apparel_1"]), ("full", 3, True, 36, 99, []), ("full", 3, True, 36, 99, []),
        ("torn", 4, True, 0, 73, []), ("torn", 5, True, 72, 73, []), ("torn", 6, False, None, None, None),
        ("failed", 7, False, None, None, None)],
        "category_id string, seq long, usable boolean, position int, total int, ids array<string>")
    links = [("1", "torn"), ("old", "full"), ("old", "full"), ("old", "never indexed"), ("2", "full"), ("2", "torn"),
             ("3", "failed"), ("4", "never indexed"), ("off", "full")]
    product = spark.createDataFrame([(f"apparel_{i}", i != "off") for i in ("1", "old", "2", "3", "4", "off")],
                                    "id string, is_active boolean")
    links = spark.createDataFrame([(f"apparel_{p}", c) for p, c in links], PRODUCT_CATEGORY.schema)
    assert set(product.columns) < set(PRODUCT.columns)
    assert dict(_rows(listing_outcomes(pages, product, links))) == {
        "apparel_1": "listed", "apparel_old": "withdrawn", "apparel_2": "unchecked", "apparel_3": "unchecked",
        "apparel_4": "unchecked"}

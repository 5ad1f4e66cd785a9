"""Rules that small, tidy inputs can't break: long backlogs, deep trees, split and late feeds."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import freshness
from shelfwise.operators.hierarchy import category_ancestors
from shelfwise.plans import jobs, listings, maintenance, products
from shelfwise.schemas import RESPONSES_DDL
from shelfwise.sources.landed import write_responses
from shelfwise.streaming import ingest


def _responses(spark, rows):
    """Made-up responses: ``(seq, kind, meta, body)``."""
    site = {"listing": "market", "tag": "market", "detail": "apparel", "sku": "apparel"}
    at = dt.datetime(2026, 12, 20)
    return spark.createDataFrame([(seq, site[kind], kind, at, 200, meta, json.dumps(body))
                                  for seq, kind, meta, body in rows], RESPONSES_DDL)


def _page(seq, code, copy, **more):
    item = {"itemCode": code, "itemName": code, "shopCode": "s", "catchcopy": copy, "itemPrice": 5}
    return seq, "listing", {"category_id": "market_9", "page_num": "1"}, {
        "pageCount": 1, "Items": [item | more], "TagInformation": []}


@pytest.fixture()
def store(spark):
    return jobs.open_store(spark, tempfile.mkdtemp(prefix="store-"))


def test_positions_are_ranks_in_a_large_backlog(spark):
    rows = spark.range(200_000).select(
        F.concat(F.lit("market_"), F.md5(F.col("id").cast("string"))).alias("product_id"),
        F.lit("recheck").alias("kind"))
    path = f"{tempfile.mkdtemp(prefix='numbered-')}/out"
    freshness.number_in_order(rows, "product_id", 8).write.parquet(path)
    got = [r["product_id"] for r in spark.read.parquet(path).orderBy("position").collect()]
    assert got == sorted(got)
    assert spark.read.parquet(path).agg(F.count_distinct("position"), F.max("position")).first() == (
        200_000, 199_999)


def test_stale_cutoff_ignores_the_process_time_zone(spark):
    cutoff = freshness.cutoff_of(dt.datetime(2026, 12, 31))
    table = spark.createDataFrame(
        [("market_old", cutoff - dt.timedelta(seconds=1)), ("market_new", cutoff)],
        "id string, modified_at timestamp_ntz").withColumn("is_active", F.lit(True))
    before = os.environ.get("TZ")
    try:
        for zone in ("Asia/Tokyo", "UTC"):
            os.environ["TZ"] = zone
            time.tzset()
            assert [r["id"] for r in freshness._candidates(table, "market", cutoff).collect()] == ["market_old"]
    finally:
        os.environ.pop("TZ")
        if before:
            os.environ["TZ"] = before
        time.tzset()


def test_closure_of_a_deep_tree(spark):
    chain = spark.range(150).select(
        F.col("id").cast("string").alias("id"),
        F.when(F.col("id") > 0, (F.col("id") - 1).cast("string")).alias("parent_id"))
    assert category_ancestors(spark, chain).count() == 150 * 151 // 2


PAGES = [_page(1, "f", "A"), _page(2, "f", "B"), _page(3, "g", "A")]


@pytest.mark.parametrize("cuts", [[PAGES], [PAGES[:1], PAGES[1:]], [[page] for page in PAGES]])
def test_variants_do_not_depend_on_the_batches(spark, store, cuts):
    for number, rows in enumerate(cuts):
        ingest.apply_catalog_batch(store, _responses(spark, rows), number)
    got = {r["id"]: r["product_id"] for r in store.latest().offer.collect()}
    assert got == {"market_f": "market_f", "market_g": "market_f"}


def test_streams_keep_their_own_marks(spark, store):
    ingest.apply_catalog_batch(store, _responses(spark, [_page(5, "a", "A")]), 0, "one")
    ingest.apply_catalog_batch(store, _responses(spark, [_page(4, "b", "B")]), 0, "two")
    jobs.run_job(store, "tag_backfill", _responses(spark, [(9, "tag", {}, {"tagGroups": []})]))
    ingest.apply_catalog_batch(store, _responses(spark, [_page(5, "late", "C"), _page(6, "c", "C")]), 1, "one")
    ingest.apply_catalog_batch(store, _responses(spark, [_page(7, "replayed", "D")]), 1, "one")
    assert {r["id"] for r in store.latest().offer.collect()} == {"market_a", "market_b", "market_c"}


def test_stream_reads_the_partitioned_layout_and_releases_links_across_a_restart(spark, store):
    root = tempfile.mkdtemp(prefix="landing-")
    write_responses(_responses(spark, [_page(1, "x", "A", tagIds=[7, 8])]), f"{root}/in")
    ingest.start_pending_tag_release(spark, f"{root}/in", store, f"{root}/marks").awaitTermination()
    assert {r["tag_id"] for r in store.latest().pending.collect()} == {"market_7", "market_8"}
    tag = {"tagGroups": [{"tagGroupId": 1, "tagGroupName": "g", "tags": [{"tagId": 7, "tagName": "t"}]}]}
    write_responses(_responses(spark, [(2, "tag", {}, tag)]), f"{root}/in")
    ingest.start_pending_tag_release(spark, f"{root}/in", store, f"{root}/marks").awaitTermination()
    assert [tuple(r) for r in store.latest().offer_tag.collect()] == [("market_x", "market_7")]
    assert [r["tag_id"] for r in store.latest().pending.collect()] == ["market_8"]


def test_tag_backfill_leaves_link_files_in_place(spark, store):
    ingest.apply_catalog_batch(store, _responses(spark, [_page(1, "x", "A", tagIds=[7])]), 0)
    before = store.latest().paths["catalog_offer_tag"]
    tag = {"tagGroups": [{"tagGroupId": 1, "tagGroupName": "g", "tags": [{"tagId": 7, "tagName": "t"}]}]}
    after = jobs.run_job(store, "tag_backfill", _responses(spark, [(2, "tag", {}, tag)]))
    assert after.paths["catalog_offer_tag"].startswith(before + ",")
    assert after.offer_tag.count() == 1


def _folder(spark, rows, **tables):
    root = tempfile.mkdtemp(prefix="folder-")
    _responses(spark, rows).write.parquet(f"{root}/responses.parquet")
    empty = jobs.open_store(spark, root).latest()
    for name in ("category", "product", "product_category", "offer"):
        (tables.get(name) or empty.table(f"catalog_{name}")).write.parquet(f"{root}/catalog_{name}.parquet")
    return root


def test_update_takes_a_value_that_only_a_repeated_entry_has(spark):
    page = _page(1, "x", "A")
    page[3]["Items"] = [{"itemCode": "x", "itemPrice": None, "itemName": "new"},
                        {"itemCode": "x", "itemPrice": 7, "itemName": "other"}]
    stored = spark.createDataFrame([("market_x", "market_x", "x")], "id string, product_id string, item_code string")
    offer = stored.selectExpr("*", "cast(1 as decimal(18,2)) site_price", "'u' product_url", "'old' name",
                              "3 quantity", "'s' status_code", "'c' color_image")
    row = maintenance.update_rows(spark, _folder(spark, [page], offer=offer)).first()
    assert (row["name"], float(row["site_price"]), row["product_url"]) == ("new", 7.0, "u")


def test_category_leaf_coverage(spark):
    category = spark.createDataFrame(
        [("market_0", None, 0), ("market_1", "market_0", 1), ("market_9", "market_1", 2),
         ("market_8", "market_1", 2)], "id string, parent_id string, level int").selectExpr(
        "id", "id name", "parent_id", "level", "false deactivated")
    first, again, far = _page(1, "x", "A"), _page(2, "y", "A"), _page(3, "z", "B")
    first[3]["pageCount"] = again[3]["pageCount"] = 3
    far[2]["page_num"] = "4"  # beyond the pages that the shop has now
    rows = listings.category_leaf_coverage(spark, _folder(spark, [first, again, far], category=category))
    assert {tuple(r) for r in rows.collect()} == {("market_9", 3, 1, 2), ("market_8", 1, 0, 0)}


def test_offer_stock_summary(spark):
    label = [{"displayCode": "1", "name": "Red"}, {"displayCode": "2", "name": "Blue"}]
    detail = {"result": {"name": "n", "rating": {}, "images": {}, "breadcrumbs": {}, "colors": label, "sizes": label}}

    def sku(seq, *statuses):
        entries = [{"l2Id": str(i), "color": {"displayCode": str(i + 1)}, "size": {"displayCode": "1"}}
                   for i in range(len(statuses))]
        stocks = {str(i): {"quantity": 1, "statusLocalized": status} for i, status in enumerate(statuses)}
        prices = {str(i): {"base": {"value": 5}} for i in range(len(statuses))}
        return seq, "sku", {"detail_seq": "1"}, {"result": {"l2s": entries, "stocks": stocks, "prices": prices}}

    feed = [(1, "detail", {"item_code": "p"}, detail), sku(2, "Sold out", "Sold out"),
            sku(3, "In stock", "Low stock"), (4, "detail", {"item_code": "q"}, detail)]
    got = products.offer_stock_summary(spark, _folder(spark, feed)).collect()
    assert [tuple(r) for r in got] == [("apparel_p", 2, 1, 1, 0)]

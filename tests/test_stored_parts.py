"""What a version leaves in place: untouched parts, large folders and expired stream state."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import merge
from shelfwise.plans import jobs
from shelfwise.schemas import OFFER
from shelfwise.sources import catalog as stored
from shelfwise.sources.catalog import Change, VersionTaken
from shelfwise.streaming import ingest
from tests.test_large_and_late import _page, _responses


@pytest.fixture()
def store(spark):
    """A store of 400 made-up offers in about ten parts."""
    store = jobs.open_store(spark, tempfile.mkdtemp(prefix="parts-"), part_rows=40)
    rows = spark.range(400).select(F.concat(F.lit("market_"), "id").alias("id"), F.lit("old").alias("name"))
    store.commit({"catalog_offer": rows.select(*[
        F.col(c) if c in rows.columns else F.lit(None).cast(OFFER.schema[c].dataType).alias(c) for c in OFFER.columns])})
    _rename(spark, store, [])
    return store


def _rename(spark, store, ids):
    rows = spark.createDataFrame([(i, "new") for i in ids], "id string, name string")
    return store.commit({"catalog_offer": Change(rows.select("id"), lambda old: merge.upsert_rows(old, rows, OFFER))})


def _parts(version):
    return set(version.paths["catalog_offer"].split(","))


def test_one_offer_rewrites_one_part(spark, store):
    before = store.latest()
    assert len(_parts(before)) > 5
    after = _rename(spark, store, ["market_7"])
    assert len(_parts(before) & _parts(after)) == len(_parts(before)) - 1
    assert {r["id"] for r in after.offer.where("name = 'new'").collect()} == {"market_7"} and after.offer.count() == 400
    assert _parts(_rename(spark, store, [])) == _parts(after)


def test_parts_can_empty_and_fill_again(spark, store):
    ids = store.latest().offer.select("id")
    nothing = store.commit({"catalog_offer": Change(ids, lambda old: merge.delete_by_key(old, ids, "id"))})
    assert nothing.offer.count() == 0
    assert _rename(spark, store, ["a", "b", "c"]).offer.count() == 3


def test_a_listing_batch_leaves_other_offers_in_place(spark, store):
    before = _parts(store.latest())
    ingest.apply_catalog_batch(store, _responses(spark, [_page(1, "7", "A")]), 0)
    after = store.latest()
    assert len(before & _parts(after)) == len(before) - 1
    assert after.offer.where("id = 'market_7' and name = '7'").count() == 1 and after.offer.count() == 400


def test_appended_folders_stay_few(spark):
    store = jobs.open_store(spark, tempfile.mkdtemp(prefix="appends-"))
    most = 0
    for i in range(50):
        rows = spark.createDataFrame([(f"o{i}", "t")], "productinventory_id string, tag_id string")
        version = store.commit({}, appended={"catalog_offer_tag": rows})
        most = max(most, len(version.paths["catalog_offer_tag"].split(",")))
    assert most <= 2 * stored.MERGE_FOLDERS
    assert {r[0] for r in store.latest().offer_tag.collect()} == {f"o{i}" for i in range(50)} and version.offer_tag.count() == 50
    # A deletion rewrites the folder that holds the row, and no other.
    ids = spark.createDataFrame([("o49",)], "id string")
    after = store.commit({"catalog_offer_tag": Change(ids, lambda old: merge.delete_by_key(old, ids, "productinventory_id"))})
    kept = set(version.paths["catalog_offer_tag"].split(",")) & set(after.paths["catalog_offer_tag"].split(","))
    assert len(kept) == len(version.paths["catalog_offer_tag"].split(",")) - 1 and after.offer_tag.count() == 49


def test_quarantined_rows_add_up(spark, store):
    for i in range(3):
        rejects = spark.createDataFrame([(i,)], "seq long")
        version = store.commit({}, extra={"quarantine_listing": rejects})
    assert sorted(r[0] for r in spark.read.parquet(*version.paths["quarantine_listing"].split(",")).collect()) == [0, 1, 2]


def test_the_newest_version_is_read_from_its_own_manifest(spark, store, monkeypatch):
    read = []
    plain = store._manifests
    monkeypatch.setattr(store, "_manifests", lambda version="*": read.append(version) or plain(version))
    assert store.latest().version == 2 and read == ["v00000002"]


def test_a_batch_is_applied_again_if_another_writer_was_faster(spark, store):
    first, second = store.stage(store.latest(), {}), store.stage(store.latest(), {})
    store.publish(first)
    with pytest.raises(VersionTaken):
        store.publish(second)
    tried = []

    def apply(batch, batch_id):
        tried.append(batch_id)
        if len(tried) < 3:
            raise VersionTaken
    ingest._retried(apply)(None, 4)
    assert tried == [4, 4, 4]


def _detail(seq, code):
    labels = [{"displayCode": "1", "name": "Red"}]
    return seq, "detail", {"item_code": code, "price_group": "00"}, {"result": {
        "name": code, "rating": {"average": 1.0, "count": 1}, "images": {"main": {}}, "breadcrumbs": {},
        "colors": labels, "sizes": labels}}


def _skus(seq, detail, price):
    return seq, "sku", {"detail_seq": str(detail)}, {"result": {
        "l2s": [{"l2Id": "x", "color": {"displayCode": "1"}, "size": {"displayCode": "1"}}],
        "stocks": {"x": {"quantity": 1, "statusLocalized": "in"}}, "prices": {"x": {"base": {"value": price}}}}}


def test_detail_state_stays_bounded(spark):
    store = jobs.open_store(spark, tempfile.mkdtemp(prefix="details-"))
    batches = [[_detail(1, "a"), _detail(2, "b")], [_detail(3, "a"), _skus(4, 1, 10)], [_skus(5, 3, 11), _detail(6, "a")],
               [_skus(7, 6, 12)], [_skus(8, 6, 13), _skus(9, 2, 9)]]
    held = []
    for number, rows in enumerate(batches):
        ingest.apply_catalog_batch(store, _responses(spark, rows), number)
        held.append(sorted(r["seq"] for r in store.latest().table("apparel_detail_state").collect()))
    # Detail 1 goes once its SKUs have come, as 3 replaced it; 6 stays for SKUs that are fetched again.
    assert held == [[1, 2], [2, 3], [2, 6], [2, 6], [2, 6]]
    assert {r["product_id"]: float(r["site_price"]) for r in store.latest().offer.collect()} == {"apparel_a": 13.0, "apparel_b": 9.0}


def test_apparel_tables_share_the_parsed_responses(spark):
    """SKU documents are parsed once for offers, links, the details that wait for them, and the quarantine."""
    broken = 4, "sku", {"detail_seq": "1"}, {"result": None}  # made up: a document without its payload
    responses = _responses(spark, [_detail(1, "a"), _skus(2, 1, 10), _skus(2, 1, 10), _skus(3, 9, 11), broken])
    catalog = jobs.open_store(spark, tempfile.mkdtemp(prefix="skus-")).latest()
    result = jobs.compute_apparel_product_ingest(responses, catalog, catalog.table("apparel_detail_state"))
    assert [(r["id"], float(r["site_price"])) for r in result.output.collect()] == [("apparel_a-red-red", 10.0)]
    assert [r["seq"] for r in result.extra["quarantine_apparel"].collect()] == [4]
    state = result.changed["apparel_detail_state"].apply(catalog.table("apparel_detail_state"))
    assert [(r["seq"], r["has_skus"]) for r in state.collect()] == [(1, True)]
    for table in (result.output, result.extra["quarantine_apparel"], state):
        assert "from_json" not in table._jdf.queryExecution().optimizedPlan().toString()


def test_founders_are_found_once(spark):
    """Products, links and images of new products come from one table of founders, not from all listings again."""
    rows = [_page(1, "a", "A", mediumImageUrls=["u?x"]), _page(1, "a", "A", mediumImageUrls=["u?x"]), _page(2, "b", "A"),
            _page(3, "c", None, itemCaption="long"), _page(4, "d", None, shopCode=None)]
    catalog = jobs.open_store(spark, tempfile.mkdtemp(prefix="founders-")).latest()
    result = jobs.compute_market_listing_ingest(_responses(spark, rows), catalog)
    founded = result.changed["catalog_product"].apply(catalog.product)
    assert sorted(r["id"] for r in founded.collect()) == ["market_a", "market_c", "market_d"]
    images = result.changed["catalog_product_image"].apply(catalog.product_image)
    assert [tuple(r) for r in images.collect()] == [("market_a", "u")]
    links = result.appended["catalog_product_category"]
    assert sorted(r["product_id"] for r in links.collect()) == ["market_a", "market_c", "market_d"]
    for table in (founded, links):
        assert "Items" not in table._jdf.queryExecution().optimizedPlan().toString()
